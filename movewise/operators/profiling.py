"""Per-feature profiles: summary statistics, display ranges, histogram axes and map layers.

Counts and extremes are one wide aggregate over the area table (a single pass with
map-side partial aggregation), unpivoted into one row per feature; only the profiles
that need quantiles compute them.  The
resulting summary is bounded by the catalog (one row per feature), so joining
it to entity-sized tables is a broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movewise.functions.columns import tick_text
from movewise.operators.quantiles import exact_quantiles
from movewise.sources.catalog import Catalog, Feature

QUANTILES = {"median": 0.5, "p10": 0.1, "p90": 0.9, "p99": 0.99}
STEP = 10000.0
HIST_BINS = 20


def _stack(row: DataFrame, feats: list[Feature], fields: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate with columns '{feature}__{field}' into one row per feature."""
    structs = [
        F.struct(
            F.lit(f.position).alias("position"),
            F.lit(f.feature).alias("feature"),
            *[F.col(f"{f.feature}__{x}").alias(x) for x in fields],
        )
        for f in feats
    ]
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def feature_extents(areas: DataFrame, catalog: Catalog, **more: Callable[[Column], Column]) -> DataFrame:
    """(position, feature, n, min, max) over non-NULL values, and the aggregates given by name."""
    fields = {"n": F.count, "min": F.min, "max": F.max} | more
    feats = list(catalog.features)
    row = areas.agg(*[made(F.col(f.feature)).alias(f"{f.feature}__{name}") for f in feats for name, made in fields.items()])
    return _stack(row, feats, list(fields))


def feature_summary(areas: DataFrame, catalog: Catalog, accuracy: int | None = None) -> DataFrame:
    """(position, feature, n, min, max, median, p10, p90, p99) over non-NULL values.

    Quantiles are exact (linear interpolation between order statistics) unless
    ``accuracy`` is given, in which case ``percentile_approx`` finds them in the
    same pass as the extremes.
    """
    probs = list(QUANTILES.values())
    if accuracy is None:
        found = exact_quantiles(areas, {f.feature: F.col(f.feature) for f in catalog.features}, probs)
        listed = F.create_map(*[x for name, q in found.items() for x in (F.lit(name), F.lit(q or []).cast("array<double>"))])
        summary = feature_extents(areas, catalog).withColumn("q", listed[F.col("feature")])
    else:
        summary = feature_extents(areas, catalog, q=lambda c: F.percentile_approx(c, probs, accuracy))
    quantiles = [F.get("q", F.lit(i)).cast("double").alias(name) for i, name in enumerate(QUANTILES)]
    return summary.select("position", "feature", "n", "min", "max", *quantiles)


def with_ranges(summary: DataFrame) -> DataFrame:
    """Add robust display range lo/hi: max(min, 2.5 p10 - 1.5 p90), min(max, 2.5 p90 - 1.5 p10)."""
    lo = F.greatest(F.col("min"), F.lit(2.5) * F.col("p10") - F.lit(1.5) * F.col("p90"))
    hi = F.least(F.col("max"), F.lit(2.5) * F.col("p90") - F.lit(1.5) * F.col("p10"))
    none = F.col("n") == 0
    return summary.withColumn("lo", F.when(~none, lo)).withColumn("hi", F.when(~none, hi))


def with_axes(summary: DataFrame) -> DataFrame:
    """Add the histogram axis: 'fixed' [0, 1] or [0, 100], 'linear' [min, max] or 'log' of both."""
    mn, mx = F.col("min"), F.col("max")
    mode = (
        F.when(F.col("n") == 0, F.lit(None).cast("string"))
        .when((mn >= 0) & (mx <= 1), "fixed")
        .when((mn >= 0) & (mx <= 100), "fixed")
        .when(mn <= 0, "linear")
        .when(F.log10(mx) - F.log10(mn) < 2, "linear")
        .otherwise("log")
    )
    start = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when((mn >= 0) & (mx <= 100), F.lit(0.0))
        .when(F.col("axis_mode") == "linear", mn)
        .otherwise(F.log10(mn))
    )
    end = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when((mn >= 0) & (mx <= 1), F.lit(1.0))
        .when((mn >= 0) & (mx <= 100), F.lit(100.0))
        .when(F.col("axis_mode") == "linear", mx)
        .otherwise(F.log10(mx))
    )
    return summary.withColumn("axis_mode", mode).withColumn("axis_start", start).withColumn("axis_end", end)


def target_ranges(summary: DataFrame, catalog: Catalog) -> DataFrame:
    """Slider range [0, ceil(p99/10000)*10000] and default round(median/10000)*10000 (half even)."""
    feats = [f.feature for f in catalog.features if f.direction == "user" and not f.is_categorical]
    rows = summary.where(F.col("feature").isin(*feats))
    return rows.select(
        "feature",
        F.lit(0.0).alias("lo"),
        (F.ceil(F.col("p99") / F.lit(STEP)).cast("double") * F.lit(STEP)).alias("hi"),
        (F.bround(F.col("median") / F.lit(STEP), 0) * F.lit(STEP)).alias("default_value"),
    )


def long_values(areas: DataFrame, catalog: Catalog, key: str = "fips", keep_null: bool = False) -> DataFrame:
    """(key, feature, value) for every selectable feature."""
    stacked = areas.select(
        F.col(key),
        F.explode(
            F.array(
                *[F.struct(F.lit(f.feature).alias("feature"), F.col(f.feature).alias("value")) for f in catalog.features]
            )
        ).alias("kv"),
    ).select(key, "kv.feature", "kv.value")
    return stacked if keep_null else stacked.where(F.col("value").isNotNull())


def axis_x(value: Column, mode: Column) -> Column:
    return F.when(mode == "log", F.log10(value)).otherwise(value)


def feature_histograms(areas: DataFrame, catalog: Catalog, axes: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """(feature, bin, lo, hi, n, pct): percent of areas per equal-width bin, empty bins included."""
    ax = axes.where(F.col("n") > 0).select(
        "feature",
        "n",
        "axis_mode",
        "axis_start",
        "axis_end",
        F.when(F.col("axis_start") == F.col("axis_end"), F.lit(1)).otherwise(F.lit(bins)).alias("bins"),
    ).withColumn("width", (F.col("axis_end") - F.col("axis_start")) / F.col("bins"))
    x = axis_x(F.col("value"), F.col("axis_mode"))
    binned = long_values(areas, catalog).join(F.broadcast(ax), "feature").select(
        "feature",
        F.when(F.col("width") == 0, F.lit(1))
        .otherwise(F.least(F.col("bins"), F.floor((x - F.col("axis_start")) / F.col("width")).cast("int") + F.lit(1)))
        .alias("bin"),
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("cnt"))
    grid = ax.select("*", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int").alias("bin"),
        (F.col("axis_start") + (F.col("bin") - F.lit(1)) * F.col("width")).alias("lo"),
        (F.col("axis_start") + F.col("bin") * F.col("width")).alias("hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("bigint").alias("n"),
        (F.lit(100.0) * F.coalesce(F.col("cnt"), F.lit(0)) / F.col("n")).alias("pct"),
    )


def origin_values(areas: DataFrame, catalog: Catalog, origin: str | None) -> DataFrame:
    """(feature, origin_value) for the origin area; no rows when it is absent."""
    one = areas.where(F.col("fips") == F.lit(origin)) if origin is not None else areas.limit(0)
    return long_values(one, catalog, keep_null=True).select("feature", F.col("value").alias("origin_value"))


def axis_markers(catalog: Catalog, axes: DataFrame, origins: DataFrame, spark_catalog: DataFrame) -> DataFrame:
    """(feature, kind, x, label): the origin's position and, on log axes, labelled ticks."""
    origin_rows = origins.where(F.col("origin_value").isNotNull()).join(
        axes.select("feature", "axis_mode"), "feature"
    ).select(
        "feature",
        F.lit("origin").alias("kind"),
        axis_x(F.col("origin_value"), F.col("axis_mode")).alias("x"),
        F.lit(None).cast("string").alias("label"),
    )
    ticks = spark_catalog.where(~F.col("is_score") & F.col("ticks").isNotNull()).select(
        "feature", "type", F.explode("ticks").alias("tick")
    )
    tick_rows = ticks.join(axes.where(F.col("axis_mode") == "log").select("feature"), "feature").select(
        "feature",
        F.lit("tick").alias("kind"),
        F.log10(F.col("tick").cast("double")).alias("x"),
        tick_text(F.col("tick"), F.col("type")).alias("label"),
    )
    return origin_rows.unionByName(tick_rows)


def clamp(value: Column, lo: Column, hi: Column) -> Column:
    """value limited to [lo, hi]; a NULL value stays NULL (greatest alone would skip it)."""
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(value, lo), hi))


def feature_map_layer(
    areas: DataFrame, catalog: Catalog, ranges: DataFrame, names: DataFrame, shapes: DataFrame, origin: str | None
) -> DataFrame:
    """(feature, fips, name, value, shown, role, geometry) per feature and tract outline."""
    tracts = shapes.where(F.col("layer") == "tract").select(F.col("shape_id").alias("fips"), "geometry")
    base = tracts.join(areas.drop("name"), "fips", "left").join(names, "fips", "left")
    stacked = base.select(
        "fips",
        "name",
        "geometry",
        F.explode(
            F.array(
                *[F.struct(F.lit(f.feature).alias("feature"), F.col(f.feature).alias("value")) for f in catalog.features]
            )
        ).alias("kv"),
    )
    rng = ranges.select("feature", "lo", "hi")
    return stacked.join(F.broadcast(rng), F.col("kv.feature") == F.col("feature")).select(
        "feature",
        "fips",
        "name",
        F.col("kv.value").alias("value"),
        clamp(F.col("kv.value"), F.col("lo"), F.col("hi")).alias("shown"),
        F.when(F.col("fips") == F.lit(origin), "origin").otherwise("other").alias("role"),
        "geometry",
    )


def score_map_layer(
    scores: DataFrame, top: DataFrame, names: DataFrame, shapes: DataFrame, origin: str | None
) -> DataFrame:
    """(fips, name, score, shown, role, geometry) behind the score map of one request.

    shown clamps the score into its robust range; role is 'origin' for the
    origin (drawn last, so it wins), 'top' for the top matches, else 'other'.
    """
    p10, p90 = exact_quantiles(scores, {"score": F.col("score")}, [0.1, 0.9])["score"] or (None, None)
    stats = scores.agg(
        F.count("score").alias("n"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
        F.lit(p10).cast("double").alias("p10"),
        F.lit(p90).cast("double").alias("p90"),
    )
    rng = with_ranges(stats).select("lo", "hi")
    tracts = shapes.where(F.col("layer") == "tract").select(F.col("shape_id").alias("fips"), "geometry")
    tops = top.select("fips", F.lit(True).alias("_top"))
    joined = (
        tracts.join(scores, "fips", "left")
        .join(names, "fips", "left")
        .join(tops, "fips", "left")
        .join(F.broadcast(rng), how="inner", on=F.lit(True))
    )
    role = (
        F.when(F.col("fips") == F.lit(origin), "origin")
        .when(F.col("_top").isNotNull(), "top")
        .otherwise("other")
    )
    return joined.select(
        "fips", "name", "score", clamp(F.col("score"), F.col("lo"), F.col("hi")).alias("shown"), role.alias("role"), "geometry"
    )
