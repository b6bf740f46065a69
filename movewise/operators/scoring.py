"""Weighted multi-criteria scores of areas against one ordered preference list.

Two scores exist.  The live *continuous* score min-max scales each chosen
feature over the complete rows and rewards direction or closeness to a target.
The *banded* score places values in bands (catalog ticks or equal-frequency
quantiles) and matches bands to a target option.  Both weight features by
priority with :func:`movewise.functions.columns.rank_weights_py`.

Statistics are one small aggregate over the complete rows, collected once and
folded into the projection as literals, so scoring an area table is a single
scan-filter-project stage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movewise.functions.columns import rank_weights_py, split_list
from movewise.operators.quantiles import exact_quantiles
from movewise.sources.catalog import Catalog, Feature


@dataclass(frozen=True)
class Preference:
    """One chosen feature: its column, optional numeric target and optional label."""

    feature: str
    target_num: float | None = None
    target_label: str | None = None


def scaled(x: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), dividing by 1 when the range is zero."""
    rng = (hi - lo) if lo is not None and hi is not None else None
    den = 1.0 if not rng else rng
    return (x - F.lit(lo)) / F.lit(den)


def scaled_py(x: float, lo: float, hi: float) -> float:
    rng = hi - lo
    return (x - lo) / (rng if rng != 0 else 1.0)


def continuous_modes(catalog: Catalog, prefs: list[Preference]) -> list[tuple[Feature, str]]:
    """Per preference, the rule that scores it: 'direction', 'category', 'log' or 'target'."""
    out = []
    for p in prefs:
        f = catalog.by_column(p.feature)
        if f.is_categorical and p.target_label is not None:
            mode = "category"
        elif not f.is_categorical and p.target_num is not None:
            mode = "log" if f.is_log else "target"
        else:
            mode = "direction"
        out.append((f, mode))
    return out


def continuous_scores(areas: DataFrame, catalog: Catalog, prefs: list[Preference], key: str = "fips") -> DataFrame:
    """Live weighted score of every complete area: (key, score).

    A row is complete when every chosen feature is non-NULL, and positive on
    log-scale features that have a numeric target.  Per feature, with
    mm(x) = (x - min)/(max - min) over complete rows: no target gives mm(x), or
    1 - mm(x) for negative direction; a categorical label gives
    1 - |i/(m-1) - mm(x)| with i the label's place among sorted options; a
    numeric target t gives 1 - |mm(t) - mm(x)|, on log10 values for log-scale
    features.  Targets are not clipped.  The score sums weight * s in priority
    order.
    """
    modes = continuous_modes(catalog, prefs)
    weights = rank_weights_py(len(prefs))
    values = {}
    cond = F.lit(True)
    for p, (f, mode) in zip(prefs, modes):
        x = F.col(f.feature)
        cond = cond & x.isNotNull()
        if mode == "log":
            cond = cond & (x > F.lit(0.0))
            values[f.feature] = F.log10(x)
        else:
            values[f.feature] = x
    complete = areas.where(cond)
    aggs = []
    for f_name, v in values.items():
        aggs += [F.min(v).alias(f"lo_{f_name}"), F.max(v).alias(f"hi_{f_name}")]
    stats = complete.agg(*aggs).first()
    total = None
    for p, (f, mode), w in zip(prefs, modes, weights):
        lo, hi = stats[f"lo_{f.feature}"], stats[f"hi_{f.feature}"]
        mm = scaled(values[f.feature], lo, hi)
        if mode == "direction":
            s = F.lit(1.0) - mm if f.direction == "negative" else mm
        elif mode == "category":
            t = f.sorted_scaled(p.target_label)
            s = F.lit(1.0) - F.abs(F.lit(t) - mm)
        else:
            t = p.target_num
            if mode == "log":
                t = -math.inf if t == 0 else (math.log10(t) if t > 0 else math.nan)
            ts = scaled_py(t, lo, hi) if lo is not None else None
            s = F.lit(1.0) - F.abs(F.lit(ts) - mm)
        term = F.lit(w) * s
        total = term if total is None else total + term
    return complete.select(F.col(key), total.alias("score"))


def band_shares(feature: Feature) -> list[float]:
    """The shares of values below each edge of a feature's equal-frequency bands."""
    return [i / feature.bands for i in range(1, feature.bands)]


def band_of(v: Column, edges: Column) -> Column:
    """1 + number of edges strictly below v (a value on an edge stays in the lower band)."""
    return (F.lit(1) + F.size(F.filter(edges, lambda e: e < v))).cast("int")


def banded_scores(areas: DataFrame, catalog: Catalog, prefs: list[Preference], key: str = "fips") -> DataFrame:
    """Banded weighted score of every complete area: (key, score).

    v = x, or -x for negative direction.  The band edges are the catalog ticks
    (never negated) or the quantiles of v at i/bands over the complete rows.
    A feature with options and a target label scores
    M - |j + 1 - band| * M / bands (j the label's declared place, M the largest
    band count in the catalog); any other feature scores its band.  The score
    is sum(weight * b) / M.
    """
    weights = rank_weights_py(len(prefs))
    feats = [catalog.by_column(p.feature) for p in prefs]
    cond = F.lit(True)
    for f in feats:
        cond = cond & F.col(f.feature).isNotNull()
    complete = areas.where(cond)
    v = {f.feature: F.col(f.feature) * F.lit(f.sign) for f in feats}
    quantile_feats = [f for f in feats if f.ticks is None]
    edges = exact_quantiles(complete, {f.feature: v[f.feature] for f in quantile_feats}, {f.feature: band_shares(f) for f in quantile_feats})
    top = float(catalog.max_bands)
    total = None
    for p, f, w in zip(prefs, feats, weights):
        e = f.ticks if f.ticks is not None else edges[f.feature]
        edge_col = F.array(*[F.lit(float(x)) for x in e]) if e else F.array().cast("array<double>")
        band = band_of(v[f.feature], edge_col)
        j = f.declared_index(p.target_label)
        if f.options is not None and j is not None:
            b = F.lit(top) - F.abs(F.lit(float(j + 1)) - band) * F.lit(top / f.bands)
        else:
            b = band.cast("double")
        term = F.lit(w) * b
        total = term if total is None else total + term
    return complete.select(F.col(key), (total / F.lit(top)).alias("score"))


def option_codes(catalog_raw: DataFrame) -> DataFrame:
    """Per feature with options and per distinct label: declared and sorted places.

    declared_idx is the label's first 0-based place in the list; sorted_idx its
    place among the distinct labels sorted by code point; scaled is
    sorted_idx / (m - 1), 0 when there is one label.
    """
    opts = catalog_raw.where(F.col("options").isNotNull()).select(
        "feature", split_list("options").alias("options")
    )
    exploded = opts.select(
        "feature",
        F.array_sort(F.array_distinct("options")).alias("sorted"),
        F.posexplode("options").alias("declared_idx", "label"),
    )
    firsts = exploded.groupBy("feature", "label").agg(
        F.min("declared_idx").alias("declared_idx"), F.first("sorted").alias("sorted")
    )
    m = F.size("sorted")
    sorted_idx = (F.array_position("sorted", F.col("label")) - F.lit(1)).cast("int")
    return firsts.select(
        "feature",
        "label",
        F.col("declared_idx").cast("int").alias("declared_idx"),
        sorted_idx.alias("sorted_idx"),
        F.when(m == 1, F.lit(0.0)).otherwise(sorted_idx / (m - F.lit(1))).alias("scaled"),
    )


def long_values(areas: DataFrame, features: list[Feature], key: str = "fips") -> DataFrame:
    """(key, feature, value) for the given features, NULL values dropped."""
    stacked = areas.select(
        F.col(key),
        F.explode(
            F.array(*[F.struct(F.lit(f.feature).alias("feature"), F.col(f.feature).alias("value")) for f in features])
        ).alias("kv"),
    )
    return stacked.select(key, "kv.feature", "kv.value").where(F.col("value").isNotNull())


def fixed_bands(areas: DataFrame, catalog: Catalog, key: str = "fips") -> DataFrame:
    """(key, feature, band) for every feature with tick edges; ticks are never negated."""
    feats = [f for f in catalog.features if f.ticks is not None]
    longv = long_values(areas, feats, key)
    meta = F.create_map(
        *[x for f in feats for x in (F.lit(f.feature), F.struct(F.lit(f.sign).alias("sign"), F.array(*[F.lit(t) for t in f.ticks]).alias("ticks")))]
    )
    m = meta[F.col("feature")]
    v = F.col("value") * m["sign"]
    return longv.select(key, "feature", band_of(v, m["ticks"].cast("array<double>")).alias("band"))


def quantile_bands(areas: DataFrame, catalog: Catalog, key: str = "fips") -> DataFrame:
    """(key, feature, band) for every feature without ticks, with equal-frequency edges.

    Edges are the exact quantiles of v at i/bands over the feature's non-NULL
    values, so equal values always share a band.
    """
    feats = [f for f in catalog.features if f.ticks is None and f.bands]
    v = {f.feature: F.col(f.feature) * F.lit(f.sign) for f in feats}
    edges = exact_quantiles(areas, v, {f.feature: band_shares(f) for f in feats})
    bands = [
        F.struct(F.lit(name).alias("feature"), F.when(v[name].isNotNull(), band_of(v[name], F.lit(found).cast("array<double>"))).alias("band"))
        for name, found in edges.items()
        if found is not None
    ]
    if not bands:
        return areas.select(key, F.lit("").alias("feature"), F.lit(0).alias("band")).limit(0)
    return areas.select(key, F.explode(F.array(*bands)).alias("b")).select(key, "b.*").where("band is not null")


def directional_scores(areas: DataFrame, catalog: Catalog, key: str = "fips") -> DataFrame:
    """(key, feature, score) for positive and negative features: mm(x), or 1 - mm(x)."""
    feats = [f for f in catalog.features if f.direction in ("positive", "negative")]
    longv = long_values(areas, feats, key)
    stats = longv.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    neg = F.col("feature").isin(*[f.feature for f in feats if f.direction == "negative"])
    rng = F.col("hi") - F.col("lo")
    mm = (F.col("value") - F.col("lo")) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)
    return longv.join(F.broadcast(stats), "feature").select(
        key, "feature", F.when(neg, F.lit(1.0) - mm).otherwise(mm).alias("score")
    )


def target_scores(areas: DataFrame, catalog: Catalog, targets: list[Preference], key: str = "fips") -> DataFrame:
    """(key, feature, score): closeness of each area to a fixed target, per feature alone.

    Log-scale features compare log10 values and keep only positive values;
    categorical features compare against the label's sorted place.
    """
    parts = []
    for p in targets:
        f = catalog.by_column(p.feature)
        part = continuous_scores(areas, catalog, [p], key)
        parts.append(part.select(key, F.lit(f.feature).alias("feature"), "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
