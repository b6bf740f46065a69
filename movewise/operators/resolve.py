"""From raw form submissions to validated requests, origins and weighted preferences.

All checks are column expressions over the request row: the catalog (a fixed
ten-row metadata table) is folded into literal maps, and the only joins are
against per-postal-code summaries, which are keyed by code so that a request
never fans out.  These functions work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movewise.functions.columns import pad_code, rank_weight
from movewise.operators.quantiles import exact_quantiles
from movewise.sources.catalog import Catalog

DEFAULT_INCOME = 80000
DEFAULT_K = 5
MAX_INCOME = 1_000_000


def _lit_map(pairs: dict) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))])


def pick_lookup(catalog: Catalog) -> Column:
    """Literal map from display name or column name to column name."""
    return _lit_map(catalog.lookup())


def picked_features(catalog: Catalog) -> Column:
    """The picks mapped to column names (NULL for an unknown pick), in pick order."""
    lookup = pick_lookup(catalog)
    return F.transform("picks", lambda p: F.try_element_at(lookup, p))


def first_target(feature: Column) -> Column:
    """The first targets entry whose feature equals the given column name."""
    return F.get(F.filter("targets", lambda t: t["feature"] == feature), 0)


def postal_codes(postal: DataFrame) -> DataFrame:
    """Distinct padded codes of the crosswalk (one row per code)."""
    return postal.select(pad_code("zip").alias("zip")).distinct()


def with_defaults(requests: DataFrame) -> DataFrame:
    """Requests with the padded zip, and the default income and k where they give none."""
    return requests.withColumn("zip", pad_code("zip")).withColumn(
        "income", F.coalesce(F.col("income"), F.lit(DEFAULT_INCOME).cast("bigint"))
    ).withColumn("k", F.coalesce(F.col("k"), F.lit(DEFAULT_K)).cast("int"))


def form_status(catalog: Catalog) -> Column:
    """The first failing check of those that need no other table (bad_income to bad_target), else ok.

    For requests that have their defaults.
    """
    user = [f for f in catalog.features if f.direction == "user"]
    options = F.create_map(
        *[x for f in user for x in (F.lit(f.feature), F.array(*[F.lit(o) for o in (f.options or ())]).cast("array<string>"))]
    ) if user else None
    has_options = _lit_map({f.feature: "y" for f in user if f.options is not None})
    log_user = _lit_map({f.feature: "y" for f in user if f.is_log})
    user_set = _lit_map({f.feature: "y" for f in user})

    feats = picked_features(catalog)

    def bad_target_of(f: Column) -> Column:
        t = first_target(f)
        label_bad = t["value_label"].isNotNull() & (
            F.try_element_at(has_options, f).isNull()
            | ~F.array_contains(F.try_element_at(options, f), t["value_label"])
        )
        num_bad = F.try_element_at(log_user, f).isNotNull() & (t["value_num"] <= F.lit(0.0))
        return F.try_element_at(user_set, f).isNotNull() & F.coalesce(label_bad | num_bad, label_bad, num_bad, F.lit(False))

    return (
        F.when((F.col("income") < 0) | (F.col("income") > MAX_INCOME), "bad_income")
        .when(F.col("k") < 0, "bad_k")
        .when(F.size("picks") == 0, "no_features")
        .when(F.exists(feats, lambda f: f.isNull()), "bad_feature")
        .when(F.exists(F.array_distinct(feats), bad_target_of), "bad_target")
        .otherwise("ok")
    )


def validate_requests(requests: DataFrame, catalog: Catalog, postal: DataFrame) -> DataFrame:
    """Give every request a status, defaults applied: (request_id, zip, income, k, status, ...).

    Requests must already hold one row per request_id.  The first failing check
    decides: bad_zip, not_found, bad_income, bad_k, no_features, bad_feature,
    bad_target, else ok.  Extra request columns pass through for later stages.
    """
    codes = postal_codes(postal).withColumn("_known", F.lit(True))
    req = with_defaults(requests).join(codes, "zip", "left")
    status = (
        F.when(F.col("zip").isNull() | (F.length("zip") != 5), "bad_zip")
        .when(F.col("_known").isNull(), "not_found")
        .otherwise(form_status(catalog))
    )
    return req.withColumn("status", status).drop("_known")


def ingest_requests(requests: DataFrame, catalog: Catalog, postal: DataFrame) -> DataFrame:
    """One row per distinct request_id with the padded zip, defaults and status."""
    deduped = requests.dropDuplicates(["request_id"])
    return validate_requests(deduped, catalog, postal).select("request_id", "zip", "income", "k", "status")


def postal_summary(postal: DataFrame, facts: Sequence[str] = ()) -> DataFrame:
    """Per padded code: line count, the first line (default pick) and each exact county text's first line.

    Lines keep the columns ``facts`` of ``postal``.
    """
    lines = postal.select(pad_code("zip").alias("zip"), "county", "fips", "line_no", *facts)
    kept = F.struct(*[f"line.{c}" for c in ("county", "fips", *facts)])
    counties = lines.groupBy("zip", "county").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.struct("county", "fips", "line_no", *facts), "line_no").alias("line")
    )
    return counties.groupBy("zip").agg(
        F.sum("n").alias("match_count"),
        F.min_by(kept, "line.line_no").alias("first"),
        F.collect_list(kept).alias("counties"),
    )


def attach_origins(requests: DataFrame, postal: DataFrame, facts: Sequence[str] = ()) -> DataFrame:
    """Add match_count, origin status, origin_fips, origin_county and the origin's ``facts`` to requests.

    Requests carry the padded ``zip`` and ``county_choice``.  A code with one
    line is 'unique'; among several lines the county choice picks the first
    line of that county ('chosen'), otherwise the first line is taken
    ('defaulted').  Codes that are not five characters are 'bad_zip'.  ``facts`` are
    columns of ``postal`` about the area of a line.
    """
    chosen = F.get(F.filter("counties", lambda c: c["county"] == F.col("county_choice")), 0)
    joined = requests.join(postal_summary(postal, facts), "zip", "left").withColumn("chosen", chosen).withColumn("chosen_fips", F.col("chosen.fips"))
    bad = F.col("zip").isNull() | (F.length("zip") != 5)
    n = F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")
    status = (
        F.when(bad, "bad_zip")
        .when(n == 0, "not_found")
        .when(n == 1, "unique")
        .when(F.col("chosen_fips").isNotNull(), "chosen")
        .otherwise("defaulted")
    )
    taken = ~bad & (n > 0)
    fips = F.when(taken, F.when((n > 1) & F.col("chosen_fips").isNotNull(), F.col("chosen_fips")).otherwise(F.col("first.fips")))
    county = F.when(taken, F.when((n > 1) & F.col("chosen_fips").isNotNull(), F.col("county_choice")).otherwise(F.col("first.county")))
    return joined.select(
        *[c for c in requests.columns],
        F.when(bad, F.lit(0).cast("bigint")).otherwise(n).alias("match_count"),
        status.alias("origin_status"),
        fips.alias("origin_fips"),
        county.alias("origin_county"),
        *[F.when(taken, F.when((n > 1) & F.col("chosen_fips").isNotNull(), F.col(f"chosen.{c}")).otherwise(F.col(f"first.{c}"))).alias(c) for c in facts],
    )


def resolve_origins(requests: DataFrame, postal: DataFrame) -> DataFrame:
    deduped = requests.dropDuplicates(["request_id"]).select(
        "request_id", pad_code("zip").alias("zip"), "county_choice"
    )
    return attach_origins(deduped, postal).select(
        "request_id", "zip", "match_count", F.col("origin_status").alias("status"), "origin_fips", "origin_county"
    )


def feature_medians(areas: DataFrame, catalog: Catalog) -> dict[str, float | None]:
    """Exact median of every feature that can need a default target, over its non-NULL values."""
    numeric = [f.feature for f in catalog.features if f.direction == "user" and not f.is_categorical]
    found = exact_quantiles(areas, {c: F.col(c) for c in numeric}, [0.5]) if numeric else {}
    return {name: values and values[0] for name, values in found.items()}


#: Default numeric targets are multiples of this.
TARGET_STEP = 10_000.0


def default_targets(catalog: Catalog, medians: dict[str, float | None]) -> dict[str, float | None]:
    """The numeric target of each user-direction feature when a request names none.

    That is the median rounded to ``TARGET_STEP`` (halves to even), but at least one step
    on log-scale features, where a target of 0 would be infinitely far from every area.
    """
    out = {}
    for f in catalog.features:
        if f.direction == "user" and not f.is_categorical:
            median = medians.get(f.feature)
            rounded = None if median is None else round(median / TARGET_STEP) * TARGET_STEP
            out[f.feature] = max(rounded, TARGET_STEP) if rounded is not None and f.is_log else rounded
    return out


def number_map(values: dict[str, float | None]) -> Column:
    """Literal map from column name to number."""
    if not values:
        return F.create_map().cast("map<string,double>")
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v).cast("double"))])


def resolve_preferences(requests: DataFrame, catalog: Catalog, medians: dict[str, float | None]) -> DataFrame:
    """(request_id, priority, feature, weight, target_num, target_label) per distinct pick.

    Only requests whose picks are non-empty and all known.  A repeated feature
    keeps its first place.  User-direction features get a target: the label of
    their first targets entry or the third option; and, unless categorical,
    the entry's number or the default of ``default_targets``.
    """
    feats = picked_features(catalog)
    valid = requests.where((F.size("picks") > 0) & F.forall(feats, lambda f: f.isNotNull()))
    listed = valid.select("request_id", "targets", F.array_distinct(feats).alias("_feats"))
    return expand_preferences(listed, catalog, medians)


def expand_preferences(listed: DataFrame, catalog: Catalog, medians: dict[str, float | None]) -> DataFrame:
    """Explode a request's distinct feature list (``_feats``) into weighted rows with targets."""
    user = [f for f in catalog.features if f.direction == "user"]
    third = _lit_map({f.feature: f.options[2] for f in user if f.options is not None and len(f.options) >= 3})
    numeric_default = number_map(default_targets(catalog, medians))
    user_set = _lit_map({f.feature: "y" for f in user})
    cat_set = _lit_map({f.feature: "y" for f in user if f.is_categorical})

    rows = listed.select(
        "request_id", "targets", F.size("_feats").alias("_n"), F.posexplode("_feats").alias("_pos", "feature")
    )
    t = first_target(F.col("feature"))
    is_user = F.try_element_at(user_set, F.col("feature")).isNotNull()
    is_cat = F.try_element_at(cat_set, F.col("feature")).isNotNull()
    default_num = F.try_element_at(numeric_default, F.col("feature"))
    priority = (F.col("_pos") + F.lit(1)).cast("int")
    return rows.select(
        "request_id",
        priority.alias("priority"),
        "feature",
        rank_weight(priority, F.col("_n")).alias("weight"),
        F.when(is_user & ~is_cat, F.coalesce(t["value_num"], default_num)).cast("double").alias("target_num"),
        F.when(is_user, F.coalesce(t["value_label"], F.try_element_at(third, F.col("feature")))).alias("target_label"),
    )


def postal_choices(postal: DataFrame) -> DataFrame:
    """Per padded code: lines, distinct areas, county choices in file order, default pick."""
    lines = postal.select(pad_code("zip").alias("zip"), "county", "fips", "line_no")
    per_county = lines.groupBy("zip", "county").agg(F.min("line_no").alias("first_line"))
    choices = per_county.groupBy("zip").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_line", "county"))), lambda s: s["county"]).alias("choices")
    )
    summary = lines.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("fips").alias("n_areas"),
        F.min_by(F.struct("county", "fips"), "line_no").alias("first"),
    )
    return summary.join(choices, "zip").select(
        "zip",
        "n_lines",
        "n_areas",
        "choices",
        F.col("first.county").alias("default_county"),
        F.col("first.fips").alias("default_fips"),
    )


def origin_of_code(postal: DataFrame, code: str) -> str | None:
    """The fips on the first crosswalk line whose padded code equals ``code``."""
    row = (
        postal.select(pad_code("zip").alias("zip"), "fips", "line_no")
        .where(F.col("zip") == code)
        .agg(F.min_by("fips", "line_no").alias("fips"))
        .first()
    )
    return None if row is None else row["fips"]


#: A request is late when it is received more than this many seconds after submission.
LATE_AFTER_SECONDS = 3600


def intake_by_code(requests: DataFrame, catalog: Catalog, postal: DataFrame) -> DataFrame:
    """Per padded postal code: requests, sessions, valid requests, late arrivals and time span.

    Requests are counted once each (resends are copies).  One code can carry a
    large share of all requests; every count is a partial aggregate combined
    map-side, so the hot code costs one row per partition before the shuffle.
    """
    checked = validate_requests(requests.dropDuplicates(["request_id"]), catalog, postal)
    late = (F.unix_micros("received_at") - F.unix_micros("submitted_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return checked.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(late).alias("n_late"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
