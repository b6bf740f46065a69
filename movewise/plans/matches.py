"""Scoring and top-k jobs without peer grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.functions.columns import metric_text
from movewise.operators import matching, scoring
from movewise.operators.resolve import attach_origins, form_status, with_defaults
from movewise.operators.scoring import Preference
from movewise.plans.common import Inputs, write_result
from movewise.sources.catalog import Catalog
from movewise.sources.tables import read_named

#: The fixed preference list of the single-list jobs: high income, then low
#: unemployment, then a population near 100,000.
DEFAULT_PREFERENCES = [
    Preference("median_income"),
    Preference("unemployment"),
    Preference("population", target_num=100000.0),
]

#: The same list for the banded score, with a target option instead of a number.
DEFAULT_BANDED_PREFERENCES = [
    Preference("median_income"),
    Preference("unemployment"),
    Preference("population", target_label="City"),
]

#: Fixed targets for scoring each user-target feature alone.
DEFAULT_TARGETS = [
    Preference("population", target_num=10000.0),
    Preference("home_value", target_num=250000.0),
    Preference("leaning", target_label="Very low"),
]


def continuous_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return scoring.continuous_scores(inp.areas, inp.catalog, DEFAULT_PREFERENCES)


def banded_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return scoring.banded_scores(inp.areas, inp.catalog, DEFAULT_BANDED_PREFERENCES)


def directional_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return scoring.directional_scores(inp.areas, inp.catalog)


def target_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return scoring.target_scores(inp.areas, inp.catalog, DEFAULT_TARGETS)


def fixed_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return scoring.fixed_bands(inp.areas, inp.catalog)


def quantile_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return scoring.quantile_bands(inp.areas, inp.catalog)


def option_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.option_codes(read_named(spark, tables_dir, "feature_catalog"))


def rank_one(scores: DataFrame, areas: DataFrame, origin: str | None, k: int) -> DataFrame:
    """The k best scored areas other than ``origin``: (rank, fips, name, score).

    Ties (scores equal to 1e-9) go by fips.  ``orderBy(...).limit(k)`` plans as
    a per-partition top-k followed by one small merge.
    """
    cand = scores if origin is None else scores.where(F.col("fips") != F.lit(origin))
    top = cand.orderBy(matching.tie_order(F.col("score")), F.col("fips")).limit(k)
    named = top.join(areas.select("fips", "name"), "fips", "left")
    rows = named.select(
        F.row_number().over(_one_window()).cast("int").alias("rank"), "fips", "name", "score"
    )
    return rows


def _one_window():
    from pyspark.sql import Window

    # At most k rows reach this window (after the limit).
    return Window.orderBy(matching.tie_order(F.col("score")), F.col("fips"))


def top_matches_one_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    scores = scoring.continuous_scores(inp.areas, inp.catalog, DEFAULT_PREFERENCES)
    return rank_one(scores, inp.areas, inp.default_origin, k)


def checked_requests(inp: Inputs, requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Short rows with the status of the form and the columns ``keep``, for requests that have their defaults."""
    return requests.select("request_id", "zip", "county_choice", "income", "k", *keep, form_status(inp.catalog).alias("status"))


def with_origins(inp: Inputs, checked: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """The valid ones of ``checked`` requests with their origin, and with its row of ``facts`` (fips, ...)."""
    postal, names = inp.postal, []
    if facts is not None:
        postal, names = postal.join(facts, "fips", "left"), [c for c in facts.columns if c != "fips"]
    # The postal code is the only other thing that can be wrong with a request.
    found = attach_origins(checked.where("status = 'ok'").drop("status"), postal, names)
    return found.where(~F.col("origin_status").isin("bad_zip", "not_found"))


def valid_requests(inp: Inputs) -> DataFrame:
    """Distinct requests with status ok, their origin, income and k after defaults.

    Picks and targets are checked first, so that only short rows are compared and joined.
    """
    return with_origins(inp, checked_requests(inp, with_defaults(inp.requests)).dropDuplicates(["request_id"]))


def short_requests(inp: Inputs, requests: DataFrame, positive_logs: bool = True) -> DataFrame:
    """Each row of ``requests``, which may be a stream, with its signature in place of picks and targets."""
    sig = matching.request_signatures(with_defaults(requests), inp.catalog, inp.medians, labels=not positive_logs)
    return checked_requests(inp, sig.withColumn("_need", matching.signature_requirement(inp.catalog, positive_logs)), ["sig_key", "_need"])


def signature_requests(
    inp: Inputs, positive_logs: bool = True, arrived: DataFrame | None = None, facts: DataFrame | None = None
) -> DataFrame:
    """(request_id, income, k, origin_fips, sig_key, _need) of every valid request; ``positive_logs`` is for the live score.

    ``arrived`` replaces the inputs' requests by distinct ones of ``short_requests``.  Columns of ``facts`` (fips, ...)
    about the origin follow.
    """
    short = short_requests(inp, inp.requests, positive_logs).dropDuplicates(["request_id"]) if arrived is None else arrived
    return with_origins(inp, short, facts).drop("zip", "county_choice", "match_count", "origin_status", "origin_county")


def distinct_signatures(sig_requests: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return sig_requests.groupBy("sig_key", *(extra or [])).agg(F.first("_need").alias("_need"), F.max("k").alias("kmax"))


def continuous_candidates(
    inp: Inputs, sigs: DataFrame, n_sigs: int, sizes: matching.BlockSizes = matching.BlockSizes(), keep: Sequence[str] = ()
) -> DataFrame:
    cat = inp.catalog
    stats = matching.collect_requirement_stats(
        matching.requirement_stats(sigs.select("_need").distinct(), matching.mask_stats(inp.areas, cat), cat)
    )
    block = inp.areas.select("fips", "name", *cat.columns())
    n_areas = inp.areas.count()

    def kernel(s, a):
        return matching.continuous_kernel(s, a, cat, stats, keep=keep)

    return matching.blocked_top_candidates(
        sigs, block, kernel, matching.candidate_schema(keep), n_sigs, n_areas, sizes
    )


def top_matches_batch(
    inp: Inputs, sizes: matching.BlockSizes = matching.BlockSizes(), arrived: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """(request_id, rank, fips, name, score): each valid request's k best areas, with their features ``keep``.

    For ``arrived`` see ``signature_requests``.
    """
    reqs = write_result(inp.spark, signature_requests(inp, arrived=arrived).drop("income"), "signature_requests")
    sigs = distinct_signatures(reqs).persist(StorageLevel.MEMORY_AND_DISK)
    n_sigs = sigs.count()
    cands = continuous_candidates(inp, sigs, n_sigs, sizes, keep)
    return matching.rank_candidates(reqs.select("request_id", "k", "origin_fips", "sig_key"), cands)


def top_matches_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return write_result(spark, top_matches_batch(inp), "top_matches_batch")


def top_match_details(matches: DataFrame, catalog: Catalog, keep: Sequence[str] = ()) -> DataFrame:
    """One formatted line per top match and per non-score catalog feature, with the columns ``keep``.

    ``matches`` has the areas' features, so no match has to look for its area.
    """
    stacked = matches.select(
        "request_id",
        "rank",
        "fips",
        *keep,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.position).alias("position"),
                        F.lit(f.label).alias("metric"),
                        F.lit(f.type).alias("type"),
                        F.col(f.feature).alias("value"),
                    )
                    for f in catalog.features
                ]
            )
        ).alias("m"),
    )
    return stacked.select(
        "request_id",
        "rank",
        "fips",
        *keep,
        F.col("m.position").cast("int").alias("position"),
        F.col("m.metric").alias("metric"),
        F.col("m.value").alias("value"),
        metric_text(F.col("m.value"), F.col("m.type")).alias("text"),
    )


def top_match_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every match; the table written has a row for each match, which is a tenth of them."""
    inp = Inputs(spark, tables_dir)
    matches = write_result(spark, top_matches_batch(inp, keep=inp.catalog.columns()), "top_match_details")
    return top_match_details(matches, inp.catalog)
