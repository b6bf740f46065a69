"""Economic table jobs: preparation, merging, trimming, standardising, components and group quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.operators import economy, grouping
from movewise.operators.economy import ECONOMIC
from movewise.plans.common import Inputs, committed, result_path, write_result

#: Rank error of the approximate fences is about n / APPROX_ACCURACY (0.0001 n).
APPROX_ACCURACY = 10000


def economic_table(inp: Inputs) -> DataFrame:
    return economy.build_economic_table(inp.survey)


def build_economic_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return write_result(spark, economic_table(inp), "economic")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished (empty when none)."""
    return sorted(int(path.rpartition("version=")[2]) for path in committed(spark, f"{root}/version=*"))


def merge_batches(spark: SparkSession, batches: list[DataFrame], name: str = "economic_state") -> DataFrame:
    """Merge landing batches one after another into a versioned economic state.

    Every batch is applied to the last committed state and commits the next
    version.  Applying a batch again changes nothing, because an older landing
    never replaces a newer one; so a stopped run is simply repeated, and
    landings that were added meanwhile are merged like any others.  Returns
    the visible economic table (complete rows plus landed_at).
    """
    if not batches:
        raise ValueError("no batches to merge")
    root = result_path(spark, name)
    last = max(committed_versions(spark, root), default=-1)
    state = spark.read.parquet(f"{root}/version={last:06d}") if last >= 0 else None
    for i, batch in enumerate(batches, last + 1):
        merged = economy.merge_landings(state, batch)
        merged.write.mode("overwrite").parquet(f"{root}/version={i:06d}")
        state = spark.read.parquet(f"{root}/version={i:06d}")
    return economy.visible(state)


def trimmed(inp: Inputs) -> DataFrame:
    econ = economic_table(inp)
    return economy.trim(econ, economy.fences(econ))


def standardized(inp: Inputs) -> DataFrame:
    kept = trimmed(inp)
    return economy.standardize(kept, economy.fit_scaler(kept))


def origin_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return economy.origin_deltas(economic_table(inp), inp.default_origin)


def trim_economic_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trimmed(Inputs(spark, tables_dir))


def approx_economic_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    econ = economic_table(inp)
    return economy.trim(econ, economy.fences(econ, accuracy=APPROX_ACCURACY)).select("fips")


def standardize_economic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized(Inputs(spark, tables_dir))


def economic_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized(Inputs(spark, tables_dir))
    return economy.components_table(spark, economy.principal_components(std))


def economic_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized(Inputs(spark, tables_dir))
    return economy.projection_long(std, economy.principal_components(std))


def _county(df: DataFrame):
    return F.substring(F.col("fips"), 1, 5)


def county_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized(Inputs(spark, tables_dir))
    return grouping.silhouette(std, "fips", _county(std), ECONOMIC).select("n_points", "n_groups", "silhouette")


def sampled_county_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized(Inputs(spark, tables_dir))
    return grouping.sampled_silhouette(std, "fips", _county(std), ECONOMIC).select(
        "n_points", "n_groups", "n_used", "silhouette"
    )


def county_calinski_harabasz_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized(Inputs(spark, tables_dir))
    return grouping.calinski_harabasz(std, "fips", _county(std), ECONOMIC).select("n_points", "n_groups", "ch_index")


def county_davies_bouldin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    std = standardized(Inputs(spark, tables_dir))
    return grouping.davies_bouldin(std, "fips", _county(std), ECONOMIC).select("n_points", "n_groups", "db_index")
