"""Exploration jobs: feature summaries, ranges, axes, histograms, markers and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.operators import profiling
from movewise.plans.common import Inputs, write_result
from movewise.plans.peers import DEFAULT_INCOME, recommend_one

#: Rank error allowed by the approximate quantiles is about n / APPROX_ACCURACY.
APPROX_ACCURACY = 10000


def summary(inp: Inputs) -> DataFrame:
    return profiling.with_axes(profiling.with_ranges(profiling.feature_summary(inp.areas, inp.catalog)))


def feature_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return profiling.feature_summary(inp.areas, inp.catalog).select(
        "feature", "n", "min", "max", "median", "p10", "p90", "p99"
    )


def approx_feature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return profiling.feature_summary(inp.areas, inp.catalog, accuracy=APPROX_ACCURACY).select(
        "feature", "n", "p10", "median", "p90", "p99"
    )


def target_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return profiling.target_ranges(profiling.feature_summary(inp.areas, inp.catalog), inp.catalog)


def robust_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return profiling.with_ranges(profiling.feature_summary(inp.areas, inp.catalog)).select("feature", "lo", "hi")


def feature_axes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return profiling.with_axes(profiling.feature_extents(inp.areas, inp.catalog)).select(
        "feature", "axis_mode", "axis_start", "axis_end"
    )


def feature_histograms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    axes = profiling.with_axes(profiling.feature_extents(inp.areas, inp.catalog))
    return profiling.feature_histograms(inp.areas, inp.catalog, axes)


def axis_markers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    axes = profiling.with_axes(profiling.feature_extents(inp.areas, inp.catalog))
    origins = profiling.origin_values(inp.areas, inp.catalog, inp.default_origin)
    return profiling.axis_markers(inp.catalog, axes, origins, inp.catalog_df)


def feature_map_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    ranges = profiling.with_ranges(profiling.feature_summary(inp.areas, inp.catalog))
    return profiling.feature_map_layer(inp.areas, inp.catalog, ranges, inp.names, inp.shapes, inp.default_origin)


def explore_features(inp: Inputs, origin: str | None) -> DataFrame:
    """Per-feature profile; also writes the map-layer, histogram and marker tables."""
    spark = inp.spark
    prof = write_result(spark, summary(inp), "explore_summary")
    origins = profiling.origin_values(inp.areas, inp.catalog, origin)
    write_result(
        spark,
        profiling.feature_map_layer(inp.areas, inp.catalog, prof, inp.names, inp.shapes, origin),
        "explore_map_layer",
        partition_by=["feature"],
    )
    write_result(spark, profiling.feature_histograms(inp.areas, inp.catalog, prof), "explore_histograms")
    write_result(spark, profiling.axis_markers(inp.catalog, prof, origins, inp.catalog_df), "explore_markers")
    return prof.join(origins, "feature", "left").select(
        "feature", "n", "min", "max", "lo", "hi", "axis_mode", "axis_start", "axis_end", "origin_value"
    )


def explore_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return explore_features(inp, inp.default_origin)


def score_map_layer_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Score map of the default request: live scores, its origin and the top k of its peer group."""
    inp = Inputs(spark, tables_dir)
    ranking, scores = recommend_one(inp, inp.default_origin, DEFAULT_INCOME)
    return profiling.score_map_layer(scores, ranking.where(F.col("rank") <= k), inp.names, inp.shapes, inp.default_origin)
