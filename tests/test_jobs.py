"""Whole jobs: block-size independence, merge order, stream restarts and the odd table copy."""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from movewise.operators import economy
from movewise.plans import economy as economy_jobs
from movewise.plans import intake, matches, peers
from movewise.plans.common import Inputs, committed, result_path, write_result
from movewise.plans.economy import build_economic_table_job, economic_table, merge_batches
from movewise.sources import schemas
from tests.compare import assert_same
from tests.conftest import scale_dir


def as_pandas(df):
    return df.toPandas().sort_values(list(df.columns)).reset_index(drop=True)


def test_top_k_is_a_prefix_of_top_k_plus_five(spark, tiny_dir):
    inp = Inputs(spark, tiny_dir)
    base = matches.top_matches_batch(inp)
    wider = matches.top_matches_batch(inp.with_requests(inp.requests.withColumn("k", F.col("k") + 5)))
    joined = base.alias("a").join(wider.alias("b"), ["request_id", "rank"], "left")
    assert joined.where(F.col("b.fips").isNull() | (F.col("a.fips") != F.col("b.fips"))).count() == 0


def test_recommendations_stay_in_the_peer_group_and_skip_the_origin(spark, tiny_dir):
    inp = Inputs(spark, tiny_dir)
    recs = peers.recommend_batch(inp)
    model = peers.shared_model(inp)
    members = model.members().withColumnRenamed("cluster", "member_cluster")
    placed = peers.requests_with_probe(inp, model, economic_table(inp)).select("request_id", "origin_fips", "cluster")
    origins = placed.select("request_id", "origin_fips")
    assert recs.count() > 0
    assert recs.join(origins, "request_id").where(F.col("fips") == F.col("origin_fips")).count() == 0
    per_request = recs.groupBy("request_id").agg(F.count("*").alias("n"), F.countDistinct("fips").alias("d"))
    assert per_request.where(F.col("n") != F.col("d")).count() == 0
    own = recs.join(members, "fips", "left").join(placed, "request_id")
    assert own.where("cluster is null or member_cluster is null or cluster != member_cluster").count() == 0


def test_requests_without_economic_origin_have_no_peer_group(spark, tiny_dir):
    inp = Inputs(spark, tiny_dir)
    econ = economic_table(inp)
    placed = peers.requests_with_probe(inp, peers.shared_model(inp), econ)
    lost = placed.join(econ.select(F.col("fips").alias("origin_fips")), "origin_fips", "left_anti")
    assert lost.where("cluster is not null").count() == 0
    with pytest.raises(ValueError, match="no economic values"):
        peers.peer_group(econ, "no such area", 50000)


def test_micro_batches_share_one_peer_model(spark, tiny_dir):
    inp = Inputs(spark, tiny_dir)
    model = inp.peer_model
    batch = inp.with_requests(inp.requests.limit(20))
    assert batch.peer_model is model
    assert peers.recommend_batch(batch).select("request_id").distinct().count() <= 20


def test_results_of_two_folders_stay_apart(spark, tiny_dir, small_dir):
    tiny = build_economic_table_job(spark, tiny_dir)
    n = tiny.count()
    assert build_economic_table_job(spark, small_dir).count() > n
    assert tiny.count() == n


def test_merge_takes_landings_added_between_runs(spark, small_dir):
    """The second run starts from the committed state and ends with the values of all records."""
    records = spark.read.schema(schemas.SURVEY_RECORDS).parquet(f"{small_dir}/survey_records.parquet")
    half = F.pmod(F.xxhash64("tract"), F.lit(2)) == 0
    name = f"merge-test-{uuid.uuid4().hex}"
    merge_batches(spark, [records.where(half)], name)
    merged = merge_batches(spark, [records.where(half), records.where(~half)], name)
    assert sorted(merged.drop("landed_at").collect()) == sorted(economy.build_economic_table(records).collect())


def test_merge_is_order_free_and_idempotent(spark, small_dir):
    records = spark.read.schema(schemas.SURVEY_RECORDS).parquet(f"{small_dir}/survey_records.parquet")
    t = F.unix_micros("landed_at")
    cut = records.agg(F.percentile(t, 0.5)).first()[0]
    early, late = records.where(t < F.lit(int(cut))), records.where(t >= F.lit(int(cut)))
    state = economy.merge_landings(None, late)
    state = economy.merge_landings(state, early)
    state = economy.merge_landings(state, early)
    merged = as_pandas(economy.visible(state).drop("landed_at"))
    built = as_pandas(economy.build_economic_table(records))
    assert_same(merged, built)


def write_request_slices(spark, tables_dir: str, out_dir: str, n: int = 3) -> None:
    """Cut the requests table into arrival slices; every slice repeats some earlier rows as resends."""
    req = spark.read.schema(schemas.REQUESTS).parquet(f"{tables_dir}/requests.parquet")
    with_slice = req.withColumn("_slice", F.pmod(F.xxhash64("request_id"), F.lit(n)))
    for i in range(n):
        part = with_slice.where(F.col("_slice") <= i).drop("_slice") if i else with_slice.where(F.col("_slice") == 0).drop("_slice")
        part.write.mode("overwrite").parquet(f"{out_dir}/requests.parquet/part{i}")


@pytest.mark.parametrize(
    "job, key",
    [
        (intake.scan_area_features_job, ["fips"]),
        (intake.load_area_names_job, ["fips"]),
        (intake.scan_survey_records_job, ["state", "county", "tract", "landed_at"]),
        (intake.ingest_requests_job, ["request_id"]),
        (intake.resolve_origins_job, ["request_id"]),
        (intake.postal_choices_job, ["zip"]),
        (economy_jobs.build_economic_table_job, ["fips"]),
        (matches.top_matches_batch_job, ["request_id", "rank"]),
    ],
)
def test_odd_tables_keep_keys_unique(spark, job, key):
    out = job(spark, scale_dir("odd"))
    assert out.count() == out.select(*key).distinct().count()


def test_odd_tables_nan_becomes_null(spark):
    areas = intake.scan_area_features_job(spark, scale_dir("odd"))
    nan_count = areas.select(sum(F.isnan(c).cast("int") for c in schemas.INDICATORS).alias("n")).first()["n"]
    assert (nan_count or 0) == 0


def test_a_written_result_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> set[str]:
        return {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}

    before = files()
    written = write_result(spark, spark.range(1000).repartition(3, "id"), "shuffled")
    deadline = time.monotonic() + 10
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    # Counting shuffles too, so it comes last.
    assert files() <= before
    assert written.count() == 1000


def test_details_write_a_row_for_each_match(spark, tiny_dir):
    tables = f"{result_path(spark, 'top_match_details')}/*"
    before = set(committed(spark, tables))
    lines = matches.top_match_details_job(spark, tiny_dir)
    (written,) = set(committed(spark, tables)) - before
    inp = Inputs(spark, tiny_dir)
    assert spark.read.parquet(written).count() == matches.top_matches_batch(inp).count() == lines.where("position = 0").count() > 0
