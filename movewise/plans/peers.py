"""Peer-group and recommendation jobs.

Single-request jobs fit the model exactly as one user would see it: on the
differences from their origin.  Batch jobs fit one *shared* model on raw
economic values and place each user's probe at their origin's values plus
their income, which spares one model per origin: subtracting the origin only
shifts the points, the fences shift with them and standardising cancels the
shift, so the shared model differs from a per-origin one by a single left-out
row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movewise.operators import economy, kmeans, matching, peers, scoring
from movewise.operators.economy import ECONOMIC
from movewise.operators.ranking import global_rank
from movewise.plans.common import Inputs, write_result
from movewise.plans.economy import economic_table
from movewise.plans.matches import (
    DEFAULT_PREFERENCES,
    distinct_signatures,
    signature_requests,
)

#: Income of the single-request jobs' user.
DEFAULT_INCOME = 150000


def shared_model(inp: Inputs) -> peers.PeerModel:
    return inp.peer_model


def projected_points(inp: Inputs) -> tuple[DataFrame, list[str]]:
    _, _, comps, projected = peers.project(economic_table(inp))
    dims = [f"pc{i + 1}" for i in range(comps.k)]
    return projected.persist(StorageLevel.MEMORY_AND_DISK), dims


def kmeans_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and centroids of the chosen k on the projected economic points."""
    model = shared_model(Inputs(spark, tables_dir))
    cents = spark.createDataFrame(
        [(j, [float(v) for v in c]) for j, c in enumerate(model.chosen.centroids)], "cluster int, centroid array<double>"
    )
    return model.members().join(F.broadcast(cents), "cluster").select(
        "fips", F.col("cluster").cast("int").alias("cluster"), F.lit(model.k).alias("k"), "centroid"
    )


def inertia_curve(inp: Inputs, ks: list[int] = peers.ELBOW) -> dict[int, float]:
    points, dims = projected_points(inp)
    models = kmeans.fit_many(points, "fips", dims, ks)
    return {k: m.inertia for k, m in models.items()}


def inertia_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    curve = inertia_curve(Inputs(spark, tables_dir))
    return spark.createDataFrame([(k, v) for k, v in sorted(curve.items())], "k int, inertia double")


def elbow_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    curve = inertia_curve(Inputs(spark, tables_dir))
    return spark.createDataFrame([(kmeans.elbow_k(curve),)], "k int")


def quality(inp: Inputs) -> list[dict]:
    points, dims = projected_points(inp)
    models = kmeans.fit_many(points, "fips", dims, peers.SWEEP)
    labels = kmeans.labels_long(points, "fips", dims, models)
    return peers.quality_sweep(labels, "fips", dims)


def cluster_quality_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = quality(Inputs(spark, tables_dir))
    return spark.createDataFrame(
        [(q["k"], q["silhouette"], q["ch_index"], q["db_index"], q["n_used"]) for q in rows],
        "k int, silhouette double, ch_index double, db_index double, n_used bigint",
    )


def select_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = quality(Inputs(spark, tables_dir))
    best, decision = kmeans.select_k(rows)
    return spark.createDataFrame(
        [(q["k"], q["silhouette"], q["ch_index"], q["db_index"], decision[q["k"]], q["k"] == best) for q in rows],
        "k int, silhouette double, ch_index double, db_index double, decision double, is_best boolean",
    )


def requests_with_probe(inp: Inputs, model: peers.PeerModel, econ: DataFrame) -> DataFrame:
    """Valid requests with their origin's economic row and probe cluster (NULL if the origin has none)."""
    from movewise.plans.matches import valid_requests

    reqs = valid_requests(inp)
    origin_rows = econ.select(F.col("fips").alias("origin_fips"), *[F.col(c).alias(f"o_{c}") for c in ECONOMIC])
    joined = reqs.join(origin_rows, "origin_fips", "left")
    probe = peers.probe_columns(F.col("income"), {c: F.col(f"o_{c}") for c in ECONOMIC})
    return joined.withColumn("cluster", model.probe_cluster(probe))


def assign_probe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    econ = economic_table(inp)
    model = inp.peer_model
    return requests_with_probe(inp, model, econ).select(
        "request_id", "origin_fips", F.col("cluster").cast("int").alias("cluster")
    )


def peer_group(econ: DataFrame, origin: str | None, income: int) -> tuple[peers.PeerModel, DataFrame]:
    """The single-request job: model on differences from the origin, probe [income, income, 0, 0].

    Raises ValueError if the origin has no economic values, as nothing can be compared to it.
    """
    if econ.where(F.col("fips") == F.lit(origin)).isEmpty():
        raise ValueError(f"area {origin} has no economic values, so it has no peer group")
    deltas = economy.origin_deltas(econ, origin)
    model = peers.fit_peer_model(deltas)
    spark = econ.sparkSession
    probe = spark.range(1).select(model.probe_cluster(peers.probe_columns(F.lit(income))).alias("c")).first()["c"]
    members = model.members().where(F.col("cluster") == F.lit(probe))
    return model, members.select("fips", F.col("cluster").cast("int").alias("cluster"), F.lit(model.k).alias("k"))


def peer_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    _, members = peer_group(economic_table(inp), inp.default_origin, DEFAULT_INCOME)
    return members


def shared_peer_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = shared_model(Inputs(spark, tables_dir))
    return peers.model_table(spark, model)


def peer_groups_batch(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """Per valid request: (request_id, origin_fips, cluster, n_members), and the membership table.

    A request's peer group is every member of ``cluster`` except its origin;
    the membership table (fips, cluster) states it once for all requests
    rather than repeating it per request.
    """
    econ = economic_table(inp)
    model = inp.peer_model
    members = write_result(inp.spark, model.members(), "peer_members")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    reqs = requests_with_probe(inp, model, econ)
    in_group = members.select(F.col("fips").alias("origin_fips"), F.col("cluster").alias("_origin_cluster"))
    out = (
        reqs.join(F.broadcast(sizes), "cluster", "left")
        .join(in_group, "origin_fips", "left")
        .select(
            "request_id",
            "origin_fips",
            F.col("cluster").cast("int").alias("cluster"),
            (
                F.coalesce(F.col("_size"), F.lit(0))
                - F.when(F.col("_origin_cluster") == F.col("cluster"), F.lit(1)).otherwise(F.lit(0))
            ).cast("bigint").alias("n_members"),
        )
    )
    return out, members


def peer_groups_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = peer_groups_batch(Inputs(spark, tables_dir))
    return write_result(spark, out, "peer_groups_batch")


def recommend_one(inp: Inputs, origin: str | None, income: int, prefs=DEFAULT_PREFERENCES) -> tuple[DataFrame, DataFrame]:
    """Ranked peer-group candidates (rank, fips, name, score) and scores of all complete areas.

    Candidates without a score stay in the ranking, after every scored one.
    """
    scores = scoring.continuous_scores(inp.areas, inp.catalog, prefs)
    _, members = peer_group(economic_table(inp), origin, income)
    candidates = members.select("fips").join(scores, "fips", "left").join(inp.areas.select("fips", "name"), "fips")
    ranked = global_rank(candidates, [matching.tie_order(F.col("score")), F.col("fips")])
    return ranked.select("rank", "fips", "name", "score"), scores


def recommend_one_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    ranking, scores = recommend_one(inp, inp.default_origin, DEFAULT_INCOME)
    write_result(spark, scores, "recommend_one_scores")
    return write_result(spark, ranking, "recommend_one_ranking")


def _cluster_requests(inp: Inputs, banded: bool, arrived: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    model = inp.peer_model
    members = write_result(inp.spark, model.members(), "peer_members")
    origin_rows = economic_table(inp).select("fips", *[F.col(c).alias(f"o_{c}") for c in ECONOMIC])
    sig = signature_requests(inp, positive_logs=not banded, arrived=arrived, facts=origin_rows)
    probe = peers.probe_columns(F.col("income"), {c: F.col(f"o_{c}") for c in ECONOMIC})
    reqs = sig.withColumn("cluster", model.probe_cluster(probe))
    reqs = reqs.where(F.col("cluster").isNotNull()).withColumn(
        "sig_key", F.concat(F.col("cluster").cast("string"), F.col("sig_key"))
    )
    reqs = reqs.select("request_id", "k", "origin_fips", "sig_key", "_need", "cluster")
    return write_result(inp.spark, reqs, "signature_requests"), members


def recommend_batch(
    inp: Inputs, banded: bool = False, sizes: matching.BlockSizes = matching.BlockSizes(), arrived: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """(request_id, rank, fips, name, score): top k of each valid request's peer group, with their features ``keep``.

    Scores use statistics over all complete areas; peer members with
    indicators but no score rank after the scored ones.  Requests whose origin has no economic
    row have no peer group and get no rows.  For ``arrived`` see ``signature_requests``.
    """
    reqs, members = _cluster_requests(inp, banded, arrived)
    sigs = distinct_signatures(reqs, ["cluster"]).persist(StorageLevel.MEMORY_AND_DISK)
    n_sigs = sigs.count()
    cat = inp.catalog
    cols = cat.columns()
    block = members.join(inp.areas.select("fips", "name", *cols), "fips")
    n_block = members.groupBy("cluster").count().agg(F.max("count")).first()[0] or 0
    if banded:
        edges = matching.banded_set_edges(sigs.select("_need"), inp.areas, cat)

        def kernel(s, a):
            return matching.banded_kernel(s, a, cat, edges, fill=True, keep=keep)

    else:
        stats = matching.collect_requirement_stats(
            matching.requirement_stats(sigs.select("_need").distinct(), matching.mask_stats(inp.areas, cat), cat)
        )

        def kernel(s, a):
            return matching.continuous_kernel(s, a, cat, stats, fill=True, keep=keep)

    cands = matching.blocked_top_candidates(
        sigs, block, kernel, matching.candidate_schema(keep), n_sigs, n_block, sizes, group="cluster"
    )
    return matching.rank_candidates(reqs.select("request_id", "k", "origin_fips", "sig_key"), cands)


def recommend_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_result(spark, recommend_batch(Inputs(spark, tables_dir)), "recommend_batch")


def recommend_batch_banded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_result(spark, recommend_batch(Inputs(spark, tables_dir), banded=True), "recommend_batch_banded")


def banded_top_matches_batch(inp: Inputs, sizes: matching.BlockSizes = matching.BlockSizes()) -> DataFrame:
    """(request_id, rank, fips, name, score) by the banded score, origin excluded, no peer grouping."""
    reqs = write_result(inp.spark, signature_requests(inp, positive_logs=False).drop("income"), "signature_requests")
    sigs = distinct_signatures(reqs).persist(StorageLevel.MEMORY_AND_DISK)
    n_sigs = sigs.count()
    cat = inp.catalog
    cols = cat.columns()
    edges = matching.banded_set_edges(sigs.select("_need"), inp.areas, cat)
    block = inp.areas.select("fips", "name", *cols)

    def kernel(s, a):
        return matching.banded_kernel(s, a, cat, edges)

    cands = matching.blocked_top_candidates(
        sigs, block, kernel, matching.candidate_schema(), n_sigs, inp.areas.count(), sizes
    )
    return matching.rank_candidates(reqs.select("request_id", "k", "origin_fips", "sig_key"), cands)


def banded_top_matches_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_result(spark, banded_top_matches_batch(Inputs(spark, tables_dir)), "banded_top_matches_batch")
