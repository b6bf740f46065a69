"""Principal components against NumPy, and the approximate jobs within their stated error."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from movewise.operators import economy, grouping
from movewise.operators.quantiles import exact_quantiles, subset_quantiles
from movewise.plans import economy as economy_jobs
from movewise.plans import explore
from movewise.plans.common import Inputs


def test_components_match_numpy(spark, small_dir):
    std = economy_jobs.standardized(Inputs(spark, small_dir))
    comps = economy.principal_components(std)
    m = np.array(std.select(*economy.ECONOMIC).collect(), dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(m, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    assert comps.ratios == pytest.approx(ratios[: comps.k], abs=1e-9)
    assert np.cumsum(ratios)[comps.k - 1] > 0.9
    assert comps.k == 1 or np.cumsum(ratios)[comps.k - 2] <= 0.9
    for i in range(comps.k):
        v = vecs[:, order[i]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert comps.loadings[i] == pytest.approx(v, abs=1e-6)
    proj = economy.projection_long(std, comps)
    got = {(r["fips"], r["component"]): r["value"] for r in proj.collect()}
    keys = [r["fips"] for r in std.select("fips").collect()]
    for row, key in zip(m[:20], keys[:20]):
        assert got[(key, 1)] == pytest.approx(float(row @ comps.loadings[0]), abs=1e-9)


def test_approximate_quantiles_stay_within_rank_error(spark, small_dir):
    approx = {r["feature"]: r for r in explore.approx_feature_quantiles_job(spark, small_dir).collect()}
    areas = Inputs(spark, small_dir).areas
    for feature, row in approx.items():
        vals = np.sort(np.array([r[0] for r in areas.select(feature).where(F.col(feature).isNotNull()).collect()]))
        n = len(vals)
        assert row["n"] == n
        for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(vals, row[name], side="left") + 1
            hi = np.searchsorted(vals, row[name], side="right")
            best = min(abs(r - q * n) for r in range(lo, hi + 1))
            assert best <= 0.01 * n + 1, (feature, name)


def test_approximate_fences_keep_and_drop_what_they_must(spark, small_dir):
    econ = economy_jobs.economic_table(Inputs(spark, small_dir))
    approx = {r["fips"] for r in economy_jobs.approx_economic_fences_job(spark, small_dir).collect()}
    m = econ.toPandas()
    narrow_ok = np.ones(len(m), dtype=bool)
    wide_ok = np.ones(len(m), dtype=bool)
    for c in economy.ECONOMIC:
        v = m[c].to_numpy()
        a_lo, a_hi = np.quantile(v, [0.019, 0.021])
        b_lo, b_hi = np.quantile(v, [0.979, 0.981])
        narrow = (a_hi - (b_lo - a_hi), b_lo + (b_lo - a_hi))
        wide = (a_lo - (b_hi - a_lo), b_hi + (b_hi - a_lo))
        narrow_ok &= (v >= narrow[0]) & (v <= narrow[1])
        wide_ok &= (v >= wide[0]) & (v <= wide[1])
    fips = m["fips"].to_numpy()
    assert set(fips[narrow_ok]) <= approx
    assert approx <= set(fips[wide_ok])


def test_sampled_silhouette_is_close_to_exact(spark, small_dir):
    std = economy_jobs.standardized(Inputs(spark, small_dir))
    county = F.substring("fips", 1, 5)
    exact = grouping.silhouette(std, "fips", county, economy.ECONOMIC).first()["silhouette"]
    sampled = grouping.sampled_silhouette(std, "fips", county, economy.ECONOMIC, sample_size=250).first()
    assert sampled["n_used"] < sampled["n_points"]
    assert abs(sampled["silhouette"] - exact) <= 0.05


def test_exact_quantiles_by_hand(spark):
    """Ties, nulls, one value alone and a column without values."""
    rows = [(float(v), None, 5.0 if v == 3 else None) for v in (1, 1, 2, 3, 10)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(4)
    got = exact_quantiles(df, {c: F.col(c) for c in df.columns}, [0.0, 0.1, 0.5, 0.9, 1.0])
    assert got["a"] == pytest.approx([1.0, 1.0, 2.0, 7.2, 10.0])
    assert got["b"] is None
    assert got["c"] == [5.0] * 5


def test_nearest_group_takes_few_distances():
    r = np.random.default_rng(5)
    points, groups = r.normal(size=(6000, 4)), r.integers(0, 150, 6000)
    points[10:20], groups[5999] = points[10], 150
    distances = grouping.GroupDistances(points, groups, 151)
    got = distances.nearest(points, groups)
    assert distances.measured < 6000 * 6000 / 8
    apart = np.sqrt(((points[:300, None] - points) ** 2).sum(-1))
    means = np.stack([apart[:, groups == g].mean(axis=1) for g in range(151)], axis=1)
    assert distances.total(points[:300], groups[:300]) == pytest.approx(means[range(300), groups[:300]] * np.bincount(groups)[groups[:300]])
    means[range(300), groups[:300]] = np.inf
    assert got[:300] == pytest.approx(means.min(axis=1))
    assert np.isinf(grouping.GroupDistances(points[:9], np.zeros(9, int), 1).nearest(points[:9], np.zeros(9, int))).all()


def test_centred_silhouette_by_hand(spark):
    """Points 0 and 2 against 10: mean squared distances 4 and 100, then 4 and 64; a lone point counts 0."""
    df = spark.createDataFrame([("a", 0.0, "x"), ("b", 2.0, "x"), ("c", 10.0, "y")], "fips string, v double, g string")
    got = grouping.centred_silhouette(df, "fips", F.col("g"), ["v"]).first()
    assert got["n_points"] == 3
    assert got["silhouette"] == pytest.approx(((100 - 4) / 100 + (64 - 4) / 64) / 3)
    alone = grouping.centred_silhouette(df, "fips", F.lit("x"), ["v"]).first()
    assert alone["silhouette"] is None


def test_quantiles_of_overlapping_sets(spark):
    """Every set of rows has the quantiles that NumPy gives for it alone."""
    rng = np.random.default_rng(3)
    rows = [(int(m), None if v % 7 == 0 else float(v), float(v % 5)) for m, v in zip(rng.integers(0, 8, 3000), rng.integers(-400, 400, 3000))]
    df = spark.createDataFrame(rows, "mask int, a double, b double").repartition(5)
    probs = {"a": [0.1, 0.5, 0.93], "b": [0.25, 0.75]}
    needs = {0: ["a", "b"], 1: ["a"], 3: ["b"], 6: ["a", "b"], 7: ["a"], 8: ["a"]}
    got = subset_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, probs, F.col("mask"), needs)
    for need, names in needs.items():
        for name in names:
            own = [r["ab".index(name) + 1] for r in rows if r[0] & need == need]
            own = [v for v in own if v is not None]
            if own:
                assert np.allclose(got[need][name], np.quantile(own, probs[name]))
            else:
                assert got[need][name] is None


def test_explore_plans_hold_no_column_in_one_buffer(spark, tiny_dir):
    for job in (explore.feature_stats_job, explore.feature_axes_job, explore.feature_histograms_job):
        plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "percentile" not in plan
