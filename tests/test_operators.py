"""Hand-worked cases for the operators, on small tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from movewise.functions.columns import metric_text, pad_code, rank_weights_py, split_list, tick_text
from movewise.operators import economy, grouping, kmeans, profiling, scoring
from movewise.operators.scoring import Preference
from movewise.sources.catalog import Catalog, Feature


def feature(position, name, type_="number", direction="positive", scale="linear", bands=5, ticks=None, options=None):
    return Feature(position, name, name.title(), name.title(), type_, direction, scale, bands, ticks, options)


CATALOG = Catalog(
    features=(
        feature(0, "income", "currency"),
        feature(1, "unemployment", "percent", "negative", bands=4),
        feature(2, "population", "number", "user", "log", 5, (1000, 10000, 50000, 200000),
                ("Rural", "Village", "Town", "City", "Metro")),
        feature(3, "home_value", "currency", "user", options=("Lowest", "Lower", "Mid", "Higher", "Highest")),
        feature(4, "leaning", "categorical", "user", options=("Very low", "Low", "Medium", "High", "Very high")),
    ),
    score=feature(5, "score", "percent", None, None, None),
)


def areas(spark, rows, cols):
    return spark.createDataFrame(rows, "fips string, " + ", ".join(f"{c} double" for c in cols))


def collect_map(df, key="fips", value="score"):
    return {r[key]: r[value] for r in df.collect()}


def test_rank_weights():
    assert rank_weights_py(1) == [1.0]
    assert rank_weights_py(2) == pytest.approx([0.65, 0.35])
    assert rank_weights_py(3) == pytest.approx([21 / 41, 13 / 41, 7 / 41])


def test_continuous_score_drops_incomplete_rows_before_scaling(spark):
    df = areas(
        spark,
        [
            ("01001", 40000.0, 0.10, 1000.0),
            ("01003", 60000.0, 0.02, 10000.0),
            ("01005", 80000.0, 0.06, 1000000.0),
            ("01007", 50000.0, 0.04, 100000.0),
            ("01009", 120000.0, None, 100.0),
        ],
        ["income", "unemployment", "population"],
    )
    prefs = [Preference("income"), Preference("unemployment"), Preference("population", target_num=10000.0)]
    got = collect_map(scoring.continuous_scores(df, CATALOG, prefs))
    assert set(got) == {"01001", "01003", "01005", "01007"}
    assert got["01001"] == pytest.approx(0.113821, abs=1e-6)
    assert got["01003"] == pytest.approx(0.743902, abs=1e-6)
    assert got["01005"] == pytest.approx(0.727642, abs=1e-6)
    assert got["01007"] == pytest.approx(0.479675, abs=1e-6)


def test_constant_column_and_unclipped_targets(spark):
    const = areas(spark, [("a", 5.0, 5.0), ("b", 5.0, 5.0)], ["income", "unemployment"])
    assert set(collect_map(scoring.continuous_scores(const, CATALOG, [Preference("income")])).values()) == {0.0}
    assert set(collect_map(scoring.continuous_scores(const, CATALOG, [Preference("unemployment")])).values()) == {1.0}
    vals = areas(spark, [("a", 100.0), ("b", 150.0), ("c", 200.0)], ["home_value"])
    got = collect_map(scoring.continuous_scores(vals, CATALOG, [Preference("home_value", target_num=0.0)]))
    assert got == pytest.approx({"a": 0.0, "b": -0.5, "c": -1.0})


def test_zero_target_on_log_scale_ties_every_area_at_minus_infinity(spark):
    vals = areas(spark, [("a", 100.0), ("b", 1000.0)], ["population"])
    got = collect_map(scoring.continuous_scores(vals, CATALOG, [Preference("population", target_num=0.0)]))
    assert got == {"a": -math.inf, "b": -math.inf}


def test_option_codes_sorted_and_declared(spark):
    raw = spark.createDataFrame(
        [("leaning", "Very low,Low,Medium,High,Very high"), ("pop", "Rural|Village, big|Town")], "feature string, options string"
    )
    got = {(r["feature"], r["label"]): (r["declared_idx"], r["scaled"]) for r in scoring.option_codes(raw).collect()}
    assert [got[("leaning", lab)][1] for lab in ["Very low", "Low", "Medium", "High", "Very high"]] == pytest.approx(
        [1.0, 0.25, 0.5, 0.0, 0.75]
    )
    assert [got[("leaning", lab)][0] for lab in ["Very low", "Low", "Medium", "High", "Very high"]] == [0, 1, 2, 3, 4]
    assert ("pop", "Village, big") in got


def test_fixed_bands_do_not_mirror_ticks(spark):
    cat = Catalog(
        features=(feature(0, "up", ticks=(10, 20), bands=3), feature(1, "down", direction="negative", ticks=(10, 20), bands=3)),
        score=feature(2, "score", "percent", None, None, None),
    )
    df = areas(spark, [(str(v), v, v) for v in (10.0, 11.0, 20.0, 21.0)], ["up", "down"])
    got = {(r["fips"], r["feature"]): r["band"] for r in scoring.fixed_bands(df, cat).collect()}
    assert [got[(str(v), "up")] for v in (10.0, 11.0, 20.0, 21.0)] == [1, 2, 2, 3]
    assert [got[(str(v), "down")] for v in (10.0, 11.0, 20.0, 21.0)] == [1, 1, 1, 1]


def test_quantile_bands_keep_equal_values_together(spark):
    cat = Catalog(features=(feature(0, "x", bands=2),), score=feature(1, "score", "percent", None, None, None))
    df = areas(spark, [(f"a{i}", v) for i, v in enumerate([1.0, 2.0, 2.0, 3.0, 4.0])], ["x"])
    got = {r["fips"]: r["band"] for r in scoring.quantile_bands(df, cat).collect()}
    assert [got[f"a{i}"] for i in range(5)] == [1, 1, 1, 2, 2]


def test_banded_target_score_peaks_at_the_target_band(spark):
    cat = Catalog(
        features=(feature(0, "x", ticks=(1, 2, 3, 4), bands=5, options=("a", "b", "c", "d", "e"), direction="user"),),
        score=feature(1, "score", "percent", None, None, None),
    )
    df = areas(spark, [(f"b{v}", float(v)) for v in range(1, 6)], ["x"])
    got = collect_map(scoring.banded_scores(df, cat, [Preference("x", target_label="c")]))
    assert [got[f"b{v}"] * 5 for v in range(1, 6)] == pytest.approx([3, 4, 5, 4, 3])


def test_trim_keeps_rows_inside_fences(spark):
    df = spark.createDataFrame([(str(i), float(i)) for i in range(100)] + [("big", 10000.0)], "fips string, v double")
    f = economy.fences(df, ["v"])
    assert f.lo["v"] == pytest.approx(-94.0, abs=0.5)
    assert f.hi["v"] == pytest.approx(194.0, abs=0.5)
    kept = {r["fips"] for r in economy.trim(df, f, ["v"]).collect()}
    assert kept == {str(i) for i in range(100)}


def one_feature_catalog(name="x", direction="user", type_="number"):
    return Catalog(features=(feature(0, name, type_, direction),), score=feature(1, "score", "percent", None, None, None))


def test_target_range_and_robust_range(spark):
    cat = one_feature_catalog()
    df = areas(spark, [("a", 10000.0), ("b", 25000.0), ("c", 94000.0)], ["x"])
    row = profiling.target_ranges(profiling.feature_summary(df, cat), cat).first()
    assert (row["lo"], row["hi"], row["default_value"]) == (0.0, 100000.0, 20000.0)
    df2 = areas(spark, [(str(i), float(i)) for i in range(10)] + [("big", 1000.0)], ["x"])
    r = profiling.with_ranges(profiling.feature_summary(df2, cat)).first()
    assert r["lo"] == pytest.approx(0.0)
    assert r["hi"] == pytest.approx(21.0)


@pytest.mark.parametrize(
    "values, mode",
    [((5.0, 80.0), "fixed"), ((200.0, 9000.0), "linear"), ((10.0, 1000.0), "log"), ((-5.0, 500.0), "linear"), ((0.1, 0.9), "fixed")],
)
def test_axis_modes(spark, values, mode):
    cat = one_feature_catalog()
    df = areas(spark, [(str(i), v) for i, v in enumerate(values)], ["x"])
    r = profiling.with_axes(profiling.feature_summary(df, cat)).first()
    assert r["axis_mode"] == mode


def test_histogram_percents_sum_to_100_and_keep_empty_bins(spark):
    cat = one_feature_catalog()
    df = areas(spark, [(str(i), float(v)) for i, v in enumerate([200, 250, 300, 9000, 9000])], ["x"])
    axes = profiling.with_axes(profiling.feature_summary(df, cat))
    hist = profiling.feature_histograms(df, cat, axes).collect()
    assert len(hist) == 20
    assert sum(r["pct"] for r in hist) == pytest.approx(100.0)
    assert hist and max(r["bin"] for r in hist if r["n"] > 0) == 20


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "fips string, v double")
    s = economy.fit_scaler(df, ["v"])
    got = {r["fips"]: r["v"] for r in economy.standardize(df, s, ["v"]).collect()}
    assert [got[k] for k in "abc"] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def four_points(spark):
    return spark.createDataFrame(
        [("p0", 0.0, 0), ("p2", 2.0, 0), ("p10", 10.0, 1), ("p12", 12.0, 1)], "fips string, x double, g int"
    )


def test_cluster_metrics_on_four_points(spark):
    df = four_points(spark)
    sil = grouping.silhouette(df, "fips", F.col("g"), ["x"]).first()
    assert sil["silhouette"] == pytest.approx(0.797980, abs=1e-6)
    assert grouping.sampled_silhouette(df, "fips", F.col("g"), ["x"]).first()["silhouette"] == pytest.approx(0.797980, abs=1e-6)
    assert grouping.calinski_harabasz(df, "fips", F.col("g"), ["x"]).first()["ch_index"] == pytest.approx(50.0)
    assert grouping.davies_bouldin(df, "fips", F.col("g"), ["x"]).first()["db_index"] == pytest.approx(0.2)


def test_inertia_for_one_and_two_clusters(spark):
    df = four_points(spark)
    models = kmeans.fit_many(df, "fips", ["x"], [1, 2])
    assert models[1].inertia == pytest.approx(104.0)
    assert models[2].inertia == pytest.approx(4.0)
    assert models[2].centroids[:, 0].tolist() == pytest.approx([1.0, 11.0])


def test_elbow_and_select_k():
    assert kmeans.elbow_k({1: 100.0, 2: 50.0, 3: 30.0, 4: 27.0, 5: 25.0}) == 4
    assert kmeans.elbow_k({1: 100.0, 2: 50.0, 3: 25.0}) == 7
    quality = [
        {"k": 2, "silhouette": 0.6, "ch_index": 100.0, "db_index": 0.8},
        {"k": 3, "silhouette": 0.5, "ch_index": 200.0, "db_index": 0.6},
        {"k": 4, "silhouette": 0.4, "ch_index": 150.0, "db_index": 1.0},
    ]
    best, decision = kmeans.select_k(quality)
    assert best == 3
    assert [decision[k] for k in (2, 3, 4)] == pytest.approx([0.3, 0.6, 0.0])


def test_constant_metric_normalises_to_zero():
    quality = [{"k": k, "silhouette": 0.5, "ch_index": 10.0 * k, "db_index": 1.0} for k in (2, 3)]
    best, decision = kmeans.select_k(quality)
    assert best == 3 and decision[2] == 0.0


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [("501", "a,b", 0.0625, "percent"), ("1234567", "1,000|2,000", 1234567.5, "currency"), (None, None, 2.5, "number")],
        "code string, lst string, v double, t string",
    )
    rows = df.select(
        pad_code("code").alias("p"), split_list("lst").alias("l"), metric_text(F.col("v"), F.col("t")).alias("m")
    ).collect()
    assert [r["p"] for r in rows] == ["00501", "1234567", None]
    assert [r["l"] for r in rows] == [["a", "b"], ["1,000", "2,000"], None]
    assert [r["m"] for r in rows] == ["6.2%", "$1,234,568", "2"]
    ticks = spark.createDataFrame([(12, "percent"), (10000, "number"), (250000, "currency")], "t bigint, ty string")
    assert [r[0] for r in ticks.select(tick_text(F.col("t"), F.col("ty"))).collect()] == ["12.0%", "10,000", "$250,000"]


def test_global_rank_numbers_rows_across_partitions(spark, monkeypatch):
    from movewise.operators import ranking

    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 7)
    df = spark.createDataFrame([(f"k{i:03d}", float(i % 10)) for i in range(50)], "fips string, score double")
    ranked = ranking.global_rank(df, [F.col("score").desc(), F.col("fips")]).collect()
    expected = sorted(((-(i % 10), f"k{i:03d}") for i in range(50)))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 51))
    assert [(-r["score"], r["fips"]) for r in got] == [(float(a), b) for a, b in expected]
