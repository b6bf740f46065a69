"""Overview jobs: repairs by hand, and the sums and ranges that their results must keep."""

from __future__ import annotations

from movewise.operators import repair
from movewise.operators.resolve import default_targets
from movewise.plans.common import Inputs
from movewise.plans.economy import economic_table
from movewise.plans.peers import recommend_batch
from movewise.sources.schemas import INDICATORS


def area(fips, name="Tract 1, A County, S", **values):
    return (fips, name, *[values.get(c) for c in INDICATORS])


def test_repairs_and_counties_by_hand(spark, tiny_dir):
    """Made-up areas with the survey's missing code, a misscaled rate and an impossible one."""
    catalog = Inputs(spark, tiny_dir).catalog
    columns = "fips string, name string, " + ", ".join(f"{c} double" for c in INDICATORS)
    areas = spark.createDataFrame([
        area("01001000100", median_income=-666666666.0, unemployment=5.0, population=100.0, commute=10.0),
        area("01001000200", median_income=50000.0, unemployment=0.1, population=300.0, commute=20.0),
        area("01003000100", "No County", unemployment=101.0, population=0.0, commute=30.0),
    ], columns)
    repaired = repair.repair_areas(areas, catalog)
    rows = {r.fips: r for r in repaired.collect()}
    assert (rows["01001000100"].median_income, rows["01001000100"].unemployment) == (None, 0.05)
    assert set(rows["01001000100"].repaired) == {"median_income", "unemployment"}
    assert rows["01001000200"].repaired == []
    assert rows["01003000100"].unemployment is None
    assert all(r.repaired == [] for r in repair.repair_areas(repaired, catalog).collect())
    assert sorted((r.fips, r.feature, r.reason) for r in repair.find_repairs(areas, catalog).collect()) == [
        ("01001000100", "median_income", "missing_code"), ("01001000100", "unemployment", "percent"),
        ("01003000100", "unemployment", "out_of_range")]
    counties = {r.county: r for r in repair.county_features(repaired).collect()}
    first = counties["01001"]
    assert (first["name"], first.n_areas, first.population, first.median_income, first.commute) == ("A County, S", 2, 400.0, 50000.0, 17.5)
    assert (counties["01003"]["name"], counties["01003"].commute) == ("No County", None)


def test_every_default_target_gives_a_finite_score(spark, tiny_dir):
    """A population target of 0 would be infinitely far from every area on a log scale."""
    inp = Inputs(spark, tiny_dir)
    defaults = default_targets(inp.catalog, {"population": 4200.0, "home_value": 214999.0})
    assert (defaults["population"], defaults["home_value"]) == (10000.0, 210000.0)
    assert recommend_batch(inp).where("score < -1e9").count() == 0
