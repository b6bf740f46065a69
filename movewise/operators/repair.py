"""Repairs of the indicator export, and its roll-up to counties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movewise.sources.catalog import Catalog, Feature
from movewise.sources.schemas import INDICATORS

#: The survey's code for a missing value.
MISSING = -666666666.0


def fault(feature: Feature) -> Column:
    """What is wrong with a stored value: 'missing_code', 'percent', 'out_of_range', or NULL."""
    value = F.col(feature.feature)
    found = F.when(value == MISSING, "missing_code")
    if feature.type == "percent":
        found = found.when((value > 1) & (value <= 100), "percent").when((value < 0) | (value > 100), "out_of_range")
    return found


def find_repairs(areas: DataFrame, catalog: Catalog) -> DataFrame:
    """(fips, feature, stored, reason) for every value that needs a repair."""
    faults = [F.struct(F.lit(f.feature).alias("feature"), F.col(f.feature).alias("stored"), fault(f).alias("reason")) for f in catalog.features]
    return areas.select("fips", F.explode(F.array(*faults)).alias("x")).select("fips", "x.*").where("reason is not null")


def repair_areas(areas: DataFrame, catalog: Catalog) -> DataFrame:
    """The areas with codes for missing values as NULL and percents as fractions.

    A percent feature's value from 1 to 100 is taken as misscaled and divided by 100;
    one outside that range can't be read and becomes NULL.  ``repaired`` lists the
    changed features in catalog order.
    """
    features = {f.feature: f for f in catalog.features}
    fixed = [
        F.when(fault(features[c]).isNull(), F.col(c)).when(fault(features[c]) == "percent", F.col(c) / 100).alias(c) for c in INDICATORS
    ]
    changed = F.array_compact(F.array(*[F.when(fault(f).isNotNull(), F.lit(f.feature)) for f in catalog.features]))
    return areas.select("fips", "name", *fixed, changed.alias("repaired"))


def county_features(repaired: DataFrame) -> DataFrame:
    """One row per county: its name, areas, population and population-weighted indicators.

    A mean covers the areas that have the value and people; it is NULL when there are none.
    """
    people = F.when(F.col("population") > 0, F.col("population"))

    def mean(c: str) -> Column:
        weight = F.when(F.col(c).isNotNull(), people)
        return F.try_divide(F.sum(F.col(c) * weight), F.sum(weight)).alias(c)

    first_name = F.min_by("name", "fips")
    comma = F.instr(first_name, ", ")
    return repaired.groupBy(F.substring("fips", 1, 5).alias("county")).agg(
        F.when(comma > 0, F.substring(first_name, comma + 2, F.length(first_name))).otherwise(first_name).alias("name"),
        F.count(F.lit(1)).alias("n_areas"),
        *[F.sum("population").alias(c) if c == "population" else mean(c) for c in INDICATORS],
    )
