"""Consistency checks of the feature catalog before it steers scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movewise.functions.columns import split_list

PROBLEMS = ["bad_direction", "bad_ticks", "ticks_vs_bands", "options_vs_bands", "no_default", "no_bands"]


def validate_catalog(catalog_raw: DataFrame) -> DataFrame:
    """(feature, problem) for every inconsistency in the non-score rows.

    bad_direction: direction not positive, negative or user.  bad_ticks: a tick
    that is not an integer, or ticks not strictly increasing.  ticks_vs_bands:
    ticks given and bands is not their count plus one.  options_vs_bands:
    options given and their count differs from bands.  no_default: a user
    feature whose options hold fewer than three labels.  no_bands: bands NULL.
    """
    top = catalog_raw.agg(F.max("position").alias("_top"))
    rows = catalog_raw.join(F.broadcast(top), how="inner", on=F.lit(True)).where(F.col("position") < F.col("_top"))
    ticks = split_list("ticks")
    opts = split_list("options")
    is_int = F.forall(ticks, lambda t: t.rlike(r"^\s*[+-]?[0-9]+\s*$"))
    as_num = F.transform(ticks, lambda t: t.try_cast("bigint"))
    increasing = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(ticks) - 1, F.lit(1))),
        lambda i: (F.size(ticks) < 2) | (F.get(as_num, i) > F.get(as_num, i - 1)),
    )
    bands = F.col("bands")
    checks = {
        "bad_direction": ~F.coalesce(F.col("direction").isin("positive", "negative", "user"), F.lit(False)),
        "bad_ticks": ticks.isNotNull() & ~(is_int & F.coalesce(increasing, F.lit(False))),
        "ticks_vs_bands": ticks.isNotNull() & ~F.coalesce(bands == F.size(ticks) + 1, F.lit(False)),
        "options_vs_bands": opts.isNotNull() & ~F.coalesce(bands == F.size(opts), F.lit(False)),
        "no_default": (F.col("direction") == "user") & opts.isNotNull() & (F.size(opts) < 3),
        "no_bands": bands.isNull(),
    }
    found = rows.select(
        "feature",
        F.explode(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
        ).alias("problem"),
    )
    return found.where(F.col("problem").isNotNull())
