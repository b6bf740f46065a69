"""The economic table and the space peer groups are found in.

Survey records become one row per area with two income levels and two
current-minus-prior changes.  Peer grouping then trims outliers with
percentile fences, standardises with population deviations and projects onto
the leading principal components.  Every statistic is a single aggregate pass;
only the resulting parameters (fences, means, deviations, a 4 x 4 covariance
and its eigenvectors) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movewise.operators.quantiles import exact_quantiles

#: Economic columns, in table order.
ECONOMIC = ["per_capita", "household", "individual_diff", "median_diff"]


def economic_columns() -> list[Column]:
    return [
        F.col("B19301_001E").alias("per_capita"),
        F.col("B19013_001E").alias("household"),
        (F.col("B07010_001E") - F.col("B07410_001E")).alias("individual_diff"),
        (F.col("B07011_001E") - F.col("B07411_001E")).alias("median_diff"),
    ]


def landing_rows(records: DataFrame) -> DataFrame:
    """(fips, the four economic values, landed_at, complete) per landed record."""
    rows = records.select(
        F.concat("state", "county", "tract").alias("fips"), *economic_columns(), "landed_at"
    )
    complete = F.lit(True)
    for c in ECONOMIC:
        complete = complete & F.col(c).isNotNull()
    return rows.withColumn("complete", complete)


def latest_landings(rows: DataFrame) -> DataFrame:
    """Per fips the landing with the latest landed_at (copies share it, so the pick is exact)."""
    latest = rows.groupBy("fips").agg(
        F.max_by(F.struct(*ECONOMIC, "landed_at", "complete"), "landed_at").alias("r")
    )
    return latest.select("fips", *[F.col(f"r.{c}").alias(c) for c in ECONOMIC + ["landed_at", "complete"]])


def build_economic_table(records: DataFrame) -> DataFrame:
    """One row per area whose current landing is complete: (fips, per_capita, household, diffs)."""
    latest = latest_landings(landing_rows(records))
    return latest.where(F.col("complete")).select("fips", *ECONOMIC)


def merge_landings(state: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert a batch of landings into the economic state, keyed by fips.

    The state keeps every fips's latest landing, incomplete ones included, so
    that an older landing arriving later never resurrects a removed fips and
    re-merging a batch changes nothing.
    """
    batch = latest_landings(landing_rows(records))
    if state is None:
        return batch
    both = state.select(batch.columns).unionByName(batch)
    return latest_landings(both)


def visible(state: DataFrame) -> DataFrame:
    """The economic table seen by readers: complete current rows plus landed_at."""
    return state.where(F.col("complete")).select("fips", *ECONOMIC, "landed_at")


def origin_deltas(econ: DataFrame, origin: str | None, cols: list[str] = ECONOMIC) -> DataFrame:
    """Every other area's values minus the origin's; no rows when the origin is absent."""
    base = econ.where(F.col("fips") == F.lit(origin)).select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    others = econ.where(F.col("fips") != F.lit(origin))
    # ``base`` holds at most one row (fips is the table key).
    return others.join(F.broadcast(base), how="inner", on=F.lit(True)).select(
        "fips", *[(F.col(c) - F.col(f"_o_{c}")).alias(c) for c in cols]
    )


@dataclass(frozen=True)
class Fences:
    lo: dict[str, float]
    hi: dict[str, float]


def fences(df: DataFrame, cols: list[str] = ECONOMIC, q: float = 0.02, mult: float = 1.0, accuracy: int | None = None) -> Fences:
    """Per column a = q-quantile, b = (1 - q)-quantile; fences a - mult(b - a), b + mult(b - a).

    Exact quantiles by default; ``accuracy`` switches to percentile_approx
    (rank error about n / accuracy) for inputs too large for exact ones.
    Without rows the fences are NaN, and trimming keeps nothing.
    """
    probs = [q, 1.0 - q]
    if accuracy is None:
        row = exact_quantiles(df, {c: F.col(c) for c in cols}, probs)
    else:
        row = df.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in cols]).first()
    lo, hi = {}, {}
    for c in cols:
        a, b = (float(v) for v in row[c] or (math.nan, math.nan))
        lo[c], hi[c] = a - mult * (b - a), b + mult * (b - a)
    return Fences(lo, hi)


def trim(df: DataFrame, f: Fences, cols: list[str] = ECONOMIC) -> DataFrame:
    """Rows inside every column's fences, bounds inclusive."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).between(F.lit(f.lo[c]), F.lit(f.hi[c]))
    return df.where(cond)


@dataclass(frozen=True)
class Scaler:
    mean: dict[str, float]
    scale: dict[str, float]
    n: int = 0


def fit_scaler(df: DataFrame, cols: list[str] = ECONOMIC) -> Scaler:
    """Means and population standard deviations (a zero deviation counts as 1), and the row count."""
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
    ).first()
    mean = {c: float(row[f"m_{c}"] or 0.0) for c in cols}
    scale = {c: float(row[f"s_{c}"] or 1.0) for c in cols}
    return Scaler(mean, scale, int(row["_n"]))


def standardize(df: DataFrame, s: Scaler, cols: list[str] = ECONOMIC, keep: list[str] = ["fips"]) -> DataFrame:
    return df.select(*keep, *[((F.col(c) - F.lit(s.mean[c])) / F.lit(s.scale[c])).alias(c) for c in cols])


@dataclass(frozen=True)
class Components:
    """Kept principal components: unit loadings (rows) and explained-variance ratios."""

    loadings: np.ndarray
    ratios: np.ndarray
    columns: tuple[str, ...]

    @property
    def k(self) -> int:
        return len(self.ratios)


def covariance(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Covariance (divisor n) of the columns, from one aggregate of co-moments."""
    aggs = [F.covar_pop(a, b).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(*aggs).first()
    d = len(cols)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = float(row[f"{i}_{j}"] or 0.0)
    return cov


def principal_components(df: DataFrame, cols: list[str] = ECONOMIC, goal: float = 0.9) -> Components:
    """Fewest leading components whose cumulative variance ratio strictly exceeds ``goal``.

    Each component's sign makes its largest-magnitude loading positive.
    """
    cov = covariance(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    total = vals.sum()
    ratios = vals / total if total > 0 else np.zeros_like(vals)
    cum = np.cumsum(ratios)
    keep = int(np.argmax(cum > goal)) + 1 if np.any(cum > goal) else len(vals)
    for i in range(len(vecs)):
        big = np.argmax(np.abs(vecs[i]))
        if vecs[i][big] < 0:
            vecs[i] = -vecs[i]
    return Components(loadings=vecs[:keep], ratios=ratios[:keep], columns=tuple(cols))


def components_table(spark, comps: Components) -> DataFrame:
    rows = [
        (i + 1, float(comps.ratios[i]), *[float(w) for w in comps.loadings[i]]) for i in range(comps.k)
    ]
    schema = "component int, variance_ratio double, " + ", ".join(f"w_{c} double" for c in comps.columns)
    return spark.createDataFrame(rows, schema)


def project_columns(comps: Components) -> list[Column]:
    """pc_i = sum of the standardised columns times component i's loadings."""
    out = []
    for i in range(comps.k):
        total = None
        for c, w in zip(comps.columns, comps.loadings[i]):
            term = F.col(c) * F.lit(float(w))
            total = term if total is None else total + term
        out.append(total.alias(f"pc{i + 1}"))
    return out


def projection_long(std: DataFrame, comps: Components, key: str = "fips") -> DataFrame:
    """(key, component, value) for every row and kept component."""
    wide = std.select(key, *project_columns(comps))
    return wide.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("component"), F.col(f"pc{i + 1}").alias("value")) for i in range(comps.k)])
        ).alias("p"),
    ).select(key, F.col("p.component").cast("int").alias("component"), F.col("p.value").alias("value"))
