"""Quality of a grouping of points: silhouette, Calinski-Harabasz and Davies-Bouldin.

Points are rows with a key, a group label, an optional ``part`` (so several
groupings, e.g. one per k, are measured in one pass) and the coordinate
columns.  Calinski-Harabasz and the Davies-Bouldin spreads are per-group
aggregates.  The two steps that compare every pair (point-to-group mean
distances for the silhouette, group-to-group ratios for Davies-Bouldin) run as
blocked pairs: both sides are hashed into blocks, each pair of blocks meets in
one cogroup task, and the task reduces its distances with NumPy before
emitting anything, so no pair ever becomes a row.

For the silhouette the right-hand blocks hold whole groups, so a task finds a
point's nearest group in its block and emits one row per point and block.
Bounds spare most distances (see :class:`GroupDistances`), but the work of the
exact silhouette still grows faster than the number of points;
:func:`sampled_silhouette` measures a key-hash sample of points against all
points, which keeps the estimate unbiased and the work linear.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 4096
DIST_CHUNK = 256
#: Most points in a block of the silhouette, and blocks from which on smaller ones aren't worth their copies.
SILHOUETTE_ROWS, FEW_BLOCKS = 262_144, 32
#: Points of a cell whose groups are bounded together, and of one that isn't halved any more.
CELL_POINTS, LEAST_POINTS = 512, 8
#: Distances taken at once.
DISTANCES = 1 << 19


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """An empty pandas frame whose column dtypes match ``schema`` (for Arrow conversion)."""
    kinds = {T.LongType: "int64", T.IntegerType: "int32", T.DoubleType: "float64"}
    return pd.DataFrame(
        {f.name: pd.Series([], dtype=kinds.get(type(f.dataType), object)) for f in schema.fields}
    )


def pairwise_blocks(
    left: DataFrame,
    right: DataFrame,
    left_block: Column,
    right_block: Column,
    n_left: int,
    n_right: int,
    fn,
    schema: T.StructType,
) -> DataFrame:
    """Apply ``fn(left_rows, right_rows)`` to every pair of left and right blocks."""
    # Fresh column identities let both sides come from the same DataFrame.
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    lb = left.withColumn("_lb", left_block.cast("int")).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1)))
    )
    rb = right.withColumn("_rb", right_block.cast("int")).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1)))
    )
    return lb.groupBy("_lb", "_rb").cogroup(rb.groupBy("_lb", "_rb")).applyInPandas(fn, schema)


_SIL_PART = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("own_sum", T.DoubleType()),
        T.StructField("own_cnt", T.LongType()),
        T.StructField("other", T.DoubleType()),
    ]
)


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first[i], first[i] + 1, ... of all ranges, one range after another."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


class GroupDistances:
    """Mean distances from points to whole groups.

    A mean distance is convex, so its tangent at the centre of a cell of alike points
    bounds it from below for all of them.  Only groups whose bound reaches below the best
    group found are measured; ``measured`` counts the distances taken.
    """

    def __init__(self, points: np.ndarray, codes: np.ndarray, n_groups: int):
        """``codes`` has the number of each point's group."""
        self.points = points[np.argsort(codes, kind="stable")]
        self.size = np.bincount(codes, minlength=n_groups)
        self.first = np.cumsum(self.size) - self.size
        self.measured = 0

    def total(self, x: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The sum of distances from x[i] to the members of groups[i]."""
        out, size = np.empty(len(x)), self.size[groups]
        chunk = np.cumsum(size) // DISTANCES
        for rows in np.split(np.arange(len(x)), np.flatnonzero(np.diff(chunk)) + 1) if len(x) else []:
            apart = self.points[_ranges(self.first[groups[rows]], size[rows])] - np.repeat(x[rows], size[rows], axis=0)
            out[rows] = np.add.reduceat(np.sqrt(np.einsum("ij,ij->i", apart, apart)), np.cumsum(size[rows]) - size[rows])
        self.measured += int(size.sum())
        return out

    def nearest(self, x: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Each point's smallest mean distance to a group other than ``own`` (-1: none here); infinite without one."""
        known = np.isfinite(x).all(axis=1)
        best = np.where(known, np.inf, np.nan)
        cells = [(np.flatnonzero(known), np.arange(len(self.size)), np.ascontiguousarray(self.points.T))]
        while cells:
            rows, groups, members = cells.pop()
            if len(rows) <= CELL_POINTS:
                rows, groups, members = self._narrow(x, own, best, rows, groups, members)
            if len(rows):
                widest = np.argmax(np.ptp(x[rows], axis=0))
                half = np.argpartition(x[rows, widest], len(rows) // 2)
                cells += [(rows[part], groups, members) for part in np.split(half, [len(rows) // 2])]
        return best

    def _narrow(self, x: np.ndarray, own: np.ndarray, best: np.ndarray, rows: np.ndarray, groups: np.ndarray, members: np.ndarray):
        """Measure the most promising groups of a cell; return the points and groups that are still open."""
        size = self.size[groups]
        first = np.cumsum(size) - size
        centre = x[rows].mean(axis=0)
        apart = centre[:, None] - members
        distance = np.sqrt(np.einsum("ij,ij->j", apart, apart))
        self.measured += len(distance)
        apart /= np.where(distance > 0, distance, 1.0)
        bound = (x[rows] - centre) @ (np.add.reduceat(apart, first, axis=1) / size) + np.add.reduceat(distance, first) / size
        place = np.minimum(np.searchsorted(groups, own[rows]), len(groups) - 1)
        inside = np.flatnonzero(groups[place] == own[rows])
        bound[inside, place[inside]] = np.inf
        at = np.arange(len(rows))
        likely = bound.argmin(axis=1)
        found = np.flatnonzero(bound[at, likely] != np.inf)
        rows, bound, likely = rows[found], bound[found], likely[found]
        best[rows] = np.minimum(best[rows], self.total(x[rows], groups[likely]) / size[likely])
        bound[np.arange(len(rows)), likely] = np.inf
        still = bound < best[rows, None] * (1 + 1e-9) + 1e-9
        point, group = np.nonzero(still)
        kept = still.any(axis=0)
        if len(rows) <= LEAST_POINTS or size[group].sum() <= 4 * size[kept].sum():
            np.minimum.at(best, rows[point], self.total(x[rows[point]], groups[group]) / size[group])
            return rows[:0], groups, members
        return rows[still.any(axis=1)], groups[kept], members[:, _ranges(first[kept], size[kept])]


def _silhouette_kernel(dims: list[str]):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, lpart in left.groupby("part", sort=False):
            rpart = right[right["part"] == part]
            if rpart.empty:
                continue
            codes, names = pd.factorize(rpart["grp"])
            groups = GroupDistances(rpart[dims].to_numpy(np.float64), codes, len(names))
            x, own = lpart[dims].to_numpy(np.float64), pd.Index(names).get_indexer(lpart["grp"])
            here = np.flatnonzero(own >= 0)
            own_sum, own_cnt = np.zeros(len(x)), np.zeros(len(x), np.int64)
            own_sum[here], own_cnt[here] = groups.total(x[here], own[here]), groups.size[own[here]]
            other = groups.nearest(x, own)
            out.append(
                pd.DataFrame(
                    {
                        "part": part,
                        "id": lpart["id"].to_numpy(),
                        "own_sum": own_sum,
                        "own_cnt": own_cnt,
                        "other": np.where(np.isfinite(other), other, np.nan),
                    }
                )
            )
        return pd.concat(out, ignore_index=True) if out else empty_frame(_SIL_PART)

    return run


def _points(df: DataFrame, key: str, group: Column, dims: list[str], part: Column | None) -> DataFrame:
    return df.select(
        (part if part is not None else F.lit(0)).cast("bigint").alias("part"),
        F.col(key).cast("string").alias("id"),
        group.cast("string").alias("grp"),
        *[F.col(c).cast("double").alias(c) for c in dims],
    )


def point_silhouettes(
    sample: DataFrame, everyone: DataFrame, dims: list[str], n_sample: int, n_all: int
) -> DataFrame:
    """(part, id, s) for the sample points, measured against all points."""
    n_right = max(1, math.ceil(n_all / SILHOUETTE_ROWS))
    spread = min(math.ceil(n_sample / BLOCK_ROWS), math.ceil(FEW_BLOCKS / n_right))
    n_left = max(1, math.ceil(n_sample / SILHOUETTE_ROWS), spread)
    partial = pairwise_blocks(
        sample,
        everyone,
        F.pmod(F.xxhash64("part", "id"), F.lit(n_left)),
        F.pmod(F.xxhash64("part", "grp"), F.lit(n_right)),
        n_left,
        n_right,
        _silhouette_kernel(dims),
        _SIL_PART,
    )
    per_point = partial.groupBy("part", "id").agg(
        F.sum("own_sum").alias("own_sum"), F.sum("own_cnt").alias("own_cnt"), F.min("other").alias("b")
    )
    a = F.col("own_sum") / (F.col("own_cnt") - F.lit(1))
    b = F.col("b")
    s = (
        F.when(F.col("own_cnt") <= 1, F.lit(0.0))
        .when(b.isNull(), F.lit(None).cast("double"))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return per_point.select("part", "id", s.alias("s"))


def _counts(points: DataFrame) -> DataFrame:
    return points.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_points"), F.count_distinct("grp").alias("n_groups")
    )


def silhouette(
    df: DataFrame, key: str, group: Column, dims: list[str], part: Column | None = None
) -> DataFrame:
    """(part, n_points, n_groups, silhouette): exact mean silhouette per part.

    NULL with fewer than two groups.  The work grows faster than the points; see
    :func:`sampled_silhouette` for very large inputs.
    """
    pts = _points(df, key, group, dims, part)
    counts = _counts(pts).collect()
    n_all = sum(r["n_points"] for r in counts)
    per_point = point_silhouettes(pts, pts, dims, n_all, n_all)
    agg = per_point.groupBy("part").agg(F.avg("s").alias("silhouette"))
    return _counts(pts).join(agg, "part", "left").select(
        "part",
        "n_points",
        "n_groups",
        F.when(F.col("n_groups") >= 2, F.col("silhouette")).alias("silhouette"),
    )


def sampled_silhouette(
    df: DataFrame,
    key: str,
    group: Column,
    dims: list[str],
    part: Column | None = None,
    sample_size: int = 20000,
) -> DataFrame:
    """(part, n_points, n_groups, n_used, silhouette) from a key-hash sample of points.

    Each sampled point's silhouette is exact (against every point), so the
    mean is an unbiased estimate whose standard error falls as
    1/sqrt(n_used); 20,000 points keep it near 0.005.  Inputs no larger than
    the sample are measured in full.
    """
    pts = _points(df, key, group, dims, part)
    counts = _counts(pts)
    total = counts.agg(F.sum("n_points")).first()[0] or 0
    frac = 1.0 if total <= sample_size else sample_size / total
    u = (F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30)))
    chosen = pts.where(u < F.lit(frac)) if frac < 1.0 else pts
    n_chosen = chosen.count() if frac < 1.0 else total
    per_point = point_silhouettes(chosen, pts, dims, n_chosen, total)
    agg = per_point.groupBy("part").agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_used"))
    return counts.join(agg, "part", "left").select(
        "part",
        "n_points",
        "n_groups",
        F.coalesce(F.col("n_used"), F.lit(0)).cast("bigint").alias("n_used"),
        F.when(F.col("n_groups") >= 2, F.col("silhouette")).alias("silhouette"),
    )


def centred_silhouette(df: DataFrame, key: str, group: Column, dims: list[str], part: Column | None = None) -> DataFrame:
    """(part, n_points, n_groups, silhouette) by mean squared distances, over every point.

    A group's size, sums and squared length give a point's mean squared distance
    to it, so each point meets one row per group instead of every other point.
    For parts with few groups, such as the clusters of a k-means fit.
    """
    pts = _points(df, key, group, dims, part)
    square = sum((F.col(c) * F.col(c) for c in dims), F.lit(0.0))
    groups = pts.groupBy("part", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg(square).alias("q"), F.array(*[F.avg(c) for c in dims]).alias("m")
    )
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("grp", "n", "q", "m")).alias("groups"))

    def distance(g: Column) -> Column:
        across = sum((F.col(c) * g["m"][i] for i, c in enumerate(dims)), F.lit(0.0))
        return F.greatest(square + g["q"] - F.lit(2.0) * across, F.lit(0.0))

    own = F.filter("groups", lambda g: g["grp"] == F.col("grp"))[0]
    others = F.filter("groups", lambda g: g["grp"] != F.col("grp"))
    a = distance(own) * own["n"] / (own["n"] - F.lit(1))
    b = F.array_min(F.transform(others, distance))
    s = F.when(own["n"] == 1, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(b - F.col("a"), F.greatest(F.col("a"), b)), F.lit(0.0)))
    scored = pts.join(F.broadcast(parts), "part").withColumn("a", F.when(own["n"] > 1, a)).withColumn("s", s)
    mean = scored.groupBy("part").agg(F.avg("s").alias("silhouette"))
    return _counts(pts).join(mean, "part").select(
        "part", "n_points", "n_groups", F.when(F.col("n_groups") >= 2, F.col("silhouette")).alias("silhouette")
    )


def group_means(pts: DataFrame, dims: list[str]) -> DataFrame:
    return pts.groupBy("part", "grp").agg(F.count(F.lit(1)).alias("n_j"), *[F.avg(c).alias(f"c_{c}") for c in dims])


def _with_own_mean(pts: DataFrame, means: DataFrame) -> DataFrame:
    return pts.join(means, ["part", "grp"])


def calinski_harabasz(
    df: DataFrame, key: str, group: Column, dims: list[str], part: Column | None = None
) -> DataFrame:
    """(part, n_points, n_groups, ch_index): (B/(k-1)) / (W/(n-k)); 1 when W = 0."""
    pts = _points(df, key, group, dims, part)
    means = group_means(pts, dims)
    overall = pts.groupBy("part").agg(*[F.avg(c).alias(f"o_{c}") for c in dims])
    within = _with_own_mean(pts, means).groupBy("part").agg(
        F.sum(sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in dims), F.lit(0.0))).alias("W")
    )
    between = means.join(overall, "part").groupBy("part").agg(
        F.sum(F.col("n_j") * sum(((F.col(f"c_{c}") - F.col(f"o_{c}")) ** 2 for c in dims), F.lit(0.0))).alias("B")
    )
    n, k = F.col("n_points"), F.col("n_groups")
    ch = (
        F.when((k < 2) | (n == k), F.lit(None).cast("double"))
        .when(F.col("W") == 0, F.lit(1.0))
        .otherwise((F.col("B") / (k - F.lit(1))) / (F.col("W") / (n - k)))
    )
    return _counts(pts).join(within, "part").join(between, "part").select("part", "n_points", "n_groups", ch.alias("ch_index"))


_DB_PART = T.StructType(
    [T.StructField("part", T.LongType()), T.StructField("grp", T.StringType()), T.StructField("r", T.DoubleType())]
)


def _db_kernel(dims: list[str]):
    cdims = [f"c_{c}" for c in dims]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for part, lpart in left.groupby("part", sort=False):
            rpart = right[right["part"] == part]
            if rpart.empty:
                continue
            lc, rc = lpart[cdims].to_numpy(np.float64), rpart[cdims].to_numpy(np.float64)
            ls, rs = lpart["s_j"].to_numpy(np.float64), rpart["s_j"].to_numpy(np.float64)
            lg, rg = lpart["grp"].to_numpy(), rpart["grp"].to_numpy()
            for st in range(0, len(lc), DIST_CHUNK):
                d = np.sqrt(((lc[st : st + DIST_CHUNK, None, :] - rc[None, :, :]) ** 2).sum(-1))
                num = ls[st : st + DIST_CHUNK, None] + rs[None, :]
                with np.errstate(divide="ignore", invalid="ignore"):
                    r = np.where(d > 0, num / np.where(d > 0, d, 1.0), 0.0)
                same = lg[st : st + DIST_CHUNK, None] == rg[None, :]
                r = np.where(same, -np.inf, r)
                best = r.max(1)
                out.append(
                    pd.DataFrame(
                        {"part": part, "grp": lg[st : st + DIST_CHUNK], "r": np.where(np.isfinite(best), best, np.nan)}
                    )
                )
        if not out:
            return empty_frame(_DB_PART)
        return pd.concat(out, ignore_index=True)

    return run


def davies_bouldin(
    df: DataFrame, key: str, group: Column, dims: list[str], part: Column | None = None
) -> DataFrame:
    """(part, n_points, n_groups, db_index): mean over groups of max (s_i + s_j)/|c_i - c_j|."""
    pts = _points(df, key, group, dims, part)
    means = group_means(pts, dims)
    spread = _with_own_mean(pts, means).groupBy("part", "grp").agg(
        F.avg(F.sqrt(sum(((F.col(c) - F.col(f"c_{c}")) ** 2 for c in dims), F.lit(0.0)))).alias("s_j")
    )
    groups = means.join(spread, ["part", "grp"]).select("part", "grp", "s_j", *[f"c_{c}" for c in dims])
    n_groups = groups.count()
    nb = max(1, math.ceil(n_groups / BLOCK_ROWS))
    ratios = pairwise_blocks(
        groups,
        groups,
        F.pmod(F.xxhash64("part", "grp"), F.lit(nb)),
        F.pmod(F.xxhash64("part", "grp"), F.lit(nb)),
        nb,
        nb,
        _db_kernel(dims),
        _DB_PART,
    )
    worst = ratios.groupBy("part", "grp").agg(F.max("r").alias("r"))
    db = worst.groupBy("part").agg(F.avg("r").alias("db"))
    return _counts(pts).join(db, "part", "left").select(
        "part", "n_points", "n_groups", F.when(F.col("n_groups") >= 2, F.col("db")).alias("db_index")
    )
