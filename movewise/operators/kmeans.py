"""K-means for several k at once, reproducible whatever the partitioning.

Seeding is k-means++ with the random draws replaced by key hashes: the next
seed is the point minimising E(key) / D(x)^2, where E is an exponential
variable derived from the key's hash and D the distance to the nearest seed
so far.  That is exactly D^2-weighted sampling (an exponential race), but it
depends only on the data, never on partition order or executor timing, so a
retried task or a lost executor gives the same seeds.  The seeds for k are the
first k of one sequence, so one seeding pass serves every k.

Lloyd rounds for all k run together: each round is one pass in which every
partition assigns its points to the nearest centroid for each k and sums them
per cluster with NumPy, emitting a single row; one global aggregate adds the
rows.  Only the k x dims centroid table returns to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITER = 300
TOL = 1e-4


@dataclass
class KMeansModel:
    k: int
    centroids: np.ndarray  # (k, dims), numbered in sorted order
    inertia: float
    iterations: int


def _uniform(key: str, salt: int) -> Column:
    h = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(1 << 52)).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(1 << 52))


def _sqdist(dims: list[str], c: np.ndarray) -> Column:
    total = None
    for d, v in zip(dims, c):
        term = (F.col(d) - F.lit(float(v))) ** 2
        total = term if total is None else total + term
    return total


def seed_centroids(points: DataFrame, key: str, dims: list[str], kmax: int) -> np.ndarray:
    """k-means++ seeds, drawn with key-hash exponential races instead of random numbers."""
    first = points.orderBy(F.xxhash64(F.col(key), F.lit(0)), F.col(key)).select(*dims).first()
    if first is None:
        return np.zeros((0, len(dims)))
    seeds = [np.array([float(first[d]) for d in dims])]
    for i in range(1, kmax):
        dmin = None
        for s in seeds:
            d2 = _sqdist(dims, s)
            dmin = d2 if dmin is None else F.least(dmin, d2)
        race = -F.log(_uniform(key, i)) / dmin
        row = (
            points.where(dmin > 0)
            .select(*dims, race.alias("_r"), F.col(key))
            .orderBy("_r", key)
            .select(*dims)
            .first()
        )
        if row is None:
            break
        seeds.append(np.array([float(row[d]) for d in dims]))
    return np.array(seeds)


def _nearest(dims: list[str], cents: np.ndarray) -> Column:
    """struct(d2, cluster) of the nearest centroid; ties go to the lower index."""
    cands = [F.struct(_sqdist(dims, c).alias("d2"), F.lit(j).alias("cluster")) for j, c in enumerate(cents)]
    return F.array_min(F.array(*cands))


def _round_kernel(dims: list[str], cents: dict[int, np.ndarray]):
    """Per partition: nearest centroid for every k and the per-cluster counts and sums.

    Emits one row per partition with flat columns n_k_j and s_k_j_i, so the
    partitions combine in one global sum.  Ties go to the lower centroid index.
    """
    names = _round_columns(dims, cents)

    def run(batches):
        acc = np.zeros(len(names))
        for pdf in batches:
            x = pdf[dims].to_numpy(dtype=np.float64)
            if not len(x):
                continue
            pos = 0
            for k, c in sorted(cents.items()):
                d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(-1)
                a = d2.argmin(1)
                counts = np.bincount(a, minlength=len(c))
                sums = np.zeros((len(c), len(dims)))
                np.add.at(sums, a, x)
                for j in range(len(c)):
                    acc[pos] += counts[j]
                    acc[pos + 1 : pos + 1 + len(dims)] += sums[j]
                    pos += 1 + len(dims)
        yield pd.DataFrame([acc], columns=names)

    return run


def _round_columns(dims: list[str], cents: dict[int, np.ndarray]) -> list[str]:
    names = []
    for k, c in sorted(cents.items()):
        for j in range(len(c)):
            names.append(f"n_{k}_{j}")
            names += [f"s_{k}_{j}_{i}" for i in range(len(dims))]
    return names


def lloyd(
    points: DataFrame, dims: list[str], starts: dict[int, np.ndarray], max_iter: int = MAX_ITER, tol: float = TOL
) -> dict[int, KMeansModel]:
    """Lloyd rounds for every k in ``starts`` together; one pass over the points per round.

    Each pass assigns points to centroids and sums them per cluster inside
    the partitions (vectorised NumPy over Arrow batches); the partitions'
    single rows of sums are added in one global aggregate.  A k stops moving
    once its centroids shift less than ``tol`` times the mean per-dimension
    variance (squared shift summed over centroids).  An empty cluster keeps
    its previous centroid.
    """
    var = points.agg(*[F.var_pop(d).alias(d) for d in dims]).first()
    threshold = tol * float(np.mean([var[d] or 0.0 for d in dims]))
    cents = {k: np.array(c, dtype=float) for k, c in starts.items()}
    done = {k: False for k in cents}
    iters = {k: 0 for k in cents}
    xs = points.select(*dims)
    for _ in range(max_iter):
        live = {k: c for k, c in cents.items() if not done[k]}
        if not live:
            break
        names = _round_columns(dims, live)
        schema = ", ".join(f"{n} double" for n in names)
        r = xs.mapInPandas(_round_kernel(dims, live), schema).agg(*[F.sum(n).alias(n) for n in names]).first()
        for k, c in live.items():
            new = c.copy()
            for j in range(len(c)):
                n = r[f"n_{k}_{j}"] or 0.0
                if n > 0:
                    new[j] = [r[f"s_{k}_{j}_{i}"] / n for i in range(len(dims))]
            shift = float(((new - c) ** 2).sum())
            cents[k] = new
            iters[k] += 1
            if shift <= threshold:
                done[k] = True
    inert = inertia(points, dims, cents)
    out = {}
    for k in cents:
        order = np.lexsort(cents[k].T[::-1])
        out[k] = KMeansModel(k=k, centroids=cents[k][order], inertia=inert[k], iterations=iters[k])
    return out


def inertia(points: DataFrame, dims: list[str], cents: dict[int, np.ndarray]) -> dict[int, float]:
    """Within-cluster sum of squared distances for each k."""
    row = points.agg(*[F.sum(_nearest(dims, c)["d2"]).alias(f"k{k}") for k, c in cents.items()]).first()
    return {k: float(row[f"k{k}"] or 0.0) for k in cents}


def fit_many(points: DataFrame, key: str, dims: list[str], ks: list[int], max_iter: int = MAX_ITER) -> dict[int, KMeansModel]:
    """Fit k-means for every k in ``ks``, all from one seed sequence."""
    seeds = seed_centroids(points, key, dims, max(ks))
    starts = {k: seeds[: min(k, len(seeds))] for k in ks}
    return lloyd(points, dims, starts, max_iter)


def assign(points: DataFrame, dims: list[str], model: KMeansModel) -> Column:
    """Cluster number (in sorted-centroid order) of each row."""
    return _nearest(dims, model.centroids)["cluster"]


def labels_long(points: DataFrame, key: str, dims: list[str], models: dict[int, KMeansModel]) -> DataFrame:
    """(k, key, cluster, dims...) for every fitted k: one row per point and k."""
    per_k = F.array(*[F.struct(F.lit(k).alias("k"), assign(points, dims, m).alias("cluster")) for k, m in models.items()])
    return points.select(key, *dims, F.explode(per_k).alias("a")).select(
        F.col("a.k").alias("k"), key, F.col("a.cluster").alias("cluster"), *dims
    )


def elbow_k(curve: dict[int, float], threshold: float = 20.0, cap: int = 7) -> int:
    """Smallest k >= 2 whose inertia gain over k - 1 is under ``threshold`` percent, capped."""
    ks = sorted(curve)
    for prev, k in zip(ks, ks[1:]):
        if k < 2:
            continue
        base = curve[prev]
        change = 0.0 if base == 0 else 100.0 * abs(curve[k] - base) / base
        if change < threshold:
            return min(k, cap)
    return cap


def select_k(quality: list[dict], weights: tuple[float, float, float] = (0.4, 0.4, 0.2)) -> tuple[int, dict[int, float]]:
    """Min-max normalise silhouette, CH and DB across k and maximise w1 sil + w2 ch - w3 db.

    A metric constant across k normalises to 0; the smallest k wins ties.
    """

    def norm(name):
        vals = [q[name] for q in quality if q[name] is not None]
        lo, hi = (min(vals), max(vals)) if vals else (0.0, 0.0)
        return {q["k"]: (0.0 if q[name] is None or hi == lo else (q[name] - lo) / (hi - lo)) for q in quality}

    sil, ch, db = norm("silhouette"), norm("ch_index"), norm("db_index")
    decision = {q["k"]: weights[0] * sil[q["k"]] + weights[1] * ch[q["k"]] - weights[2] * db[q["k"]] for q in quality}
    best = min(decision, key=lambda k: (-decision[k], k))
    return best, decision
