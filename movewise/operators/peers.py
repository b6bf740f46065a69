"""Economic peer groups: the fitted model and the assignment of users to it.

A peer model trims outliers with 2%/98% percentile fences, standardises the
four economic columns, keeps the principal components that explain more than
90% of the variance, fits k-means for k = 2..7, scores each k by silhouette,
Calinski-Harabasz and Davies-Bouldin, and keeps the best k.  A user is placed
by a *probe* vector run through the same scaler and components; their peer
group is the cluster of the nearest centroid.  Labels and probe both come from
the chosen model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movewise.operators import economy, grouping, kmeans
from movewise.operators.economy import ECONOMIC, Components, Fences, Scaler

SWEEP = [2, 3, 4, 5, 6, 7]
ELBOW = list(range(1, 10))


@dataclass
class PeerModel:
    fences: Fences
    scaler: Scaler
    components: Components
    models: dict[int, kmeans.KMeansModel]
    quality: list[dict]
    decision: dict[int, float]
    k: int
    projected: DataFrame = field(repr=False)

    @property
    def dims(self) -> list[str]:
        return [f"pc{i + 1}" for i in range(self.components.k)]

    @property
    def chosen(self) -> kmeans.KMeansModel:
        return self.models[self.k]

    def members(self, key: str = "fips") -> DataFrame:
        """(key, cluster) for every kept row, from the chosen model."""
        return self.projected.select(key, kmeans.assign(self.projected, self.dims, self.chosen).alias("cluster"))

    def probe_cluster(self, cols: dict[str, Column]) -> Column:
        """Nearest centroid of probe columns given in raw economic units; NULL if any of them is."""
        std = {c: (cols[c] - F.lit(self.scaler.mean[c])) / F.lit(self.scaler.scale[c]) for c in ECONOMIC}
        pcs = []
        for i in range(self.components.k):
            total = None
            for c, w in zip(ECONOMIC, self.components.loadings[i]):
                term = std[c] * F.lit(float(w))
                total = term if total is None else total + term
            pcs.append(total)
        cands = []
        for j, cen in enumerate(self.chosen.centroids):
            d2 = None
            for p, v in zip(pcs, cen):
                term = (p - F.lit(float(v))) ** 2
                d2 = term if d2 is None else d2 + term
            cands.append(F.struct(d2.alias("d2"), F.lit(j).alias("cluster")))
        known = F.lit(True)
        for p in pcs:
            known = known & p.isNotNull()
        return F.when(known, F.array_min(F.array(*cands))["cluster"])


def quality_sweep(labels: DataFrame, key: str, dims: list[str]) -> list[dict]:
    """Silhouette, Calinski-Harabasz and Davies-Bouldin per k over every point, one pass each."""
    part, group = F.col("k"), F.col("cluster")
    sil = grouping.centred_silhouette(labels, key, group, dims, part).select("part", "silhouette", F.col("n_points").alias("n_used"))
    ch = grouping.calinski_harabasz(labels, key, group, dims, part).select("part", "ch_index")
    db = grouping.davies_bouldin(labels, key, group, dims, part).select("part", "db_index")
    rows = sil.join(ch, "part", "full").join(db, "part", "full").collect()
    return sorted(
        [
            {
                "k": int(r["part"]),
                "silhouette": r["silhouette"],
                "ch_index": r["ch_index"],
                "db_index": r["db_index"],
                "n_used": r["n_used"],
            }
            for r in rows
        ],
        key=lambda q: q["k"],
    )


#: Rows of projected points per partition for the iterative fits: a few
#: doubles per row, so partitions stay small while round trips stay few.
ROWS_PER_PARTITION = 500_000


def project(econ: DataFrame, goal: float = 0.9, key: str = "fips", accuracy: int | None = None):
    """Trim, standardise and project: (fences, scaler, components, projected rows).

    The projected rows are sized at about ROWS_PER_PARTITION per partition,
    since every k-means round and quality pass runs one task per partition.
    """
    f = economy.fences(econ, accuracy=accuracy)
    kept = economy.trim(econ, f)
    sc = economy.fit_scaler(kept)
    std = economy.standardize(kept, sc, keep=[key])
    comps = economy.principal_components(std, goal=goal)
    parts = max(1, -(-sc.n // ROWS_PER_PARTITION))
    projected = std.select(key, *economy.project_columns(comps)).repartition(parts)
    return f, sc, comps, projected


def fit_peer_model(econ: DataFrame, key: str = "fips", ks: list[int] = SWEEP) -> PeerModel:
    """Fit the whole peer model on an economic table (raw values or deltas)."""
    f, sc, comps, projected = project(econ, key=key)
    projected = projected.persist(StorageLevel.MEMORY_AND_DISK)
    dims = [f"pc{i + 1}" for i in range(comps.k)]
    models = kmeans.fit_many(projected, key, dims, ks)
    labels = kmeans.labels_long(projected, key, dims, models).persist(StorageLevel.MEMORY_AND_DISK)
    quality = quality_sweep(labels, key, dims)
    labels.unpersist()
    best, decision = kmeans.select_k(quality)
    return PeerModel(f, sc, comps, models, quality, decision, best, projected)


def model_table(spark, model: PeerModel) -> DataFrame:
    """The fitted parameters as rows: (part, index, name, value).

    part is fence_lo, fence_hi, mean, scale, loading (index = component),
    variance_ratio, centroid (index = cluster, name = component) and
    chosen_k.
    """
    rows = []
    for c in ECONOMIC:
        rows += [("fence_lo", 0, c, model.fences.lo[c]), ("fence_hi", 0, c, model.fences.hi[c])]
        rows += [("mean", 0, c, model.scaler.mean[c]), ("scale", 0, c, model.scaler.scale[c])]
    for i in range(model.components.k):
        rows.append(("variance_ratio", i + 1, "", float(model.components.ratios[i])))
        for c, w in zip(ECONOMIC, model.components.loadings[i]):
            rows.append(("loading", i + 1, c, float(w)))
    for j, cen in enumerate(model.chosen.centroids):
        for i, v in enumerate(cen):
            rows.append(("centroid", j, f"pc{i + 1}", float(v)))
    rows.append(("chosen_k", 0, "", float(model.k)))
    return spark.createDataFrame(rows, "part string, index int, name string, value double")


def probe_columns(income: Column, base: dict[str, Column] | None = None) -> dict[str, Column]:
    """The probe [income, income, 0, 0], optionally placed at an origin's values."""
    inc = income.cast("double")
    probe = {"per_capita": inc, "household": inc, "individual_diff": F.lit(0.0), "median_diff": F.lit(0.0)}
    if base is not None:
        probe = {c: base[c] + probe[c] for c in ECONOMIC}
    return probe
