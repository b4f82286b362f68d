"""Randomised k-means fits with MLlib.

MLlib's KMeans runs on the executors (parallel k-means++ initialisation,
then Lloyd iterations that broadcast the k centers and tree-aggregate the
sums).  Its result depends on how rows are partitioned, so the input is
hash-partitioned by user_id, into as many partitions as the number of users asks for, and sorted
within them before fitting; the same data then always gives the same model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.operators.clustering import assign_clusters, cluster_stats, mark_best, silhouette_score
from ratingseg.operators.scaling import Z_COLUMNS

MIN_FIT_PARTITIONS = 8
USERS_PER_PARTITION = 100_000


def fit_partitions(users: int) -> int:
    """Partitions for a fit: the same number for the same data, growing with it."""
    return max(MIN_FIT_PARTITIONS, -(-users // USERS_PER_PARTITION))


def vector_input(scaled: DataFrame, columns: list[str] = Z_COLUMNS, partitions: int | None = None) -> DataFrame:
    """user_id and a `features` vector, laid out deterministically and persisted."""
    partitions = partitions or fit_partitions(scaled.count())
    return (
        scaled.select("user_id", array_to_vector(F.array(*columns)).alias("features"))
        .repartition(partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def kmeans_fit(vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> KMeansModel:
    """Euclidean k-means with parallel k-means++ start (2 steps)."""
    est = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=tol, initMode="k-means||", initSteps=2,
        featuresCol="features", predictionCol="cluster", distanceMeasure="euclidean",
    )
    return est.fit(vectors)


def model_centers(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


@dataclass
class SweepEntry:
    k: int
    model: KMeansModel
    num_clusters: int
    silhouette: float | None
    cost: float
    is_best: bool = False


def k_sweep(
    scaled: DataFrame,
    ks: tuple[int, ...] = (3, 5, 8),
    columns: list[str] = Z_COLUMNS,
    seed: int = 42,
    max_iter: int = 20,
    tol: float = 1e-4,
    vectors: DataFrame | None = None,
) -> list[SweepEntry]:
    """Fit each k over one persisted input and score it.

    Silhouette is computed for the assignment to the fitted centers; cost is
    the fit's training cost.  The best k has the highest silhouette (first
    listed on ties); cost plays no part.
    """
    own = vector_input(scaled, columns) if vectors is None else None
    vectors = own if vectors is None else vectors
    entries = []
    for k in ks:
        model = kmeans_fit(vectors, k, seed, max_iter, tol)
        assigned = assign_clusters(scaled, model_centers(model), columns, keep=columns)
        stats = cluster_stats(assigned, columns)
        n, sil = silhouette_score(assigned, columns, stats)
        entries.append(SweepEntry(k, model, n, sil, float(model.summary.trainingCost)))
    if own is not None:
        own.unpersist()
    marked = mark_best([{"silhouette": e.silhouette} for e in entries])
    for e, m in zip(entries, marked):
        e.is_best = m["is_best"]
    return entries


def sweep_frame(spark, entries: list[SweepEntry]) -> DataFrame:
    """k, num_clusters, silhouette, cost, is_best."""
    rows = [(e.k, e.num_clusters, e.silhouette, e.cost, e.is_best) for e in entries]
    return spark.createDataFrame(rows, "k int, num_clusters int, silhouette double, cost double, is_best boolean")


def kmeans_restarts(
    vectors: DataFrame, k: int, seeds: tuple[int, ...] = (42, 43, 44, 45, 46), max_iter: int = 20, tol: float = 1e-4
) -> tuple[list[tuple[int, float]], KMeansModel]:
    """Fit once per seed and keep the model with the lowest training cost."""
    results, best, best_cost = [], None, None
    for seed in seeds:
        model = kmeans_fit(vectors, k, seed, max_iter, tol)
        cost = float(model.summary.trainingCost)
        results.append((seed, cost))
        if best_cost is None or cost < best_cost:
            best, best_cost = model, cost
    return results, best
