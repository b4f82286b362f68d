"""Nearest-centroid assignment, clustering quality and Lloyd iterations.

Centroids are model-sized (k x 27 numbers), so they travel inside the task
closure instead of as a joined table: assignment is a narrow map over the
user table, with no join and no shuffle.  The distance arithmetic runs on
Arrow batches with NumPy (k x 27 operations per row, vectorised over the
batch), because Spark's array lambdas are interpreted row by row and fully
unrolled expressions overflow the generated-code size limit.  Per-cluster
statistics are a global aggregation with at most k groups.

Silhouette uses the linear form for squared Euclidean distance: for a
cluster C with N members, the mean squared distance from x to C is
x.x - 2 x.mean(C) + mean(y.y over C).  It needs per-cluster sums only, so it
never forms pairs of users.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.operators.scaling import Z_COLUMNS


def _nearest_kernel():
    """The NumPy nearest-center kernel.

    It is built as a closure so that it ships to the Python workers by value:
    executors need NumPy and pandas, not this package.
    """

    def nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Squared distances (rows x centers), summed feature by feature in order;
        # argmin keeps the first, i.e. lowest, cluster on ties.
        d = np.zeros((x.shape[0], centers.shape[0]))
        for i in range(centers.shape[1]):
            diff = x[:, i : i + 1] - centers[None, :, i]
            d += diff * diff
        best = np.argmin(d, axis=1)
        return best, d[np.arange(len(best)), best]

    return nearest


def assign_clusters(
    scaled: DataFrame, centers: list[list[float]], columns: list[str] = Z_COLUMNS, keep: list[str] | None = None
) -> DataFrame:
    """user_id, cluster and squared distance to the nearest of `centers`, plus `keep` columns.

    Ties go to the lowest cluster.
    """
    extra = [c for c in (keep or []) if c not in ("user_id", "cluster", "distance")]
    need = ["user_id", *[c for c in columns if c not in extra], *extra]
    source = scaled.select(*need)
    types = dict(source.dtypes)
    schema = ", ".join(["user_id bigint", "cluster int", "distance double", *[f"`{c}` {types[c]}" for c in extra]])
    c_array = np.asarray(centers, dtype="float64")
    nearest = _nearest_kernel()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, dist = nearest(batch[columns].to_numpy(dtype="float64"), c_array)
            out = pd.DataFrame({"user_id": batch["user_id"], "cluster": best.astype("int32"), "distance": dist})
            for c in extra:
                out[c] = batch[c]
            yield out

    return source.mapInPandas(run, schema)


def reference_centers(scaled: DataFrame, k: int, columns: list[str] = Z_COLUMNS) -> list[list[float]]:
    """The vectors of the k users with the smallest user_id, cluster c being the (c+1)-th."""
    rows = scaled.select("user_id", *columns).orderBy("user_id").limit(k).collect()
    rows.sort(key=lambda r: r["user_id"])
    return [[float(r[c]) for c in columns] for r in rows]


def wssse(assigned: DataFrame) -> float:
    """Sum of squared distances of rows to their assigned center."""
    return float(assigned.agg(F.coalesce(F.sum("distance"), F.lit(0.0))).first()[0])


@dataclass
class ClusterStats:
    """Per non-empty cluster: size, mean vector and mean squared norm; `cost` where distances are known."""

    sizes: dict[int, int]
    means: dict[int, list[float]]
    mean_norms: dict[int, float]
    cost: float | None = None


def cluster_stats(assigned: DataFrame, columns: list[str] = Z_COLUMNS) -> ClusterStats:
    """Aggregate per-cluster sums (at most k groups reach the driver)."""
    norm = reduce(lambda a, b: a + b, [F.col(c) * F.col(c) for c in columns])
    measured = "distance" in assigned.columns
    rows = (
        assigned.groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(norm).alias("_nn"), F.sum("distance" if measured else F.lit(None).cast("double")).alias("_cost"), *[F.sum(c).alias(f"_s{i}") for i, c in enumerate(columns)])
        .collect()
    )
    sizes, means, norms = {}, {}, {}
    for r in rows:
        c, n = int(r["cluster"]), int(r["_n"])
        sizes[c] = n
        means[c] = [r[f"_s{i}"] / n for i in range(len(columns))]
        norms[c] = r["_nn"] / n
    return ClusterStats(sizes, means, norms, sum(r["_cost"] for r in rows) if measured else None)


def silhouette_values(assigned: DataFrame, stats: ClusterStats, columns: list[str] = Z_COLUMNS) -> DataFrame:
    """user_id, cluster and the row's silhouette `s` (0 for a singleton cluster).

    Null for every row when fewer than two clusters are non-empty.
    """
    clusters = sorted(stats.sizes)
    if len(clusters) < 2:
        return assigned.select("user_id", "cluster", F.lit(None).cast("double").alias("s"))
    position = {c: i for i, c in enumerate(clusters)}
    means = np.asarray([stats.means[c] for c in clusters], dtype="float64")
    mean_norms = np.asarray([stats.mean_norms[c] for c in clusters], dtype="float64")
    sizes = np.asarray([stats.sizes[c] for c in clusters], dtype="float64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[columns].to_numpy(dtype="float64")
            own = batch["cluster"].map(position).to_numpy(dtype="int64")
            rows = np.arange(len(own))
            # Mean squared distance to every cluster: x.x - 2 x.mean + mean(y.y).
            d = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ means.T) + mean_norms[None, :]
            n = sizes[own]
            a = np.where(n > 1, d[rows, own] * n / np.maximum(n - 1, 1), 0.0)
            d[rows, own] = np.inf
            b = d.min(axis=1)
            top = np.maximum(a, b)
            s = np.where((n <= 1) | (top <= 0), 0.0, (b - a) / np.where(top > 0, top, 1.0))
            yield pd.DataFrame({"user_id": batch["user_id"], "cluster": batch["cluster"], "s": s})

    source = assigned.select("user_id", "cluster", *columns)
    return source.mapInPandas(run, "user_id bigint, cluster int, s double")


def silhouette_score(assigned: DataFrame, columns: list[str] = Z_COLUMNS, stats: ClusterStats | None = None) -> tuple[int, float | None]:
    """(non-empty clusters, mean silhouette or None when fewer than two)."""
    stats = stats or cluster_stats(assigned, columns)
    if len(stats.sizes) < 2:
        return len(stats.sizes), None
    value = silhouette_values(assigned, stats, columns).agg(F.avg("s")).first()[0]
    return len(stats.sizes), float(value)


def silhouette_per_cluster(assigned: DataFrame, columns: list[str] = Z_COLUMNS) -> DataFrame:
    """cluster, num_users and the mean silhouette of its members."""
    stats = cluster_stats(assigned, columns)
    return (
        silhouette_values(assigned, stats, columns)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("num_users"), F.avg("s").alias("silhouette"))
    )


def mark_best(rows: list[dict]) -> list[dict]:
    """Set is_best on the row with the highest non-null silhouette, the first listed winning ties."""
    best = None
    for i, r in enumerate(rows):
        s = r.get("silhouette")
        if s is not None and not math.isnan(s) and (best is None or s > rows[best]["silhouette"]):
            best = i
    return [dict(r, is_best=(i == best)) for i, r in enumerate(rows)]


@dataclass
class LloydResult:
    centers: list[list[float]]
    rounds: int


def lloyd_kmeans(
    scaled: DataFrame,
    initial: dict[int, list[list[float]]],
    columns: list[str] = Z_COLUMNS,
    max_rounds: int = 20,
    tol: float = 1e-4,
) -> dict[int, LloydResult]:
    """Deterministic Lloyd iterations from given centers, for several k at once.

    Each round is one pass over `scaled` that assigns every row for every
    still-running k and aggregates the per-(k, cluster) sums; empty clusters
    keep their center.  A k stops after `max_rounds` rounds or once no center
    moves more than `tol`.  Persist `scaled` before calling.
    """
    centers = {k: [list(c) for c in v] for k, v in initial.items()}
    rounds = {k: 0 for k in initial}
    active = [k for k in initial if centers[k]]
    dims = len(columns)
    source = scaled.select(*columns)
    schema = "k int, cluster int, n bigint, sums array<double>"
    nearest = _nearest_kernel()
    for r in range(1, max_rounds + 1):
        if not active:
            break
        current = {k: np.asarray(centers[k], dtype="float64") for k in active}

        def partial_sums(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            acc = {k: (np.zeros(len(c)), np.zeros((len(c), dims))) for k, c in current.items()}
            for batch in batches:
                x = batch[columns].to_numpy(dtype="float64")
                for k, c in current.items():
                    best, _ = nearest(x, c)
                    counts, sums = acc[k]
                    np.add.at(counts, best, 1)
                    np.add.at(sums, best, x)
            out = [
                (k, c, int(counts[c]), sums[c].tolist())
                for k, (counts, sums) in acc.items()
                for c in range(len(counts))
                if counts[c] > 0
            ]
            yield pd.DataFrame(out, columns=["k", "cluster", "n", "sums"])

        rows = (
            source.mapInPandas(partial_sums, schema)
            .groupBy("k", "cluster")
            .agg(F.sum("n").alias("_n"), *[F.sum(F.col("sums")[i]).alias(f"_s{i}") for i in range(dims)])
            .collect()
        )
        moved = {k: 0.0 for k in active}
        for row_ in rows:
            k, c, n = int(row_["k"]), int(row_["cluster"]), int(row_["_n"])
            new = [row_[f"_s{i}"] / n for i in range(len(columns))]
            shift = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, centers[k][c])))
            moved[k] = max(moved[k], shift)
            centers[k][c] = new
        for k in active:
            rounds[k] = r
        active = [k for k in active if moved[k] > tol]
    return {k: LloydResult(centers[k], rounds[k]) for k in initial}
