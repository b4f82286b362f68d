"""Cluster embeddings around centroids with exact whole-number distances.

Components become integers.  Bit i of all 64 components of a vector is packed
into one 64-bit number, its i-th bit plane.  The dot product of two vectors is
then a sum over pairs of their planes: the number of common bits, weighted by
the values of the two bits.  The highest plane holds the sign and counts
negative.  Sums of vectors are counted from the planes as well, so every round
reads nothing but planes, and all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.llm.batches import list_parts
from ratingseg.llm.tables import save

COMPONENTS = 64
SCALE = 1024
# Larger components could make a squared distance exceed 64 bits.
LARGEST = 1 << 27
ROWS = 8192


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth in two's complement."""
    weights = 1 << np.arange(planes, dtype="int64")
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers as rows of `planes` 64-bit numbers."""
    bits = values[:, None, :] >> np.arange(planes)[None, :, None] & 1
    return np.packbits(bits.astype("uint8"), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_sums(planes: np.ndarray) -> np.ndarray:
    """The componentwise sum of the vectors."""
    bits = np.unpackbits(planes.astype("<u8").view("uint8").reshape(*planes.shape, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype="int64")


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all vectors in `left` with all in `right`, both given as planes."""
    weights = plane_weights(left.shape[1])
    found = np.zeros((len(left), len(right)), dtype="int64")
    for i, a in enumerate(weights):
        for j, b in enumerate(weights):
            found += a * b * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype("int64")
    return found


def squared_norms(planes: np.ndarray) -> np.ndarray:
    weights = plane_weights(planes.shape[1])
    common = np.bitwise_count(planes[:, :, None] & planes[:, None, :]).astype("int64")
    return np.einsum("i,nij,j->n", weights, common, weights)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance to it."""
    distance = squared_norms(planes)[:, None] - 2 * dot_products(planes, centroids) + squared_norms(centroids)[None, :]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def pack_planes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """`key` and `planes` of every vector that has exactly 64 components, none of them null, infinite or too large."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / SCALE, F.lit(False)))
    kept = vectors.where((F.size(vector) == COMPONENTS) & usable)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = kept.select(F.col(key).alias("key"), whole.alias("whole"))
    low, high = kept.agg(F.min(F.array_min("whole")), F.max(F.array_max("whole"))).first()
    planes = max((high or 0).bit_length(), (~(low or 0)).bit_length() if (low or 0) < 0 else 0) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list_parts(batch.column(1))[0].reshape(-1, COMPONENTS)
            packed = [to_planes(values[i : i + ROWS], planes).reshape(-1) for i in range(0, len(values), ROWS)]
            flat = np.concatenate([np.empty(0, "uint64"), *packed]).view("int64")
            ends = pa.array(np.arange(len(values) + 1) * planes, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, flat)], names=["key", "planes"])

    return kept.mapInArrow(run, f"key {dict(kept.dtypes)['key']}, planes array<bigint>")


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Planes of some thousand vectors at a time, with the number of the first."""
    flat, ends = list_parts(batch.column("planes"))
    planes = flat.view("uint64").reshape(len(ends) - 1, -1) if len(flat) else np.empty((0, 1), "uint64")
    for i in range(0, len(planes), ROWS):
        yield i, planes[i : i + ROWS]


def cluster_sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster: its vectors, their squared distances in all, and their componentwise sum."""
    k = len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, 2 + COMPONENTS), dtype="int64")
        for batch in batches:
            for _, planes in _parts(batch):
                best, distance = nearest(planes, centroids)
                for c in np.unique(best):
                    mine = best == c
                    totals[c] += np.concatenate([[mine.sum(), distance[mine].sum()], plane_sums(planes[mine])])
        found = np.flatnonzero(totals[:, 0])
        columns = [pa.array(found, pa.int32()), *[pa.array(totals[found, i]) for i in range(2 + COMPONENTS)]]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", *names])

    names = ["n", "inertia", *[f"s{i}" for i in range(COMPONENTS)]]
    sums = packed.mapInArrow(run, ", ".join(["cluster int", *[f"{n} bigint" for n in names]]))
    # one row per cluster
    rows = sums.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names]).collect()
    return {r["cluster"]: (r["n"], r["inertia"], [r[f"s{i}"] for i in range(COMPONENTS)]) for r in rows}


def cluster_embeddings(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """`key`, `cluster`, `distance`, `cluster_inertia`, `inertia` and `centroid` of every usable vector.

    A component x counts as floor(1024 x).  Distances are squared; inertia is
    their sum over the cluster and over all vectors.  The first centroids are
    the vectors whose key hashes lowest together with `seed`, so they don't
    depend on the order of rows.  Each round assigns all vectors and moves each
    centroid to the mean of its cluster, rounded down; the result is one more
    assignment.  Equal distances go to the lower cluster, and an empty cluster
    keeps its centroid.

    Left out are vectors with another number of components than 64, and those
    with a component that is null, infinite, not a number, or 131072 and more
    in size, for which distances wouldn't fit 64 bits.  Repeated rows and null keys count each.
    Fewer vectors than `k` make fewer clusters; an empty table gives no rows.
    """
    packed = save(pack_planes(vectors, key, vector), "bit-planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(k).collect()
    width = len(first[0]["planes"]) if first else 1
    centroids = np.array([r["planes"] for r in first], dtype="int64").reshape(-1, width).view("uint64")
    values = [plane_sums(c[None]).tolist() for c in centroids]
    for _ in range(rounds if first else 0):
        for c, (n, _, sums) in cluster_sums(packed, centroids).items():
            values[c] = [s // n for s in sums]
        centroids = to_planes(np.array(values, dtype="int64"), width)
    totals = cluster_sums(packed, centroids) if first else {}
    inertia = np.array([totals.get(c, (0, 0))[1] for c in range(len(values))], dtype="int64")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, planes in _parts(batch):
                best, distance = nearest(planes, centroids)
                means = pa.array([values[c] for c in best], pa.list_(pa.int64()))
                columns = [pa.array(best, pa.int32()), distance, inertia[best], np.full(len(best), inertia.sum()), means]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(start, len(best)), *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns]],
                    names=[key, "cluster", "distance", "cluster_inertia", "inertia", "centroid"],
                )

    schema = f"`{key}` {dict(packed.dtypes)['key']}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    return packed.mapInArrow(run, schema)
