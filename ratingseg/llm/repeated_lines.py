"""Drop lines that occur in many documents.

Two Bloom filters over the hashes of all lines tell which lines may repeat:
the first remembers hashes seen once, the second those seen again.  Only lines
in the second filter are shuffled, counted exactly and dropped.

The first filter is divided over as many tasks as the number of lines asks
for, each with a range of the hashes; these travel as plain 8 bytes a line,
which takes less than merging the filters of all tasks.  The second filter
holds repeated lines alone and goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.llm.tables import salted_left_join, save, text_key, without

PROBES = 4
BITS_PER_LINE = 16
# hashes that one task packs, and lines whose first filter one task holds
PACKED = 1 << 20
LINES_PER_SLICE = 1 << 22


def line_key(line: bytes) -> bytes:
    """What equal lines have in common: no outer ASCII white space, A-Z in lower case."""
    return line.strip().lower()


def line_digests(text: bytes | None) -> list[bytes]:
    """128-bit hashes of a text's line keys, in order; empty for an empty key."""
    return [xxhash.xxh3_128_digest(key) if (key := line_key(line)) else b"" for line in (text or b"").split(b"\n")]


def probes(hashes: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    """The places in a filter of `bits` (a power of 2) that belong to each 64-bit hash."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return ((hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & (np.uint64(bits) - np.uint64(1))[..., None]).astype(np.int64)


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Which of `slices` equal ranges each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)


class BloomFilter:
    """A set of 64-bit hashes that may also say yes to a few others."""

    def __init__(self, lines: int):
        self.data = np.zeros(1 << max(3, (BITS_PER_LINE * lines - 1).bit_length() - 3), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        at = probes(hashes, self.data.size * 8).ravel()
        np.bitwise_or.at(self.data, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = probes(hashes, self.data.size * 8)
        return (self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(1)

    def folded(self, max_bytes: int) -> bytes:
        """The same set in half the bits, again and again while few are in use or there are more than `max_bytes`."""
        data = self.data
        while data.size > 8 and (data.size > max_bytes or np.bitwise_count(data).sum() < data.size):
            data = data[: data.size // 2] | data[data.size // 2 :]
        return data.tobytes()


class SlicedFilter:
    """Folded filters for all slices of the hash space."""

    def __init__(self, slices: int, parts: dict[int, bytes]):
        data = [parts.get(i, bytes(8)) for i in range(slices)]
        sizes = np.array([len(d) for d in data])
        self.bits, self.starts, self.data = sizes.astype(np.uint64) * np.uint64(8), np.cumsum(sizes) - sizes, np.frombuffer(b"".join(data), np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        part = slice_of(hashes, len(self.bits))
        at = probes(hashes, self.bits[part])
        return (self.data[self.starts[part][:, None] + (at >> 3)] >> (at & 7).astype(np.uint8) & 1).all(1)


def _short(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def _packed_hashes(docs: DataFrame, text: str) -> DataFrame:
    """Sorted 64-bit hashes of each document's different lines, about a million in a row.

    A hash that a row would hold more than twice is there twice.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_pydict({"hashes": pa.array([np.repeat(hashes, np.minimum(counts, 2)).tobytes()], pa.binary())})

        waiting, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for value in batch.column(0):
                waiting.append(_short([d for d in set(line_digests(value.as_py())) if d]))
                size += len(waiting[-1])
                if size >= PACKED:
                    yield packed()
                    waiting, size = [np.empty(0, np.uint64)], 0
        yield packed()

    return docs.select(F.col(text).cast("binary")).mapInArrow(pack, "hashes binary")


def repeat_filter(
    docs: DataFrame, text: str = "text", max_filter_bytes: int = 128 << 20, lines_per_slice: int = LINES_PER_SLICE
) -> SlicedFilter:
    """Hashes of lines seen in two documents or more, and a few of the others."""
    packed = save(_packed_hashes(docs, text), "line-hashes")
    lines = (packed.agg(F.sum(F.length("hashes"))).first()[0] or 0) // 8
    slices = lines // lines_per_slice + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                hashes = np.frombuffer(value.as_py(), np.uint64)
                found, starts = np.unique(slice_of(hashes, slices), return_index=True)
                parts = [hashes[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(hashes)], strict=True)] if len(found) else []
                yield pa.RecordBatch.from_pydict({"slice": pa.array(found, pa.int32()), "hashes": pa.array(parts, pa.binary())})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = BloomFilter(lines // slices + 1), BloomFilter(lines // slices + 1)
        part = None
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes, counts = np.unique(np.frombuffer(data.as_py(), np.uint64), return_counts=True)
                again.add(hashes[(counts > 1) | once.has(hashes)])
                once.add(hashes)
        if part is not None:
            bits = [again.folded(max_filter_bytes // slices)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "bits": pa.array(bits, pa.binary())})

    by_slice = packed.mapInArrow(deal, "slice int, hashes binary").repartitionById(slices, F.col("slice"))
    # at most max_filter_bytes in all, or 8 bytes a slice
    filled = by_slice.mapInArrow(fill, "slice int, bits binary").collect()
    return SlicedFilter(slices, {row["slice"]: bytes(row["bits"]) for row in filled})


def suspected_lines(docs: DataFrame, again: SlicedFilter, text: str = "text") -> Column:
    """Digests of each document's different lines that `again` takes for repeated."""
    shared = docs.sparkSession.sparkContext.broadcast(again)

    @F.arrow_udf("array<binary>")
    def suspects(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [sorted(set(line_digests(value.as_py())) - {b""}) for value in batch]
            seen = shared.value.has(_short([d for row in rows for d in row]))
            cuts = np.cumsum([0, *map(len, rows)])
            yield pa.array([[d for d, s in zip(r, seen[a:], strict=False) if s] for r, a in zip(rows, cuts, strict=False)], pa.list_(pa.binary()))

    return suspects(F.col(text).cast("binary"))


def _cut(text: str, given: Column, lines_to_drop: Callable[[object, set[bytes]], dict[bytes, bool]]) -> Column:
    """The text without some lines, and how many it had and lost.

    `lines_to_drop` gets the value of `given` and all digests of the text; it
    says which go, and whether the first of them stays.
    """

    @F.arrow_udf("struct<n_lines bigint, n_dropped bigint, text string>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, others in columns:
            sizes, dropped, out = [], [], []
            for value, other in zip(texts, others.to_pylist(), strict=True):
                body = value.as_py() or b""
                digests = line_digests(body)
                kept, spare = body, lines_to_drop(other, set(digests))
                n_kept = len(digests)
                if spare:
                    lines = []
                    for line, digest in zip(body.split(b"\n"), digests, strict=True):
                        if digest not in spare or spare[digest]:
                            lines.append(line)
                            if digest in spare:
                                spare[digest] = False
                    kept, n_kept = b"\n".join(lines), len(lines)
                sizes.append(len(digests))
                dropped.append(len(digests) - n_kept)
                out.append(kept)
            arrays = [pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(out, pa.binary()).view(pa.string())]
            yield pa.StructArray.from_arrays(arrays, ["n_lines", "n_dropped", "text"])

    return cut(F.col(text).cast("binary"), given)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    keep_first: bool = False,
    text: str = "text",
    max_filter_bytes: int = 128 << 20,
    max_shared_lines: int = 1 << 18,
) -> DataFrame:
    """Takes lines found in at least `min_docs` documents out of `text`; adds n_lines (before) and n_dropped.

    Lines are compared by `line_key`; empty ones never count as repeated.
    With `keep_first`, the document with the lowest doc_id keeps the first of
    its equal lines.  A null text is one empty line and becomes empty; bytes
    that aren't valid UTF-8 stay as they are.  Repeated rows count as documents
    of their own.  Columns named like the added ones are replaced.

    Up to `max_shared_lines` common lines go to every task, which then cuts the
    texts where they are; more are joined to the documents.  If the corpus has
    more different repeated lines than `max_filter_bytes` can tell apart, more
    lines than these are counted exactly, with the same result.
    """
    docs = without(docs, "n_lines", "n_dropped", "_key", "_drop", "_kept")
    keyed = docs.withColumn("_key", F.concat_ws("/", F.col("doc_id"), text_key(text)))
    suspects = suspected_lines(docs, repeat_filter(docs, text, max_filter_bytes), text)
    lines = save(keyed.select("_key", "doc_id", F.explode(suspects).alias("line")), "suspected-lines")
    counted = lines.groupBy("line").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where(F.col("n") >= min_docs)
    common = save(counted, "common-lines")
    if common.count() <= max_shared_lines:
        shared = docs.sparkSession.sparkContext.broadcast({bytes(r["line"]): r["first_doc"] for r in common.collect()})
        drops = lambda doc_id, digests: {d: keep_first and shared.value[d] == doc_id for d in digests if d in shared.value}
        cleaned = keyed.withColumn("_kept", _cut(text, F.col("doc_id"), drops))
    else:
        stays = F.lit(keep_first) & F.col("doc_id").eqNullSafe(F.col("first_doc"))
        drop = (
            salted_left_join(lines.distinct(), common, "line", F.col("_key"))
            .where("n is not null")
            .groupBy("_key")
            .agg(F.collect_list(F.struct("line", stays.alias("keep"))).alias("_drop"))
        )
        listed = lambda rows, digests: {r["line"]: r["keep"] for r in rows or []}
        cleaned = keyed.join(drop, "_key", "left").withColumn("_kept", _cut(text, F.col("_drop"), listed))
    return cleaned.withColumns({"n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped"), text: F.col("_kept.text")}).drop(
        "_key", "_drop", "_kept"
    )
