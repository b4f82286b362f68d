"""Remove passages of 200 bytes or more that occur more than once in a corpus.

Every string of 200 bytes (a window) is known by the least hash among its
short substrings, its anchor.  Equal windows have equal anchors, and about 90
neighbouring windows share one, so only one row per run of them is shuffled.
Runs whose anchor occurs once hold no repeat.  Runs that are equal as a whole
are repeats throughout.  The windows of the rest are compared within groups of
one anchor.  Where an anchor is too frequent for one task, as inside a passage
that many documents quote, its runs are cut into groups of up to 13 windows
that meet by the bytes all of them share, their core.  Equal groups count as
one, so most cores are settled at once; only where different groups share a
core, near the ends of the passage, are their windows counted one by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.llm.near_duplicates import whole_cells
from ratingseg.llm.tables import salted_left_join, save, text_of, without

ANCHOR = 20
#: Windows that share a core: about the root of the windows that share an anchor.
GROUP = 13
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


class Hasher:
    """Hashes of any substrings of a text, from sums over its beginnings."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        size = len(data)
        if size >= len(Hasher.powers):
            grown = np.full(2 * size + 1, np.uint64(BASE))
            grown[0] = 1
            Hasher.powers = np.cumprod(grown)
            grown[1:] = pow(BASE, -1, 1 << 64)
            Hasher.inverses = np.cumprod(grown)
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * Hasher.powers[:size], out=self.sums[1:])

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        mixed = self.sums[ends] - self.sums[starts]
        mixed *= Hasher.inverses[: len(self.sums)][starts]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        return mixed

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of `width` bytes."""
        return self(slice(0, len(self.sums) - width), slice(width, None))


def window_runs(data: bytes, width: int, count_places: bool = False) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one anchor: (anchor, hash of the whole run, first window, next after the last, anchor's places).

    The places are all 1 unless they are asked for.
    """
    if len(data) < width:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hasher = Hasher(data)
    short = hasher.every(ANCHOR)
    least, reach, anchors = short, 1, width - ANCHOR + 1
    while 2 * reach <= anchors:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if rest := anchors - reach:
        least = np.minimum(least[:-rest], least[rest:])
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], len(least))
    chosen = least[starts]
    # a run in which the anchor has two places may hold the same window twice
    places = np.ones(len(starts), np.int64)
    low = np.sort(short[short <= chosen.max()]) if count_places else short[:0]
    twice = low[1:][low[1:] == low[:-1]]
    for i in np.flatnonzero(np.isin(chosen, twice)) if len(twice) else ():
        places[i] = np.count_nonzero(short[starts[i] : ends[i] - 1 + anchors] == chosen[i])
    return chosen.view(np.int64), hasher(starts, ends - 1 + width).view(np.int64), starts, ends, places


def window_groups(hasher: Hasher, short: np.ndarray, anchor: int, start: int, end: int, width: int) -> Iterable[dict]:
    """The windows `start` to `end` of one anchor in groups that share a core.

    A window's group follows from the distance to its first anchor, so equal
    windows have equal cores wherever they stand.  A group that recurs within the
    run, as in a text that repeats one phrase, is one row with several starts.
    """
    places = start + np.flatnonzero(short[start : end + width - ANCHOR] == anchor)
    windows = np.arange(start, end)
    first = places[np.searchsorted(places, windows)]
    core = first - (first - windows) // GROUP * GROUP
    cuts = np.flatnonzero(np.diff(core, prepend=-1, append=-1))
    own, begin, stop = core[cuts[:-1]], start + cuts[:-1], start + cuts[1:]
    keys = hasher(own, own + width - GROUP + 1).view(np.int64)
    digests = hasher(begin, stop - 1 + width).view(np.int64)
    hashes = hasher(windows, windows + width).view(np.int64)
    found = {}
    for key, digest, a, b in zip(keys.tolist(), digests.tolist(), begin.tolist(), stop.tolist(), strict=True):
        row = found.setdefault((key, digest), {"key": key, "digest": digest, "starts": [], "windows": hashes[a - start : b - start]})
        row["starts"].append(a)
    return found.values()


def hash_windows(pieces: list[bytes], sizes: np.ndarray, width: int, block: int = 1 << 20) -> np.ndarray:
    """Hashes of all windows of all pieces, in order; `sizes` has the windows of each piece."""
    blocks = np.cumsum(sizes + width - 1) // block
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(pieces)]
    found = [np.empty(0, np.uint64)]
    for first, last in itertools.pairwise(cuts):
        # pieces are hashed joined, and windows that reach from one into the next are left out
        own = sizes[first:last]
        skipped = np.repeat(np.arange(len(own)) * (width - 1), own)
        found.append(Hasher(b"".join(pieces[first:last])).every(width)[np.arange(len(skipped)) + skipped])
    return np.concatenate(found)


def repeated_windows(keys: np.ndarray, counts: np.ndarray, pieces: list[bytes], width: int) -> list[bytes]:
    """For each piece, a byte per window: 1 if the window occurs twice or more among the pieces of its key."""
    sizes = np.array([len(p) - width + 1 for p in pieces], np.int64)
    hashes, owner = hash_windows(pieces, sizes, width), np.repeat(np.arange(len(pieces)), sizes)
    order = np.argsort(hashes)
    ranked = hashes[order]
    twins = np.flatnonzero(ranked[1:] == ranked[:-1])
    left, right = order[twins], order[twins + 1]
    same = keys[owner[left]] == keys[owner[right]]
    repeated = np.repeat((counts > 1).astype(np.uint8), sizes)
    repeated[left[same]] = repeated[right[same]] = 1
    marks, ends = repeated.tobytes(), np.cumsum(sizes)
    return [marks[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]


def remove_repeated_passages(docs: DataFrame, width: int = 200, max_group: int = 4096, text: str = "text") -> DataFrame:
    """Adds `kept` (the remaining bytes), n_bytes, n_removed and n_spans to every document.

    Each byte inside a string of `width` bytes that also starts anywhere else,
    in this or another document, is removed; overlaps count, and all strings
    are judged as they are in the input.  Texts are read whole as UTF-8, null
    as empty.  `kept` may begin or end inside a character.  Repeated rows are
    repeats of each other.  Strings are compared by 64-bit hashes within their
    anchor.  Columns named like the added ones are replaced.
    """
    docs = without(docs, "kept", "n_bytes", "n_removed", "n_spans", "_row")
    docs = docs.withColumn("_row", F.xxhash64("doc_id", text))
    body = text_of(text).cast("binary")

    @F.arrow_udf("array<struct<key: bigint, digest: bigint, places: bigint>>")
    def runs_of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [window_runs(t, width, count_places=True) for t in batch.to_pylist()]
            columns = [pa.array(np.concatenate([f[i] for f in found] or [[]]), pa.int64()) for i in (0, 1, 4)]
            values = pa.StructArray.from_arrays(columns, ["key", "digest", "places"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32()), values)

    runs = docs.select("_row", F.explode(runs_of(body)).alias("run")).select("_row", "run.*")
    equal = (F.min("digest") == F.max("digest")) & (F.count("*") > 1)
    seen = runs.groupBy("key").agg(F.sum("places").alias("n"), equal.alias("equal")).where("n > 1")
    # 0: equal runs, 1: compare within the anchor, 2: compare by windows
    seen = seen.select("key", F.when(F.col("equal"), 0).when(F.col("n") <= max_group, 1).otherwise(2).alias("kind"))
    listed = salted_left_join(runs.select("_row", "key"), seen, "key", F.col("_row"), 4).where("kind is not null")
    listed = listed.groupBy("_row").agg(*[F.collect_set(F.when(F.col("kind") == k, F.col("key"))).alias(f"keys{k}") for k in range(3)])
    listed = save(listed, "repeated-anchors")

    @F.arrow_udf("array<struct<key: bigint, digest: bigint, starts: array<int>, piece: binary, windows: array<bigint>>>")
    def open_pieces(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fields = [("key", pa.int64()), ("digest", pa.int64()), ("starts", pa.list_(pa.int32())), ("piece", pa.binary()), ("windows", pa.list_(pa.int64()))]
        for texts, near, frequent in columns:
            out = []
            for data, some, many in zip(texts.to_pylist(), near.to_pylist(), frequent.to_pylist(), strict=True):
                some, many, rows = set(some), set(many), []
                hasher = Hasher(data) if many else None
                short = hasher.every(ANCHOR).view(np.int64) if many else None
                for key, digest, start, end, _ in zip(*(a.tolist() for a in window_runs(data, width)), strict=True):
                    if key in some:
                        rows.append({"key": key, "digest": digest, "starts": [start], "piece": data[start : end - 1 + width]})
                    elif key in many:
                        rows += window_groups(hasher, short, key, start, end, width)
                out.append(rows)
            yield pa.array(out, pa.list_(pa.struct(fields)))

    unsettled = listed.where("size(keys1) + size(keys2) > 0")
    pieces = docs.select("_row", body.alias("body")).join(unsettled, "_row")
    pieces = pieces.select("_row", F.explode(open_pieces("body", "keys1", "keys2")).alias("p")).select("_row", "p.*")
    pieces = save(pieces.withColumn("id", F.xxhash64("key", "digest")), "open-passages")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            keys, counts = table.column("cell").to_numpy(), table.column("n").to_numpy()
            marks = repeated_windows(keys, counts, table.column("piece").to_pylist(), width)
            told = [(i, m) for i, m in zip(table.column("id").to_pylist(), marks, strict=True) if b"\1" in m]
            yield pa.RecordBatch.from_pydict({"id": pa.array([i for i, _ in told], pa.int64()), "marks": pa.array([m for _, m in told], pa.binary())})

    counted = pieces.where("piece is not null").groupBy(F.col("key").alias("cell"), "id", "piece").agg(F.count("*").alias("n"))
    compared = counted.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "id bigint, marks binary")

    groups = pieces.where("windows is not null").groupBy("key", "id", "windows").agg(F.sum(F.size("starts")).alias("n"))
    cores = groups.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("n").alias("places")).where("places > 1")
    groups = save(salted_left_join(groups, cores, "key", F.col("id"), 4).where("places is not null"), "shared-cores")
    alike = groups.where("kinds = 1").select("id", F.unhex(F.expr("repeat('01', size(windows))")).alias("marks"))
    single = groups.where("kinds > 1").select("id", "n", F.posexplode("windows").alias("at", "window"))
    twice = single.groupBy("window").agg(F.sum("n").alias("places")).where("places > 1")
    single = salted_left_join(single, twice, "window", F.col("id"), 4)
    flags = F.array_sort(F.collect_list(F.struct("at", F.when(F.col("places") > 1, "01").otherwise("00").alias("flag"))))
    single = single.groupBy("id").agg(F.unhex(F.array_join(flags["flag"], "")).alias("marks"), F.max("places").alias("most"))

    marks = save(compared.unionByName(alike).unionByName(single.where("most > 1").drop("most")), "passage-marks")
    found = salted_left_join(pieces.select("_row", "id", "starts"), marks, "id", F.col("_row"), 4).where("marks is not null")
    found = found.groupBy("_row").agg(F.collect_set(F.struct("starts", "marks")).alias("found"))
    repeats = listed.select("_row", "keys0").join(found, "_row", "left")

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        for texts, equal, found in columns:
            out = []
            for data, keys, marks in zip(texts.to_pylist(), equal.to_pylist(), found.to_pylist(), strict=True):
                edges = np.zeros(len(data) + 1, np.int64)
                if keys:
                    anchors, _, starts, ends, _ = window_runs(data, width)
                    for i in np.flatnonzero(np.isin(anchors, keys)):
                        edges[starts[i]] += 1
                        edges[ends[i] - 1 + width] -= 1
                for mark in marks or []:
                    at = np.add.outer(mark["starts"], np.flatnonzero(np.frombuffer(mark["marks"], np.uint8)))
                    edges[at] += 1
                    edges[at + width] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append({"n_removed": int(gone.sum()), "n_spans": spans, "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()})
            yield pa.array(out, kind)

    done = docs.join(repeats, "_row", "left").withColumn("_cut", cut(body, "keys0", "found"))
    return done.select(*[c for c in docs.columns if c != "_row"], F.octet_length(body).cast("long").alias("n_bytes"), "_cut.*")
