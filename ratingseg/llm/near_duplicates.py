"""Join documents whose word n-grams overlap: Jaccard similarity of at least 0.8.

Each different text gets a MinHash signature.  Texts that agree in four
consecutive values meet as candidates; pairs are compared value by value, and
a pair is given up once the posterior probability that its similarity reaches
the threshold falls below a tolerance.  The n-grams of the rest are compared
exactly.  Pairs exist only inside a task: what leaves it grows with the number
of texts, not of pairs, and groups of candidates too large for one task are
split into blocks that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.llm.components import connected_components
from ratingseg.llm.tables import salted_left_join, save, text_of, without
from ratingseg.llm.words import split_words

BANDS, BAND_ROWS = 32, 4
VALUES = BANDS * BAND_ROWS
CHECKS = range(16, VALUES + 1, 16)
_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, VALUES, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, VALUES, np.uint32)


class Shingler:
    """Hashes of the distinct runs of `width` words in a text; a shorter text is one run."""

    def __init__(self, width: int, remember: int = 1_000_000):
        self.width, self.remember, self.seen = width, remember, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        if not words:
            return np.empty(0, np.uint64)
        if len(self.seen) > self.remember:
            self.seen.clear()
        for word in set(words):
            if word not in self.seen:
                self.seen[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(self.seen.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        runs = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            runs = (runs ^ hashes[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(29)
        return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """128 MinHash values of 16 bits, packed by band into 32 integers."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, np.uint32(0xFFFFFFFF))
    for i in range(0, len(small), 4096):
        least = np.minimum(least, (small[i : i + 4096, None] * FACTORS + SHIFTS).min(0))
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.uint16).view(np.int64)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """For each number of compared values, how many must match for a pair to stay.

    With fewer, the posterior probability of similarity >= `threshold` (from a
    uniform prior) is below `tolerance`.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    needed = {}
    for n in CHECKS:
        for m in range(n + 1):
            density = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(density - density.max())
            if density[x >= threshold].sum() >= tolerance * density.sum():
                needed[n] = m
                break
    return needed


def close_pairs(cell: np.ndarray, side: np.ndarray, band: np.ndarray, signatures: np.ndarray, needed: dict[int, int]):
    """Places (i, j) of the pairs within each cell that survive the comparison of signatures.

    Rows are sorted by cell.  A pair that meets in several bands counts in the
    first.  In a cell of two blocks (`side` 0 and 1) only pairs across count.
    """
    values, lead = signatures.view(np.uint16), np.arange(len(cell))
    left, right, lag = [], [], 1
    while len(lead):
        lead = lead[lead + lag < len(cell)]
        lead = lead[cell[lead] == cell[lead + lag]]
        i, j = lead, lead + lag
        stay = (side[i] < 0) | (side[i] != side[j])
        i, j = i[stay], j[stay]
        stay = (signatures[i] == signatures[j]).argmax(1) == band[i]
        i, j = i[stay], j[stay]
        matches, done = np.zeros(len(i), int), 0
        for n, least in needed.items():
            matches = matches + (values[i, done:n] == values[j, done:n]).sum(1)
            stay, done = matches >= least, n
            i, j, matches = i[stay], j[stay], matches[stay]
        left.append(i)
        right.append(j)
        lag += 1
    return np.concatenate([*left, np.empty(0, int)]).astype(int), np.concatenate([*right, np.empty(0, int)]).astype(int)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups batches sorted by `cell` so that no cell is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy(zero_copy_only=False)
        if held and cells[-1] != held[-1].column("cell")[-1].as_py() or not held and cells[0] != cells[-1]:
            last = int(np.searchsorted(cells, cells[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    packed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.int64).reshape(-1, BANDS)
    return tuple(table.column(c).to_numpy() for c in ("cell", "side", "band")) + (packed,)


def similar_texts(docs: DataFrame, width: int, threshold: float, tolerance: float, block_rows: int, text: str):
    """The different texts of `docs` and the links between them.

    Returns (texts, links): texts has node, id (lowest doc_id), copies; links
    has one row per text and cell: node, root (least linked node), num_links.
    """

    @F.arrow_udf("binary")
    def signed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingles = Shingler(width)
        for batch in texts:
            found = map(shingles, batch.to_pylist())
            yield pa.array([signature(s).tobytes() if len(s) else None for s in found], pa.binary())

    texts = docs.select("_id", "_node", signed(text).alias("signature")).groupBy("_node", "signature")
    texts = save(texts.agg(F.min("_id").alias("id"), F.count("*").alias("copies")).withColumnRenamed("_node", "node"), "texts")

    bands = texts.where("signature is not null").select(
        "node", "id", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "signature"
    )
    bands = bands.select("node", "id", "band", F.xxhash64("band", F.substring("signature", F.col("band") * 8 + 1, F.lit(8))).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # a bucket of more than block_rows texts is dealt into parts, and each two parts meet in a cell
    parts = F.ceil(F.col("n") / block_rows).cast("int")
    met = (
        salted_left_join(bands, shared, "bucket", F.col("node"), 4)
        .where("n is not null")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "node",
            "id",
            "band",
            F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            F.when(F.col("part") == F.col("other"), -1).when(F.col("part") < F.col("other"), 0).otherwise(1).alias("side"),
        )
    )
    needed = least_matches(threshold, tolerance)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            i, j = close_pairs(*_columns(table), needed)
            yield from table.take(pa.array(np.union1d(i, j))).combine_chunks().to_batches()

    row = "node bigint, id bigint, band int, cell bigint, side int, signature binary"
    candidates = met.join(texts.select("node", "signature"), "node").select("node", "id", "band", "cell", "side", "signature")
    close = save(_by_cell(candidates).mapInArrow(prune, row), "close-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(width)
        for table in whole_cells(batches):
            i, j = close_pairs(*_columns(table), needed)
            nodes, bodies = table.column("node").to_numpy(), table.column("body")
            grams = {k: shingles(bodies[k].as_py()) for k in np.union1d(i, j).tolist()}
            links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))

            def top(k: int, root=root) -> int:
                while root[k] != k:
                    root[k] = root[root[k]]
                    k = root[k]
                return k

            for a, b in zip(i.tolist(), j.tolist(), strict=True):
                common = len(np.intersect1d(grams[a], grams[b], assume_unique=True))
                if common >= threshold * (len(grams[a]) + len(grams[b]) - common):
                    links[[a, b]] += 1
                    x, y = top(a), top(b)
                    root[max(x, y, key=lambda k: nodes[k])] = min(x, y, key=lambda k: nodes[k])
            linked = np.flatnonzero(links)
            roots = nodes[[top(k) for k in linked.tolist()]] if len(linked) else nodes[:0]
            yield pa.RecordBatch.from_pydict({"node": nodes[linked], "root": roots, "num_links": links[linked]})

    bodies = docs.select(F.col("_id").alias("id"), F.col("_node").alias("node"), text_of(text).alias("body"))
    return texts, save(_by_cell(close.join(bodies, ["id", "node"])).mapInArrow(verify, "node bigint, root bigint, num_links bigint"), "links")


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "node")


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    block_rows: int = 1024,
    text: str = "text",
) -> DataFrame:
    """Adds class_id, text_id and num_links to every document.

    class_id is the lowest doc_id among all documents linked to this one,
    directly or through others; text_id the lowest among those with the same
    text; num_links counts the other texts with a similarity of at least
    `threshold`.  Texts without words, null ones included, match only equal
    texts.  A document without an id is known by its text's hash.  Columns
    named like the added ones are replaced.
    """
    docs = _identified(without(docs, "class_id", "text_id", "num_links", "_id", "_node"), text)
    texts, links = similar_texts(docs, width, threshold, tolerance, block_rows, text)
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("num_links").alias("num_links"))
    linked = texts.select("node", "id", "copies").join(components, "node", "left").join(counts, "node", "left")
    linked = linked.where("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "node"))
    lowest = linked.groupBy("root").agg(F.min("id").alias("class_id"))
    known = salted_left_join(linked, lowest, "root", F.col("node"), 4).select(F.col("node").alias("_node"), "id", "class_id", "num_links")
    return (
        salted_left_join(docs, known, "_node", F.col("_id"))
        .withColumns(
            {
                "class_id": F.coalesce("class_id", "_id"),
                "text_id": F.coalesce("id", "_id"),
                "num_links": F.coalesce("num_links", F.lit(0)),
            }
        )
        .drop("id", "_id", "_node")
    )


def _identified(docs: DataFrame, text: str) -> DataFrame:
    node = F.xxhash64(text_of(text))
    return docs.withColumns({"_node": node, "_id": F.coalesce(F.col("doc_id").cast("long"), node)})


def drop_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One document of each class, the one with the lowest doc_id; of repeated rows one stays."""
    slim = near_duplicates(docs.select("doc_id", text), text=text)
    rows = _identified(docs, text)
    kept = _identified(slim, text).where("_id = class_id").select("_id", "_node").distinct()
    return (
        rows.join(kept, ["_id", "_node"], "left_semi")
        .withColumn("_copy", F.row_number().over(Window.partitionBy("_id", "_node").orderBy(F.lit(1))))
        .where("_copy = 1")
        .select(*docs.columns)
    )
