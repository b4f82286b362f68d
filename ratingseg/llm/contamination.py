"""Find documents that contain passages of benchmark items.

A passage is a window of consecutive item words.  A document can only hold a
window if it holds the window's rarest word, so each window is looked for at
its rarest word alone.  That word's place in the window says where the window
would have to start and end; windows that would leave the document are out,
and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.llm.tables import save, text_key, without
from ratingseg.llm.words import words_of_all

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# words of a document that are looked up at once
CHUNK = 1 << 18


def word_numbers(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Each word's place in `vocabulary`, or -1."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


class WindowIndex:
    """Windows of benchmark items, found by their rarest word.

    The words of all items stand in one array, as numbers from the rarest word
    on.  A window is a start and a length there, so that overlapping windows
    share their words: about 32 bytes per item word, and the distinct words.
    A shorter item is one window, an empty one has none.  `words` lists all
    words of the items, the rarest first.
    """

    def __init__(self, items: list[tuple[str, bytes | str | None]], width: int, words: pa.Array):
        self.width, self.words, self.names = width, words, [name for name, _ in items]
        numbers, sizes = self._numbers([text for _, text in items])
        self.body = numbers[numbers >= 0]
        per_item = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        owners = np.repeat(np.arange(len(items), dtype=np.int32), per_item)
        skipped = np.cumsum(sizes - per_item) - (sizes - per_item)
        starts = (np.arange(len(owners)) + skipped[owners]).astype(np.int32)
        lengths = np.minimum(sizes, width).astype(np.int32)[owners]

        rarest, place = np.full(len(starts), len(self.words), np.int32), np.zeros(len(starts), np.int32)
        for i, inside, word in self._each_word(self.body, starts, lengths):
            better = inside & (word < rarest)
            rarest[better], place[better] = word[better], i
        # for every word, the (place, length) pairs of the windows in which it is the rarest
        places = np.unique((rarest.astype(np.int64) * width + place) * (width + 1) + lengths)
        self.place, self.length = (places // (width + 1) % width).astype(np.int32), (places % (width + 1)).astype(np.int32)
        self.first_place = np.searchsorted(places // (width + 1) // width, np.arange(len(self.words) + 1))

        self.seed = 0
        while True:  # until different windows have different hashes
            hashes = self._hashes(self.body, starts, lengths)
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.starts, self.lengths, self.owners = hashes[order], starts[order], lengths[order], owners[order]
            twins = np.flatnonzero(self.hashes[1:] == self.hashes[:-1])
            if self._equal(twins, self.body, self.starts[twins + 1], self.lengths[twins + 1]).all():
                break
            self.seed += 1

    def _numbers(self, texts: list[bytes | str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, -1 where no item has the word and after each text; the words in each text."""
        words = words_of_all(texts)
        ends = np.flatnonzero(pc.equal(words, b"\0").to_numpy(zero_copy_only=False))
        return word_numbers(words, self.words)[1:], np.diff(ends) - 1

    def _each_word(self, body: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each place in a window: the place, which windows reach it, and their words there."""
        for i in range(self.width):
            yield i, i < lengths, body[np.minimum(starts + i, len(body) - 1)]

    def _hashes(self, body: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = lengths.astype(np.uint64) + np.uint64(self.seed << 8)
        for _, inside, word in self._each_word(body, starts, lengths):
            mixed = (hashes ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashes = np.where(inside, mixed ^ (mixed >> np.uint64(32)), hashes)
        return hashes

    def _equal(self, windows: np.ndarray, body: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each of `windows` has the words that `body` holds from the given start on."""
        same = self.lengths[windows] == lengths
        here = self._each_word(self.body, self.starts[windows], lengths)
        for (_, inside, word), (_, _, other) in zip(here, self._each_word(body, starts, lengths), strict=True):
            same &= ~inside | (word == other)
        return same

    def search(self, texts: list[bytes | str | None], runs: list[list[int]], items: list[list[str]]) -> list[dict]:
        """For each text, the words inside any window and the items these belong to.

        `runs` holds the first and the next-after-last place of each run of
        hit words, in turn; runs and items found earlier are carried on.
        """
        # the -1 after each text keeps windows from reaching into the next one
        words, sizes = self._numbers(texts)
        offsets = np.cumsum(sizes + 1) - sizes - 1
        cover = np.zeros(len(words) + 1, np.int32)
        for offset, places in zip(offsets, runs, strict=True):
            for start, end in zip(places[::2], places[1::2], strict=True):
                cover[offset + start] += 1
                cover[offset + end] -= 1
        found = [set(names) for names in items]
        known = np.flatnonzero(words >= 0)
        for low in range(0, len(known), CHUNK):
            at = known[low : low + CHUNK]
            first = self.first_place[words[at]]
            many = self.first_place[words[at] + 1] - first
            at, first, many = at[many > 0], first[many > 0], many[many > 0]
            nth = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
            starts, lengths = np.repeat(at, many) - self.place[nth], self.length[nth]
            fits = (starts >= 0) & (starts + lengths <= len(words))
            starts, lengths = starts[fits], lengths[fits]
            hashes = self._hashes(words, starts, lengths)
            window = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = np.flatnonzero(self.hashes[window] == hashes)
            hit = hit[self._equal(window[hit], words, starts[hit], lengths[hit])]
            np.add.at(cover, starts[hit], 1)
            np.add.at(cover, starts[hit] + lengths[hit], -1)
            place = np.searchsorted(offsets, starts[hit], "right") - 1
            ends = np.searchsorted(self.hashes, hashes[hit], "right")
            for text, begin, end in set(zip(place.tolist(), window[hit].tolist(), ends.tolist(), strict=True)):
                found[text].update(self.names[i] for i in self.owners[begin:end])
        inside = np.cumsum(cover[:-1]) > 0
        n_hit = np.add.reduceat(inside, offsets, dtype=np.int64)
        out = [{"n_words": int(n), "n_hit": int(h), "runs": [], "item_ids": sorted(f)} for n, h, f in zip(sizes, n_hit, found, strict=True)]
        for text in np.flatnonzero(n_hit):
            own = inside[offsets[text] : offsets[text] + sizes[text] + 1]
            out[text]["runs"] = np.flatnonzero(np.diff(own, prepend=False)).tolist()
        return out


def text_groups(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts in groups that are searched at once, each with the place of its first text."""
    group, size, first = [], 0, 0
    for i, value in enumerate(texts):
        group.append(value.as_py())
        size += len(group[-1] or b"")
        if size >= max_bytes:
            yield first, group
            group, size, first = [], 0, i + 1
    if group:
        yield first, group


def rarest_first(docs: DataFrame, texts: list[bytes], text: str = "text") -> pa.Array:
    """The different words of `texts`, those first that are rarest in the documents; counted per task, then summed."""
    words = words_of_all(texts).unique()
    words = words.filter(pc.not_equal(words, b"\0"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            for _, group in text_groups(batch.column(0)):
                totals += np.bincount(word_numbers(words_of_all(group), words) + 1, minlength=len(totals))
        found = np.flatnonzero(totals[1:])
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.int32()), "n": pa.array(totals[1:][found], pa.int64())})

    counts = np.zeros(len(words), np.int64)
    if len(words):
        counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
        for row in counted.collect():
            counts[row["word"]] = row["n"]
    order = pc.sort_indices(pa.table({"n": counts, "word": words}), sort_keys=[("n", "ascending"), ("word", "ascending")])
    return words.take(order)


def _search(index: WindowIndex, text: str, runs: Column, items: Column) -> Column:
    """What `index` finds in each text, added to the runs and items found before."""

    @F.arrow_udf("struct<n_words bigint, n_hit bigint, item_ids array<string>>")
    def search(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string()))])
        for texts, runs, items in columns:
            runs, items = ([value or [] for value in column.to_pylist()] for column in (runs, items))
            groups = ((group, slice(first, first + len(group))) for first, group in text_groups(texts))
            yield pa.array([row for group, part in groups for row in index.search(group, runs[part], items[part])], kind)

    return search(F.col(text).cast("binary"), runs, items)


def _texts_with_hits(docs: DataFrame, index: WindowIndex, text: str) -> DataFrame:
    """For each different text with hits: its key, the runs of hit words and the items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("_key", pa.string()), ("_runs", pa.list_(pa.int32())), ("_items", pa.list_(pa.string()))])
        for batch in batches:
            for first, group in text_groups(batch.column(1)):
                none = [[]] * len(group)
                found = zip(batch.column(0).slice(first, len(group)).to_pylist(), index.search(group, none, none), strict=True)
                rows = [{"_key": key, "_runs": f["runs"], "_items": f["item_ids"]} for key, f in found if f["n_hit"]]
                yield pa.RecordBatch.from_pylist(rows, schema)

    keyed = docs.select(text_key(text).alias("_key"), F.col(text).cast("binary").alias("_text"))
    return keyed.mapInArrow(search, "_key string, _runs array<int>, _items array<string>").dropDuplicates(["_key"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    max_block_words: int = 4 << 20,
    text: str = "text",
) -> DataFrame:
    """Adds n_words, n_hit, item_ids and `contaminated` (at least 5 % of the words are hit) to every document.

    `benchmark` has item_id and text.  The items travel to the tasks in blocks
    of about `max_block_words`; a larger benchmark takes several passes over
    the documents, which only store what they find.  Null texts have no words.
    Repeated items and repeated documents are fine, and so are texts that
    aren't valid UTF-8: like letters, bytes from 0x80 on belong to words.
    Columns named like the added ones are replaced.
    """
    docs = without(docs, "n_words", "n_hit", "item_ids", "contaminated", "_found", "_key", "_runs", "_items")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.where("text is not null").select(item_id, F.col("text").cast("binary").alias("text"))
    n_words = items.agg(F.sum(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)))).first()[0] or 0
    blocks = int(n_words // max_block_words) + 1

    def index_of(block: int) -> WindowIndex:
        rows = [(r["item_id"], bytes(r["text"])) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        return WindowIndex(rows, width, rarest_first(docs, [value for _, value in rows], text))

    runs, found_items = F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")
    if blocks > 1:
        hits = [save(_texts_with_hits(docs, index_of(block), text), "contamination-block") for block in range(1, blocks)]
        earlier = reduce(DataFrame.unionByName, hits).groupBy("_key")
        merged = earlier.agg(F.flatten(F.collect_list("_runs")).alias("_runs"), F.flatten(F.collect_list("_items")).alias("_items"))
        docs = docs.withColumn("_key", text_key(text)).join(merged, "_key", "left")
        runs, found_items = F.col("_runs"), F.col("_items")
    found = docs.withColumn("_found", _search(index_of(0), text, runs, found_items))
    hit, words = F.col("_found.n_hit"), F.col("_found.n_words")
    return found.withColumns(
        {"n_words": words, "n_hit": hit, "item_ids": F.col("_found.item_ids"), "contaminated": (hit > 0) & (20 * hit >= words)}
    ).drop("_found", "_key", "_runs", "_items")
