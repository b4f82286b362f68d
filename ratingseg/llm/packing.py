"""Pack documents into training sequences of one length without padding.

Every document is tokenized once, ends with an end token, and is cut into full
sequences and a rest.  The rests are packed by their histogram of lengths:
the longest first, each into the pack with the most room left.  Where nothing
has room for a whole rest, it is cut and fills a pack, and what is left of it
waits among the shorter ones.  The plan is made for lengths and numbers of
packs, so its size depends on the sequence length and not on the corpus; the
documents of one length then take their places in the plan by rank.
"""

from __future__ import annotations

import heapq
import os
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.functions.joins import broadcast_if_small
from ratingseg.llm.batches import list_parts, lists, slices
from ratingseg.llm.tables import save, text_of

SEQUENCE_TOKENS = 4096
END_ID = 2
# Documents longer than the sequence fill sequences of their own, numbered within the task that tokenized them.
TASK_SEQUENCES = 1 << 40
# Text that a task tokenizes at once.
SLICE_BYTES = 16 << 20
# Words that a task remembers; beyond it, it starts anew.
MOST_KNOWN = 500_000
# Punctuation that is never part of the word before it; an apostrophe can be ("don't").
TRAILING = string.punctuation.replace("'", "")


def encode_words(tokenizer, texts: pa.Array, known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text begins and ends in them.

    For tokenizers that drop white space and split punctuation from words:
    each distinct word is encoded once and remembered in `known`.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()

    def encode(word: str) -> bytes:
        if word not in known:
            if word.isascii() and word.isalpha():
                ids = [t.id for t in tokenizer.model.tokenize(word.lower())]
            else:
                ids = tokenizer.encode(word, add_special_tokens=False).ids
            known[word] = array("i", ids).tobytes()
        return known[word]

    found = []
    for word in coded.dictionary.to_pylist():
        core = word.rstrip(TRAILING)
        if core != word and core[-1:].isascii() and core[-1:].isalnum() and "<|" not in word:
            found.append(encode(core) + encode(word[len(core) :]))
        else:
            found.append(encode(word))
    sizes = np.fromiter(map(len, found), "int64", len(found)) // 4
    table = lists(np.frombuffer(b"".join(found), "int32"), np.concatenate([[0], np.cumsum(sizes)]))
    tokens = table.take(coded.indices)
    ends = tokens.offsets.to_numpy()
    return tokens.flatten().to_numpy(), ends[words.offsets.to_numpy()]


def plan_packs(lengths: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the rests of each length go: rows of PLAN_COLUMNS.

    Rests of `length` ranked from `rank` to `rank` + `count` - 1 put `tokens`
    of theirs from `start` on into the sequences from `sequence` on, one into
    each, at `offset`.  `part` counts the parts of a rest.  There are as many
    sequences as the tokens fill, and shorter ones of a power of two for what
    remains, so all end up full.
    """
    total = sum(length * n for length, n in lengths.items())
    packs = [(-size, 0, total // size, 0)] if total >= size else []
    first = total // size
    for bit in reversed(range((total % size).bit_length())):
        if total % size >> bit & 1:
            packs.append((-(1 << bit), first, 1, 0))
            first += 1
    heapq.heapify(packs)  # the shortest pack, i.e. the one with the most room, comes first
    waiting = defaultdict(list) | {length: [(length, 0, n, 0, 0)] for length, n in lengths.items()}
    plan = []
    for length in range(max(lengths, default=0), 0, -1):
        for whole, rank, count, part, start in waiting.pop(length, []):
            while count:
                room, sequence, same, used = heapq.heappop(packs)
                n, tokens = min(count, same), min(length, -room)
                plan.append((part, whole, rank, n, start, tokens, sequence, used))
                if same > n:
                    heapq.heappush(packs, (room, sequence + n, same - n, used))
                if -room > tokens:
                    heapq.heappush(packs, (room + tokens, sequence, n, used + tokens))
                if tokens < length:
                    waiting[length - tokens].append((whole, rank, n, part + 1, start + tokens))
                rank, count = rank + n, count - n
    return np.array(sorted(plan), dtype="int64").reshape(-1, len(PLAN_COLUMNS))


PLAN_COLUMNS = ("part", "length", "rank", "count", "start", "tokens", "sequence", "offset")


def places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each part of the given rests: which of them have it, and their rows of start, tokens, sequence and offset."""
    rows = np.flatnonzero(length)
    for part in range(plan[:, 0].max(initial=-1) + 1):
        steps = plan[plan[:, 0] == part]
        # steps are in order of length and rank; the last one that begins at or before a rest may hold it
        at = np.searchsorted(steps[:, 1] << 48 | steps[:, 2], length[rows] << 48 | rank[rows], side="right") - 1
        step, ahead = steps[at], rank[rows] - steps[at, 2]
        inside = (at >= 0) & (step[:, 1] == length[rows]) & (ahead < step[:, 3])
        rows, step, ahead = rows[inside], step[inside], ahead[inside]
        yield rows, np.column_stack([step[:, 4], step[:, 5], step[:, 6] + ahead, step[:, 7]])


def tokenize(docs: DataFrame, tokenizer_file: str, key: str, text: str, size: int) -> DataFrame:
    """Per document its ids, and the rank of its rest among those of the same length and task."""
    model = Path(tokenizer_file).read_text()
    names = ["key", "task", "rest", "rank", "chunks_before", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer, known = Tokenizer.from_str(model), {}
        task, chunks, seen = TaskContext.get().partitionId(), 0, np.zeros(size, dtype="int64")
        for batch in slices(batches, 1, SLICE_BYTES):
            ids, ends = encode_words(tokenizer, batch.column(1), known)
            texts = np.arange(len(ends) - 1)
            # the end token goes behind each text
            ids = np.insert(ids, ends[1:], END_ID)
            ends = ends + np.arange(len(ends))
            rest, full = np.diff(ends) % size, np.diff(ends) // size
            order = np.argsort(rest, kind="stable")
            ranked = rest[order]
            rank = np.empty_like(texts)
            rank[order] = texts - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(rest, minlength=size)
            before = chunks + np.cumsum(full) - full
            chunks += int(full.sum())
            numbers = [pa.array(n, pa.int64()) for n in (np.full_like(rest, task), rest, rank, before)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, lists(ids, ends)], names=names)
            if len(known) > MOST_KNOWN:
                known.clear()

    source = docs.select(F.col(key).alias("key"), F.make_valid_utf8(text_of(text)).alias("text"))
    kind = dict(source.dtypes)["key"]
    return source.mapInArrow(run, f"key {kind}, task bigint, rest bigint, rank bigint, chunks_before bigint, ids array<int>")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document: where it begins, its ids, and its place in a sequence.

    Returns `key`, `start`, `length`, `ids` (little-endian 32-bit numbers),
    `doc_tokens`, `sequence_id` and `offset`; other columns of `docs` play no
    part.  Null and empty texts consist of the end token.  Bytes that aren't
    UTF-8 count as U+FFFD.  Repeated rows and null keys are packed like any
    other.  An empty table gives no rows.  Sequence ids leave gaps.
    """
    stored = save(tokenize(docs, tokenizer_file, key, text, size), "token-ids")
    counts = stored.groupBy("task", "rest").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = save(counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "token-counts")
    # at most one row per length below the sequence length
    lengths = {r["rest"]: r["n"] for r in counts.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packs(lengths, size)
    ranked = stored.join(broadcast_if_small(counts.drop("n"), rows=counts.count()), ["task", "rest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            task, rest, rank, before = (batch.column(n).to_numpy() for n in ("task", "rest", "rank", "chunks_before"))
            ids, ends = list_parts(batch.column("ids"))
            total = np.diff(ends)
            full = total // size
            chunk_rows = np.repeat(np.arange(len(full)), full)
            number = np.arange(len(chunk_rows)) - np.repeat(np.cumsum(full) - full, full)
            own = (task[chunk_rows] + 1) * TASK_SEQUENCES + before[chunk_rows] + number
            found = [(chunk_rows, np.column_stack([number * size, np.full_like(number, size), own, np.zeros_like(number)]))]
            for rows, place in places(plan, rest, rank):
                found.append((rows, place + np.column_stack([full[rows] * size, *[np.zeros_like(rows)] * 3])))
            rows, place = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
            begin = ends[rows] + place[:, 0]
            raw = ids.astype("<u4")
            pieces = [raw[a:b].tobytes() for a, b in zip(begin, begin + place[:, 1])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(rows)),
                    *[pa.array(place[:, i]) for i in (0, 1)],
                    pa.array(pieces, pa.binary()),
                    pa.array(total[rows].astype("int64")),
                    *[pa.array(place[:, i]) for i in (2, 3)],
                ],
                names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    source = ranked.select("key", "task", "rest", (F.col("rank") + F.col("first")).alias("rank"), "chunks_before", "ids")
    kind = dict(source.dtypes)["key"]
    return source.mapInArrow(
        run, f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
