"""Align the tokens that two tokenizers make of the same texts.

Both token lists of a document cover the same bytes.  Wherever a token of
each ends at the same byte, the text can be cut, which gives the smallest
groups of tokens that cover the same bytes; the last tokens of a group are
linked.  Positions come from running sums of token lengths, and a hash join of
the positions finds the common ends.

How often two ids are linked is counted over the whole corpus.  Of two linked
tokens, one is the end of the other, so there are at most as many pairs of ids
as the two vocabularies have bytes, whatever the size of the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.llm.batches import list_parts, lists, slices
from ratingseg.llm.tables import save, text_of

# How byte-pair tokenizers of this family split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Text, and tokens, that a task works on at once.
SLICE_BYTES = 1 << 20
SLICE_TOKENS = 1 << 18
# Stored tokens that a task reads at once.
GROUP_BYTES = 8 << 20


@lru_cache(maxsize=1)
def byte_tokenizer(ranks_file: bytes):
    """(encode, bytes of each id) of a file with one base64 token and its rank a line."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = dict(zip(ranks.values(), ranks))
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes):
    """(encode, bytes of each id) of a sentence-piece model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)

    def piece_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda texts: pieces.encode(texts, num_threads=1), [piece_bytes(i) for i in range(pieces.get_piece_size())]


def token_lists(encoded: list[list[int]]) -> pa.ListArray:
    return pa.array(encoded, pa.list_(pa.int32()))


def common_ends(a: pa.ListArray, b: pa.ListArray, length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of `a` and of `b`, by number over all documents, that end at the same byte of the same document."""

    def ends(tokens: pa.ListArray, length: np.ndarray, name: str) -> pa.Table:
        ids, starts = list_parts(tokens)
        running = np.cumsum(length[ids])
        before = np.concatenate([[0], running])[starts[:-1]]
        document = pc.list_parent_indices(tokens).to_numpy()
        return pa.table({"document": document, "end": running - before[document], name: np.arange(len(ids))})

    found = ends(a, length_a, "a").join(ends(b, length_b, "b"), ["document", "end"], join_type="inner", use_threads=False)
    # both rise from link to link
    return np.sort(found["a"].to_numpy()), np.sort(found["b"].to_numpy())


def tokenize_twice(docs: DataFrame, ranks_file: str, model_file: str, key: str, text: str) -> DataFrame:
    """Per document the ids `a` and `b`; an id that ends a group is stored as its complement, i.e. below 0."""
    ranks, model = Path(ranks_file).read_bytes(), Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = []
        for encode, tokens in (byte_tokenizer(ranks), piece_tokenizer(model)):
            sides.append((encode, pa.array(tokens, pa.binary()), np.array([len(t) for t in tokens])))
        for batch in slices(batches, 1, SLICE_BYTES):
            texts = batch.column(1).to_pylist()
            wanted = pa.array([b" " + t.encode() if t else None for t in texts], pa.binary())
            encoded = [token_lists(encode(texts)) for encode, _, _ in sides]
            same = pa.array([True] * len(texts))
            for tokens, (_, table, _) in zip(encoded, sides):
                joined = pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, table.take(tokens.flatten())), b"")
                same = pc.and_(same, pc.fill_null(pc.equal(joined, wanted), False))
            # documents that don't come back byte by byte have no tokens
            empty = pa.scalar([], pa.list_(pa.int32()))
            a, b = (pc.if_else(same, tokens, empty) for tokens in encoded)
            marked = []
            for tokens, last in zip((a, b), common_ends(a, b, sides[0][2], sides[1][2])):
                ids, ends = list_parts(tokens)
                ids = ids.copy()
                ids[last] = ~ids[last]
                marked.append(lists(ids, ends))
            yield pa.RecordBatch.from_arrays([batch.column(0), *marked], names=["key", "a", "b"])

    source = docs.select(F.col(key).alias("key"), F.make_valid_utf8(text_of(text)).alias("text"))
    kind = dict(source.dtypes)["key"]
    return source.mapInArrow(run, f"key {kind}, a array<int>, b array<int>")


def linked_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids that end the groups."""
    a, b = (list_parts(batch.column(n))[0] for n in "ab")
    return ~a[a < 0], ~b[b < 0]


def count_pairs(tokens: DataFrame) -> DataFrame:
    """How often each pair of ids is linked (`n`), and whether no other id is linked to its `b` more often (`best`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE_TOKENS):
            a, b = linked_ids(batch)
            found = pa.table({"a": a, "b": b}).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            yield from found.select(["a", "b", "count_all"]).rename_columns(["a", "b", "n"]).to_batches()

    counts = tokens.mapInArrow(run, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def align_tokenizers(docs: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-pair and a sentence-piece tokenizer correspond in each document.

    Returns `key`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links to the
    id that the corpus links most often to the same `b`, ties included),
    `count_sum` (the corpus-wide counts of all links) and `groups`, such as
    `12,7|301;5|44,9`: ids of `a` and `b` that cover the same bytes.

    Both tokenizers read a space and then the text; special tokens in it are
    plain text.  Documents without text, and those whose tokens don't give
    back the text byte by byte, have zeros and empty `groups`.  Bytes that
    aren't UTF-8 count as U+FFFD.  Repeated rows and null keys each give a
    row, other columns play no part, and an empty table gives no rows.
    """
    tokens = save(tokenize_twice(docs, ranks_file, model_file, key, text), "aligned-tokens", GROUP_BYTES)
    # at most as many rows as both vocabularies have bytes
    pairs = count_pairs(tokens).toArrow()
    codes = pairs["a"].to_numpy().astype("int64") << 32 | pairs["b"].to_numpy()
    order = np.argsort(codes)
    codes, counts, best = codes[order], pairs["n"].to_numpy()[order], pairs["best"].to_numpy()[order]
    schema = f"`{key}` {dict(tokens.dtypes)['key']}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1, SLICE_TOKENS):
            a, b = linked_ids(batch)
            at = np.searchsorted(codes, a.astype("int64") << 32 | b)
            sides, sizes = [], []
            for name in "ab":
                ids, ends = list_parts(batch.column(name))
                last = np.flatnonzero(ids < 0)
                each = pc.cast(pa.array(np.where(ids < 0, ~ids, ids)), pa.string())
                sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last + 1]), pa.int32()), each), ","))
                sizes.append(np.diff(ends))
                groups = np.searchsorted(last, ends)
            sums = [np.diff(np.concatenate([[0], np.cumsum(v[at])])[groups]) for v in (best.astype("int64"), counts)]
            text = pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pc.binary_join_element_wise(*sides, "|"))
            numbers = [*sizes, np.diff(groups), np.diff(groups), *sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(n, pa.int64()) for n in numbers], pc.binary_join(text, ";")],
                names=[key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    return tokens.mapInArrow(run, schema)
