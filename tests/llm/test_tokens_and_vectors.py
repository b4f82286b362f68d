"""Packing, token alignment and exact clustering against plain Python versions."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratingseg.llm import alignment, bit_planes, packing, queries

# Made-up texts: nulls, white space of all kinds, contractions, other scripts, text that looks like special tokens.
TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "It's a test. It's  a\ttest,\r\nisn't it?",
    " non-breaking space 　x",
    "été ́alone café ΣΑΣ İstanbul",
    "<|endoftext|> <|ENDOFTEXT|> a<|startoftext|>b,<|endoftext|>.",
    "<s> </s> <unk> <0x41> ▁under▁score",
    "1234.56 x.'s '' don't. x'. (y) ...",
    "你好，世界 \U0001f600\U0001f600 \x00\x1c\x85z",
    "same text",
    "same text",
    "long words and numbers 42 " * 2000,
]


def rows_of(spark, texts):
    # other columns of the same names as results must not matter
    return spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, length int, key string")


@pytest.fixture(scope="module")
def word_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))


def check_packing(pieces, texts, tokenizer, size):
    """Every id lies in one piece, and sequences are full or hold a power of two."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        parts = sorted(by_doc[i], key=lambda p: p.start)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:j]) for j in range(len(parts))]
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:j]) for j in range(len(parts))]
        filled = sum(p.length for p in parts)
        assert filled == size or filled < size and filled & filled - 1 == 0


@pytest.mark.parametrize("size", [16, 4096])
def test_packing_keeps_every_token_once(spark, word_tokenizer, size):
    docs = rows_of(spark, TEXTS).repartition(3)
    pieces = packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), size=size).collect()
    check_packing(pieces, TEXTS, word_tokenizer, size)


def test_packing_whole_table(spark, sf0001, word_tokenizer):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    pieces = packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json")).collect()
    check_packing(pieces, texts, word_tokenizer, 4096)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 31), st.integers(1, 40), max_size=12))
def test_plan_fills_all_sequences(lengths):
    plan = packing.plan_packs(lengths, 32)
    held, filled = Counter(), defaultdict(list)
    for part, length, rank, count, start, tokens, sequence, offset in plan.tolist():
        for i in range(count):
            held[length, rank + i] += tokens
            filled[sequence + i].append((offset, tokens))
    assert held == {(length, i): length for length, n in lengths.items() for i in range(n)}
    sizes = []
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(t for _, t in parts[:j]) for j in range(len(parts))]
        sizes.append(sum(t for _, t in parts))
    total = sum(length * n for length, n in lengths.items())
    assert sorted(sizes, reverse=True) == [32] * (total // 32) + [1 << b for b in reversed(range(5)) if total % 32 >> b & 1]


def plain_alignment(texts):
    """Token by token, with the tokenizers' own results."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    # the printable characters that stand for bytes in the first vocabulary
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    found, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append(([], [], [], []))
            continue
        groups, links, left, right = [], [], [], []
        at = [0, 0]
        a_rest, b_rest = a[::-1], b[::-1]
        while a_rest or b_rest:
            side, rest, part = (0, a_rest, left) if at[0] <= at[1] and a_rest and not (left and at[0] == at[1]) else (1, b_rest, right)
            i, token = rest.pop()
            part.append(i)
            at[side] += len(token)
            if at[0] == at[1]:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                links.append((left[-1], right[-1]))
                left, right = [], []
        counts.update(links)
        found.append((a, b, groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (i, len(a), len(b), len(g), len(k), sum(counts[p] == best[p[1]] for p in k), sum(counts[p] for p in k), hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for i, (a, b, g, k) in enumerate(found)
    ]


def aligned(docs):
    from pyspark.sql import functions as F

    files = [queries.tokenizer_file(n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows = alignment.align_tokenizers(docs, *files).withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise(""))
    return sorted(tuple(r) for r in rows.collect())


def test_alignment_of_odd_texts(spark):
    assert aligned(rows_of(spark, TEXTS).repartition(3)) == plain_alignment(TEXTS)


def test_alignment_of_a_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert aligned(docs) == plain_alignment(texts)


def plain_clusters(vectors, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(x)) for x in v]) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centers = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centers)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centers)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == j]
            if mine:
                centers[j] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = Counter()
    for d, c in found:
        inertia[c] += d
    return sorted((i, c, d, inertia[c], sum(inertia.values()), centers[c]) for (i, _), (d, c) in zip(kept, found))


def test_exact_clusters_of_a_whole_table(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    found = sorted(tuple(r) for r in bit_planes.cluster_embeddings(table.repartition(3)).collect())
    assert found == plain_clusters([(r.vec_id, r.embedding) for r in table.collect()])


def test_exact_clusters_of_odd_vectors(spark):
    flat = [0.5] * 64
    odd = [None, [], flat[:63], flat + [0.5], [None] + flat[1:], [math.nan] + flat[1:], [math.inf] + flat[1:]]
    good = [flat, flat, [-0.0001] * 64, [100000.5] + flat[1:], [-100000.5] + flat[1:]]
    rows = list(enumerate(odd + good))
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id bigint, embedding array<double>, cluster int")
    found = sorted(tuple(r) for r in bit_planes.cluster_embeddings(table).collect())
    assert found == plain_clusters(rows) and len(found) == len(good)
    one = spark.createDataFrame([(1, flat)], "vec_id bigint, embedding array<double>")
    assert [(r.cluster, r.distance) for r in bit_planes.cluster_embeddings(one).collect()] == [(0, 0)]


def test_empty_tables(spark):
    docs, vectors = rows_of(spark, []), spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json")).count() == 0
    assert aligned(docs) == []
    assert bit_planes.cluster_embeddings(vectors).count() == 0
