"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratingseg.llm.repeated_passages import remove_repeated_passages


@pytest.mark.parametrize("max_group", [4096, 2])
def test_repeated_bytes_go(spark, max_group):
    # made-up texts that share passages
    draw = random.Random(2)
    make = lambda n: "".join(draw.choices("abcdé \n", k=n))
    shared, short = make(400), make(120)
    rows = [None, "", "a" * 450, "ab" * 30, make(300) + shared + make(50), shared, make(99) + shared[30:290], make(250) + shared[:170]]
    rows += ["xyz" * 150]
    rows += [make(200) + short + make(200) for _ in range(6)] + [rows[4][:500] + "x" + rows[4][501:], rows[5], shared[100:] + make(10) + shared[:230]]
    docs = [(i, t, "clash") for i, t in enumerate(rows)] + [(None, rows[6], None), (3, "ab" * 30, "clash")]
    seen = Counter(d[i : i + 200] for _, t, _ in docs for d in [(t or "").encode()] for i in range(len(d) - 199))
    expected = Counter()
    for doc_id, t, _ in docs:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), kept] += 1
    table = spark.createDataFrame(docs, "doc_id bigint, text string, kept string")
    out = remove_repeated_passages(table, max_group=max_group).collect()
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out)
    assert [x[:4] for x in found - expected] == [x[:4] for x in expected - found] == []
    assert remove_repeated_passages(table.where("false")).count() == 0
