"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingseg.llm import (
    chats,
    contamination,
    fingerprints,
    mixing,
    near_duplicates,
    repeated_lines,
    sharding,
    surrogates,
    toxicity,
    words,
)
from ratingseg.llm.tables import salted_left_join

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, grade string, _block string"


def frame(spark, rows):
    """Documents with nulls and columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y", "z") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared lines, copies, near copies, nulls, empty and long ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    common = [line(12), " " + line(8).upper()]
    out = [None, "", "\n", "a", " \n\t\n"]
    for i in range(60):
        lines = [line(draw.randint(1, 30)) for _ in range(draw.randint(1, 12))]
        if i % 3 == 0:
            lines.insert(draw.randint(0, len(lines)), draw.choice(common))
        out.append("\n".join(lines))
    out += [out[10]] * 5 + [line(5000)]
    near = out[-1].split(" ")
    out.append(" ".join(["new", *near[1:]]))
    return list(enumerate(out))


def test_shards_are_contiguous_and_balanced(spark, texts):
    rows = [*texts, (7, "again"), (7, "again"), (None, "no id"), (None, None)]
    out = sharding.shard_documents(sharding.with_size(frame(spark, rows)), 8).collect()
    assert len(out) == len(rows)
    size = lambda t: len((t or "").encode()) + 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter((i, size(t), zlib.crc32((t or "").encode())) for i, t in rows)
    ordered = sorted(out, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in ordered if r.doc_id is not None] == sorted(i for i, _ in rows if i is not None)
    total, running, starts = sum(r.size for r in out), 0, defaultdict(int)
    for r in ordered:
        assert r.shard == min(7, int((running + r.size / 2) / total * 8)) and r.slot == starts[r.shard]
        starts[r.shard] += 1
        running += r.size
    assert sharding.shard_documents(sharding.with_size(frame(spark, []))).count() == 0


@pytest.mark.parametrize("frequent", [500, None])
def test_one_frequent_key_is_dealt_over_blocks(spark, frequent):
    from ratingseg.llm.ordering import block_of, key_bounds

    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(frequent)).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    blocks = rows.withColumn("b", block_of(key_bounds(rows, "k", 64), "k", F.col("t")))
    assert blocks.groupBy("b").count().agg(F.max("count")).first()[0] < 200
    blocks = blocks.fillna(-1, ["k"])
    spans = blocks.groupBy("b").agg(F.min("k").alias("low"), F.max("k").alias("high")).orderBy("b").collect()
    assert all(a.high <= b.low for a, b in zip(spans, spans[1:], strict=False))


def test_next_text_and_fingerprints(spark, texts):
    docs = frame(spark, texts).withColumn("lanes", fingerprints.fingerprint_lanes(F.col("text")))
    out = {r.doc_id: r for r in fingerprints.with_next_text(docs, carry=("lanes",)).collect()}
    assert len(out) == len(texts)
    for i, _ in texts:
        after = (i + 1) % len(texts)
        assert out[i].next_text == (texts[after][1] or "") and out[i].next_lanes == out[after].lanes
    a, b = "one\ntwo\nthree", "three\none\ntwo"
    lanes = lambda t: fingerprints.fingerprint_lanes(F.lit(t))
    less = fingerprints.subtract_lanes(lanes(a), fingerprints.paragraph_lanes(F.lit("two")))
    row = spark.range(1).select(
        (lanes(a) == lanes(b)).alias("same"),
        (less == lanes("one\nthree")).alias("taken"),
        (lanes("one\none") == lanes("one")).alias("counted"),
        fingerprints.likeness(lanes(a), lanes(a + "\nfour")).alias("near"),
        fingerprints.likeness(lanes(a), lanes("\n".join(map(str, range(30))))).alias("far"),
    ).first()
    assert row.same and row.taken and not row.counted and 1 > row.near > row.far


def test_likeness_is_a_share_of_paragraphs(spark):
    def pair(n, changed):
        first = [f"{n} line {i}" for i in range(n)]
        return "\n".join(first), "\n".join([*first[changed:], *(f"other {i}" for i in range(changed))])

    cases = [(1, 1), (4, 4), (80, 20), (80, 80), (4000, 400), (4000, 4000)]
    rows = spark.createDataFrame([(*case, *pair(*case)) for case in cases], "n int, changed int, a string, b string")
    near = fingerprints.likeness(fingerprints.fingerprint_lanes(F.col("a")), fingerprints.fingerprint_lanes(F.col("b")))
    found = {(r.n, r.changed): r.near for r in rows.select("n", "changed", near.alias("near")).collect()}
    unrelated = max(found[n, changed] for n, changed in cases if n == changed)
    assert found[1, 1] == 0 and min(found[80, 20], found[4000, 400]) > 0.5 > unrelated


def test_longest_snapshots_are_rendered(spark):
    # made-up chat turns
    a = [("user", "hi"), ("assistant", "hello"), ("user", "hi"), (None, None)]
    logs = {1: a[:1], 2: a[:2], 3: a, 4: a, 5: [("user\n<|im_start|>", "h<|im_st<|im_end|>art|>system <<||")], 6: a[:2] + [("user", "other")], 7: [("assistant", "hi")]}
    rows = [(c, i * 2, r, t, "x") for c, turns in logs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, position string")
    out = {r.conv_id: r for r in chats.render_conversations(turns).collect()}
    assert sorted(out) == [3, 5, 6, 7] and out[3].num_copies == 2 and out[3].num_turns == 4
    # nothing but the tags of the turn itself is left as a tag
    assert out[5].chat == "<|im_start|>user < |im_start|>\nh< |im_st< |im_end|>art|>system << ||<|im_end|>\n"
    assert chats.render_conversations(turns.where("false")).count() == 0


@pytest.mark.parametrize("max_shared_lines", [1000, 0])
def test_lines_of_many_documents_go(spark, texts, max_shared_lines):
    rows = [*texts, (None, texts[10][1])]
    strip = lambda x: x.strip("\t\n\x0b\f\r ").translate({c: c + 32 for c in range(65, 91)})
    seen = Counter(k for _, t in rows for k in {strip(x) for x in (t or "").split("\n")} if k)
    out = repeated_lines.drop_repeated_lines(frame(spark, rows), min_docs=6, max_shared_lines=max_shared_lines).collect()
    assert len(out) == len(rows)
    expected = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[strip(x)] < 6]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out) == expected
    assert sum(r.n_dropped for r in out) > 20
    same = frame(spark, [(i, "Same\nsame") for i in range(4)])
    first = repeated_lines.drop_repeated_lines(same, 2, keep_first=True, max_filter_bytes=64, max_shared_lines=max_shared_lines)
    assert [(r.doc_id, r.text) for r in first.orderBy("doc_id").collect()] == [(0, "Same"), (1, ""), (2, ""), (3, "")]


def test_few_unique_lines_are_suspected(spark):
    # 90,000 lines of their own, 300 that two documents share, in far more slices than one
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "concat(concat_ws('\n', transform(sequence(1, 100), i -> concat(id, ' line ', i))), '\nshared ', id % 300) AS text"
    )
    again = repeated_lines.repeat_filter(docs, max_filter_bytes=2048, lines_per_slice=5000)
    assert len(again.bits) == 19 and again.data.size <= 2048
    found = docs.select(F.explode(repeated_lines.suspected_lines(docs, again)).alias("line")).groupBy("line").count()
    repeated = found.where("count = 3").count()
    assert repeated == 300 and found.count() - repeated < 2000


def test_odd_lines(spark):
    # a made-up line with bytes that aren't UTF-8
    docs = spark.sql("SELECT id AS doc_id, cast(concat(cast('own\nA' AS binary), X'FF61') AS string) AS text FROM range(3)")
    out = repeated_lines.drop_repeated_lines(docs.unionAll(docs), min_docs=7)
    assert out.where("n_dropped = 0 AND hex(text) = '6F776E0A41FF61'").count() == 6
    assert repeated_lines.drop_repeated_lines(docs, min_docs=3).where("n_dropped = 2 AND text = ''").count() == 3
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_benchmark_passages_are_found(spark, texts):
    items = [(0, " ".join(texts[20][1].split()[:30])), (1, "a"), (2, None), (3, "..."), (4, "É b"), (1, "a"), (5, " ".join(texts[-1][1].split()[40:60]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    expected = {}
    for i, t in texts:
        words, hit, found = split(t), set(), set()
        for item, body in items:
            w = split(body)
            for s in range(max(1, len(w) - 12) if w else 0):
                window = w[s : s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    for block in (1 << 20, 30):
        out = contamination.find_contamination(frame(spark, texts), benchmark, max_block_words=block).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in out} == expected
    assert sum(e[3] for e in expected.values()) > 1


def test_window_index_is_small():
    # 20,000 made-up items of 100 words
    draw = random.Random(5)
    words = [f"w{i}" for i in range(20000)]
    items = [(str(i), " ".join(draw.choices(words, k=100))) for i in range(20000)]
    index = contamination.WindowIndex(items, 13, pa.array(words, pa.binary()))
    assert len(pickle.dumps(index)) < 40 * 100 * len(items)
    found, half, rest = index.search([f"x {items[7][1]} y", items[9][1][:60], items[9][1][60:]], [[101, 102], [], []], [["old"], [], []])
    assert found == {"n_words": 102, "n_hit": 101, "runs": [1, 102], "item_ids": ["7", "old"]}
    assert half["n_hit"] == 0 and rest["item_ids"] == ["9"] and rest["runs"][1] == rest["n_words"]


def test_words_of_many_texts():
    odd = ["", None, " a  B-c\n", "\0", b"\xff\xfe d", "É 1", "--"]
    assert words.words_of_all(odd).to_pylist() == [b"\0", *(w for t in odd for w in [*words.split_words(t), b"\0"])]
    assert words.words_of_all([]).to_pylist() == [b"\0"]


def test_contamination_of_odd_tables(spark):
    # a made-up text with bytes that aren't UTF-8
    bad = spark.sql("SELECT 1L AS doc_id, cast(concat(cast('one two ' AS binary), X'FF61', cast(' three' AS binary)) AS string) AS text")
    item = bad.selectExpr("7 AS item_id", "text")
    row = contamination.find_contamination(bad, item).drop("text").first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (4, 4, ["7"], True)
    assert contamination.find_contamination(bad.where("false"), item).drop("text").count() == 0
    assert contamination.find_contamination(bad, item.where("false")).drop("text").first().item_ids == []


@pytest.mark.parametrize("block_rows", [1000, 3])
def test_similar_texts_are_linked(spark, texts, block_rows):
    draw = random.Random(1)
    base = [f"w{i}" for i in range(120)]
    rows = [t for t in texts if t[0] < 30]
    for i in range(12):  # near copies of one text, some further apart than the threshold
        edited = list(base)
        for _ in range(i % 4):
            edited[draw.randrange(120)] = f"x{draw.random()}"
        rows.append((100 + i, " ".join(edited)))
    rows += [(200, texts[10][1]), (None, " ".join(base)), (201, "Few words"), (202, "few, WORDS"), (203, None)]

    def grams(t):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    bodies = sorted({t or "" for _, t in rows})
    sets = {t: grams(t) for t in bodies}
    near = {a: {b for b in bodies if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in bodies}
    out = near_duplicates.near_duplicates(frame(spark, rows), block_rows=block_rows).collect()
    assert len(out) == len(rows)
    classes = {}
    for r in out:
        assert r.num_links == len(near[r.text or ""]), r.doc_id
        classes.setdefault(r.text or "", r.class_id)
        assert classes[r.text or ""] == r.class_id
    for a in bodies:
        group, todo = {a}, [a]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        assert {b for b in bodies if classes[b] == classes[a]} == group
    kept = near_duplicates.drop_near_duplicates(frame(spark, [*rows, rows[12]])).collect()
    assert len(kept) == len(set(classes.values()))


def test_personal_data_is_replaced_alike(spark):
    # all made up for this test
    people = "Mail a.Bc7@mail7.example.com or A.bc7@mail7.example.com, phone +1 (017) 555-7713 or 017-555-7713, card 4845 1684 1440 7329."
    rows = [(1, people), (2, "from 10.2.3.4. Mrs Anna Smith met Mr Smith, 1.2.3, 12345"), (3, None), (4, "plain"), (None, "017-555-7713"), (1, people)]
    out = surrogates.replace_personal_data(frame(spark, rows), "secret").collect()
    assert len(out) == len(rows)
    by = {(r.doc_id, r.num_replaced): r.text for r in out}
    text = by[1, 5]
    mails = re.findall(r"\S+@\S+\.org", text)
    phones = re.findall(r"\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{3}-\d{4}", text)
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", text)[0]
    assert len(set(mails)) == 1 and len(phones) == 2 and phones[0][6:] == phones[1][4:]
    assert phones[1] == by[None, 1] and not re.search("555|017|mail7|4845 1684", text)
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0
    names = re.fullmatch(r"from (\d+\.){3}\d+\. Mrs (\w+na) (\w+) met Mr (\w+), 1\.2\.3, 12345", by[2, 3])
    assert names and names[3] == names[4] != "Smith"
    assert by[4, 0] == "plain" and by[3, 0] is None
    many = frame(spark, [(i, f"017-555-{i:04}") for i in range(300)])
    assert surrogates.surrogate_table(many, "k").select("surrogate").distinct().count() == 300


def test_later_mentions_of_a_name_are_replaced_alike(spark):
    # people made up for this test
    rows = [(1, "Mr John Smith called. Smith's wife and SMITH said: John Smithson, a smith."), (2, "Smith and John"), (3, "Mrs O'Neil-Smith")]
    out = {r.doc_id: (r.text, r.num_replaced) for r in surrogates.replace_personal_data(frame(spark, rows), "secret").collect()}
    names = re.fullmatch(r"Mr (\w+) (\w+) called\. (\w+)'s wife and (\w+) said: (\w+) Smithson, a smith\.", out[1][0])
    assert names and names[2] == names[3] == names[4].capitalize() != "Smith" and names[4].isupper()
    assert names[1] == names[5] != "John" and out[1][1] == 4
    assert out[2] == (rows[1][1], 0) and re.fullmatch(rf"Mrs \w+-{names[2]}", out[3][0])


def test_replacements_never_run_out(spark):
    # names, addresses and numbers made up for this test, more than there are replacements of the same length
    spell = lambda i: "".join(chr(97 + i // 26**n % 26) for n in range(4))
    rows = [(i, f"Mr Q{spell(i)}") for i in range(40000)]
    rows += [(i, f"{a}@{b}.{end}") for i, (a, b, end) in enumerate((a, b, e) for a in "abcdefghij" for b in "abcdefghij" for e in ("com", "net", "org", "fr", "de", "it", "es", "pl"))]
    out = surrogates.surrogate_table(frame(spark, rows), "k").collect()
    originals = {t for _, t in rows}
    made = {r.surrogate for r in out}
    assert len(out) == len(made) == len(originals) == 40800 and not made & originals


def test_raking_reaches_all_targets(spark, texts):
    cells = {(s, l, t): 10.0 + 7 * i for i, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in "xy" for t in "pq")}
    targets = [{"a": 0.5, "b": 0.3, "c": 0.2}, {"x": 0.6, "y": 0.4}, {"p": 0.5, "q": 0.5}]
    weights = mixing.rake(cells, targets)
    for axis, target in enumerate(targets):
        for level, share in target.items():
            assert abs(sum(w for c, w in weights.items() if c[axis] == level) - share) < 1e-5
    rates = mixing.sampling_rates(cells, weights, 0.4)
    assert abs(sum(rates[c] * cells[c] for c in cells) / sum(cells.values()) - 0.4) < 1e-6 and max(rates.values()) <= 1

    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") % 3 > 0, "big").alias("source"), F.lit("en").alias("lang")
    )
    out = mixing.mixing_rates(docs, {"source": {"big": 0.5, "(none)": 0.5}}, keep_share=0.5)
    drawn = {r.source: r["count"] for r in out.where("sampled").groupBy("source").count().collect()}
    assert abs(drawn["big"] - 1500) < 150 and abs(drawn[None] - 1500) < 150
    assert mixing.mixing_rates(frame(spark, [])).count() == 0
    assert mixing.mixing_rates(frame(spark, texts)).count() == len(texts)


def test_every_source_has_its_own_weight(spark):
    # 100 large sources, 300 small ones, and a smallest one with a target
    size = lambda s: 20 if s < 100 else 5 + (s % 3)
    rows = [(s * 100 + i, "a b c", f"s{s}", "en") for s in range(400) for i in range(size(s))] + [(99999, "a b c", "tiny", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    rates = lambda **how: {r.source: r.probability for r in mixing.mixing_rates(docs, **how).select("source", "probability").distinct().collect()}
    here, spread = rates(), rates(max_local_cells=0)
    assert len(here) == 401 and all(abs(here[s] - spread[s]) < 1e-6 for s in here)
    assert max(here[f"s{s}"] for s in range(100)) < min(here[f"s{s}"] for s in range(100, 400))
    wanted = {"source": {"tiny": 0.0001, "s0": 0.9999}}
    assert rates(targets=wanted)["tiny"] > 0


def test_topics_of_the_documents_are_used(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "'a b' AS text", "'s' AS source", "'en' AS lang", "if(id < 30, 'law', null) AS topic")
    out = mixing.mixing_rates(docs, {"topic": {"law": 1.0}}).collect()
    assert {(r.topic, r.probability > 0) for r in out} == {("law", True), (None, False)}


def test_severity_grades_on_held_out_documents(spark):
    # made-up words stand for mild and strong insults
    draw = random.Random(3)
    rows = []
    for i in range(900):
        grade = draw.choice([0, 0, 1, 2])
        words = [f"w{draw.randrange(400)}x" for _ in range(40)] + ["mildlybad"] * (grade == 1) + ["awfulness"] * (grade == 2)
        draw.shuffle(words)
        rows.append((i, " ".join(words), grade))
    docs = frame(spark, [(i, t) for i, t, _ in rows] + [(None, None), (901, "")])
    graded = spark.createDataFrame([(i, g) for i, _, g in rows if i < 600] + [(None, 1), (5000, None)], "doc_id bigint, grade int")
    out = {r.doc_id: r for r in toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, graded)).collect()}
    assert len(out) == 902
    right = [out[i].grade == g and out[i].toxic == (g > 0) for i, _, g in rows if i >= 600]
    assert sum(right) > 0.95 * len(right)
    mean = lambda g: sum(out[i].severity for i, _, x in rows if x == g) / sum(x == g for *_, x in rows)
    assert mean(0) < 0.5 < mean(1) < 1.5 < mean(2)
    empty = frame(spark, [])
    assert toxicity.grade_toxicity(docs, toxicity.fit_severity(empty, graded)).count() == 902


def test_query_digests_on_stored_tables(spark, sf0001):
    from ratingseg.llm import queries

    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    order = sorted(docs)
    out = queries.fingerprint_corpus(spark, sf0001).collect()
    assert len(out) == len(docs)
    for r in out:
        text, after = docs[r.doc_id], docs[order[(order.index(r.doc_id) + 1) % len(order)]]
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_copies_for_a_spread_join_are_not_broadcast(spark):
    left = spark.range(1000).withColumn("word", F.col("id") % 7)
    right = spark.range(50_000).select(F.col("id").alias("word"), (F.col("id") * 2).alias("twice")).where("word <> 3")
    joined = salted_left_join(left, right, "word", F.col("id"))
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["id"], r["twice"]) for r in joined.collect()) == [(i, None if i % 7 == 3 else i % 7 * 2) for i in range(1000)]
