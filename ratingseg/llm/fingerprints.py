"""Fingerprints of documents that add up over their paragraphs.

A fingerprint is the number of paragraphs (lines) and a vector of 16-bit lanes.
Each paragraph is hashed to such a vector and the vectors are summed lane by
lane modulo 2**16, so the order of paragraphs doesn't matter and a paragraph
can be added or taken away without reading the rest.  The first lanes are
filled by every paragraph and decide equality.  The others are filled by one
paragraph in 8 to one in 16384, so the number of lanes in which two
fingerprints agree tells how many paragraphs differ, in short and in long
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.llm.ordering import block_count, block_of, key_bounds
from ratingseg.llm.tables import text_key, text_of, without

DENSE = 8
# one paragraph in so many fills a lane: number of such lanes
SPARSE = {8: 24, 64: 16, 1024: 8, 16384: 8}
LANES = DENSE + sum(SPARSE.values())
MODULUS = 1 << 16


def _differing(agreeing: float) -> float:
    """The number of differing paragraphs at which so many sparse lanes agree on average."""
    low, high = 0.0, 1e6
    for _ in range(60):
        middle = (low + high) / 2
        expected = sum(lanes * (1 - 1 / rarity) ** middle for rarity, lanes in SPARSE.items())
        low, high = (middle, high) if expected > agreeing else (low, middle)
    return high


def _hashed_lanes(paragraph: Column) -> Column:
    digest = F.sha2(paragraph, 256)

    def lane(i: Column) -> Column:
        drawn = F.xxhash64(digest, i)
        end, mask = DENSE, F.when(i < DENSE, F.lit(0).cast("long"))
        for rarity, lanes in SPARSE.items():
            end += lanes
            mask = mask.when(i < end, F.lit(rarity - 1).cast("long"))
        value = F.shiftright(drawn, 16).bitwiseAND(F.lit(MODULUS - 1)).cast("int")
        return F.when(drawn.bitwiseAND(mask) == 0, value).otherwise(0)

    return F.transform(F.sequence(F.lit(0), F.lit(LANES - 1)), lane)


def _add_hashed(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def _hashed(lanes: Column) -> Column:
    return F.slice(lanes, 2, LANES)


def paragraph_lanes(paragraph: Column) -> Column:
    """The fingerprint of one paragraph: 1 and its lane vector."""
    return F.concat(F.array(F.lit(1)), _hashed_lanes(paragraph))


def add_lanes(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.concat(F.array(a[0] + b[0]), _add_hashed(_hashed(a), _hashed(b)))


def subtract_lanes(a: Column, b: Column) -> Column:
    """Fingerprint `a` after the paragraphs of `b` are taken away."""
    return F.concat(F.array(a[0] - b[0]), F.zip_with(_hashed(a), _hashed(b), lambda x, y: (x - y + MODULUS) % MODULUS))


def fingerprint_lanes(text: Column) -> Column:
    """Number and summed lanes of all paragraphs of a text; null counts as empty, which is one empty paragraph."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    summed = F.aggregate(paragraphs, F.array_repeat(F.lit(0), LANES), lambda acc, p: _add_hashed(acc, _hashed_lanes(p)))
    return F.concat(F.array(F.size(paragraphs)), summed)


def fingerprint_text(lanes: Column) -> Column:
    """Eight hexadecimal digits for the number of paragraphs and four per lane."""
    return F.array_join(F.transform(lanes, lambda x, i: F.lpad(F.lower(F.hex(x)), F.when(i == 0, 8).otherwise(4), F.lit("0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of both texts' paragraphs that they have in common; 1.0 only for equal fingerprints."""
    pairs = F.zip_with(F.slice(a, DENSE + 2, LANES), F.slice(b, DENSE + 2, LANES), lambda x, y: (x == y).cast("int"))
    agree = F.aggregate(pairs, F.lit(0), lambda acc, x: acc + x)
    estimates = F.array(*[F.lit(_differing(max(n, 0.5))) for n in range(LANES - DENSE + 1)])
    # texts of the same length differ in one paragraph of each at least
    least = F.when(a[0] == b[0], 2).otherwise(F.abs(a[0] - b[0]))
    total = a[0] + b[0]
    return F.when(a == b, 1.0).otherwise(1 - F.least(F.greatest(F.get(estimates, agree), least), total) / total)


def with_next_text(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds `next_text` (and `next_<c>` for `carry`): the following document's in key order.

    The last document is followed by the first.  Texts are shuffled once, by
    blocks of the key; each block also gets the first row of the next one, so
    no row needs a look into another task.  Null keys come first, equal keys
    in the order of their texts' hashes.
    """
    docs = without(docs, "_block", "_tie", "_guest", "next_text", *[f"next_{c}" for c in carry])
    blocked = docs.withColumn("_tie", text_key(text))
    blocked = blocked.withColumn("_block", block_of(key_bounds(docs, key, block_count(docs)), key, F.col("_tie")))
    # one row per block
    heads = blocked.groupBy("_block").agg(F.min(F.struct(F.col(key).alias("_key"), F.col("_tie").alias("_head_tie"))).alias("_head"))
    all_blocks = Window.partitionBy().orderBy("_block")
    ends = all_blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hosts = heads.select(
        "_head.*",
        F.col("_block").alias("_own"),
        F.coalesce(F.lag("_block").over(all_blocks), F.last("_block").over(ends)).alias("_host"),
    )
    match = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_tie") == F.col("_head_tie")) & (F.col("_block") == F.col("_own"))
    guests = (
        blocked.join(F.broadcast(hosts), match)
        .dropDuplicates(["_own"])
        .withColumn("_block", F.col("_host"))
        .select(*blocked.columns, F.lit(True).alias("_guest"))
    )
    order = Window.partitionBy("_block").orderBy("_guest", key, "_tie")
    following = {f"next_{c}": F.lead(c).over(order) for c in carry}
    return (
        blocked.withColumn("_guest", F.lit(False))
        .unionByName(guests)
        .withColumns({"next_text": F.lead(text_of(text)).over(order), **following})
        .where(~F.col("_guest"))
        .drop("_guest", "_tie", "_block")
    )
