"""Contiguous blocks of a table in key order, found without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value(key: str) -> Column:
    """The key as an integer; null counts as the least one."""
    return F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))


def block_count(df: DataFrame) -> int:
    """Several blocks per shuffle partition, so that hashing blocks to tasks stays even."""
    return max(1024, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_bounds(df: DataFrame, key: str, blocks: int) -> list[int]:
    """`blocks` - 1 approximate quantiles of an integer key; a frequent key repeats."""
    points = [i / blocks for i in range(1, blocks)]
    found = df.agg(F.percentile_approx(_value(key), points, 10 * blocks)).first()[0]
    return found or []


def _bounds_below(bounds: list[int], key: Column, inclusive: bool) -> Column:
    """How many sorted bounds lie below `key`, by binary search."""
    table = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        bound = F.get(table, found + width - 1)
        return found + F.when(bound <= key if inclusive else bound < key, width).otherwise(0)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def block_of(bounds: list[int], key: str, tie: Column) -> Column:
    """The block of a row: blocks ascend with the key, null keys come first.

    A key (or null) so frequent that several bounds equal it is dealt over all blocks
    between them by `tie`.
    """
    if not bounds:
        return F.lit(0)
    value = _value(key)
    low, high = _bounds_below(bounds, value, False), _bounds_below(bounds, value, True)
    return (low + F.pmod(F.xxhash64(tie), high - low + 1)).cast("int")
