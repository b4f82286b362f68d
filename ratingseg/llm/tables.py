"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.storage import scratch_path


def save(df: DataFrame, label: str, group_bytes: int | None = None) -> DataFrame:
    """`df` written once to the shared checkpoint folder and read back.

    Later stages read the files, also after an executor is lost, instead of
    computing `df` again.  With `group_bytes`, files consist of groups of rows
    of that size, so that several tasks can share a file of long rows.
    """
    path = scratch_path(df.sparkSession, label)
    (df.write.option("parquet.block.size", group_bytes) if group_bytes else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small DataFrame of driver-side values, built without Python workers."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.explode(parsed).alias("row")).select("row.*")


def text_of(column: str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str) -> Column:
    """128 bits that identify a text (null counts as empty)."""
    text = text_of(column)
    return F.concat(F.hex(F.xxhash64(text)), F.lit("-"), F.hex(F.xxhash64(F.lit(7), text)))


def without(df: DataFrame, *names: str) -> DataFrame:
    """`df` without the columns that an operator is about to add itself."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def salted_left_join(left: DataFrame, right: DataFrame, key: str, spread: Column, salts: int = 32) -> DataFrame:
    """Left join on `key` where a few keys may hold a large part of `left`.

    Rows of one key are dealt over `salts` tasks by `spread`; the right side,
    which has one short row per key, is repeated for each of them.  A join
    repeats it because Spark's size estimate then counts the copies, which an
    `explode` hides: all of them together could be broadcast through the driver.
    """
    each = right.sparkSession.range(salts).select(F.col("id").cast("int").alias("_salt"))
    copies = right.crossJoin(F.broadcast(each))
    return left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int")).join(copies, [key, "_salt"], "left").drop("_salt")
