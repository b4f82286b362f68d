"""Clean keyed views of the dimension tables.

Dimension records may repeat.  A key whose records are all identical (nulls
matching nulls) is usable and taken once; a key whose records disagree is
left out, because there is no way to tell which record is right.  The check
is one grouped min/max over a struct, so it costs a single shuffle on the key
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.expressions import rows_identical
from ratingseg.functions.genres import GENRES


def consistent_records(df: DataFrame, key: str) -> DataFrame:
    """One row per key whose records are all identical, with the record's columns."""
    others = [c for c in df.columns if c != key]
    lo, hi = rows_identical(others)
    return (
        df.groupBy(key)
        .agg(lo, hi)
        .filter(F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(key, *[F.col(f"_lo.{c}").alias(c) for c in others])
    )


def usable_users(users: DataFrame) -> DataFrame:
    """Users whose records are all identical, once each, with every stored column."""
    return consistent_records(users, "user_id")


def usable_movies(movies: DataFrame) -> DataFrame:
    """Movies whose records are all identical, once each."""
    return consistent_records(movies, "movie_id")


def movie_genre_flags(movies: DataFrame) -> DataFrame:
    """movie_id and the 19 genre flags of every usable movie."""
    return usable_movies(movies).select("movie_id", *GENRES)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of a key column."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()
