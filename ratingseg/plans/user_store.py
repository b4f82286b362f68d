"""Ratings stored by user, for jobs that need each user's ratings together.

The table is bucketed by user_id.  Spark knows that from its catalogue, so
per-user jobs read their buckets and don't shuffle the ratings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingseg.functions.storage import scratch_path
from ratingseg.operators import features
from ratingseg.sources.tables import read_core_tables

ROWS_PER_BUCKET = 5_000_000
LEAST_BUCKETS = 8


def store_by_user(ratings: DataFrame, table: str, path: str) -> DataFrame:
    """All rows of `ratings` stored as `table` in `path`, replacing what that table held.

    A very active user can fill most of a bucket.  Adaptive execution deals a large
    bucket over several tasks, so that none sorts it whole; each adds a file to it.
    """
    buckets = max(LEAST_BUCKETS, -(-ratings.count() // ROWS_PER_BUCKET))
    writer = ratings.hint("rebalance", buckets, "user_id").write.mode("overwrite").option("path", path)
    writer.bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(table)
    return ratings.sparkSession.table(table)


def store_ratings_by_user(spark: SparkSession, folder: str, out: str | None = None, table: str = "ratings_by_user") -> DataFrame:
    """The stored ratings; user statistics and features made from them lie beside the table."""
    out = out or scratch_path(spark, "ratings-by-user")
    ratings, users, movies = read_core_tables(spark, folder)
    stored = store_by_user(ratings, table, f"{out}/ratings")
    features.user_rating_stats(stored).write.mode("overwrite").parquet(f"{out}/user_rating_stats")
    features.build_user_features(stored, users, movies).write.mode("overwrite").parquet(f"{out}/user_features")
    return stored
