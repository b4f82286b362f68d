"""A ratings table keyed by (user_id, movie_id) that keeps each pair's latest rating.

The latest row of a pair is the one with the greatest rated_at; among rows
tied on it, the greatest rating, with null lowest.  That choice is a max
over a (rated_at, rating) struct, which is associative, commutative and
idempotent, so merging may happen in any order, repeatedly, and partially
per batch.

The store is merge-on-read: each merged batch is reduced to one row per pair
and written to its own `batch=<id>` folder, overwriting any earlier write of
the same batch id, so replaying a batch after a failure changes nothing.
Reading reduces all batches per pair (one shuffle on the key).  `compact`
writes the reduced table as a new base under a new root.  Rows with a null
movie_id are not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["user_id", "movie_id"]
COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def latest_order():
    """Ordering struct of a rating row: later first, then a present rating, then the greater rating."""
    return F.struct("rated_at", F.col("rating").isNotNull().alias("has_rating"), "rating")


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """One row per non-null (user_id, movie_id): the latest rating."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.max(latest_order()).alias("_latest"))
        .select(*KEY, F.col("_latest.rating").alias("rating"), F.col("_latest.rated_at").alias("rated_at"))
    )


class RatingStore:
    """Latest-rating table stored under `root` as one folder per merged batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={int(batch_id)}"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch; writing the same batch id again replaces its earlier write."""
        latest_per_pair(batch.select(*COLUMNS)).write.mode("overwrite").parquet(self.batch_path(batch_id))

    def read(self) -> DataFrame:
        """The merged table: the latest rating of every pair over all batches."""
        stored = self.spark.read.schema("user_id bigint, movie_id bigint, rating double, rated_at bigint").parquet(self.root)
        return latest_per_pair(stored)

    def compact(self, new_root: str) -> "RatingStore":
        """Write the merged table as batch 0 of a new store and return it."""
        target = RatingStore(self.spark, new_root)
        self.read().write.mode("overwrite").parquet(target.batch_path(0))
        return target
