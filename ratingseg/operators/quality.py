"""Data-quality checks of the raw tables: repeats, re-ratings, orphans,
conflicting keys, and a validation that routes unusable ratings to a
quarantine with the first reason that applies.

Key lookups against users and movies are joins with the distinct key sets,
which are far smaller than ratings; they are broadcast behind a size check,
so the skewed ratings table is not shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.joins import broadcast_if_small
from ratingseg.operators.catalog import distinct_keys
from ratingseg.operators.upsert import latest_order

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Distinct ratings rows occurring at least twice, with their number of copies."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated more than once, their distinct values and latest rating.

    The latest rating is that of the row with the greatest rated_at, ties to
    the greatest rating with null lowest (a max over a struct).
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("rating").alias("num_values"),
            F.max(latest_order()).alias("_latest"),
        )
        .where(F.col("num_rows") >= 2)
        .select("user_id", "movie_id", "num_rows", "num_values", F.col("_latest.rating").alias("latest_rating"))
    )


def _key_flags(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with known_user / known_movie flags (true when the key has any record)."""
    user_keys = distinct_keys(users, "user_id").withColumn("_known_user", F.lit(True))
    movie_keys = distinct_keys(movies, "movie_id").withColumn("_known_movie", F.lit(True))
    return (
        ratings.join(broadcast_if_small(user_keys, rows=users.count()), "user_id", "left")
        .join(broadcast_if_small(movie_keys, rows=movies.count()), "movie_id", "left")
        .select(
            *RATING_COLUMNS,
            F.coalesce(F.col("_known_user"), F.lit(False)).alias("known_user"),
            F.coalesce(F.col("_known_movie"), F.lit(False)).alias("known_movie"),
        )
    )


def orphan_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose user has no record, or whose non-null movie has none."""
    flagged = _key_flags(ratings, users, movies)
    missing_user = ~F.col("known_user")
    missing_movie = F.col("movie_id").isNotNull() & ~F.col("known_movie")
    return flagged.where(missing_user | missing_movie).select(
        *RATING_COLUMNS, missing_user.alias("missing_user"), missing_movie.alias("missing_movie")
    )


def users_without_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """User ids on record with no ratings row, and how many records each has."""
    raters = distinct_keys(ratings, "user_id")
    return (
        users.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .join(raters, "user_id", "left_anti")
    )


def duplicate_user_keys(users: DataFrame) -> DataFrame:
    """User ids with several records: records, distinct records, and whether they conflict."""
    record = F.struct(*[F.col(c) for c in users.columns if c != "user_id"])
    return (
        users.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(record).alias("distinct_records"))
        .where(F.col("records") >= 2)
        .withColumn("conflicting", F.col("distinct_records") > 1)
    )


# Reasons a rating cannot be used, in the order they are checked.
QUARANTINE_REASONS = ["null_movie", "null_rating", "out_of_range", "unknown_user", "unknown_movie"]


def quarantine_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, low: float = 1.0, high: float = 5.0
) -> DataFrame:
    """Every rating with `reason`, the first check it fails, or null when valid."""
    flagged = _key_flags(ratings, users, movies)
    r = F.col("rating")
    reason = (
        F.when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(r.isNull(), F.lit("null_rating"))
        .when((r < low) | (r > high), F.lit("out_of_range"))
        .when(~F.col("known_user"), F.lit("unknown_user"))
        .when(~F.col("known_movie"), F.lit("unknown_movie"))
    )
    return flagged.select(*RATING_COLUMNS, reason.alias("reason"))


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_quarantine_split(flagged: DataFrame, out: str) -> None:
    """Write valid rows to `out`/status=clean and flagged rows, with reason, to `out`/status=quarantine, in one pass.

    Each task keeps a file of both kinds open, so it needn't sort its rows by status first.
    """
    conf = flagged.sparkSession.conf
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    writer = flagged.withColumn("status", status).write.mode("overwrite").partitionBy("status")
    before = conf.getAll.get(OPEN_FILES)
    conf.set(OPEN_FILES, max(2, int(before or 0)))
    try:
        writer.parquet(out)
    finally:
        if before is None:
            conf.unset(OPEN_FILES)
        else:
            conf.set(OPEN_FILES, before)
