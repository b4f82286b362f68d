"""Typed tables stored as Parquet.

A data folder holds one Parquet dataset per table: `ratings`, `users` and
`movies` in typed form, and `rating_lines`, `user_lines`, `movie_lines` as raw
'::' text lines.  Parquet scans get column pruning and filter push-down for
free, so the readers only name the columns and never select eagerly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingseg.functions.genres import GENRES

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
USERS_SCHEMA = "user_id bigint, age int, gender string, occupation string, zip_code string"
MOVIES_SCHEMA = (
    "movie_id bigint, title string, release_date string, video_release_date string, url string, "
    + ", ".join(f"{g} int" for g in GENRES)
)
RATING_LINES_SCHEMA = "line_no bigint, line string"
USER_LINES_SCHEMA = "line_no bigint, line string"
MOVIE_LINES_SCHEMA = "line_no bigint, line binary"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "users")


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def read_core_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(ratings, users, movies) of a data folder."""
    return read_ratings(spark, folder), read_users(spark, folder), read_movies(spark, folder)
