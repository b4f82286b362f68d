"""Profile, quality and activity jobs over a folder of Parquet tables.

Each job takes (spark, folder), reads only the tables it needs and returns
the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.expressions import gender_flag
from ratingseg.functions.storage import scratch_path
from ratingseg.operators import activity, approx, features, profile, quality
from ratingseg.sources.tables import read_core_tables, read_movies, read_ratings, read_users


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_counts(read_ratings(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rating_distribution(read_ratings(spark, folder))


def describe_rating(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_column(read_ratings(spark, folder), "rating")


def gender_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.gender_distribution(read_users(spark, folder))


def top_occupations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return profile.top_occupations(read_users(spark, folder), n)


def gender_flag_report(spark: SparkSession, folder: str) -> DataFrame:
    users = read_users(spark, folder)
    return users.select("user_id", "gender", gender_flag(F.col("gender")).alias("gender_num"))


def index_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return features.index_occupation(read_users(spark, folder))


def demographic_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.demographic_features(read_users(spark, folder))


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_rating_stats(read_ratings(spark, folder))


def ratings_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    return features.ratings_with_genres(read_ratings(spark, folder), read_movies(spark, folder))


def user_genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return features.user_genre_preferences(read_ratings(spark, folder), read_movies(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return activity.movie_rating_stats(read_ratings(spark, folder), read_movies(spark, folder))


def monthly_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    return activity.monthly_rating_volume(read_ratings(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return activity.user_activity_span(read_ratings(spark, folder))


def genre_popularity(spark: SparkSession, folder: str) -> DataFrame:
    rated = features.ratings_with_genres(read_ratings(spark, folder), read_movies(spark, folder))
    return activity.genre_popularity(rated)


def top_movies_by_ratings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return activity.top_movies_by_ratings(read_ratings(spark, folder), read_movies(spark, folder), n)


def occupation_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return activity.occupation_rating_stats(read_ratings(spark, folder), read_users(spark, folder))


def duplicate_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rating_rows(read_ratings(spark, folder))


def rerated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rerated_pairs(read_ratings(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_ratings(*read_core_tables(spark, folder))


def users_without_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.users_without_ratings(read_users(spark, folder), read_ratings(spark, folder))


def duplicate_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_user_keys(read_users(spark, folder))


def quarantine_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate ratings, write the clean table and the quarantine, and return both read back."""
    flagged = quality.quarantine_ratings(*read_core_tables(spark, folder))
    out = out or scratch_path(spark, "quarantine-ratings")
    quality.write_quarantine_split(flagged, out)
    return spark.read.schema(flagged.schema).parquet(out).select(*flagged.columns)


def approx_dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_dataset_counts(read_ratings(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantiles(read_ratings(spark, folder), "rating")


def approx_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies drawing at least 1% of the ratings with a movie, from one pass of Misra-Gries summaries."""
    return approx.heavy_hitters(read_ratings(spark, folder), "movie_id", support=0.01)


def approx_user_distinct_movies(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_user_distinct_movies(read_ratings(spark, folder))
