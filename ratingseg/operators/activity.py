"""Activity and popularity reports over ratings.

Each report is one grouped aggregation with map-side partial aggregation, so
a hot key (an automated rater, a blockbuster) collapses to one partial row
per partition before the shuffle.  Distinct counts are planned by Spark as a
two-level aggregation on (key, value) and then key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.functions.expressions import utc_day
from ratingseg.functions.genres import GENRES
from ratingseg.functions.joins import broadcast_if_small
from ratingseg.operators.catalog import consistent_records, distinct_keys, usable_users


def user_activity_span(ratings: DataFrame) -> DataFrame:
    """Per user: first and last rating time (UTC timestamps), distinct active days, rows."""
    return ratings.groupBy("user_id").agg(
        F.timestamp_seconds(F.min("rated_at")).alias("first_rated"),
        F.timestamp_seconds(F.max("rated_at")).alias("last_rated"),
        F.count_distinct(utc_day(F.col("rated_at"))).alias("active_days"),
        F.count(F.lit(1)).alias("num_rows"),
    )


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month ('YYYY-MM'): rows, distinct users, mean non-null rating."""
    month = F.date_format(utc_day(F.col("rated_at")), "yyyy-MM")
    return (
        ratings.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_distinct("user_id").alias("num_users"),
            F.avg("rating").alias("avg_rating"),
        )
        .orderBy("month")
    )


# A task that counts distinct raters holds about 150 bytes for each different (movie, user) pair.
PAIRS_PER_TASK = 1_000_000
LEAST_TASKS = 8


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: non-null ratings, distinct raters, mean, sample stddev, and whether it is catalogued.

    Ratings are dealt by (movie, user) before they are grouped.  Grouped where
    they are read, nearly all pairs of a whole input split would be held at once.
    """
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "user_id", "rating")
    tasks = max(LEAST_TASKS, -(-ratings.count() // PAIRS_PER_TASK))
    stats = (
        rated.repartition(tasks, "movie_id", "user_id")
        .groupBy("movie_id")
        .agg(
            F.count("rating").alias("num_ratings"),
            F.count_distinct("user_id").alias("num_users"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("std_rating"),
        )
    )
    catalogued = distinct_keys(movies, "movie_id").withColumn("in_catalog", F.lit(True))
    return stats.join(broadcast_if_small(catalogued, rows=movies.count()), "movie_id", "left").select(
        "movie_id", "num_ratings", "num_users", "avg_rating", "std_rating",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def genre_popularity(rated: DataFrame) -> DataFrame:
    """Per genre (all 19, in table order): rated rows, distinct raters, mean rating.

    `rated` is ratings with genre flags.  Users are aggregated first (one
    shuffle by user with 19 counts and sums each), then the per-user rows are
    reduced to 19 genre rows; no row is repeated per genre.
    """
    hit = {g: (F.col(g) == 1) & F.col("rating").isNotNull() for g in GENRES}
    per_user = rated.groupBy("user_id").agg(
        *[F.count(F.when(hit[g], F.lit(1))).alias(f"_n{i}") for i, g in enumerate(GENRES)],
        *[F.sum(F.when(hit[g], F.col("rating"))).alias(f"_s{i}") for i, g in enumerate(GENRES)],
    )
    totals = per_user.agg(
        *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(GENRES))],
        *[F.count(F.when(F.col(f"_n{i}") > 0, F.lit(1))).alias(f"_u{i}") for i in range(len(GENRES))],
        *[F.sum(f"_s{i}").alias(f"_s{i}") for i in range(len(GENRES))],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(g).alias("genre"),
                F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("num_ratings"),
                F.col(f"_u{i}").cast("bigint").alias("num_users"),
                F.when(F.col(f"_n{i}") > 0, F.col(f"_s{i}") / F.col(f"_n{i}")).alias("avg_rating"),
            )
            for i, g in enumerate(GENRES)
        ]
    )
    return totals.select(F.inline(entries))


def movie_titles(movies: DataFrame, *facts: str) -> DataFrame:
    """movie_id and its title, null when the movie's records disagree on it.

    `facts` names columns to keep that are the same in all records of a movie.
    """
    lo, hi = F.min(F.struct("title")), F.max(F.struct("title"))
    titles = movies.groupBy("movie_id").agg(lo.alias("_lo"), hi.alias("_hi"), *[F.first(c).alias(c) for c in facts])
    return titles.select("movie_id", F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo.title")).alias("title"), *facts)


def top_movies_by_ratings(ratings: DataFrame, movies: DataFrame, n: int = 20) -> DataFrame:
    """The n catalogued movies with most non-null ratings (ties by id) with title and mean rating.

    The title is null when the movie's records disagree on it.
    """
    catalogued = distinct_keys(movies, "movie_id")
    counts = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("num_ratings"), F.avg("rating").alias("avg_rating"))
        .join(broadcast_if_small(catalogued, rows=movies.count()), "movie_id", "left_semi")
    )
    top = counts.orderBy(F.col("num_ratings").desc(), F.col("movie_id").asc()).limit(n)
    titles = movie_titles(movies.join(F.broadcast(top), "movie_id"), "num_ratings", "avg_rating")
    order = Window.orderBy(F.col("num_ratings").desc(), F.col("movie_id").asc())
    return titles.select(
        F.row_number().over(order).cast("int").alias("rank"), "movie_id", "title", "num_ratings", "avg_rating"
    )


def occupation_rating_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per occupation text of usable users: users, their non-null ratings, mean rating."""
    per_user = ratings.groupBy("user_id").agg(F.count("rating").alias("_n"), F.sum("rating").alias("_s"))
    joined = usable_users(users).select("user_id", "occupation").join(per_user, "user_id", "left")
    return joined.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("num_ratings"),
        (F.sum("_s") / F.sum("_n")).alias("avg_rating"),
    )


def age_bracket_rating_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per age value of consistent users: users, their rating rows and mean rating.

    `users` carries integer age codes; a user id whose records differ is left out.
    """
    consistent = consistent_records(users, "user_id").select("user_id", "age")
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"), F.count("rating").alias("_c"))
    joined = consistent.join(per_user, "user_id", "left")
    return joined.groupBy("age").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("num_ratings"),
        (F.sum("_s") / F.sum("_c")).alias("avg_rating"),
    )
