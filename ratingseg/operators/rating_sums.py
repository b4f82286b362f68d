"""Per-user sums of ratings that later ratings can be added to.

The sums hold all that the rating features need: count, mean and squared
deviations, least and greatest rating, and count and total per genre.  Sums of
two sets of ratings merge into the sums of both, in any order, so features can
follow new ratings without reading old ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS, GENRES
from ratingseg.operators.catalog import movie_genre_flags
from ratingseg.operators.features import attach_genre_flags


def rating_sums(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row of sums per user_id in `ratings`."""
    rated = attach_genre_flags(ratings, movie_genre_flags(movies), movies.count())
    rating = F.col("rating")
    genres = []
    for genre in GENRES:
        liked = F.when(F.col(genre) == 1, rating)
        genres += [F.count(liked).alias(f"n_{genre}"), F.coalesce(F.sum(liked), F.lit(0.0)).alias(f"sum_{genre}")]
    return rated.groupBy("user_id").agg(
        F.count(rating).alias("n"),
        F.avg(rating).alias("mean"),
        F.coalesce(F.var_pop(rating) * F.count(rating), F.lit(0.0)).alias("deviations"),
        F.min(rating).alias("low"),
        F.max(rating).alias("high"),
        *genres,
    )


def merge_sums(first: DataFrame, second: DataFrame) -> DataFrame:
    """The sums of the ratings of both tables; both have one row per user."""
    names = [c for c in first.columns if c != "user_id"]
    both = first.join(second.withColumnsRenamed({c: f"_{c}" for c in names}), "user_id", "full_outer")
    n, more = F.coalesce("n", F.lit(0)), F.coalesce("_n", F.lit(0))
    step = F.col("_mean") - F.col("mean")

    def either(name: str, merged: Column) -> Column:
        return F.when(more == 0, F.col(name)).when(n == 0, F.col(f"_{name}")).otherwise(merged).alias(name)

    added = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in names[5:]]
    return both.select(
        "user_id",
        (n + more).alias("n"),
        either("mean", F.col("mean") + step * more / (n + more)),
        F.coalesce(either("deviations", F.col("deviations") + F.col("_deviations") + step * step * n * more / (n + more)), F.lit(0.0)).alias("deviations"),
        F.least("low", "_low").alias("low"),
        F.greatest("high", "_high").alias("high"),
        *added,
    )


def features_from_sums(sums: DataFrame, demographics: DataFrame) -> DataFrame:
    """The feature table of all users with sums and demographics."""
    n = F.col("n")
    rated = sums.select(
        "user_id",
        n.cast("double").alias("num_ratings"),
        F.col("mean").alias("avg_rating"),
        F.when(n > 1, F.sqrt(F.col("deviations") / (n - 1))).otherwise(0.0).alias("std_rating"),
        F.col("low").alias("min_rating"),
        F.col("high").alias("max_rating"),
        *[F.when(F.col(f"n_{g}") > 0, F.col(f"sum_{g}") / F.col(f"n_{g}")).otherwise(0.0).alias(f"pref_{g}") for g in GENRES],
    )
    return rated.join(demographics, "user_id").select("user_id", *FEATURE_COLUMNS)
