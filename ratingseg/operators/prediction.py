"""How well means of earlier ratings predict later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.joins import broadcast_if_small

PREDICTORS = ("overall", "movie", "segment_movie")


def prediction_errors(earlier: DataFrame, later: DataFrame, assigned: DataFrame) -> DataFrame:
    """One row per predictor: num_ratings, num_users, rmse and mae over the later ratings of assigned users.

    A rating is predicted by the mean of earlier ones: of all of them, of the
    same movie, or of the same movie by users of the same segment; where the
    narrower mean is missing, the next wider one takes its place.  Errors are
    averaged within each user first, so every user weighs the same.  Rows
    without a movie or with a rating outside 1 to 5 don't count.
    """
    valid = F.col("movie_id").isNotNull() & F.col("rating").between(1, 5)
    segments = assigned.select("user_id", "cluster")
    earlier, later = (r.where(valid).select("user_id", "movie_id", "rating") for r in (earlier, later))
    # at most a row per segment and movie
    means = earlier.join(segments, "user_id", "left").groupBy("movie_id", "cluster").agg(F.sum("rating").alias("total"), F.count("*").alias("n"))
    movie = means.groupBy("movie_id").agg((F.sum("total") / F.sum("n")).alias("movie"))
    segment = means.where("cluster is not null").select("movie_id", "cluster", (F.col("total") / F.col("n")).alias("segment_movie"))
    overall = F.broadcast(means.agg(F.try_divide(F.sum("total"), F.sum("n")).alias("overall")))
    tested = (
        later.join(segments, "user_id")
        .join(broadcast_if_small(movie), "movie_id", "left")
        .join(broadcast_if_small(segment), ["movie_id", "cluster"], "left")
        .join(overall)
        .withColumn("movie", F.coalesce("movie", "overall"))
        .withColumn("segment_movie", F.coalesce("segment_movie", "movie"))
    )
    errors = {p: F.col("rating") - F.col(p) for p in PREDICTORS}
    users = tested.groupBy("user_id").agg(
        F.count("*").alias("n"),
        *[F.sqrt(F.avg(e * e)).alias(f"rmse_{p}") for p, e in errors.items()],
        *[F.avg(F.abs(e)).alias(f"mae_{p}") for p, e in errors.items()],
    )
    totals = users.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("num_ratings"),
        F.count("*").alias("num_users"),
        *[F.avg(f"{m}_{p}").alias(f"{m}_{p}") for m in ("rmse", "mae") for p in PREDICTORS],
    )
    rows = [F.struct(F.lit(p).alias("predictor"), "num_ratings", "num_users", F.col(f"rmse_{p}").alias("rmse"), F.col(f"mae_{p}").alias("mae")) for p in PREDICTORS]
    return totals.select(F.inline(F.array(*rows)))
