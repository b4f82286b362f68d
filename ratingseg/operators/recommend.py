"""Movies that suit a segment.

Choices are reduced to one row per user and movie first, which also shrinks
accounts that rate the same movies many times.  Every segment then has one
ranked list of the catalogue's movies.  A user needs only its beginning: with
r movies already rated, the first n + r entries hold n new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.functions.joins import broadcast_if_small
from ratingseg.operators.catalog import distinct_keys


def user_choices(ratings: DataFrame, assigned: DataFrame, movies: DataFrame) -> DataFrame:
    """cluster, user_id, movie_id and `liked` (ever rated 4 to 5), once per assigned user and catalogue movie."""
    liked = F.coalesce(F.max(F.col("rating").between(4, 5)), F.lit(False))
    catalogue = distinct_keys(movies, "movie_id")
    return (
        ratings.join(broadcast_if_small(catalogue, rows=movies.count()), "movie_id", "left_semi")
        .groupBy("user_id", "movie_id")
        .agg(liked.alias("liked"))
        .join(assigned.select("user_id", "cluster"), "user_id")
        .select("cluster", "user_id", "movie_id", "liked")
    )


def liked_movies(choices: DataFrame) -> DataFrame:
    """Per cluster the movies that members like, with their place from 1: most members first, then the lower movie_id."""
    order = Window.partitionBy("cluster").orderBy(F.desc("num_likes"), "movie_id")
    counted = choices.where("liked").groupBy("cluster", "movie_id").agg(F.count("*").alias("num_likes"))
    return counted.withColumn("place", F.row_number().over(order))


def recommend(assigned: DataFrame, choices: DataFrame, liked: DataFrame, n: int = 10) -> DataFrame:
    """For every user the first `n` movies of their cluster's list that they haven't rated.

    `liked` comes from `liked_movies` and `choices` from `user_choices`.
    """
    # as many rows as clusters times catalogue movies at most
    liked = broadcast_if_small(liked)
    seen = choices.join(liked.select("cluster", "movie_id", "place"), ["cluster", "movie_id"])
    seen = seen.groupBy("user_id").agg(F.collect_set("place").alias("seen"))
    lengths = F.broadcast(liked.groupBy("cluster").agg(F.max("place").alias("length")))
    none = F.array().cast("array<int>")
    open_places = (
        assigned.select("user_id", "cluster")
        .join(lengths, "cluster")
        .join(seen, "user_id", "left")
        .withColumn("seen", F.coalesce("seen", none))
        .withColumn("first", F.sequence(F.lit(1), F.least("length", F.size("seen") + n)))
        .select("user_id", "cluster", F.posexplode(F.slice(F.array_except("first", "seen"), 1, n)).alias("position", "place"))
    )
    return open_places.join(liked, ["cluster", "place"]).select(
        "user_id", (F.col("position") + 1).cast("int").alias("rank"), "movie_id", "num_likes"
    )


def distinctive_movies(choices: DataFrame, n: int = 10) -> DataFrame:
    """Per cluster the `n` movies whose part of its choices exceeds their part of all other clusters' choices most."""
    counted = choices.groupBy("cluster", "movie_id").agg(F.count("*").alias("chosen"))
    # one row per cluster
    totals = choices.groupBy("cluster").agg(F.count("*").alias("of_cluster"))
    totals = F.broadcast(totals.withColumn("of_all", F.sum("of_cluster").over(Window.partitionBy())))
    everywhere = F.sum("chosen").over(Window.partitionBy("movie_id"))
    others = F.coalesce(F.try_divide(F.col("everywhere") - F.col("chosen"), F.col("of_all") - F.col("of_cluster")), F.lit(0.0))
    order = Window.partitionBy("cluster").orderBy(F.desc(F.col("share") - F.col("share_others")), "movie_id")
    return (
        counted.withColumn("everywhere", everywhere)
        .join(totals, "cluster")
        .select("cluster", "movie_id", (F.col("chosen") / F.col("of_cluster")).alias("share"), others.alias("share_others"))
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
    )
