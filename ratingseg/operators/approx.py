"""Approximate reports with bounded error, for tables too large to count exactly.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both built into Spark.  Heavy hitters use a Misra-Gries summary per
partition: each partition keeps at most `capacity` counters while streaming
its Arrow batches, so memory is bounded whatever the skew, and the summaries
are merged by a small shuffle.  A counter underestimates its item by at most
n / (capacity + 1) rows, so the merged error is at most N / (capacity + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_dataset_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users and non-null movies, and the exact row count."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("n_movies_est"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def approx_quantiles(df: DataFrame, column: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """One row per q: a value of the data whose rank is within 1/accuracy of q * count."""
    values = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(qs), accuracy).alias("_v")
    )
    return values.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "value"
    )


def approx_user_distinct_movies(ratings: DataFrame) -> DataFrame:
    """Per user, the number of distinct non-null movies rated.

    Counted exactly: most users rate few movies, so their ids take less room
    than a sketch, and the count splits by (user, movie).
    """
    return ratings.groupBy("user_id").agg(F.count_distinct("movie_id").cast("double").alias("movies_est"))


def _misra_gries(column: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype("int64"), "count": counters.values.astype("int64")})
        total = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [seen]})
        yield pd.concat([out.astype({"item": "Int64"}), total], ignore_index=True)

    return summarise


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Items of `column` holding at least `support` of the non-null rows, with estimated counts.

    Every item at or above `support` is returned, and an item below
    support - 1 / (capacity + 1) never is; estimates are low by at most
    N / (capacity + 1).
    """
    summaries = df.select(column).where(F.col(column).isNotNull()).mapInPandas(_misra_gries(column, capacity), "item long, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est")).persist()
    total = merged.where(F.col("item").isNull()).select("est").first()
    n = int(total["est"]) if total and total["est"] is not None else 0
    threshold = (support - 1.0 / (capacity + 1)) * n
    return merged.where(F.col("item").isNotNull() & (F.col("est") >= threshold)).select(
        F.col("item").alias(column), F.col("est").cast("double").alias("est_rows")
    )
