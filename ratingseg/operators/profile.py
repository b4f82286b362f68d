"""Profile reports of the raw tables: counts, distributions, top values.

Each report is one aggregation; ordered reports sort only the aggregated
result, and top-n reports use orderBy + limit, which Spark executes as a
per-partition top-n followed by a merge of n rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dataset_counts(ratings: DataFrame) -> DataFrame:
    """Distinct users, distinct movies (a null id counting as one value) and rows, from ratings alone."""
    return ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        (
            F.count_distinct("movie_id")
            + F.coalesce(F.max(F.when(F.col("movie_id").isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))
        ).cast("bigint").alias("n_movies"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, null its own value, ascending with null first."""
    return (
        ratings.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .orderBy(F.col("rating").asc_nulls_first())
    )


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a numeric column, as numbers."""
    c = F.col(column)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def gender_distribution(users: DataFrame) -> DataFrame:
    """Users records per exact gender text, null first."""
    return (
        users.groupBy("gender")
        .agg(F.count(F.lit(1)).alias("num_users"))
        .orderBy(F.col("gender").asc_nulls_first())
    )


def top_values(df: DataFrame, column: str, n: int, count_name: str) -> DataFrame:
    """The n most frequent values of a column with a 1-based rank.

    Ties go to the lower value in code-point order, null after all text.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(column).asc_nulls_last()]
    top = counted.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, count_name
    )


def top_occupations(users: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent occupation texts among users records."""
    return top_values(users, "occupation", n, "num_users")
