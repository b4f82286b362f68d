"""Descriptions of the segments: members, sizes, profiles, top occupations,
centers and typical members.

All reports start from an assignment table (user_id, cluster, ...) which has
one row per user.  Joins to features and demographics are on user_id, where
both sides are already keyed per user.  Top-n-per-cluster reports filter a
row_number window, which Spark turns into a per-partition group limit before
the shuffle, so a large cluster never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.functions.expressions import exact_mean, gender_flag, round_half_away, utc_day
from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.operators.catalog import usable_users
from ratingseg.operators.scaling import z_name


def cluster_members(assigned: DataFrame, cluster: int) -> DataFrame:
    """user_id and cluster of the members of one cluster."""
    return assigned.where(F.col("cluster") == cluster).select("user_id", "cluster")


def cluster_users(assigned: DataFrame, users: DataFrame) -> DataFrame:
    """Each assigned user with its avg_rating, num_ratings and stored demographics."""
    demo = usable_users(users).select("user_id", "age", "gender", "occupation", "zip_code")
    return (
        assigned.select("user_id", "cluster", "avg_rating", "num_ratings")
        .join(demo, "user_id", "left")
        .select("user_id", "cluster", "avg_rating", "num_ratings", "age", "gender", "occupation", "zip_code")
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Users per non-empty cluster, by cluster."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("num_users")).orderBy("cluster")


def cluster_profile(members: DataFrame) -> DataFrame:
    """Per cluster: users, mean age, % women, mean user mean rating, mean rating count.

    Means are exact decimals rounded half away from zero (1, 1, 3 and 1
    places); null ages are ignored and a null gender counts as not female.
    """
    female = gender_flag(F.col("gender"))
    agg = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.sum(F.col("age").cast("decimal(20,0)")).alias("_age_sum"),
        F.count("age").alias("_age_n"),
        F.sum(female.cast("decimal(20,0)")).alias("_f_sum"),
        F.sum(F.col("avg_rating").cast("decimal(38,17)")).alias("_r_sum"),
        F.count("avg_rating").alias("_r_n"),
        F.sum(F.col("num_ratings").cast("decimal(30,0)")).alias("_c_sum"),
        F.count("num_ratings").alias("_c_n"),
    )
    return agg.select(
        "cluster",
        "num_users",
        round_half_away(exact_mean(F.col("_age_sum"), F.col("_age_n")), 1).alias("avg_age"),
        round_half_away(exact_mean(F.col("_f_sum") * 100, F.col("num_users")), 1).alias("pct_female"),
        round_half_away(exact_mean(F.col("_r_sum"), F.col("_r_n")), 3).alias("avg_rating"),
        round_half_away(exact_mean(F.col("_c_sum"), F.col("_c_n")), 1).alias("avg_num_ratings"),
    ).orderBy("cluster")


def top_occupations_by_cluster(members: DataFrame, n: int = 5) -> DataFrame:
    """Per cluster, the n most frequent occupations (ties by text, null last) with their rank."""
    counted = members.groupBy("cluster", "occupation").agg(F.count(F.lit(1)).alias("num_users"))
    w = Window.partitionBy("cluster").orderBy(F.col("num_users").desc(), F.col("occupation").asc_nulls_last())
    return (
        counted.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("cluster", "rank", "occupation", "num_users")
    )


def cluster_centers(assigned: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per cluster and feature, the members' mean z value and mean raw value.

    `assigned` carries both the raw feature columns and their z_ columns.
    """
    means = assigned.groupBy("cluster").agg(
        *[F.avg(z_name(c)).alias(f"_z{i}") for i, c in enumerate(columns)],
        *[F.avg(c).alias(f"_r{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"_z{i}").alias("center_z"), F.col(f"_r{i}").alias("center_raw"))
            for i, c in enumerate(columns)
        ]
    )
    return means.select("cluster", F.inline(entries))


def cluster_exemplars(assigned: DataFrame, n: int = 3) -> DataFrame:
    """Per cluster, the n members nearest to its center (ties by user_id) with a 1-based rank."""
    w = Window.partitionBy("cluster").orderBy(F.col("distance").asc(), F.col("user_id").asc())
    return (
        assigned.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("cluster", "rank", "user_id", "distance")
    )


def cluster_feature_contrast(assigned: DataFrame) -> DataFrame:
    """Per cluster and feature: mean of its members and of all users, and the difference in standardised units.

    `assigned` has cluster, the raw features and their z columns.
    """
    columns = FEATURE_COLUMNS + [z_name(c) for c in FEATURE_COLUMNS]
    # one row per cluster, then per feature
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in columns])
    long = sums.select(
        "cluster", "n", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("raw"), F.col(z_name(c)).alias("z")) for c in FEATURE_COLUMNS])).alias("f")
    ).select("cluster", "n", "f.*")
    everyone = Window.partitionBy("feature")
    users = F.sum("n").over(everyone)
    return long.select(
        "cluster",
        "feature",
        (F.col("raw") / F.col("n")).alias("cluster_mean"),
        (F.sum("raw").over(everyone) / users).alias("overall_mean"),
        (F.col("z") / F.col("n") - F.sum("z").over(everyone) / users).alias("contrast"),
    )


def rating_drift(assigned: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows and mean rating per cluster and UTC month.

    Ratings are summed per user and month first, so a very active user is a
    few rows in the join.
    """
    month = F.date_format(utc_day(F.col("rated_at")), "yyyy-MM").alias("month")
    monthly = ratings.groupBy("user_id", month).agg(
        F.count("*").alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total")
    )
    return (
        monthly.join(assigned.select("user_id", "cluster"), "user_id")
        .groupBy("cluster", "month")
        .agg(F.sum("n").alias("num_rows"), F.try_divide(F.sum("total"), F.sum("rated")).alias("avg_rating"))
    )
