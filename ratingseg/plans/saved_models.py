"""Segmentations that are saved, brought up to date and used for other users.

A saved run holds all that a later job needs: per-user sums of ratings, the
numbers given to occupations, the scaler, the centroids and the assignments.
Each run is a folder of its own, and a marker is written when it is complete,
so a job that fails half-way never mixes two runs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.functions.storage import scratch_path
from ratingseg.operators import clustering, features
from ratingseg.operators.catalog import usable_users
from ratingseg.operators.quality import quarantine_ratings
from ratingseg.operators.rating_sums import features_from_sums, merge_sums, rating_sums
from ratingseg.operators.scaling import ScalerModel, fit_scaler
from ratingseg.sources.tables import read_core_tables

CUTOFF = 1546300800  # 2019-01-01 UTC


class Run:
    """One saved run below `root`: the latest complete one, or a new one to write."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark, self.root = spark, root.rstrip("/")
        if new:
            self.name = uuid.uuid4().hex[:12]
        else:
            self.name = spark.read.parquet(f"{self.root}/complete").orderBy(F.desc("saved_at")).first()["run"]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self.name}/{table}")

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """`rows` written once and read back."""
        rows.write.parquet(f"{self.root}/{self.name}/{table}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.root}/{self.name}/{table}")

    def complete(self) -> None:
        """From now on, later jobs read this run."""
        marker = self.spark.createDataFrame([(time.time_ns(), self.name)], "saved_at bigint, run string")
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/complete")

    def centers(self) -> list[list[float]]:
        return [r["center"] for r in self.read("centers").orderBy("cluster").collect()]


def assign(run: Run, table: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cluster and distance of every complete user of a feature table, by the model of `run`."""
    scaler, centers = ScalerModel.from_frame(run.read("scaler")), run.centers()
    scaled = scaler.transform(features.complete_rows(table))
    if not centers:
        kept = [F.lit(None).cast(scaled.schema[c].dataType).alias(c) for c in keep or []]
        return scaled.where("false").select("user_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), *kept)
    return clustering.assign_clusters(scaled, centers, keep=keep)


def save_segmentation(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, root: str, k: int = 5, max_rounds: int = 0
) -> Run:
    """Segment the users and save the run below `root`.

    Centroids start at the k users with the smallest ids and move for
    `max_rounds` rounds of k-means at most.
    """
    spark = ratings.sparkSession
    run = Run(spark, root, new=True)
    labels = run.save("occupations", features.occupation_labels(usable_users(users))[0])
    sums = run.save("rating_sums", rating_sums(ratings, movies))
    table = run.save("features", features_from_sums(sums, features.demographic_features(users, labels=labels)))
    kept = features.complete_rows(table)
    scaler = fit_scaler(kept, FEATURE_COLUMNS)
    run.save("scaler", scaler.to_frame(spark))
    scaled = scaler.transform(kept)
    centers = clustering.reference_centers(scaled, k)
    if max_rounds and centers:
        centers = clustering.lloyd_kmeans(scaled, {k: centers}, max_rounds=max_rounds)[k].centers
    run.save("centers", spark.createDataFrame(list(enumerate(centers)), "cluster int, center array<double>"))
    run.save("assignments", assign(run, table))
    run.complete()
    return run


def refresh_segmentation(later: DataFrame, users: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Add later ratings to the run saved below `root` and return every user's old and new cluster.

    Only the saved sums and the later ratings are read.  Scaling and centroids
    stay as they are.  The result is saved as a run of its own, with the
    number of users per old and new cluster in `moves`, so the next refresh
    starts there.
    """
    spark = later.sparkSession
    old, new = Run(spark, root), Run(spark, root, new=True)
    labels = new.save("occupations", old.read("occupations"))
    for name in ("scaler", "centers"):
        new.save(name, old.read(name))
    sums = new.save("rating_sums", merge_sums(old.read("rating_sums"), rating_sums(later, movies)))
    table = new.save("features", features_from_sums(sums, features.demographic_features(users, labels=labels)))
    assigned = new.save("assignments", assign(new, table))
    before = old.read("assignments").select("user_id", F.col("cluster").alias("old_cluster"))
    changes = new.save("changes", assigned.join(before, "user_id", "left").select("user_id", "old_cluster", "cluster", "distance"))
    new.save("moves", changes.groupBy("old_cluster", "cluster").agg(F.count("*").alias("num_users")))
    new.complete()
    return changes


def score_users(ratings: DataFrame, users: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Occupation number, cluster and distance of other users by the run saved below `root`.

    Nothing but the saved model decides about a user, so other users in the
    same tables make no difference.  An unknown occupation gets the number of
    saved ones.
    """
    run = Run(ratings.sparkSession, root)
    demographics = features.demographic_features(users, labels=run.read("occupations"))
    table = features_from_sums(rating_sums(ratings, movies), demographics)
    return assign(run, table, keep=["occupation_idx"]).select("user_id", "occupation_idx", "cluster", "distance")


def refresh_segments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A run over the ratings before 2019, brought up to date with all later ones."""
    out = out or scratch_path(spark, "segment-runs")
    ratings, users, movies = read_core_tables(spark, folder)
    save_segmentation(ratings.where(F.col("rated_at") < CUTOFF), users, movies, out)
    return refresh_segmentation(ratings.where(F.col("rated_at") >= CUTOFF), users, movies, out)


def clean_and_segment(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Segments learned from clean ratings, and whose segment the other ratings would have changed.

    Of valid ratings, the latest per user and movie is clean.  Per user of the
    clean run: `cluster`, `raw_cluster` (the same model applied to all
    ratings) and `num_removed`.  Clean ratings, removed rows with their reason
    and users per pair of clusters are written beside the saved run.
    """
    out = out or scratch_path(spark, "clean-segments")
    ratings, users, movies = read_core_tables(spark, folder)
    checked = quarantine_ratings(ratings, users, movies)
    latest = Window.partitionBy("user_id", "movie_id").orderBy(F.desc("rated_at"), F.desc("rating"))
    valid = checked.where("reason is null").withColumn("reason", F.when(F.row_number().over(latest) > 1, "superseded"))
    valid.unionByName(checked.where("reason is not null")).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    clean, removed = checked.where("reason is null").drop("reason"), checked.where("reason is not null")
    clean.write.parquet(f"{out}/clean_ratings")
    removed.write.parquet(f"{out}/removed_ratings")
    clean = spark.read.schema(clean.schema).parquet(f"{out}/clean_ratings")
    run = save_segmentation(clean, users, movies, out, k, max_rounds=20)
    # users without removed rows keep their sums, and with them their cluster
    sums = merge_removed(run.read("rating_sums"), ratings, removed, movies)
    demographics = features.demographic_features(users, labels=run.read("occupations"))
    raw = assign(run, features_from_sums(sums, demographics)).select("user_id", F.col("cluster").alias("raw_cluster"))
    counts = removed.groupBy("user_id").agg(F.count("*").alias("num_removed"))
    compared = run.save(
        "compared",
        run.read("assignments")
        .join(raw, "user_id", "left")
        .join(counts, "user_id", "left")
        .select("user_id", "cluster", "raw_cluster", F.coalesce("num_removed", F.lit(0)).alias("num_removed")),
    )
    run.save("moves", compared.groupBy("raw_cluster", "cluster").agg(F.count("*").alias("num_users")))
    return compared


def merge_removed(clean: DataFrame, ratings: DataFrame, removed: DataFrame, movies: DataFrame) -> DataFrame:
    """Sums over all ratings: those of `clean` for users without removed rows, new ones for the others."""
    changed = removed.select("user_id").distinct()
    return clean.join(changed, "user_id", "left_anti").unionByName(rating_sums(ratings.join(changed, "user_id", "left_semi"), movies))
