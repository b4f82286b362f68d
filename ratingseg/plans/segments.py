"""Segmentation jobs: features, standardisation, clustering and reports.

`prepare_features` builds the feature table once, drops users with a missing
feature, fits the scaler and writes the standardised table to the shared
checkpoint folder, cutting its lineage.  Every later pass (assignment,
silhouette, Lloyd rounds, MLlib fits, reports) reads that table instead of
re-running the join and aggregation over ratings, and survives a lost
executor by re-reading the files.

Jobs that need fixed centroids use reference centroids: the standardised
vectors of the k users with the smallest ids, cluster c being the (c+1)-th.
They make every downstream report deterministic and checkable.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.functions.storage import scratch_path
from ratingseg.operators import clustering, features, kmeans_fit, report
from ratingseg.operators.scaling import Z_COLUMNS, ScalerModel, fit_scaler, standardized_long
from ratingseg.sources.tables import read_core_tables, read_table, read_users

log = logging.getLogger(__name__)


@dataclass
class PreparedFeatures:
    features: DataFrame       # user_id + 27 raw features, every featured user
    scaled: DataFrame         # kept users: user_id, raw features and z_ columns (checkpointed)
    scaler: ScalerModel
    skipped: int              # users left out for a null feature


def store_features(feature_table: DataFrame, path: str | None = None) -> DataFrame:
    """The feature table written once as Parquet, with the ordered feature names beside it, and read back."""
    spark = feature_table.sparkSession
    path = path or scratch_path(spark, "user-features")
    feature_table.write.parquet(f"{path}/features")
    names = spark.range(1).select(F.posexplode(F.array(*map(F.lit, FEATURE_COLUMNS))).alias("position", "feature"))
    names.select((F.col("position") + 1).alias("position"), "feature").write.parquet(f"{path}/feature_names")
    return spark.read.schema(feature_table.schema).parquet(f"{path}/features")


def prepare_from_features(feature_table: DataFrame) -> PreparedFeatures:
    """Store the feature table, drop incomplete users, fit the scaler and standardise.

    The feature table is computed once; the skipped count,
    the scaler fit and every later pass read the stored files.
    """
    return prepare_stored(store_features(feature_table))


def prepare_stored(stored: DataFrame) -> PreparedFeatures:
    """The same for a feature table that is already stored."""
    skipped = features.incomplete_feature_count(stored)
    if skipped:
        log.info("left out %d users with a null feature", skipped)
    kept = features.complete_rows(stored, FEATURE_COLUMNS, "skip")
    scaler = fit_scaler(kept, FEATURE_COLUMNS)
    return PreparedFeatures(stored, scaler.transform(kept, keep_raw=True), scaler, skipped)


def prepare_features(spark: SparkSession, folder: str) -> PreparedFeatures:
    ratings, users, movies = read_core_tables(spark, folder)
    return prepare_from_features(features.build_user_features(ratings, users, movies))


def reference_assignment(prepared: PreparedFeatures, k: int, keep: list[str] | None = None) -> DataFrame:
    """Assignment of every kept user to the k reference centroids."""
    centers = clustering.reference_centers(prepared.scaled, k)
    return clustering.assign_clusters(prepared.scaled, centers, Z_COLUMNS, keep=keep)


# ------------------------------------------------------------ feature jobs

def build_user_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The stored feature table; its feature names lie beside it."""
    return store_features(features.build_user_features(*read_core_tables(spark, folder)), output)


def feature_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return features.feature_preview(features.build_user_features(*read_core_tables(spark, folder)), n)


def assemble_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Feature vectors of all complete users; the number of others is written to `skipped_users`."""
    path = output or scratch_path(spark, "user-features")
    table = build_user_features(spark, folder, path)
    skipped = features.incomplete_feature_count(table)
    spark.range(1).select(F.lit(skipped).cast("long").alias("num_skipped")).write.parquet(f"{path}/skipped_users")
    return features.assemble_features(table, "skip")


def standardize_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Standardised features; the fitted means and deviations are kept in `scaler` for scoring later users."""
    prepared = prepare_features(spark, folder)
    prepared.scaler.to_frame(spark).write.parquet(f"{output or scratch_path(spark, 'standardized')}/scaler")
    return standardized_long(prepared.scaled)


# ----------------------------------------------- reference-centroid jobs

def assign_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return reference_assignment(prepare_features(spark, folder), k)


def wssse(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    cost = clustering.wssse(reference_assignment(prepare_features(spark, folder), k))
    return spark.createDataFrame([(k, cost)], "k int, cost double")


def silhouette_score(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    assigned = reference_assignment(prepare_features(spark, folder), k, keep=Z_COLUMNS)
    n, value = clustering.silhouette_score(assigned)
    return spark.createDataFrame([(k, n, value)], "k int, num_clusters int, silhouette double")


def approx_silhouette(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Silhouette from per-cluster sums: linear in users, no pairwise distances."""
    assigned = reference_assignment(prepare_features(spark, folder), k, keep=Z_COLUMNS)
    _, value = clustering.silhouette_score(assigned)
    return spark.createDataFrame([(k, value)], "k int, silhouette_est double")


def silhouette_per_cluster(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    assigned = reference_assignment(prepare_features(spark, folder), k, keep=Z_COLUMNS)
    return clustering.silhouette_per_cluster(assigned)


def select_best_k(spark: SparkSession, folder: str, ks: tuple[int, ...] = (3, 5, 8)) -> DataFrame:
    prepared = prepare_features(spark, folder)
    rows = []
    for k in ks:
        assigned = reference_assignment(prepared, k, keep=Z_COLUMNS)
        stats = clustering.cluster_stats(assigned)
        n, value = clustering.silhouette_score(assigned, stats=stats)
        rows.append({"k": k, "num_clusters": n, "silhouette": value, "cost": float(stats.cost)})
    marked = clustering.mark_best(rows)
    return spark.createDataFrame(
        [(r["k"], r["num_clusters"], r["silhouette"], r["cost"], r["is_best"]) for r in marked],
        "k int, num_clusters int, silhouette double, cost double, is_best boolean",
    )


def cluster_members(spark: SparkSession, folder: str, k: int = 5, cluster: int = 0) -> DataFrame:
    return report.cluster_members(reference_assignment(prepare_features(spark, folder), k), cluster)


def _cluster_users(spark: SparkSession, folder: str, k: int) -> DataFrame:
    prepared = prepare_features(spark, folder)
    assigned = reference_assignment(prepared, k, keep=["avg_rating", "num_ratings"])
    return report.cluster_users(assigned, read_users(spark, folder))


def cluster_users(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return _cluster_users(spark, folder, k)


def cluster_sizes(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return report.cluster_sizes(reference_assignment(prepare_features(spark, folder), k))


def cluster_profile(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return report.cluster_profile(_cluster_users(spark, folder, k))


def top_occupations_by_cluster(spark: SparkSession, folder: str, k: int = 5, n: int = 5) -> DataFrame:
    return report.top_occupations_by_cluster(_cluster_users(spark, folder, k), n)


def cluster_centers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    assigned = reference_assignment(prepare_features(spark, folder), k, keep=FEATURE_COLUMNS + Z_COLUMNS)
    return report.cluster_centers(assigned)


def cluster_exemplars(spark: SparkSession, folder: str, k: int = 5, n: int = 3) -> DataFrame:
    return report.cluster_exemplars(reference_assignment(prepare_features(spark, folder), k), n)


# ------------------------------------------------------- Lloyd iterations

def kmeans_fixed_init(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Lloyd's k-means from the reference centroids; final assignment per user."""
    prepared = prepare_features(spark, folder)
    result = clustering.lloyd_kmeans(prepared.scaled, {k: clustering.reference_centers(prepared.scaled, k)})[k]
    return clustering.assign_clusters(prepared.scaled, result.centers)


def elbow_curve(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(2, 11))) -> DataFrame:
    """Cost of Lloyd's k-means from reference centroids for each k; all k share each pass."""
    prepared = prepare_features(spark, folder)
    scaled = prepared.scaled
    lowest = clustering.reference_centers(scaled, max(ks))
    initial = {k: lowest[:k] for k in ks}
    results = clustering.lloyd_kmeans(scaled, initial)
    costs = [
        clustering.assign_clusters(scaled, results[k].centers).agg(
            F.lit(k).alias("k"),
            F.coalesce(F.sum("distance"), F.lit(0.0)).alias("cost"),
            F.count_distinct("cluster").cast("int").alias("num_clusters"),
            F.lit(results[k].rounds).alias("rounds"),
        )
        for k in ks
    ]
    return reduce(DataFrame.unionByName, costs)


# ------------------------------------------------------------- MLlib fits

def kmeans_fit_job(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fit randomised k-means for one k; per cluster and feature, its center and size."""
    prepared = prepare_features(spark, folder)
    vectors = kmeans_fit.vector_input(prepared.scaled)
    model = kmeans_fit.kmeans_fit(vectors, k, seed)
    sizes = model.summary.clusterSizes
    rows = [
        (k, c, int(sizes[c]), FEATURE_COLUMNS[i], float(v), float(model.summary.trainingCost))
        for c, center in enumerate(model.clusterCenters())
        for i, v in enumerate(center)
    ]
    return spark.createDataFrame(
        rows, "k int, cluster int, num_users bigint, feature string, center_z double, training_cost double"
    )


def k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = (3, 5, 8)) -> DataFrame:
    prepared = prepare_features(spark, folder)
    return kmeans_fit.sweep_frame(spark, kmeans_fit.k_sweep(prepared.scaled, ks))


def kmeans_restarts(spark: SparkSession, folder: str, k: int = 5, seeds: tuple[int, ...] = (42, 43, 44, 45, 46)) -> DataFrame:
    prepared = prepare_features(spark, folder)
    results, best = kmeans_fit.kmeans_restarts(kmeans_fit.vector_input(prepared.scaled), k, seeds)
    best_cost = min(c for _, c in results)
    first_best = next(s for s, c in results if c == best_cost)
    rows = [(k, s, c, s == first_best) for s, c in results]
    return spark.createDataFrame(rows, "k int, seed int, cost double, is_best boolean")


def cluster_feature_contrast(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """How far each cluster's mean lies from all users' mean, per feature, to name segments."""
    assigned = reference_assignment(prepare_features(spark, folder), k, keep=FEATURE_COLUMNS + Z_COLUMNS)
    return report.cluster_feature_contrast(assigned)


def rating_drift_by_segment(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Ratings rows and mean rating per segment and month."""
    assigned = reference_assignment(prepare_features(spark, folder), k)
    return report.rating_drift(assigned, read_table(spark, folder, "ratings"))


def feature_list(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ordered features with their missing values, range and scaling; also written beside the stored feature table."""
    path = output or scratch_path(spark, "user-features")
    found = features.describe_features(build_user_features(spark, folder, path))
    found.write.parquet(f"{path}/feature_list")
    return spark.read.schema(found.schema).parquet(f"{path}/feature_list")
