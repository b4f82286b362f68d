"""The whole segmentation job and its persisted, resumable form.

segment_users: profile the tables, build and standardise features, fit
k-means for each candidate k over one checkpointed input, keep the best
silhouette, assign users and describe the segments.

write_user_segments persists the result (assignments partitioned by cluster,
per-k metrics, centers, the scaler and all reports) with overwrite semantics.
segment_report describes every segment of a saved run.
resume_segmentation continues a stopped run of the same data and parameters.
score_new_users applies a segmentation learned on earlier users to later ones.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS
from ratingseg.functions.storage import reliable_checkpoint, scratch_path
from ratingseg.operators import clustering, features, kmeans_fit, profile, report
from ratingseg.operators.scaling import Z_COLUMNS, ScalerModel, fit_scaler
from ratingseg.plans.segments import PreparedFeatures, prepare_from_features, prepare_stored
from ratingseg.sources.dataset import load_dataset
from ratingseg.sources.tables import read_core_tables

log = logging.getLogger(__name__)


@dataclass
class Segmentation:
    """Everything one segmentation run produces."""

    prepared: PreparedFeatures
    metrics: DataFrame                 # k, num_clusters, silhouette, cost, is_best
    best_k: int
    assignments: DataFrame             # user_id, k, cluster
    centers: DataFrame                 # cluster, feature, center_z
    reports: dict[str, DataFrame] = field(default_factory=dict)


def profile_reports(ratings: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The data set profile: counts, rating and gender distributions, top occupations."""
    return {
        "dataset_counts": profile.dataset_counts(ratings),
        "rating_distribution": profile.rating_distribution(ratings),
        "describe_rating": profile.describe_column(ratings, "rating"),
        "gender_distribution": profile.gender_distribution(users),
        "top_occupations": profile.top_occupations(users, 10),
    }


def centers_frame(spark: SparkSession, centers: list[list[float]]) -> DataFrame:
    rows = [(c, FEATURE_COLUMNS[i], float(v)) for c, center in enumerate(centers) for i, v in enumerate(center)]
    return spark.createDataFrame(rows, "cluster int, feature string, center_z double")


def segment_users(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    ks: tuple[int, ...] = (3, 5, 8),
    occupation_encoding: str = "index",
    seed: int = 42,
) -> Segmentation:
    spark = ratings.sparkSession
    table = features.build_user_features(ratings, users, movies, occupation_encoding)
    prepared = prepare_from_features(table)
    entries = kmeans_fit.k_sweep(prepared.scaled, ks, seed=seed)
    metrics = kmeans_fit.sweep_frame(spark, entries)
    chosen = [e for e in entries if e.is_best] or entries[:1]
    best = chosen[0]
    centers = kmeans_fit.model_centers(best.model)
    assigned = reliable_checkpoint(
        clustering.assign_clusters(prepared.scaled, centers, Z_COLUMNS, keep=["avg_rating", "num_ratings"])
    )
    members = report.cluster_users(assigned, users)
    reports = profile_reports(ratings, users)
    reports.update(
        {
            "cluster_sizes": report.cluster_sizes(assigned),
            "cluster_profile": report.cluster_profile(members),
            "top_occupations_by_cluster": report.top_occupations_by_cluster(members, 5),
        }
    )
    assignments = assigned.select("user_id", F.lit(best.k).cast("int").alias("k"), "cluster")
    return Segmentation(prepared, metrics, best.k, assignments, centers_frame(spark, centers), reports)


def segment_users_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The user assignments of a whole run, saved with its reports."""
    return write_user_segments_job(spark, folder, out)


def write_user_segments(segmentation: Segmentation, out: str) -> None:
    """Persist assignments (partitioned by cluster), metrics, centers, scaler and reports; overwrite on rerun."""
    spark = segmentation.assignments.sparkSession
    segmentation.assignments.write.mode("overwrite").partitionBy("cluster").parquet(f"{out}/assignments")
    segmentation.metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    segmentation.centers.write.mode("overwrite").parquet(f"{out}/centers")
    segmentation.prepared.scaler.to_frame(spark).write.mode("overwrite").parquet(f"{out}/scaler")
    for name, found in segmentation.reports.items():
        found.write.mode("overwrite").parquet(f"{out}/reports/{name}")


def read_user_segments(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/assignments").select("user_id", "k", F.col("cluster").cast("int").alias("cluster"))


def write_user_segments_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "user-segments")
    segmentation = segment_users(*read_core_tables(spark, folder))
    write_user_segments(segmentation, out)
    return read_user_segments(spark, out)


def segment_report(spark: SparkSession, out: str) -> DataFrame:
    """Every segment of the run saved in `out`: size, profile, top occupations and center; also saved there."""
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    chosen = read("assignments").agg(F.max("k")).first()[0]
    ranked = F.array_sort(F.collect_list(F.struct("rank", "occupation")))
    occupations = read("reports/top_occupations_by_cluster").groupBy("cluster").agg(ranked["occupation"].alias("top_occupations"))
    position = F.array_position(F.array(*map(F.lit, FEATURE_COLUMNS)), F.col("feature")).alias("position")
    ordered = F.array_sort(F.collect_list(F.struct(position, "center_z")))
    centers = read("centers").groupBy("cluster").agg(ordered["center_z"].alias("center"))
    found = (
        read("reports/cluster_profile")
        .join(occupations, "cluster")
        .join(centers, "cluster")
        .select(F.lit(chosen).cast("int").alias("k"), "cluster", "num_users", "avg_age", "pct_female", "avg_rating", "avg_num_ratings", "top_occupations", "center")
    )
    found.write.mode("overwrite").parquet(f"{out}/reports/segments")
    return read("reports/segments")


def segment_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "user-segments")
    write_user_segments(segment_users(*read_core_tables(spark, folder)), out)
    return segment_report(spark, out)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` was completed."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def run_key(tables: tuple[DataFrame, ...], ks: tuple[int, ...]) -> str:
    """Names a run by the number of clusters to try and the content of its tables, whatever their order of rows."""
    sums = [t.agg(F.count("*"), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)"))).first() for t in tables]
    return hashlib.sha256(repr((ks, [tuple(s) for s in sums])).encode()).hexdigest()[:16]


def resume_segmentation(
    spark: SparkSession,
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    state: str,
    ks: tuple[int, ...] = (3, 5, 8),
    max_fits: int | None = None,
) -> DataFrame | None:
    """Run or continue a segmentation whose steps are persisted under `state`.

    Completed steps (features, one fit per k, the final assignments) are read
    back; a step that was cut off is done again.  Other tables or another `ks`
    make a run of their own.  With `max_fits`, the run stops after so many new
    fits and returns None if some are still missing.
    """
    run = f"{state}/{run_key((ratings, users, movies), ks)}"
    features_path, assign_path = f"{run}/features", f"{run}/assignments"
    if is_written(spark, assign_path):
        return read_user_segments(spark, run)
    if not is_written(spark, features_path):
        features.build_user_features(ratings, users, movies).write.mode("overwrite").parquet(features_path)
    prepared = prepare_stored(spark.read.parquet(features_path))
    missing = [k for k in ks if not is_written(spark, f"{run}/fits/k={k}")]
    if missing:
        vectors = kmeans_fit.vector_input(prepared.scaled)
        for k in missing[:max_fits]:
            entry = kmeans_fit.k_sweep(prepared.scaled, (k,), vectors=vectors)[0]
            spark.createDataFrame(
                [(entry.silhouette, kmeans_fit.model_centers(entry.model))], "silhouette double, centers array<array<double>>"
            ).write.mode("overwrite").parquet(f"{run}/fits/k={k}")
        vectors.unpersist()
        if max_fits is not None and max_fits < len(missing):
            return None
    fits = [spark.read.parquet(f"{run}/fits/k={k}").first() for k in ks]
    marked = clustering.mark_best([{"k": k, **f.asDict()} for k, f in zip(ks, fits, strict=True)])
    best = next((e for e in marked if e["is_best"]), marked[0])
    assigned = clustering.assign_clusters(prepared.scaled, best["centers"])
    assigned.select("user_id", F.lit(best["k"]).cast("int").alias("k"), "cluster").write.mode("overwrite").partitionBy(
        "cluster"
    ).parquet(assign_path)
    return read_user_segments(spark, run)


def resume_segmentation_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """A run that stops after its features and first fit and is then continued."""
    state = state or scratch_path(spark, "segmentation-state")
    tables = read_core_tables(spark, folder)
    resume_segmentation(spark, *tables, state, max_fits=1)
    return resume_segmentation(spark, *tables, state)


def score_new_users(
    feature_table: DataFrame, ratings: DataFrame, cutoff: int = 1546300800, k: int = 5
) -> DataFrame:
    """Segment users whose first rating is at or after `cutoff` with a model of earlier users.

    The scaler and the reference centers come from earlier users only.
    """
    first = ratings.groupBy("user_id").agg(F.min("rated_at").alias("_first"))
    kept = features.complete_rows(feature_table).join(first, "user_id", "inner")
    kept = reliable_checkpoint(kept)
    train = kept.where(F.col("_first") < cutoff)
    scaler: ScalerModel = fit_scaler(train, FEATURE_COLUMNS)
    centers = clustering.reference_centers(scaler.transform(train, keep_raw=False), k)
    new = scaler.transform(kept.where(F.col("_first") >= cutoff), keep_raw=False)
    return clustering.assign_clusters(new, centers)


def score_new_users_job(spark: SparkSession, folder: str) -> DataFrame:
    ratings, users, movies = read_core_tables(spark, folder)
    return score_new_users(features.build_user_features(ratings, users, movies), ratings)


def run_segmentation(spark: SparkSession, data_path: str, ks: tuple[int, ...] = (3, 5, 8), out: str | None = None) -> Segmentation:
    """From a folder of text files: detect the layout, load, profile, featurise, segment and save everything in `out`."""
    data = load_dataset(spark, data_path)
    encoding = "code" if data.layout == "1m" else "index"
    result = segment_users(data.ratings, data.users, data.movies, ks, occupation_encoding=encoding)
    write_user_segments(result, out or scratch_path(spark, "user-segments"))
    log.info("layout %s: best k = %d", data.layout, result.best_k)
    return result
