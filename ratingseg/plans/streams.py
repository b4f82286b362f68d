"""Folder-level runs of the streaming jobs: process the folder's files, then read the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingseg.functions.storage import scratch_path
from ratingseg.operators import clustering
from ratingseg.operators.upsert import RatingStore
from ratingseg.plans.segments import prepare_features
from ratingseg.sources.tables import read_movies, read_users
from ratingseg.streaming import jobs


def stream_ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    paths = jobs.new_paths(spark, "stream-rating-lines")
    jobs.stream_ingest_rating_lines(spark, folder, paths)
    return jobs.read_ingested_rating_lines(spark, paths)


def stream_user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    paths = jobs.new_paths(spark, "stream-user-stats")
    jobs.stream_user_rating_stats(spark, folder, paths)
    return jobs.read_user_rating_stats(spark, paths)


def stream_dedup_ratings(spark: SparkSession, folder: str) -> DataFrame:
    paths = jobs.new_paths(spark, "stream-dedup")
    jobs.stream_dedup_ratings(spark, folder, paths)
    return spark.read.schema(jobs.RATINGS_SCHEMA).parquet(paths.output)


def stream_daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = jobs.new_paths(spark, "stream-daily")
    jobs.stream_daily_rating_counts(spark, folder, paths)
    return jobs.read_daily_rating_counts(spark, paths)


def stream_watermarked_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    paths = jobs.new_paths(spark, "stream-hourly")
    jobs.stream_watermarked_hourly_counts(spark, folder, paths)
    return spark.read.schema("hour_start timestamp, num_rows bigint, num_users_est bigint").parquet(paths.output)


def stream_upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "stream-upsert")
    store = RatingStore(spark, f"{root}/table")
    jobs.stream_upsert_ratings(spark, folder, store, f"{root}/checkpoint")
    return store.read()


def stream_segment_assignment(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Learn the scaler and reference centers from the stored tables, then stream the ratings."""
    prepared = prepare_features(spark, folder)
    centers = clustering.reference_centers(prepared.scaled, k)
    paths = jobs.new_paths(spark, "stream-segments")
    jobs.stream_segment_assignment(
        spark, folder, read_movies(spark, folder), read_users(spark, folder), prepared.scaler, centers, paths
    )
    return jobs.read_segment_assignment(spark, paths)
