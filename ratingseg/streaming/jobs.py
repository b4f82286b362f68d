"""Structured Streaming jobs over rating data arriving as files.

Each job reads its table folder as a file stream (new Parquet files are new
input), keeps its progress and operator state in a checkpoint folder, and
writes results so that a restart after a failure neither loses nor repeats
rows: file sinks are exactly-once by their own log, and foreachBatch writers
overwrite a folder named by the batch id, so a replayed batch rewrites the
same files.  `trigger_once=True` (the default used by the folder jobs)
processes what is available and stops; pass False to keep running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingseg.functions.expressions import utc_day
from ratingseg.functions.joins import broadcast_if_small
from ratingseg.functions.storage import scratch_path
from ratingseg.operators import clustering, features
from ratingseg.operators.catalog import movie_genre_flags
from ratingseg.operators.scaling import Z_COLUMNS, ScalerModel
from ratingseg.operators.upsert import RatingStore
from ratingseg.sources import lines
from ratingseg.sources.tables import RATING_LINES_SCHEMA, RATINGS_SCHEMA


@dataclass
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(f"{root}/output", f"{root}/checkpoint")


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of table `name` in `folder` as a stream, whether the table is a file, several files or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _latest_by_batch(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """Rows of the highest batch id per key, from folders written as batch=<id>."""
    stored = spark.read.schema(schema + ", batch bigint").parquet(path)
    latest = stored.groupBy(*key).agg(F.max(F.struct("batch", *[c for c in stored.columns if c not in key and c != "batch"])).alias("_r"))
    return latest.select(*key, "_r.*").drop("batch")


# ------------------------------------------------------------ rating lines

def stream_ingest_rating_lines(
    spark: SparkSession, source: str, paths: StreamPaths, trigger_once: bool = True
) -> StreamingQuery:
    """Parse rating lines as they arrive: accepted rows to `typed`, rejected to `quarantine`."""
    parsed = lines.parse_rating_lines(read_table_stream(spark, source, "rating_lines", RATING_LINES_SCHEMA), keep_line=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where("accepted").drop("accepted", "line").write.mode("overwrite").parquet(
            f"{paths.output}/typed/batch={batch_id}"
        )
        lines.rejected_lines(batch).write.mode("overwrite").parquet(f"{paths.output}/quarantine/batch={batch_id}")
        batch.unpersist()

    return _run(parsed.writeStream.foreachBatch(write), paths.checkpoint, trigger_once)


def read_ingested_rating_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    typed = spark.read.schema("line_no bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint").parquet(
        f"{paths.output}/typed"
    )
    rejected = spark.read.schema("line_no bigint").parquet(f"{paths.output}/quarantine")
    columns = ["line_no", "user_id", "movie_id", "rating", "rated_at", "accepted"]
    return typed.withColumn("accepted", F.lit(True)).select(*columns).unionByName(
        rejected.select(
            "line_no",
            F.lit(None).cast("bigint").alias("user_id"),
            F.lit(None).cast("bigint").alias("movie_id"),
            F.lit(None).cast("double").alias("rating"),
            F.lit(None).cast("bigint").alias("rated_at"),
            F.lit(False).alias("accepted"),
        )
    )


# ------------------------------------------------------- per-user statistics

USER_STATS_SCHEMA = "user_id bigint, num_ratings double, avg_rating double, std_rating double, min_rating double, max_rating double"


def stream_user_rating_stats(spark: SparkSession, source: str, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Running per-user rating statistics; each batch writes the users it changed."""
    ratings = read_table_stream(spark, source, "ratings", RATINGS_SCHEMA)
    stats = ratings.groupBy("user_id").agg(*features.rating_stat_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    return _run(stats.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint, trigger_once)


def read_user_rating_stats(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_by_batch(spark, paths.output, ["user_id"], USER_STATS_SCHEMA)


# ------------------------------------------------------------------ dedup

def stream_dedup_ratings(spark: SparkSession, source: str, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Pass each distinct ratings row once, however far apart its repeats arrive.

    The state holds every distinct row, so it is kept on disk (RocksDB) instead
    of in executor memory, unless the session names a state store of its own.
    """
    ratings = read_table_stream(spark, source, "ratings", RATINGS_SCHEMA)
    distinct = ratings.dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])
    writer = distinct.writeStream.format("parquet").option("path", paths.output)
    if STATE_STORE in spark.conf.getAll:
        return _run(writer, paths.checkpoint, trigger_once)
    # a query keeps the settings it started with
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _run(writer, paths.checkpoint, trigger_once)
    finally:
        spark.conf.unset(STATE_STORE)


# ------------------------------------------------------------ daily counts

DAILY_SCHEMA = "day date, user_id bigint, num_rows bigint"


def stream_daily_rating_counts(spark: SparkSession, source: str, paths: StreamPaths, trigger_once: bool = True) -> StreamingQuery:
    """Running per-(day, user) row counts; no row is dropped for lateness."""
    ratings = read_table_stream(spark, source, "ratings", RATINGS_SCHEMA)
    per_user_day = ratings.groupBy(utc_day(F.col("rated_at")).alias("day"), "user_id").agg(F.count(F.lit(1)).alias("num_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    return _run(per_user_day.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint, trigger_once)


def read_daily_rating_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per day: rows and distinct raters, from the latest count of each (day, user)."""
    latest = _latest_by_batch(spark, paths.output, ["day", "user_id"], DAILY_SCHEMA)
    return latest.groupBy("day").agg(F.sum("num_rows").alias("num_rows"), F.count(F.lit(1)).alias("num_users"))


# ------------------------------------------------------ watermarked hourly

def stream_watermarked_hourly_counts(
    spark: SparkSession, source: str, paths: StreamPaths, delay: str = "2 hours", trigger_once: bool = True
) -> StreamingQuery:
    """Hourly rows and estimated distinct raters; rows behind the watermark are dropped.

    Windows are emitted once the watermark passes their end (append mode),
    so the state holds only the open hours.
    """
    ratings = read_table_stream(spark, source, "ratings", RATINGS_SCHEMA).withColumn(
        "event_time", F.timestamp_seconds("rated_at")
    )
    hourly = (
        ratings.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("num_rows"), F.approx_count_distinct("user_id").alias("num_users_est"))
        .select(F.col("w.start").alias("hour_start"), "num_rows", "num_users_est")
    )
    return _run(
        hourly.writeStream.format("parquet").outputMode("append").option("path", paths.output),
        paths.checkpoint,
        trigger_once,
    )


# ----------------------------------------------------------------- upsert

def stream_upsert_ratings(spark: SparkSession, source: str, store: RatingStore, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Merge each batch of streamed ratings into the latest-rating store."""
    ratings = read_table_stream(spark, source, "ratings", RATINGS_SCHEMA)
    return _run(ratings.writeStream.foreachBatch(lambda b, i: store.merge(b, i)), checkpoint, trigger_once)


# ----------------------------------------------------- segment assignment

ASSIGNMENT_SCHEMA = "user_id bigint, cluster int, distance double"


def stream_segment_assignment(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    users: DataFrame,
    scaler: ScalerModel,
    centers: list[list[float]],
    paths: StreamPaths,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep each user's segment current against fixed centers as ratings arrive.

    Ratings are joined with the static genre flags (a stream-static join),
    aggregated per user in update mode, and every batch of changed users is
    completed with demographics, standardised with the fixed scaler and
    assigned to the nearest center.
    """
    flags = broadcast_if_small(movie_genre_flags(movies), rows=movies.count())
    ratings = read_table_stream(spark, source, "ratings", RATINGS_SCHEMA)
    rated = ratings.join(flags, "movie_id", "left")
    profile = features.user_rating_profile(rated)
    demo = features.demographic_features(users)

    def write(batch: DataFrame, batch_id: int) -> None:
        complete = features.complete_rows(batch.join(demo, "user_id", "inner"))
        scaled = scaler.transform(complete, keep_raw=False)
        clustering.assign_clusters(scaled, centers, Z_COLUMNS).write.mode("overwrite").parquet(
            f"{paths.output}/batch={batch_id}"
        )

    return _run(profile.writeStream.outputMode("update").foreachBatch(write), paths.checkpoint, trigger_once)


def read_segment_assignment(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_by_batch(spark, paths.output, ["user_id"], ASSIGNMENT_SCHEMA)


def new_paths(spark: SparkSession, label: str) -> StreamPaths:
    return StreamPaths.under(scratch_path(spark, label))
