"""Ingestion of the '::' line tables into typed tables plus quarantines.

Every line is parsed once (a narrow projection, no shuffle); accepted rows
go to a typed table and rejected lines, with their number and text, to a
quarantine.  The jobs return the parse result read back from what they
wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.storage import scratch_path
from ratingseg.operators import activity, features
from ratingseg.sources import lines
from ratingseg.sources.tables import read_table

RATING_RESULT = ["line_no", "user_id", "movie_id", "rating", "rated_at", "accepted"]
USER_RESULT = ["line_no", "user_id", "gender", "age", "occupation", "zip_code", "accepted"]


def _write_split(parsed: DataFrame, out: str) -> str:
    """One pass over the lines: accepted rows land in out/status=typed, rejected lines in out/status=quarantine.

    Typed rows carry no line text; quarantined rows carry only line_no and
    the text.  Returns the DDL schema of the written rows.
    """
    status = F.when(F.col("accepted"), F.lit("typed")).otherwise(F.lit("quarantine"))
    typed_cols = [c for c in parsed.columns if c not in ("accepted", "line", "line_no")]
    row = parsed.select(
        "line_no",
        *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in typed_cols],
        F.when(~F.col("accepted"), F.col("line")).alias("line"),
        status.alias("status"),
    )
    row.write.mode("overwrite").partitionBy("status").parquet(out)
    return ", ".join(f"`{c}` {t}" for c, t in row.dtypes)


def _read_split(spark: SparkSession, out: str, schema: str, columns: list[str]) -> DataFrame:
    """The parse result read back from the typed rows and the quarantine."""
    stored = spark.read.schema(schema).parquet(out)
    return stored.select(*[c for c in columns if c != "accepted"], (F.col("status") == "typed").alias("accepted"))


def ingest_rating_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    parsed = lines.parse_rating_lines(read_table(spark, folder, "rating_lines"), keep_line=True)
    out = out or scratch_path(spark, "rating-lines")
    return _read_split(spark, out, _write_split(parsed, out), RATING_RESULT)


def ingest_user_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    parsed = lines.parse_user_lines(read_table(spark, folder, "user_lines"), keep_line=True)
    out = out or scratch_path(spark, "user-lines")
    return _read_split(spark, out, _write_split(parsed, out), USER_RESULT)


def ingest_movie_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    parsed = lines.parse_movie_lines(read_table(spark, folder, "movie_lines"), keep_line=True)
    columns = [c for c in parsed.columns if c != "line"]
    out = out or scratch_path(spark, "movie-lines")
    return _read_split(spark, out, _write_split(parsed, out), columns)


def parsed_coloncolon_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted (ratings, users, movies) of the '::' line tables."""
    ratings = lines.accepted_rows(lines.parse_rating_lines(read_table(spark, folder, "rating_lines")))
    users = lines.accepted_rows(lines.parse_user_lines(read_table(spark, folder, "user_lines")))
    movies = lines.accepted_rows(lines.parse_movie_lines(read_table(spark, folder, "movie_lines")))
    return ratings, users, movies


def build_user_features_coloncolon(spark: SparkSession, folder: str) -> DataFrame:
    """The 27-feature table from the '::' tables: age bracket and occupation code used directly."""
    ratings, users, movies = parsed_coloncolon_tables(spark, folder)
    return features.build_user_features(ratings, users, movies, occupation_encoding="code")


def age_bracket_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    ratings, users, _ = parsed_coloncolon_tables(spark, folder)
    return activity.age_bracket_rating_stats(ratings, users)


def check_data_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every line of the '::' tables from which reading would lose something, with its file and reason.

    The number of all and of faulty lines per file is written to `counts`.
    """
    out = out or scratch_path(spark, "line-faults")
    tables = {"ratings.dat": "rating_lines", "users.dat": "user_lines", "movies.dat": "movie_lines"}
    checked = [lines.line_faults(read_table(spark, folder, table), file) for file, table in tables.items()]
    counts = [c.agg(F.count("*").alias("num_lines"), F.count("reason").alias("num_faulty")).select(F.lit(f).alias("file"), "*") for f, c in zip(tables, checked)]
    reduce(DataFrame.unionByName, counts).write.mode("overwrite").parquet(f"{out}/counts")
    faulty = reduce(DataFrame.unionByName, checked).where("reason is not null")
    faulty.write.mode("overwrite").parquet(f"{out}/faults")
    return spark.read.schema(faulty.schema).parquet(f"{out}/faults")
