"""Readers for headerless delimited text: the tab/pipe layout and the '::' layout.

Schemas are declared, never inferred, and every field is nullable.  By default
the readers are permissive (an unparseable field becomes null); pass
mode="FAILFAST" to raise instead, or "DROPMALFORMED" to drop such lines.
Quoting is off: a double quote is ordinary text in these files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.sources.lines import genre_flags_from_text
from ratingseg.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, USERS_SCHEMA

NO_QUOTE = ""


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str,
    encoding: str = "UTF-8",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Headerless delimited text with a declared schema.

    `sep` may be several characters long (for example '::').  Lines with
    more fields than the schema keep the leading ones; shorter lines get
    nulls.  Empty fields read as null.
    """
    return spark.read.csv(
        path,
        schema=schema,
        sep=sep,
        header=False,
        encoding=encoding,
        quote=NO_QUOTE,
        mode=mode,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        enforceSchema=True,
    )


def read_ratings_tsv(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Tab-separated `user_id, movie_id, rating, rated_at` lines."""
    return read_delimited(spark, path, RATINGS_SCHEMA, "\t", mode=mode)


def read_users_pipe(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Pipe-separated `user_id, age, gender, occupation, zip_code` lines; zip codes stay text."""
    return read_delimited(spark, path, USERS_SCHEMA, "|", mode=mode)


def read_movies_flags(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", mode: str = "PERMISSIVE"
) -> DataFrame:
    """Pipe-separated movie file: five text fields, then one integer flag per genre."""
    return read_delimited(spark, path, MOVIES_SCHEMA, "|", encoding=encoding, mode=mode)


def read_multichar_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = "::",
    encoding: str = "UTF-8",
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Lines split on a multi-character separator into the named, typed columns.

    Extra fields are ignored; a field that does not fit its type is null in
    permissive mode.
    """
    return read_delimited(spark, path, schema, sep, encoding=encoding, mode=mode)


def read_ratings_dat(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """'::' ratings, typed like the tab-separated ones."""
    return read_multichar_delimited(spark, path, RATINGS_SCHEMA, mode=mode)


def read_users_dat(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """'::' users: gender comes before age, and occupation is an integer code.

    Columns are returned in the same order as the pipe layout.
    """
    raw = read_multichar_delimited(
        spark,
        path,
        "user_id bigint, gender string, age int, occupation int, zip_code string",
        mode=mode,
    )
    return raw.select("user_id", "age", "gender", "occupation", "zip_code")


def read_movies_dat(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", mode: str = "PERMISSIVE"
) -> DataFrame:
    """'::' movies; the pipe-joined genre text becomes the 19 genre flags."""
    raw = read_multichar_delimited(
        spark, path, "movie_id bigint, title string, genres string", encoding=encoding, mode=mode
    )
    return raw.select("movie_id", "title", *genre_flags_from_text(F.col("genres")))

