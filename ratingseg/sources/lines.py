"""Parsing of the '::' text layout.

Each line is stripped of surrounding white space and split on '::'; extra
fields are ignored.  Unreadable lines are not dropped: every input line gives
one output row with an `accepted` flag, so a caller can write accepted rows to
a typed table and the rest to a quarantine.  All parsing is built-in string
and regex expressions (no Python on the executors) and, being row-local,
needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.expressions import parse_double, parse_int, parse_long, strip_ws
from ratingseg.functions.genres import COLONCOLON_GENRE_LABELS, GENRES

FIELD_SEPARATOR = "::"


def _fields(line: Column) -> Column:
    return F.split(strip_ws(line), FIELD_SEPARATOR, -1)


def _field(fields: Column, i: int) -> Column:
    """0-based field, null when the line is shorter."""
    return F.get(fields, i)


def parse_rating_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """`UserID::MovieID::Rating::Timestamp` lines to typed ratings.

    A line is accepted when it has at least four fields, the first, second
    and fourth are base-10 integers and the third is a decimal number.
    Ratings are not range checked.  Rejected lines get null values.
    """
    f = _fields(F.col(line_col))
    user_id, movie_id = parse_long(_field(f, 0)), parse_long(_field(f, 1))
    rating, rated_at = parse_double(_field(f, 2)), parse_long(_field(f, 3))
    ok = (F.size(f) >= 4) & user_id.isNotNull() & movie_id.isNotNull() & rating.isNotNull() & rated_at.isNotNull()
    return lines.select(
        "line_no",
        F.when(ok, user_id).alias("user_id"),
        F.when(ok, movie_id).alias("movie_id"),
        F.when(ok, rating).alias("rating"),
        F.when(ok, rated_at).alias("rated_at"),
        ok.alias("accepted"),
        *([F.col(line_col)] if keep_line else []),
    )


def parse_user_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """`UserID::Gender::Age::Occupation::Zip` lines to typed demographics.

    Rejected when fewer than five fields or a non-integer id.  Age bracket and
    occupation code become integers (null when not an integer, no range
    check); gender and zip code stay as their exact text.
    """
    f = _fields(F.col(line_col))
    user_id = parse_long(_field(f, 0))
    ok = (F.size(f) >= 5) & user_id.isNotNull()
    return lines.select(
        "line_no",
        F.when(ok, user_id).alias("user_id"),
        F.when(ok, _field(f, 1)).alias("gender"),
        F.when(ok, parse_int(_field(f, 2))).alias("age"),
        F.when(ok, parse_int(_field(f, 3))).alias("occupation"),
        F.when(ok, _field(f, 4)).alias("zip_code"),
        ok.alias("accepted"),
        *([F.col(line_col)] if keep_line else []),
    )


def genre_flags_from_text(genre_text: Column) -> list[Column]:
    """The 19 genre flag columns from pipe-joined genre text.

    Pieces are trimmed and matched to the labels exactly (case matters);
    unknown labels are ignored, `unknown` is always 0 and null text gives 0.
    """
    pieces = F.transform(F.split(genre_text, r"\|", -1), lambda p: strip_ws(p))
    by_column = {column: label for label, column in COLONCOLON_GENRE_LABELS.items()}
    flags = []
    for g in GENRES:
        if g in by_column:
            hit = F.coalesce(F.array_contains(pieces, F.lit(by_column[g])), F.lit(False))
            flags.append(F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias(g))
        else:
            flags.append(F.lit(0).alias(g))
    return flags


def parse_movie_lines(
    lines: DataFrame, line_col: str = "line", encoding: str = "ISO-8859-1", keep_line: bool = False
) -> DataFrame:
    """`MovieID::Title (Year)::Genres` byte lines to movies with genre flags.

    Bytes are decoded with `encoding`; a title holding '::' loses its tail
    (the extra fields are ignored).  Rejected: fewer than three fields or a
    non-integer id; rejected lines get null title and flags.
    """
    text = F.col(line_col)
    if dict(lines.dtypes).get(line_col) == "binary":
        text = F.decode(text, encoding)
    f = _fields(text)
    movie_id = parse_long(_field(f, 0))
    ok = (F.size(f) >= 3) & movie_id.isNotNull()
    flags = [F.when(ok, flag).alias(g) for flag, g in zip(genre_flags_from_text(_field(f, 2)), GENRES)]
    return lines.select(
        "line_no",
        F.when(ok, movie_id).alias("movie_id"),
        F.when(ok, _field(f, 1)).alias("title"),
        *flags,
        ok.alias("accepted"),
        *([F.col(line_col)] if keep_line else []),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted rows without the bookkeeping columns."""
    return parsed.filter("accepted").drop("accepted", "line_no", "line")


def rejected_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected lines with their number and original text, for a quarantine.

    `parsed` must come from a parser called with keep_line=True.
    """
    return parsed.filter(~F.col("accepted")).select("line_no", line_col)


# Per file of the '::' layout: fields in file order, each with the parser of those that should be numbers.
FILE_FIELDS = {
    "ratings.dat": {"user_id": parse_long, "movie_id": parse_long, "rating": parse_double, "rated_at": parse_long},
    "users.dat": {"user_id": parse_long, "gender": None, "age": parse_int, "occupation": parse_int, "zip_code": None},
    "movies.dat": {"movie_id": parse_long, "title": None, "genres": None},
}


def line_faults(lines: DataFrame, file: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """file, line_no, reason and decoded text of every line; `reason` is null for a line that is read without loss.

    Reasons, the first that applies: `short` (fields are missing), the name of
    the first field that should be a number and isn't one, `long` (fields that
    would be dropped).
    """
    text = F.decode("line", encoding) if dict(lines.dtypes)["line"] == "binary" else F.col("line")
    fields, expected = _fields(text), FILE_FIELDS[file]
    reason = F.when(F.size(fields) < len(expected), "short")
    for i, (name, parse) in enumerate(expected.items()):
        if parse:
            reason = reason.when(parse(_field(fields, i)).isNull(), name)
    reason = reason.when(F.size(fields) > len(expected), "long")
    return lines.select(F.lit(file).alias("file"), "line_no", reason.alias("reason"), text.alias("line"))
