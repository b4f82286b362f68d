"""Reusable column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; there is no Python evaluation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer, optionally signed, with white space around it allowed.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number such as 4, 4.5, .5 or 4., optionally signed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


# White space removed around lines and fields: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, carriage returns and tabs included."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def parse_long(text: Column) -> Column:
    """The integer value of `text` as bigint, or null when it is not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), strip_ws(text).try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """The integer value of `text` as int, or null when it is not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), strip_ws(text).try_cast("int"))


def parse_double(text: Column) -> Column:
    """The value of a plain decimal number as double, or null otherwise."""
    return F.when(text.rlike(DECIMAL_PATTERN), strip_ws(text).try_cast("double"))


def gender_flag(gender: Column) -> Column:
    """1.0 for exactly 'F', 0.0 for anything else, null included."""
    return F.when(gender == F.lit("F"), F.lit(1.0)).otherwise(F.lit(0.0))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of a Unix time in seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def round_half_away(value: Column, digits: int) -> Column:
    """Round a decimal value half away from zero and return it as double.

    Spark rounds DECIMAL values HALF_UP, i.e. away from zero, on the exact
    decimal digits; the caller passes an exactly computed decimal mean.
    """
    return F.round(value, digits).cast("double")


def exact_mean(total: Column, count: Column, scale: int = 18) -> Column:
    """Exact decimal quotient of a decimal sum and a count, null for no rows."""
    return F.when(count > 0, total.cast(f"decimal(38,{scale})") / count.cast("decimal(20,0)"))


def rows_identical(cols: list[str]) -> tuple[Column, Column]:
    """Aggregates telling whether all rows of a group are identical.

    Returns (lowest, highest) structs over `cols`; the group's rows are all
    equal, nulls matching nulls, exactly when lowest <=> highest.  This needs
    one partial aggregation and no distinct aggregate.
    """
    packed = F.struct(*[F.col(c) for c in cols])
    return F.min(packed).alias("_lo"), F.max(packed).alias("_hi")
