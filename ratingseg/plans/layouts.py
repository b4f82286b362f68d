"""Comparison of the features two layouts of the same data produce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS


def feature_parity(
    left: DataFrame, right: DataFrame, exclude: tuple[str, ...] = ("occupation_idx",), tolerance: float = 1e-9
) -> DataFrame:
    """Per feature: users in either table (`num_users`), and those whose values differ (`num_mismatches`).

    Both inputs are feature tables keyed by user_id (already grouped by user,
    so the full outer join needs no extra shuffle of either side).  Values
    differ when they are further apart than `tolerance` times the larger one,
    when only one is null, or when only one table has the user.
    """
    features = [c for c in FEATURE_COLUMNS if c not in exclude]
    sides = [t.select("user_id", F.struct(*features).alias(name)) for t, name in ((left, "a"), (right, "b"))]
    both = sides[0].join(sides[1], "user_id", "full_outer")

    def equal(feature: str):
        a, b = F.col(f"a.{feature}"), F.col(f"b.{feature}")
        near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
        return F.col("a").isNotNull() & F.col("b").isNotNull() & (a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))

    rows = [F.struct(F.lit(f).alias("feature"), F.count("*").alias("num_users"), F.count_if(~equal(f)).alias("num_mismatches")) for f in features]
    return both.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
