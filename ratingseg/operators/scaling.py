"""Standardisation of the feature columns.

Fitting is one global aggregation (a mean and a sample standard deviation
per feature, partial-aggregated on every partition); the fitted model holds
2 x 27 numbers and transforming is a projection with literal constants, so
it stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingseg.functions.genres import FEATURE_COLUMNS


def z_name(column: str) -> str:
    return f"z_{column}"


Z_COLUMNS = [z_name(c) for c in FEATURE_COLUMNS]


@dataclass
class ScalerModel:
    """Fitted means and sample deviations; a deviation of 0 or null maps to z = 0."""

    columns: list[str]
    means: list[float | None]
    stddevs: list[float | None]
    count: int

    def z_expression(self, i: int, source: str | None = None):
        column = F.col(source or self.columns[i])
        mean, std = self.means[i], self.stddevs[i]
        if mean is None or std is None or std == 0.0:
            return F.lit(0.0)
        return (column - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, keep_raw: bool = True) -> DataFrame:
        """Add z_<feature> columns; keep or drop the raw feature columns."""
        z = [self.z_expression(i).alias(z_name(c)) for i, c in enumerate(self.columns)]
        kept = [c for c in df.columns if keep_raw or c not in self.columns]
        return df.select(*kept, *z)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """feature, mean, stddev, count: the model as a table, to save beside a segmentation."""
        rows = [(c, m, s, self.count) for c, m, s in zip(self.columns, self.means, self.stddevs)]
        return spark.createDataFrame(rows, "feature string, mean double, stddev double, count bigint")

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "ScalerModel":
        rows = {r["feature"]: r for r in frame.collect()}
        columns = [c for c in FEATURE_COLUMNS if c in rows] or list(rows)
        return cls(
            columns,
            [rows[c]["mean"] for c in columns],
            [rows[c]["stddev"] for c in columns],
            int(next(iter(rows.values()))["count"]) if rows else 0,
        )


def fit_scaler(df: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> ScalerModel:
    """Means and sample standard deviations of `columns` over all rows of `df`."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_samp(c).alias(f"_s{i}")]
    row = df.agg(*aggs).first()
    return ScalerModel(
        list(columns),
        [row[f"_m{i}"] for i in range(len(columns))],
        [row[f"_s{i}"] for i in range(len(columns))],
        int(row["_n"]),
    )


def standardized_long(scaled: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per user and feature: user_id, feature, raw, z."""
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("raw"), F.col(z_name(c)).alias("z"))
            for c in columns
        ]
    )
    return scaled.select("user_id", F.inline(entries))
