"""Distributed global ranking.

`Window.orderBy` without a partition moves every row to one task.  This helper
ranks a table by a total order across all partitions instead: a range
partitioned sort, per-partition row counts (one number per partition reaches
the driver) and an offset per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.storage import reliable_checkpoint


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> tuple[DataFrame, int]:
    """Add a 1-based position of each row in the total order `order`; also return the row count.

    The order must be total (no ties) for the result to be deterministic.
    """
    ordered = reliable_checkpoint(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_mono").alias("first")).orderBy("_part").collect()
    offsets, total = [], 0
    for row in counts:
        offsets.append((row["_part"], total + 1 - row["first"]))
        total += row["n"]
    shifts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part int, _shift bigint"))
    ranked = ordered.join(shifts, "_part").withColumn(name, F.col("_mono") + F.col("_shift"))
    return ranked.drop("_part", "_mono", "_shift"), total
