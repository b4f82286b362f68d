"""Cut a corpus into contiguous shards of nearly equal size in bytes.

Documents stay in key order.  Quantiles of the key divide them into blocks;
prefix sums over the blocks' byte totals, plus a running sum inside each
block, give every document its place in the whole corpus.  A shard is the
documents whose middle byte lies in its equal part of the total, so shard
sizes differ by less than two documents.  No step sorts or counts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingseg.llm.ordering import block_count, block_of, key_bounds
from ratingseg.llm.tables import text_of, without


def with_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds `size` (UTF-8 bytes of the text plus one separator) and `text_crc32`."""
    return without(docs, "size", "text_crc32").withColumns(
        {"size": F.octet_length(text_of(text)).cast("long") + 1, "text_crc32": F.crc32(text_of(text).cast("binary"))}
    )


def shard_documents(sized: DataFrame, num_shards: int = 8, key: str = "doc_id") -> DataFrame:
    """Adds `shard` (0 to `num_shards` - 1) and `slot` (0, 1, ... within the shard).

    `sized` comes from `with_size`; columns named `shard` or `slot` are
    replaced, all others are carried along.  Null keys come first.  Repeated
    rows each get a slot.  An empty table gives no rows, and fewer documents
    than shards leave some shards empty.
    """
    sized = without(sized, "shard", "slot", "_block", "_index")
    tie = F.struct("size", "text_crc32")
    blocked = sized.withColumn("_block", block_of(key_bounds(sized, key, block_count(sized)), key, tie))
    slim = blocked.select(key, "size", "text_crc32", "_block")

    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = slim.groupBy("_block").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    starts = totals.select(
        "_block",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_first_byte"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first_row"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )

    def placed(rows: DataFrame) -> DataFrame:
        inside = Window.partitionBy("_block").orderBy(key, "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
        summed = rows.withColumns({"_running": F.sum("size").over(inside), "_index": F.count("*").over(inside)})
        # one row per block, so the broadcast side is bounded by block_count
        summed = summed.join(F.broadcast(starts), "_block")
        middle = F.col("_first_byte") + F.col("_running") - F.col("size") / 2
        shard = F.least(F.floor(middle / F.col("_total") * num_shards), F.lit(num_shards - 1)).cast("int")
        return summed.withColumns({"shard": shard, "_index": F.col("_first_row") + F.col("_index")}).drop(
            "_block", "_running", "_first_byte", "_first_row", "_total"
        )

    first = placed(slim).groupBy("shard").agg(F.min("_index").alias("_shard_start"))
    return (
        placed(blocked)
        .join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("_index") - F.col("_shard_start"))
        .select(*sized.columns, "shard", "slot")
    )
