"""Join helper that broadcasts a dimension only behind a check of its size.

A side is broadcast when it takes at most 256 MiB; otherwise the join is left
to the planner (sort-merge, with adaptive execution splitting skewed keys).
The limit can be set per session with `ratingseg.broadcast.maxBytes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """`df` marked for broadcast when its values fit the limit.

    Numbers take 8 bytes each, so a table of numbers needs only its row count.
    `rows` may be an upper bound of it known to the caller (for example the row
    count of the raw table a deduplicated view came from), which spares a
    separate counting job.  The bytes of all other columns are measured.
    """
    limit = int(df.sparkSession.conf.get("ratingseg.broadcast.maxBytes", str(DEFAULT_MAX_BROADCAST_BYTES)))
    texts = [f.name for f in df.schema if not isinstance(f.dataType, NumericType | BooleanType)]
    long = 0
    if rows is None or texts:
        sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in texts]
        rows, long = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(sum(sizes, F.lit(0))), F.lit(0))).first()
    return F.broadcast(df) if 8 * len(df.columns) * rows + long <= limit else df
