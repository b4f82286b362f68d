"""Where the library writes intermediate and output tables.

Jobs that cut lineage or persist results write under the shared folder named
by the session's `spark.checkpoint.dir` (or the context's checkpoint
directory).  Only a local-mode session without either setting gets a fresh
temporary folder, which keeps tests and laptop runs self-contained; a cluster
session without the setting is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="ratingseg-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage.

    Iterative jobs (k-means) read the result many times; after a lost
    executor they re-read the checkpoint files instead of recomputing the
    whole feature pipeline.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
