"""Where jobs put files they make themselves.

Exports, streaming checkpoints and lineage cuts need a folder that every
executor and the driver can reach.  The cluster names it in
``spark.checkpoint.dir``; these helpers read that setting from the session
and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at a folder shared by the driver and all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tracestats/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Writes ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and returns a frame that reads it back.

    Later stages then start from stored data instead of the whole plan, and a
    task retried after a lost executor rereads the table instead of
    recomputing everything before it.  The plan runs once; an RDD checkpoint
    would run it a second time to write its files."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
