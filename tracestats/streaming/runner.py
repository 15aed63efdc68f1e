"""Starting micro-batch queries and keeping their outputs exactly once.

Outputs never overwrite or delete anything.  Append-only results go to
Structured Streaming's file sink, whose metadata log makes every committed
file visible exactly once.  Results computed per micro-batch in
``foreachBatch`` (snapshots of running totals, alerts, answers) are written
to a fresh folder per batch and run, then registered in an append-only
commit log of (batch_id, folder).  A batch replayed after a restart writes a
second, identical folder; readers take one folder per batch id, so the
replay changes nothing.  ``availableNow`` processes all input present at
start, in as many micro-batches as the source limits allow, then stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([StructField("batch_id", LongType(), False), StructField("folder", StringType(), False)])


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def wait(query: StreamingQuery) -> None:
    """Waits for the end of a query and raises what ended it early."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def run(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Processes everything available now through ``on_batch`` and waits."""
    wait(start(stream, on_batch, checkpoint_dir, output_mode))


def run_to_files(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Appends the stream's rows to a Parquet file sink and waits."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    wait(query)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` when nothing was written
    yet.  Any other failure to read is raised: taking an unreadable log for an
    empty one would count stored work again."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchOutputs:
    """Per-batch result folders under ``root`` with their commit log.

    ``write`` stores one batch's result in a fresh folder and then appends
    the (batch_id, folder) row that commits it; ``committed`` gives one folder
    per batch id."""

    def __init__(self, root: str):
        self.root = root
        self.run_id = uuid.uuid4().hex

    def write(self, df: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/data/{batch_id:012d}-{self.run_id}"
        df.write.parquet(folder)
        commit = df.sparkSession.createDataFrame([(int(batch_id), folder)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def committed(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        log = read_or_empty(spark, f"{self.root}/commits", COMMIT_SCHEMA)
        if before is not None:
            log = log.where(F.col("batch_id") < before)
        return log.groupBy("batch_id").agg(F.min("folder").alias("folder"))

    def newest(self, spark: SparkSession) -> int:
        """The number of the newest committed batch, -1 before the first."""
        return self.committed(spark).agg(F.coalesce(F.max("batch_id"), F.lit(-1)).alias("newest")).first()["newest"]

    def _folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        # One short path per committed batch: metadata, never data rows.
        return [r.folder for r in self.committed(spark, before).orderBy("batch_id").collect()]

    def read_all(self, spark: SparkSession, schema: StructType | str, before: int | None = None) -> DataFrame:
        """The union of every committed batch's result."""
        folders = self._folders(spark, before)
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*folders)

    def read_latest(self, spark: SparkSession, schema: StructType | str, before: int | None = None) -> DataFrame:
        """The result of the newest committed batch (a snapshot)."""
        row = self.committed(spark, before).orderBy(F.col("batch_id").desc()).select("folder").first()
        if row is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(row.folder)
