"""Folding newly delivered trace files into stored per-host totals.

The store is a folder with two tables:

* ``totals/v=<k>-<run>``: the per-host totals written as version ``k``;
* ``processed/v=<k>/run=<run>``: the paths folded in by commit ``k``, each
  row also naming the totals folder of that version.

The lines of all files to be added are read once and summed per batch and host.
A batch reads the newest committed totals, adds its own per-host totals
in one grouped union (new hosts are inserted, known hosts summed), writes
the result to a fresh folder and only then records its paths in the log.
That second write is the commit: totals whose paths were never logged were
never committed, and the next run writes version ``k`` again in a folder of
its own.  Nothing in the store is ever overwritten or deleted, and a stop at
any point neither loses nor double-counts a file.  Files are taken in order
of their first arrival in the delivery log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tracestats.operators import ranking, records, timeline, totals
from tracestats.session import cut_lineage
from tracestats.streaming.runner import read_or_empty

TOTALS_SCHEMA = StructType(
    [
        StructField("host", StringType(), True),
        StructField("bytes_sent", LongType(), True),
        StructField("bytes_received", LongType(), True),
    ]
)
PROCESSED_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("totals", StringType(), True),
        StructField("v", LongType(), True),
        StructField("run", StringType(), True),
    ]
)


def _processed(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{store_dir}/processed", PROCESSED_SCHEMA)


def committed_version(spark: SparkSession, store_dir: str) -> int:
    """Newest committed version, 0 for an empty store."""
    row = _processed(spark, store_dir).agg(F.max("v")).first()
    return int(row[0]) if row and row[0] is not None else 0


def stored_totals(spark: SparkSession, store_dir: str, version: int | None = None) -> DataFrame:
    """Per-host totals of a committed version, by default the newest."""
    if version is None:
        version = committed_version(spark, store_dir)
    if version == 0:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    folder = _processed(spark, store_dir).where(F.col("v") == version).select("totals").first()[0]
    return spark.read.schema(TOTALS_SCHEMA).parquet(folder)


# Without a given size, batches hold at least so many files, and more if there would be
# more batches than this: every batch writes the totals of all hosts again.
LEAST_FILES_PER_BATCH = 16
MOST_BATCHES = 12


def pending_files(spark: SparkSession, files: DataFrame, store_dir: str, files_per_batch: int | None) -> DataFrame:
    """Paths not yet committed, numbered into batches of ``files_per_batch`` in
    order of first arrival (ties by delivery id, then path)."""
    first = timeline.first_deliveries(files).select("path", "first_arrived_at", "delivery_id")
    pending = first.join(_processed(spark, store_dir).select("path"), "path", "left_anti")
    order = [F.col("first_arrived_at").asc(), F.col("delivery_id").asc(), F.col("path").asc()]
    numbered = ranking.with_rank(pending, order, "_position")
    if files_per_batch is None:
        files_per_batch = max(LEAST_FILES_PER_BATCH, -(-numbered.count() // MOST_BATCHES))
    return numbered.select("path", F.floor((F.col("_position") - 1) / files_per_batch).cast("bigint").alias("batch"))


def incremental_traffic_upsert(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    store_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Folds pending files into the store batch by batch and returns the
    stored totals.  ``max_batches`` stops early (a later call resumes).

    Without ``files_per_batch`` the number of batches stays below a fixed one."""
    if files_per_batch is not None:
        files_per_batch = ranking.require_int(files_per_batch, "files_per_batch", 1)
    # Numbered once: the path log changes with every commit below.
    pending = cut_lineage(pending_files(spark, files, store_dir, files_per_batch), "pending_files")
    last = pending.agg(F.max("batch")).first()[0]
    n_batches = 0 if last is None else int(last) + 1
    if max_batches is not None:
        n_batches = min(n_batches, max_batches)
    if n_batches == 0:
        return stored_totals(spark, store_dir)
    taken = pending.where(F.col("batch") < n_batches)
    recs = records.parse_records(lines.select("path", "line").join(taken, "path"), keep=("batch",))
    added = cut_lineage(totals.host_traffic(recs, "batch"), "batch_totals")
    version = committed_version(spark, store_dir)
    run = uuid.uuid4().hex
    for batch in range(n_batches):
        totals_folder = f"{store_dir}/totals/v={version + 1}-{run}"
        merged = (
            stored_totals(spark, store_dir, version)
            .unionByName(added.where(F.col("batch") == batch).drop("batch"))
            .groupBy("host")
            .agg(F.sum("bytes_sent").alias("bytes_sent"), F.sum("bytes_received").alias("bytes_received"))
        )
        merged.write.parquet(totals_folder)
        # One file, so the commit is seen whole or not at all.
        paths = taken.where(F.col("batch") == batch).select("path", F.lit(totals_folder).alias("totals"))
        paths.coalesce(1).write.parquet(f"{store_dir}/processed/v={version + 1}/run={run}")
        version += 1
    return stored_totals(spark, store_dir)
