"""Streaming sources for the trace tables.

Tables are read with Structured Streaming's file source.  A table folder is
read as a stream of its files; a single table file is matched through a
one-name glob so that the source lists exactly that file.  A landing folder
of delivered trace files (Parquet files of ``path``, ``line_no``, ``line``) is
read in file arrival order, ``max_files_per_trigger`` files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tracestats.sources import tables

LINE_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)


def _table_glob(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


# Input of one micro-batch; a single larger file is still read whole.
MAX_BATCH_BYTES = 64 << 30


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """One stored table read as a stream with the schema of its static read, at
    most ``max_batch_bytes`` or ``max_files_per_trigger`` files per micro-batch."""
    schema = tables.read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(_table_glob(tables_dir, name))


def adu_lines_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, tables_dir, tables.ADU_LINES, max_files_per_trigger).select("path", "line_no", "line")


def menu_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, tables.MENU_REQUESTS)


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Delivered trace files in order of arrival (file modification time),
    ``max_files_per_trigger`` per micro-batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
