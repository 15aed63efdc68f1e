"""Readers for the trace tables stored as Parquet.

``adu_lines`` holds the trace text with its file path and line position,
``trace_files`` the delivery log of the hourly files and ``menu_requests``
the questions typed into the interactive totals tool.  Each reader takes the
folder that holds the tables, reads only the columns asked for, and leaves
predicate pushdown and column pruning to Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ADU_LINES = "adu_lines"
TRACE_FILES = "trace_files"
MENU_REQUESTS = "menu_requests"
EDGE_LINES = "edge_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] = ()) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


SCAN_PARTITIONS_CONF = "spark.tracestats.scanPartitions"


def adu_lines(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = ("path", "line_no", "line"),
    partitions: int | None = None,
) -> DataFrame:
    """Trace lines: ``path``, ``line_no`` and the raw ``line`` text.

    ``partitions`` deals the rows out again over so many tasks, for a table
    stored as a single row group, which Spark can only read in one.  It costs a
    shuffle of all lines, so it is off unless asked for here or with the
    session setting ``spark.tracestats.scanPartitions``."""
    lines = read_table(spark, tables_dir, ADU_LINES, columns)
    wanted = partitions or int(spark.conf.get(SCAN_PARTITIONS_CONF, "0"))
    return lines.repartition(wanted) if wanted else lines


def trace_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trace as a single ``line`` column, one row per stored line."""
    return adu_lines(spark, tables_dir, ("line",))


def trace_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery log: ``delivery_id``, ``path``, ``link``, ``hour_start``, ``arrived_at``."""
    return read_table(spark, tables_dir, TRACE_FILES)


def menu_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged tool requests: ``request_id``, ``session_id``, ``asked_at``, ``choice``, ``argument``."""
    return read_table(spark, tables_dir, MENU_REQUESTS)


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the edge monitors: ``line_id``, ``link`` and the raw ``line``."""
    return read_table(spark, tables_dir, EDGE_LINES, ("line_id", "link", "line"))
