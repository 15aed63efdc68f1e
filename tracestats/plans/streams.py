"""Ready-made streaming and incremental queries over a folder of tables.

Each function reads ``adu_lines`` (and, where needed, ``menu_requests`` or
``trace_files``) as a stream, runs the streaming query until all present
input is processed, and returns the result table it maintained.  Outputs
and checkpoints go to a fresh folder under ``spark.checkpoint.dir``; calling
a streaming function again with the same folders resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracestats import session
from tracestats.plans import incremental
from tracestats.sources import tables
from tracestats.streaming import connections, ingest, menu, sources, totals


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = session.new_work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def streaming_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "streaming_traffic_totals")
    return totals.streaming_traffic_totals(sources.adu_lines_stream(spark, tables_dir), out, ck)


def streaming_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "streaming_host_counts")
    return totals.streaming_host_counts(sources.adu_lines_stream(spark, tables_dir), out, ck)


def streaming_receive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "streaming_receive_counts")
    return totals.streaming_receive_counts(sources.adu_lines_stream(spark, tables_dir), out, ck)


def streaming_top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "streaming_top_senders")
    return totals.streaming_top_senders(sources.adu_lines_stream(spark, tables_dir), out, ck)


def streaming_receiver_alerts(spark: SparkSession, tables_dir: str, mb: int = 1500) -> DataFrame:
    out, ck = _dirs(spark, "streaming_receiver_alerts")
    return totals.streaming_receiver_alerts(sources.adu_lines_stream(spark, tables_dir), out, ck, mb)


def streaming_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "streaming_quarantine")
    return ingest.streaming_quarantine(sources.adu_lines_stream(spark, tables_dir), out, ck)


def streaming_connection_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections of the edge trace, logged while its lines stream in."""
    out, ck = _dirs(spark, "streaming_connection_log")
    lines = sources.table_stream(spark, tables_dir, tables.EDGE_LINES).select("line_id", "link", "line")
    return connections.streaming_connection_log(lines, out, ck)


def streaming_menu_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers the request stream while the trace streams into the per-host totals."""
    out, ck = _dirs(spark, "streaming_menu_answers")
    lines, requests = sources.adu_lines_stream(spark, tables_dir), sources.menu_requests_stream(spark, tables_dir)
    return menu.answer_while_totals_grow(lines, requests, out, ck)


def incremental_traffic_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folds all delivered files into a fresh totals store, batch by batch."""
    store = session.new_work_dir(spark, "incremental_traffic_upsert")
    return incremental.incremental_traffic_upsert(
        spark, tables.adu_lines(spark, tables_dir), tables.trace_files(spark, tables_dir), store
    )
