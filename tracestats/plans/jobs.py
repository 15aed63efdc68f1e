"""Whole batch jobs: read the trace, compute, write text or tables.

Each job takes its input DataFrame and an output folder from the caller and
returns a DataFrame over what it wrote, so a caller can check or reuse the
output without recomputing it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.operators import anonymise, archive, ranking, records, totals
from tracestats.session import cut_lineage
from tracestats.sources import text


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parses ``host: n`` lines back into (host, n).  Hosts come from
    space-free tokens, so the last ``': '`` separates the count."""
    lines = spark.read.option("lineSep", "\n").text(path)
    n_text = F.substring_index("value", ": ", -1)
    host = F.col("value").substr(F.lit(1), F.length("value") - F.length(n_text) - 2)
    return lines.select(host.alias("host"), n_text.cast("bigint").alias("n"))


def read_traffic_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parses ``host<TAB>sent<TAB>received`` lines back into a Traffic relation.
    A host may hold tabs itself, so the numbers are taken from the right."""
    lines = spark.read.option("lineSep", "\n").text(path)
    numbers = F.substring_index("value", "\t", -2)
    host = F.col("value").substr(F.lit(1), F.length("value") - F.length(numbers) - 1)
    return lines.select(
        host.alias("host"),
        F.substring_index(numbers, "\t", 1).cast("bigint").alias("bytes_sent"),
        F.substring_index(numbers, "\t", -1).cast("bigint").alias("bytes_received"),
    )


def host_count_job(spark: SparkSession, trace: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Endpoint appearances per host written as ``host: n`` lines.  Lines
    without two dotted endpoints are dropped, not errors."""
    text.write_counts(totals.host_counts(records.parse_records(trace)), out_path, mode)
    return read_count_lines(spark, out_path)


def receive_count_job(spark: SparkSession, trace: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Records received per host written as ``host: n`` lines."""
    text.write_counts(totals.receive_counts(records.parse_records(trace)), out_path, mode)
    return read_count_lines(spark, out_path)


def receive_count_top100_job(
    spark: SparkSession, trace: DataFrame, out_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """The 100 hosts that received the most records, as ``host: n`` lines in
    rank order.  The top 100 is a bounded result, so it is written as one
    part file whose line order is the ranking."""
    top = ranking.top_receive_counts(totals.receive_counts(records.parse_records(trace)), 100)
    text.write_counts(top.coalesce(1), out_path, mode)
    lines = text.read_lines_in_order(spark, out_path)
    n_text = F.substring_index("line", ": ", -1)
    return lines.orderBy("part", "offset").select(
        F.col("line").substr(F.lit(1), F.length("line") - F.length(n_text) - 2).alias("host"),
        n_text.cast("bigint").alias("n"),
    )


def traffic_totals_job(
    spark: SparkSession, trace: DataFrame, out_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, int]:
    """Validates every line, totals bytes per host and exports
    ``host<TAB>sent<TAB>received`` lines.  Returns the totals read back and the
    number of hosts written."""
    n_hosts = text.write_traffic(totals.host_traffic(records.parse_records(trace)), out_path, mode)
    return read_traffic_lines(spark, out_path), n_hosts


DEFAULT_QUESTIONS = ((1, 10), (2, 10), (3, 1000), (4, 100), (5, "198.18.0.10"))


def _answer(traffic: DataFrame, choice: int, argument: int | str) -> DataFrame:
    """Answer lines (``position``, ``host`` and both totals) of one question."""
    columns = ("position", "host", "bytes_sent", "bytes_received")
    if choice == 5:
        return traffic.where(F.col("host") == ranking.check_ip(argument)).select(F.lit(1).alias("position"), *columns[1:])
    if choice not in (1, 2, 3, 4):
        raise ValueError(f"choice must be 1 to 5, got {choice!r}")
    measure = "bytes_sent" if choice in (1, 3) else "bytes_received"
    order = ranking.by_measure(measure)
    if choice in (1, 2):
        n = ranking.require_int(argument, "N", 1, ranking.TOP_N_MAX)
        asked = traffic.orderBy(*order).limit(n)
    else:
        least = ranking.SENDER_MB_MIN if choice == 3 else ranking.RECEIVER_MB_MIN
        mb = ranking.require_int(argument, "K", least)
        asked = traffic.where(F.col(measure) >= mb * ranking.BYTES_PER_MB)
    return ranking.with_rank(asked, order, "position").select(*columns)


def text_trace_query_job(
    spark: SparkSession, trace_path: str | list[str], questions: Sequence[tuple[int, int | str]] = DEFAULT_QUESTIONS
) -> DataFrame:
    """Answers questions about a plain text trace: a file, folder, glob or list of them.

    A question is a choice and its argument: 1 or 2, the N hosts that sent or
    received the most bytes; 3 or 4, all hosts that sent or received at least K
    x 10^6 bytes; 5, one host.  Returns ``question`` (its place in the list, from
    1), ``position``, ``host`` and both totals.  The totals are computed once for
    all questions; a wrong choice or argument raises ``ValueError``."""
    traffic = cut_lineage(totals.host_traffic(records.parse_records(text.read_trace(spark, trace_path))), "totals")
    answers = None
    for number, (choice, argument) in enumerate(questions, 1):
        answer = _answer(traffic, choice, argument).select(
            F.lit(number).alias("question"), F.col("position").cast("int").alias("position"), "host", "bytes_sent", "bytes_received"
        )
        answers = answer if answers is None else answers.unionByName(answer)
    if answers is None:
        raise ValueError("no question asked")
    return answers


def trace_ingest_job(
    spark: SparkSession, lines: DataFrame, out_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Loads (path, line_no, line) rows into a typed record table under
    ``out_path/records`` and copies refused rows with their reason to
    ``out_path/quarantine``.  Returns both tables as read back.

    The lines are parsed once: the record table keeps the raw text beside the
    typed fields, and the quarantine is a filtered read of that table (the
    filter on ``reject_reason`` is pushed into the Parquet scan)."""
    recs_path, quarantine_path = f"{out_path}/records", f"{out_path}/quarantine"
    records.parse_records(lines, keep=("path", "line_no")).write.mode(mode).parquet(recs_path)
    stored = spark.read.parquet(recs_path)
    stored.where(F.col("reject_reason").isNotNull()).select("path", "line_no", "line", "reject_reason").write.mode(
        mode
    ).parquet(quarantine_path)
    typed = stored.select("path", "line_no", *[c for c in records.RECORD_COLUMNS if c != "line"])
    return typed, spark.read.parquet(quarantine_path)


def text_trace_ingest_job(
    spark: SparkSession, trace_path: str | list[str], out_path: str, name: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """:func:`trace_ingest_job` for plain text files, whose lines are numbered as they are read."""
    return trace_ingest_job(spark, text.read_numbered_trace(spark, trace_path, name), out_path)


def anonymised_trace_job(lines: DataFrame, key: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Writes a copy of the trace with pseudonyms for hosts as text files, one folder per
    trace file, and returns its rows (path, line_no, line)."""
    # Stored once: the text and the returned rows share the work of renaming.
    copy = cut_lineage(anonymise.anonymised_trace(lines, key), "anonymised")
    text.write_trace(copy, out_path, mode)
    return copy


def hourly_archive_job(
    lines: DataFrame, files: DataFrame, out_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Rebuilds the trace as an archive by record time, each line once.

    ``out_path/lines`` gets the text, a folder per link and hour; ``out_path/index`` a table
    of the same lines with their places and times; ``out_path/quarantine`` the lines without
    a usable time or link, with their old path and line number.  Returns the last two."""
    spark = lines.sparkSession
    known = archive.lines_with_link(lines, files)

    def as_text(ordered: DataFrame) -> DataFrame:
        text.write_hourly_lines(ordered, f"{out_path}/lines", mode)
        return text.read_hourly_lines(spark, f"{out_path}/lines").withColumn("at", archive.record_time())

    # The text is in order, so the index is read off it instead of sorting the lines again.
    archive.placed_by_hour(known.where(archive.is_archived()), as_text).write.mode(mode).parquet(f"{out_path}/index")
    refused = known.where(~archive.is_archived()).select("path", "line_no", "line").dropDuplicates(["path", "line_no"])
    refused.write.mode(mode).parquet(f"{out_path}/quarantine")
    index = spark.read.parquet(f"{out_path}/index")
    return index, spark.read.parquet(f"{out_path}/quarantine")
