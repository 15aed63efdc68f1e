"""Data-quality views of the trace: why lines are refused, which record kinds
arrive, which files carry repeats, and whether the byte totals balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.operators import records as R


def _status() -> F.Column:
    return F.coalesce(F.col("reject_reason"), F.lit("clean"))


def reject_reason_counts(recs: DataFrame) -> DataFrame:
    """Lines per status (``clean`` or the first failed check) and their share
    of all lines.  The share divides by a total taken from the same grouped
    rows, so the trace is scanned once."""
    counts = recs.groupBy(_status().alias("status")).agg(F.count(F.lit(1)).alias("n"))
    # At most seven statuses: a window over all of them is bounded.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.select("status", "n", (F.col("n") / F.sum("n").over(everything)).alias("share"))


def record_tag_counts(recs: DataFrame) -> DataFrame:
    """Lines per exact first token, and how many of them are clean."""
    return recs.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(R.is_clean(), 1)).alias("n_clean"),
    )


def file_quality_report(recs: DataFrame) -> DataFrame:
    """Per file: rows, clean and refused lines, rows that repeat a position
    (a second delivery), and the largest line number.

    Distinct positions are counted in two aggregation steps (positions per
    file first, then per file) instead of a distinct count inside one group,
    so a large file never has to hold its set of line numbers in one task."""
    per_position = recs.groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(R.is_clean(), 1)).alias("_clean"),
    )
    per_file = per_position.groupBy("path").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_clean").alias("n_clean"),
        F.count(F.lit(1)).alias("_positions"),
        F.max("line_no").alias("max_line_no"),
    )
    return per_file.select(
        "path",
        "n_rows",
        "n_clean",
        (F.col("n_rows") - F.col("n_clean")).alias("n_rejected"),
        (F.col("n_rows") - F.col("_positions")).alias("n_repeated_rows"),
        "max_line_no",
    )


def duplicate_lines(trace: DataFrame) -> DataFrame:
    """Line texts held by two or more rows, with how many rows, files and
    (path, line_no) positions hold them.

    Rows are first collapsed per (line, path, line_no), then per (line, path),
    then per line, so each distinct count is a plain row count and a text that
    repeats millions of times is pre-aggregated inside every task."""
    per_position = trace.groupBy("line", "path", "line_no").agg(F.count(F.lit(1)).alias("_rows"))
    per_path = per_position.groupBy("line", "path").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_positions")
    )
    per_line = per_path.groupBy("line").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("_positions").alias("n_positions"),
    )
    return per_line.where(F.col("n_rows") >= 2)


def traffic_reconciliation(recs: DataFrame) -> DataFrame:
    """One row checking that clean plus refused lines make all lines and that
    clean bytes equal the summed per-host totals on both sides.

    One scan: every line emits a line-statistics row under a null host and,
    when clean, its two per-host legs; one grouping by host then yields the
    per-host totals and, under the null key, the line counts (combined
    map-side like any other key).  A second aggregation over that small
    result gives the single row."""
    clean = R.is_clean()
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    n_bytes = F.col("n_bytes")
    measures = ("n_rows", "n_clean", "n_rejected", "clean_bytes", "sent", "received")

    def row(host: F.Column, keep: F.Column, **values: F.Column) -> F.Column:
        return F.struct(host.alias("host"), *[values.get(m, zero).alias(m) for m in measures], keep.alias("_keep"))

    rows = R.with_roles(recs).select(
        F.inline(
            F.array(
                row(
                    F.lit(None).cast("string"),
                    F.lit(True),
                    n_rows=one,
                    n_clean=F.when(clean, one).otherwise(zero),
                    n_rejected=F.when(clean, zero).otherwise(one),
                    clean_bytes=F.when(clean, n_bytes).otherwise(zero),
                ),
                row(F.col("sender"), clean, sent=n_bytes),
                row(F.col("receiver"), clean, received=n_bytes),
            )
        )
    ).where("_keep")
    per_host = rows.groupBy("host").agg(*[F.sum(m).alias(m) for m in measures])
    total = per_host.agg(
        *[F.coalesce(F.sum(m), zero).alias(m) for m in measures[:4]],
        F.coalesce(F.sum("sent"), zero).alias("total_sent"),
        F.coalesce(F.sum("received"), zero).alias("total_received"),
        F.count("host").alias("n_hosts"),
    )
    balanced = (
        (F.col("n_clean") + F.col("n_rejected") == F.col("n_rows"))
        & (F.col("clean_bytes") == F.col("total_sent"))
        & (F.col("clean_bytes") == F.col("total_received"))
    )
    return total.select(
        "n_rows", "n_clean", "n_rejected", "clean_bytes", "total_sent", "total_received", "n_hosts",
        balanced.alias("balanced"),
    )


def distinct_host_counts(recs: DataFrame) -> DataFrame:
    """Exact numbers of distinct hosts under the endpoint, receiver and byte
    rules.  Each (rule, host) pair is emitted once per line and deduplicated by
    a grouping, after which counting is a plain sum: no set of hosts is kept
    in one task."""
    used = R.usable_for_counts()
    directed = used & R.has_direction()
    clean = R.is_clean()
    d = F.col("direction")

    def flags(host: str, receives: F.Column) -> F.Column:
        return F.struct(
            F.col(host).alias("host"),
            F.lit(True).alias("endpoint"),
            (directed & receives).alias("receiver"),
            clean.alias("traffic"),
        )

    sides = recs.where(used).select(
        F.inline(F.array(flags("left_host", d == "<"), flags("right_host", d == ">")))
    )
    per_host = sides.groupBy("host").agg(
        F.max(F.col("receiver").cast("int")).alias("_r"),
        F.max(F.col("traffic").cast("int")).alias("_t"),
    )
    return per_host.agg(
        F.count(F.lit(1)).alias("n_endpoint_hosts"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("n_receivers"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("n_traffic_hosts"),
    )


def distinct_peers_per_host(recs: DataFrame) -> DataFrame:
    """Exact distinct peers per host over clean records: hosts it sent to,
    hosts it received from, and both together.

    Each record emits its (host, peer, role) pairs; deduplicating pairs in a
    grouping first means a server with a million clients is counted from
    a million pair rows spread by hash, not from a set built in one task."""
    clean = R.with_roles(R.clean_records(recs))
    pairs = clean.select(
        F.inline(
            F.array(
                F.struct(F.col("sender").alias("host"), F.col("receiver").alias("peer"), F.lit(1).alias("sent_to"), F.lit(0).alias("received_from")),
                F.struct(F.col("receiver").alias("host"), F.col("sender").alias("peer"), F.lit(0).alias("sent_to"), F.lit(1).alias("received_from")),
            )
        )
    )
    per_pair = pairs.groupBy("host", "peer").agg(
        F.max("sent_to").alias("sent_to"), F.max("received_from").alias("received_from")
    )
    return per_pair.groupBy("host").agg(
        F.sum("sent_to").cast("bigint").alias("n_sent_to"),
        F.sum("received_from").cast("bigint").alias("n_received_from"),
        F.count(F.lit(1)).alias("n_peers"),
    )
