"""Time views of the trace and of its file deliveries.

Record time is token 1 of a line (seconds since the epoch with up to six
fraction digits).  Hours are computed from the epoch number, never through
the session time zone.  File capture hours and links come from the delivery
log; a file delivered more than once takes its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R


def _timed_clean(recs: DataFrame) -> DataFrame:
    return R.clean_records(recs).where(F.col("record_micros").isNotNull())


def hourly_traffic(recs: DataFrame) -> DataFrame:
    """Clean records and bytes per UTC hour of record time (records without a
    readable time are left out).  ``recs`` must carry ``record_micros``."""
    return (
        _timed_clean(recs)
        .groupBy(T.hour_start_of("record_micros").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("n_bytes").alias("n_bytes"))
    )


def _host_sides(recs: DataFrame) -> DataFrame:
    """Per clean timed record, one row for each distinct host in it, with the
    bytes it sent and received in that record (self traffic: one row)."""
    clean = R.with_roles(_timed_clean(recs))
    zero = F.lit(0).cast("bigint")
    self_traffic = F.col("sender") == F.col("receiver")
    sides = clean.select(
        "record_micros",
        F.inline(
            F.array(
                F.struct(
                    F.col("sender").alias("host"),
                    F.col("n_bytes").alias("bytes_sent"),
                    F.when(self_traffic, F.col("n_bytes")).otherwise(zero).alias("bytes_received"),
                    F.lit(True).alias("_keep"),
                ),
                F.struct(
                    F.col("receiver").alias("host"),
                    zero.alias("bytes_sent"),
                    F.col("n_bytes").alias("bytes_received"),
                    (~self_traffic).alias("_keep"),
                ),
            )
        ),
    )
    return sides.where("_keep").drop("_keep")


def hourly_host_traffic(recs: DataFrame) -> DataFrame:
    """Bytes each host sent and received, and its records, per UTC hour."""
    return (
        _host_sides(recs)
        .groupBy("host", T.hour_start_of("record_micros").alias("hour_start"))
        .agg(
            F.sum("bytes_sent").alias("bytes_sent"),
            F.sum("bytes_received").alias("bytes_received"),
            F.count(F.lit(1)).alias("n_records"),
        )
    )


def host_first_last_seen(recs: DataFrame) -> DataFrame:
    """Earliest and latest record time of each host in clean records."""
    return (
        _host_sides(recs)
        .groupBy("host")
        .agg(
            F.min("record_micros").alias("_first"),
            F.max("record_micros").alias("_last"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .select(
            "host",
            T.micros_to_timestamp("_first").alias("first_seen"),
            T.micros_to_timestamp("_last").alias("last_seen"),
            "n_records",
        )
    )


def first_deliveries(files: DataFrame) -> DataFrame:
    """One row per path: its earliest delivery (smallest ``arrived_at``, then
    ``delivery_id``) with that delivery's link and capture hour.  A min over a
    struct is a plain aggregate, so no window sorts each path's deliveries."""
    first = files.groupBy("path").agg(
        F.min(F.struct("arrived_at", "delivery_id", "link", "hour_start")).alias("_first")
    )
    return first.select(
        "path",
        F.col("_first.link").alias("link"),
        F.col("_first.hour_start").alias("hour_start"),
        F.col("_first.arrived_at").alias("first_arrived_at"),
        F.col("_first.delivery_id").alias("delivery_id"),
    )


def late_records_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, lines with a readable record time, those before the file's
    capture hour, and the largest lateness in seconds.

    Capture hours start on the hour, so records are first counted per file and
    record hour, with the earliest time; the join with the delivery log sees
    those few rows, never the lines, and a very large file is no hot key."""
    timed = R.parse_records(lines, keep=("path",), with_time=True).where(F.col("record_micros").isNotNull())
    hours = timed.groupBy("path", T.hour_start_of("record_micros").alias("record_hour")).agg(
        F.count(F.lit(1)).alias("n"), F.min("record_micros").alias("first_micros")
    )
    capture = first_deliveries(files).select("path", "hour_start")
    late = F.col("record_hour") < F.col("hour_start")
    seconds = (F.unix_micros("hour_start") - F.col("first_micros")) / F.lit(T.MICROS_PER_SECOND)
    return hours.join(capture, "path").groupBy("path").agg(
        F.sum("n").alias("n_timed"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"),
        F.max(F.when(late, seconds)).alias("max_late_seconds"),
    )


def missing_trace_hours(files: DataFrame) -> DataFrame:
    """(link, hour) pairs inside the capture span that have no delivered file.

    The span is one row (first and last hour); each link gets the sequence
    of hours of that span from a generator and an anti join removes the
    delivered ones.  Rows generated grow with links x hours, which is exactly
    the size of the answer space."""
    span = files.agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    links = files.select("link").distinct()
    grid = _link_hours(links, span)
    delivered = files.select("link", "hour_start").distinct()
    return grid.join(delivered, ["link", "hour_start"], "left_anti")


def _link_hours(links: DataFrame, span: DataFrame) -> DataFrame:
    # The span is a single-row aggregate, so broadcasting it is bounded.
    key = F.lit(0).alias("_k")
    per_link = links.select(key, "link").join(F.broadcast(span.select(key, "_lo", "_hi")), "_k")
    return per_link.select(
        "link", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )


def redelivered_files(files: DataFrame) -> DataFrame:
    """Files delivered two or more times, with first and last arrival."""
    return (
        files.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("n_deliveries") >= 2)
    )


def link_hourly_traffic(recs: DataFrame, files: DataFrame) -> DataFrame:
    """Lines, clean records and clean bytes per link and capture hour of the
    file.  Lines are first summed per path, then joined with one delivery row
    per path; paths missing from the log form their own (null, null) group."""
    per_path = recs.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(R.is_clean(), 1)).alias("n_clean"),
        F.sum(F.when(R.is_clean(), F.col("n_bytes"))).alias("clean_bytes"),
    )
    joined = per_path.join(first_deliveries(files).select("path", "link", "hour_start"), "path", "left")
    return joined.groupBy("link", "hour_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_clean").alias("n_clean"),
        F.coalesce(F.sum("clean_bytes"), F.lit(0).cast("bigint")).alias("clean_bytes"),
    )


SESSION_GAP_SECONDS = 1800
MICROS_PER_MINUTE = 60 * T.MICROS_PER_SECOND


def host_activity_sessions(recs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of activity per host in clean timed records: a new run starts when
    more than ``gap_seconds`` of record time pass without the host in any
    record.  One row per run: host, session_start, session_end, n_records,
    bytes_sent, bytes_received.

    Records are first summed per (host, minute) with the first and last time
    in the minute; with a gap of a minute or more, runs never split inside a
    minute, so the run boundaries computed from those rows are exact.  The
    ordered pass then sees at most one row per host and minute of capture,
    however many lines the busiest host has."""
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least 60")
    minute = F.floor(F.col("record_micros") / F.lit(MICROS_PER_MINUTE)).cast("bigint")
    per_minute = (
        _host_sides(recs)
        .groupBy("host", minute.alias("minute"))
        .agg(
            F.min("record_micros").alias("first_micros"),
            F.max("record_micros").alias("last_micros"),
            F.count(F.lit(1)).alias("n_records"),
            F.sum("bytes_sent").alias("bytes_sent"),
            F.sum("bytes_received").alias("bytes_received"),
        )
    )
    by_host = Window.partitionBy("host").orderBy("minute")
    gap = F.col("first_micros") - F.lag("last_micros").over(by_host)
    starts = per_minute.withColumn(
        "_new", F.when(gap.isNull() | (gap > F.lit(gap_seconds * T.MICROS_PER_SECOND)), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_run", F.sum("_new").over(by_host.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("host", "_run").agg(
        T.micros_to_timestamp(F.min("first_micros")).alias("session_start"),
        T.micros_to_timestamp(F.max("last_micros")).alias("session_end"),
        F.sum("n_records").alias("n_records"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
    ).drop("_run")
