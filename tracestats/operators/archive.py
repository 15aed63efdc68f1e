"""The trace put back in the order of its record times.

Files carry late records and arrive more than once; an archive by record time has every
line once, in the hour it was recorded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import timeline
from tracestats.session import cut_lineage

ORDER = ("link", "hour_start", "at", "path", "line_no")


# Five fields or more, the second of them a record time with at most ten digits of seconds.
TIMED_FIELDS_PATTERN = r"\A[^ ]* ([0-9]{1,10}(?:\.[0-9]{1,6})?) [^ ]* [^ ]* +[^ ]"


def record_time() -> Column:
    """The time of ``line`` in microseconds, null without a usable one or with fewer than
    five fields.

    Filters on the time repeat this expression, so it reads the line once and splits nothing."""
    seconds = F.regexp_extract("line", TIMED_FIELDS_PATTERN, 1).try_cast("decimal(16, 6)")
    return F.unix_micros(F.timestamp_seconds(seconds))


def lines_with_link(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``lines`` with the ``link`` of their path's first delivery, null for a path that was
    never delivered, and their time ``at`` (see :func:`record_time`)."""
    timed = lines.withColumn("at", record_time())
    return timed.join(timeline.first_deliveries(files).select("path", "link"), "path", "left")


def is_archived() -> Column:
    return F.col("link").isNotNull() & F.col("at").isNotNull()


def placed_by_hour(lines: DataFrame, store: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """Lines with their link and time (see :func:`lines_with_link`), each (path, line_no)
    once, with its place ``line_no`` from 1 in its link's UTC hour: by time, then old path,
    then old line number.

    Lines are shuffled once, by ranges of this order, so a busy link's hour is never sorted
    in one task.  ``store`` writes them to files in order and reads ``link``, ``hour_start``,
    ``at`` and ``line`` back; the line counts of the files then give each line its place."""
    dealt = lines.withColumn("hour_start", T.hour_start_of("at")).repartitionByRange(*ORDER)
    # Copies of a line have the same time, so they are in the same range.
    once = dealt.groupBy(*ORDER).agg(F.first("line").alias("line"))
    rows = store(once.sortWithinPartitions(*ORDER)).select(
        "link",
        "hour_start",
        "at",
        "line",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("row"),
    )
    hour, piece = ["link", "hour_start"], ["link", "hour_start", "file", "piece"]
    pieces = rows.groupBy(*piece).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy(*hour).orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(*piece, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_row")).alias("shift"))
    return rows.join(F.broadcast(starts), piece).select(
        "link",
        "hour_start",
        (F.col("row") + F.col("shift") + 1).alias("line_no"),
        T.micros_to_timestamp("at").alias("recorded_at"),
        "line",
    )
