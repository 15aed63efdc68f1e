"""Connections of the edge trace: who met whom, when, how much was sent each way.

The left endpoint opened the connection.  Rows are put in order per pair of
endpoints, so the largest ordered group is the traffic of two endpoints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.operators.ranking import running_totals

ENDPOINTS = ("link", "client", "server")
EVENT = ("record_micros", "line_id", "tag", "direction", "n_bytes", "text_mark")


def connection_events(lines: DataFrame) -> DataFrame:
    """Openings, units and ends among ``lines`` (line_id, link, line), repeats kept.

    ``tag`` is SYN, ADU or END, ``n_bytes`` the size of a unit, and ``text_mark`` tells
    whether two rows are the same line."""
    recs = R.parse_records(lines, keep=("link", "line_id"), with_time=True)
    unit = F.col("tag").contains("ADU") & F.col("n_bytes").isNotNull()
    tag = F.when(F.col("tag") == "SYN:", "SYN").when(F.col("tag") == "END:", "END").when(unit, "ADU")
    whole = T.has_five_parts("left_endpoint") & T.has_five_parts("right_endpoint") & R.has_direction()
    return recs.where(T.is_plausible_time("record_micros") & whole & tag.isNotNull()).select(
        "link",
        F.col("left_endpoint").alias("client"),
        F.col("right_endpoint").alias("server"),
        "record_micros",
        "line_id",
        tag.alias("tag"),
        "direction",
        F.when(tag == "ADU", F.col("n_bytes")).alias("n_bytes"),
        F.xxhash64("line").alias("text_mark"),
    )


def connections(events: DataFrame) -> DataFrame:
    """One row per connection of ``events``.

    A repeated line counts once, with its smallest ``line_id``.  In order of time and
    ``line_id``, the first event of two endpoints and every opening start a connection.
    Byte sums beyond 64 bits are null."""
    same = [c for c in (*ENDPOINTS, *EVENT) if c != "line_id"]
    once = events.groupBy(*same).agg(F.min("line_id").alias("line_id"))
    order = Window.partitionBy(*ENDPOINTS).orderBy("record_micros", "line_id")
    openings = F.sum((F.col("tag") == "SYN").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    # Before the first opening the running count is 0, and a leading opening makes it 1.
    numbered = once.withColumn("number", openings)

    def sent(way: str) -> Column:
        return F.try_sum(F.when(F.col("direction") == way, F.coalesce("n_bytes", F.lit(0))).otherwise(0))

    return (
        numbered.groupBy(*ENDPOINTS, "number")
        .agg(
            F.min(F.struct("record_micros", "line_id")).alias("first"),
            F.max("record_micros").alias("last"),
            sent(">").alias("bytes_up"),
            sent("<").alias("bytes_down"),
            F.count("n_bytes").alias("n_units"),
            F.bool_or(F.col("tag") == "END").alias("closed"),
        )
        .select(
            F.col("first.line_id").alias("first_line_id"),
            *ENDPOINTS,
            T.micros_to_timestamp("first.record_micros").alias("started_at"),
            T.micros_to_timestamp("last").alias("ended_at"),
            "bytes_up",
            "bytes_down",
            "n_units",
            "closed",
        )
    )


def peak_open_connections(log: DataFrame) -> DataFrame:
    """Per server the number of connections, the most open at one time, and the first
    such time.  ``log`` is the result of :func:`connections`; a connection is open from
    its first to its last event, both included, and a server is a host with all its ports.

    Starts and ends are summed per server and microsecond before they are put in order."""
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    ends = F.array(
        F.struct(start.alias("at"), one.alias("change"), one.alias("started")),
        # Still open at its last event, so the count falls one microsecond later.
        F.struct((end + 1).alias("at"), (-one).alias("change"), none.alias("started")),
    )
    changes = log.select(T.host_of("server").alias("host"), F.inline(ends)).groupBy("host", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started")
    )
    counted = running_totals(changes, ("host",), "at", "change", "n_open", T.MICROS_PER_HOUR)
    return counted.groupBy(F.col("host").alias("server")).agg(
        F.sum("started").alias("n_connections"),
        F.max("n_open").alias("peak_open"),
        T.micros_to_timestamp(-F.max(F.struct("n_open", (-F.col("at")).alias("earliest")))["earliest"]).alias("peak_at"),
    )
