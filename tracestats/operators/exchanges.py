"""Requests and responses of whole connections, as seen by the edge monitors.

The left endpoint opened the connection: ``>`` rows are requests, ``<`` rows are
responses.  Rows are put in order per pair of endpoints only, so the largest
ordered group is the traffic of two endpoints, never that of a server.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.operators.ranking import running_totals

ENDPOINTS = ("link", "left_endpoint", "right_endpoint")
PROBE_BYTES = 64
PROBE_SPAN_SECONDS = 60
PROBE_TARGETS = 50
MEDIAN_RANGE_MICROS = 5_000


def _seconds(micros: Column) -> Column:
    return micros / F.lit(T.MICROS_PER_SECOND)


def connection_records(lines: DataFrame) -> DataFrame:
    """Timed openings and units of ``lines`` (``line_id``, ``link``, ``line``), each
    line of a link once, with ``opens`` true for openings."""
    once = lines.groupBy("link", "line").agg(F.min("line_id").alias("line_id"))
    recs = R.parse_records(once, keep=("link", "line_id"), with_time=True)
    opens = F.col("tag") == "SYN:"
    usable = T.has_five_parts("left_endpoint") & T.has_five_parts("right_endpoint") & R.has_direction()
    unit = F.col("tag").contains("ADU") & F.col("n_bytes").isNotNull()
    return recs.where(T.is_plausible_time("record_micros") & usable & (opens | unit)).select(
        *ENDPOINTS, "line_id", "record_micros", "direction", "n_bytes", opens.alias("opens")
    )


def request_response_exchanges(lines: DataFrame) -> DataFrame:
    """One row per exchange: a run of requests and the responses that follow it.

    ``response_seconds`` runs from the last request to the first response,
    ``think_seconds`` from the last response to the connection's next exchange;
    each is null where one of its ends is missing.  Responses before any request
    of their connection belong to no exchange."""
    order = Window.partitionBy(*ENDPOINTS).orderBy("record_micros", "line_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    connection = F.sum(F.col("opens").cast("int")).over(upto)
    units = connection_records(lines).withColumn("connection", connection).where(~F.col("opens"))
    within = Window.partitionBy(*ENDPOINTS, "connection").orderBy("record_micros", "line_id")
    asks = F.col("direction") == ">"
    starts = asks & (F.coalesce(F.lag("direction").over(within), F.lit("<")) == "<")
    numbered = units.withColumn("starts", starts.cast("int")).withColumn(
        "exchange", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    time, size = F.col("record_micros"), F.col("n_bytes")
    exchanges = numbered.where("exchange > 0").groupBy(*ENDPOINTS, "connection", "exchange").agg(
        F.min(F.struct("record_micros", "line_id")).alias("first"),
        F.sum(F.when(asks, size).otherwise(0)).alias("request_bytes"),
        F.sum(F.when(~asks, size).otherwise(0)).alias("response_bytes"),
        F.max(F.when(asks, time)).alias("last_request"),
        F.min(F.when(~asks, time)).alias("first_response"),
        F.max(F.when(~asks, time)).alias("last_response"),
    )
    following = F.lead("first.record_micros").over(Window.partitionBy(*ENDPOINTS, "connection").orderBy("exchange"))
    return exchanges.select(
        F.col("first.line_id").alias("first_line_id"),
        "link",
        F.col("left_endpoint").alias("client"),
        F.col("right_endpoint").alias("server"),
        T.micros_to_timestamp("first.record_micros").alias("requested_at"),
        "request_bytes",
        "response_bytes",
        _seconds(F.col("first_response") - F.col("last_request")).alias("response_seconds"),
        _seconds(following - F.col("last_response")).alias("think_seconds"),
    )


def exact_medians(values: DataFrame, keys: tuple[str, ...], value: str, into: str) -> DataFrame:
    """Median of ``value`` per ``keys``; of an even number, the mean of the middle two.

    Equal values are counted first, and a running count over ranges of values finds the
    middle, so no task needs all values of a busy key."""
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy(*keys).agg(F.sum("n").alias("total"))
    placed = running_totals(counted, keys, value, "n", "upto", MEDIAN_RANGE_MICROS).join(totals, list(keys))
    low = F.min(F.when(F.expr("upto >= (total + 1) div 2"), F.col(value)))
    high = F.min(F.when(F.expr("upto >= total div 2 + 1"), F.col(value)))
    return placed.groupBy(*keys).agg(((low + high) / 2).alias(into), F.max("total").alias("n_values"))


def server_response_times(lines: DataFrame) -> DataFrame:
    """Median response time per server and hour against the server's usual one.

    A response time is the time between a request and the response directly
    after it; it counts in the request's UTC hour."""
    order = Window.partitionBy(*ENDPOINTS).orderBy("record_micros", "line_id")
    paired = connection_records(lines).withColumn("before", F.lag(F.struct("record_micros", "direction", "opens")).over(order))
    answered = (F.col("direction") == "<") & ~F.col("opens") & (F.col("before.direction") == ">") & ~F.col("before.opens")
    times = paired.where(answered).select(
        F.col("right_endpoint").alias("server"),
        T.hour_start_of("before.record_micros").alias("hour_start"),
        (F.col("record_micros") - F.col("before.record_micros")).alias("micros"),
    )
    hourly = exact_medians(times, ("server", "hour_start"), "micros", "median")
    usual = exact_medians(times, ("server",), "micros", "usual").select("server", "usual")
    return hourly.join(usual, "server").select(
        "server",
        "hour_start",
        F.col("n_values").alias("n_responses"),
        _seconds(F.col("median")).alias("median_seconds"),
        _seconds(F.col("usual")).alias("usual_seconds"),
        F.when(F.col("usual") != 0, F.col("median") / F.col("usual")).alias("slowdown"),
    )


def port_scan_suspects(
    lines: DataFrame,
    max_bytes: int = PROBE_BYTES,
    span_seconds: int = PROBE_SPAN_SECONDS,
    min_targets: int = PROBE_TARGETS,
) -> DataFrame:
    """Hosts that send tiny units to many server ports within ``span_seconds``.

    A probe adds one target to every span that starts after the host's last
    probe of the same target and not after this one; the most targets in any
    span is then the peak of a running sum over the starts and ends of these
    ranges.  No pair of probes is ever formed, and the sum of a busy host runs over
    one hour at a time."""
    recs = R.clean_records(R.parse_records(lines, with_time=True))
    probes = (
        recs.where((F.col("direction") == ">") & (F.col("n_bytes") <= max_bytes) & T.is_plausible_time("record_micros"))
        .select(F.col("left_host").alias("host"), F.col("right_endpoint").alias("target"), F.col("record_micros").alias("at"))
        .distinct()
    )
    earlier = F.lag("at").over(Window.partitionBy("host", "target").orderBy("at"))
    first_start = F.greatest(earlier, F.col("at") - span_seconds * T.MICROS_PER_SECOND) + 1
    changes = probes.select("host", first_start.alias("from"), "at", earlier.isNull().cast("int").alias("new")).select(
        "host",
        F.inline(F.expr("array(struct(from AS start, 1 AS more, new), struct(at + 1 AS start, -1 AS more, 0 AS new))")),
    )
    summed = changes.groupBy("host", "start").agg(F.sum("more").alias("more"), F.sum("new").alias("new"))
    return (
        running_totals(summed, ("host",), "start", "more", "targets", T.MICROS_PER_HOUR)
        .groupBy("host")
        .agg(F.max("targets").alias("peak_targets"), F.sum("new").alias("n_targets"))
        .where(F.col("peak_targets") >= min_targets)
    )
