"""How many hosts a link saw in any spans of hours, from small stored summaries.

A summary is a theta sketch: the smallest hashes of the hosts seen.  It has a bounded
size, is exact for up to ``2**LG_SIZE`` hosts, and sketches of different hours can be
united and intersected, so questions about any hours need no second look at the trace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.operators import timeline

# 2^14 hashes: at most 128 KB per link and hour, and a standard error of 0.8%
# of the hosts of both spans together.
LG_SIZE = 14

Span = tuple[dt.datetime, dt.datetime]


def hourly_host_summaries(lines: DataFrame, files: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """A summary of the hosts seen per link and UTC hour of record time: ``link``,
    ``hour`` (hours since 1970) and ``hosts``.

    Hosts are summarised per file before the join.  A link that saw no host at all has one
    row with a null hour, so that the summaries alone know every link."""
    clean = R.clean_records(R.parse_records(lines, keep=("path",), with_time=True)).where(T.is_timed())
    hour = F.floor(F.col("record_micros") / T.MICROS_PER_HOUR)
    seen = clean.select("path", hour.alias("hour"), F.explode(F.array("left_host", "right_host")).alias("host"))
    per_file = seen.groupBy("path", "hour").agg(F.theta_sketch_agg("host", lg_size).alias("hosts"))
    per_link = (
        per_file.join(timeline.first_deliveries(files).select("path", "link"), "path")
        .groupBy("link", "hour")
        .agg(F.theta_union_agg("hosts", lg_size).alias("hosts"))
    )
    return files.select("link").distinct().join(per_link, "link", "left")


def _within(span: Span) -> Column:
    first, end = (moment.replace(tzinfo=moment.tzinfo or dt.timezone.utc).timestamp() / 3_600 for moment in span)
    if first % 1 or end % 1:
        raise ValueError(f"a span runs from one full hour to another, not {span}")
    return (F.col("hour") >= int(first)) & (F.col("hour") < int(end))


def hosts_seen_between(summaries: DataFrame, span_a: Span, span_b: Span, lg_size: int = LG_SIZE) -> DataFrame:
    """Per link the estimated numbers of hosts seen in either span, and in both.

    ``summaries`` is the stored result of :func:`hourly_host_summaries`.  Spans are pairs
    of full hours, UTC unless they say otherwise, without their end."""
    union = lambda span: F.theta_union_agg(F.when(_within(span), F.col("hosts")), lg_size)
    spans = summaries.groupBy("link").agg(union(span_a).alias("a"), union(span_b).alias("b"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")
    return spans.select(
        "link",
        count("a").alias("hosts_a"),
        count("b").alias("hosts_b"),
        count(F.theta_union("a", "b", lg_size)).alias("hosts_either"),
        count(F.theta_intersection("a", "b")).alias("hosts_both"),
    )
