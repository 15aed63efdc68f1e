"""From raw trace lines to typed records and the row generators built on them.

Three acceptance rules are in use and must not be mixed up:

* the endpoint rule (``endpoint_hosts``): at least five tokens and a dot in
  both endpoints; tag, direction and size are not looked at;
* the receiver rule (``receiver_hosts``): the endpoint rule plus a direction
  of exactly ``<`` or ``>``;
* the byte rule (``clean_records``): all six shape checks, see
  :data:`tracestats.functions.trace.REJECT_REASONS`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T

RECORD_COLUMNS = (
    "line",
    "n_tokens",
    "tag",
    "left_endpoint",
    "direction",
    "right_endpoint",
    "left_host",
    "right_host",
    "n_bytes",
    "reject_reason",
)


def parse_records(trace: DataFrame, keep: Sequence[str] = (), with_time: bool = False) -> DataFrame:
    """One typed record per trace line, repeats kept.

    Fields are picked by position; absent tokens are null, ``left_host`` and
    ``right_host`` drop the port after the last dot, ``n_bytes`` is the size
    when it is a signed 64-bit ASCII integer, and ``reject_reason`` names the
    first failed shape check (null for a clean line).  Columns listed in
    ``keep`` (for example ``path`` and ``line_no``) are carried in front.
    With ``with_time`` a ``record_micros`` column holds the record time of
    token 1 in microseconds since the epoch (null when it is not a time).
    """
    keep = list(keep)
    # The tokens come out of a one-element generator.  Filters on the parsed
    # fields cannot be pushed below a generator's output, so the line is
    # split once per row instead of once per condition of a pushed filter.
    toks = trace.select(*keep, "line", F.inline(F.array(F.struct(T.tokens("line").alias("_t")))))
    time = [T.token("_t", 1).alias("_time")] if with_time else []
    fields = toks.select(
        *keep,
        "line",
        F.size("_t").alias("n_tokens"),
        T.token("_t", 0).alias("tag"),
        T.token("_t", 2).alias("left_endpoint"),
        T.token("_t", 3).alias("direction"),
        T.token("_t", 4).alias("right_endpoint"),
        T.token("_t", 5).alias("_size"),
        *time,
    )
    typed = fields.select(
        *keep,
        "line",
        "n_tokens",
        "tag",
        "left_endpoint",
        "direction",
        "right_endpoint",
        T.host_of("left_endpoint").alias("left_host"),
        T.host_of("right_endpoint").alias("right_host"),
        T.parse_size("_size").alias("n_bytes"),
        *([T.record_time_micros("_time").alias("record_micros")] if with_time else []),
    )
    return typed.select(
        *keep,
        *RECORD_COLUMNS[:-1],
        T.reject_reason().alias("reject_reason"),
        *(["record_micros"] if with_time else []),
    )


def is_clean() -> Column:
    return F.col("reject_reason").isNull()


def clean_records(recs: DataFrame) -> DataFrame:
    """Records that pass all six shape checks of the byte job."""
    return recs.where(is_clean())


def rejected_lines(recs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every refused line with the first shape check it fails."""
    return recs.where(~is_clean()).select(*keep, "line", "reject_reason")


def usable_for_counts() -> Column:
    """The endpoint rule: five tokens or more and a dot in both endpoints.  The
    right endpoint is the fifth token, so a non-null host on both sides implies
    the token count."""
    return F.col("left_host").isNotNull() & F.col("right_host").isNotNull()


def has_direction() -> Column:
    return F.col("direction").isin("<", ">")


def with_roles(recs: DataFrame) -> DataFrame:
    """Adds ``sender`` and ``receiver`` host columns from the direction."""
    return recs.withColumns(
        {
            "sender": T.sender_of("direction", "left_host", "right_host"),
            "receiver": T.receiver_of("direction", "left_host", "right_host"),
        }
    )


def endpoint_hosts(recs: DataFrame) -> DataFrame:
    """Both hosts of every line that obeys the endpoint rule; self traffic
    yields the same host twice."""
    return recs.where(usable_for_counts()).select(
        F.explode(F.array("left_host", "right_host")).alias("host")
    )


def receiver_hosts(recs: DataFrame) -> DataFrame:
    """The receiving host of every line with two dotted endpoints and a known
    direction; tag and size are ignored."""
    return recs.where(usable_for_counts() & has_direction()).select(
        T.receiver_of("direction", "left_host", "right_host").alias("host")
    )


def legs_of(roles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two legs per row with ``sender``, ``receiver`` and ``n_bytes``:
    ``(sender, n_bytes, 0)`` and ``(receiver, 0, n_bytes)``.  One generator, so
    the rows are read once."""
    zero = F.lit(0).cast("bigint")

    def leg(host: str, sent: Column, received: Column) -> Column:
        return F.struct(F.col(host).alias("host"), sent.alias("bytes_sent"), received.alias("bytes_received"))

    n_bytes = F.col("n_bytes")
    return roles.select(*keep, F.inline(F.array(leg("sender", n_bytes, zero), leg("receiver", zero, n_bytes))))


def traffic_legs(recs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sending and the receiving leg of every clean record."""
    return legs_of(with_roles(clean_records(recs)), keep)
