"""Rankings, top-N lists, thresholds and lookups over per-host totals.

Orderings are total: a measure descending, then the host ascending in binary
string order, so ties at a cutoff always resolve the same way.  Top-N uses
``orderBy(...).limit(n)``, which Spark plans as ``TakeOrderedAndProject``: each
task keeps its own best ``n`` rows and only those reach the final merge.  Full
rankings are distributed range sorts.  Rank numbers come from
:func:`with_rank`, which never pulls the data into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracestats.session import cut_lineage

TOP_N_MIN, TOP_N_MAX = 1, 100
SENDER_MB_MIN = 1000
RECEIVER_MB_MIN = 100
BYTES_PER_MB = 1_000_000


def require_int(value: object, name: str, low: int | None = None, high: int | None = None) -> int:
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise ValueError(f"{name} must be an integer, not {value!r}")
    v = int(value)
    if (low is not None and v < low) or (high is not None and v > high):
        bounds = f"{low if low is not None else '-inf'}..{high if high is not None else 'inf'}"
        raise ValueError(f"{name} must be in {bounds}, not {v}")
    return v


def check_top_n(n: object) -> int:
    return require_int(n, "n", TOP_N_MIN, TOP_N_MAX)


def check_ip(ip: object) -> str:
    """An address must split at '.' into four parts once trailing dots are
    dropped; the parts need not be digits."""
    if not isinstance(ip, str) or len(ip.rstrip(".").split(".")) != 4:
        raise ValueError(f"ip must have four dot-separated parts, not {ip!r}")
    return ip


def by_measure(measure: str, *ties: str) -> list[Column]:
    return [F.col(measure).desc(), *[F.col(t).asc() for t in (ties or ("host",))]]


def rank_senders(traffic: DataFrame) -> DataFrame:
    """All hosts by bytes sent, largest first, ties by host."""
    return traffic.select("host", "bytes_sent").orderBy(*by_measure("bytes_sent"))


def rank_receivers(traffic: DataFrame) -> DataFrame:
    """All hosts by bytes received, largest first, ties by host."""
    return traffic.select("host", "bytes_received").orderBy(*by_measure("bytes_received"))


def top_senders(traffic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (1..100) hosts that sent the most bytes."""
    return rank_senders(traffic).limit(check_top_n(n))


def top_receivers(traffic: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (1..100) hosts that received the most bytes."""
    return rank_receivers(traffic).limit(check_top_n(n))


def top_receive_counts(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` (1..100) hosts that received the most records."""
    k = require_int(k, "k", TOP_N_MIN, TOP_N_MAX)
    return counts.select("host", "n").orderBy(*by_measure("n")).limit(k)


def frequent_receivers(counts: DataFrame, k: int = 100) -> DataFrame:
    """Every host that received at least ``k`` records, most first, no cap."""
    k = require_int(k, "k", 1)
    return counts.where(F.col("n") >= k).select("host", "n").orderBy(*by_measure("n"))


def senders_at_least(traffic: DataFrame, mb: int = 2000) -> DataFrame:
    """Hosts that sent at least ``mb`` x 10^6 bytes (``mb`` >= 1000), largest first.
    The bound is multiplied out in Python, so no SQL integer can overflow."""
    mb = require_int(mb, "mb", SENDER_MB_MIN)
    return rank_senders(traffic.where(F.col("bytes_sent") >= F.lit(mb * BYTES_PER_MB)))


def receivers_at_least(traffic: DataFrame, mb: int = 1500) -> DataFrame:
    """Hosts that received at least ``mb`` x 10^6 bytes (``mb`` >= 100), largest first."""
    mb = require_int(mb, "mb", RECEIVER_MB_MIN)
    return rank_receivers(traffic.where(F.col("bytes_received") >= F.lit(mb * BYTES_PER_MB)))


def lookup_host(traffic: DataFrame, ip: str = "198.18.0.10") -> DataFrame:
    """Both totals of the host whose text equals ``ip`` exactly: zero or one row."""
    return traffic.where(F.col("host") == F.lit(check_ip(ip))).select("host", "bytes_sent", "bytes_received")


def top_host_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` directed pairs that moved the most bytes."""
    k = require_int(k, "k", 1)
    return pairs.select("sender", "receiver", "n_bytes", "n_records").orderBy(
        *by_measure("n_bytes", "sender", "receiver")
    ).limit(k)


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    running_sums: dict[str, str] | None = None,
) -> DataFrame:
    """Adds a 1-based position in ``order`` (which must be a total order) and
    optional running sums, without moving all rows into one partition.

    The rows are range-partitioned by ``order`` and sorted inside each range,
    where ``monotonically_increasing_id`` (partition index in the high bits,
    row position in the low ones) numbers them without another shuffle; the
    size (and sum) of every range, one row per partition, then gives each
    range its offset.  The numbered rows are written once so that the offsets
    and the rows come from the same partitioning, also when a task is
    retried.  ``running_sums`` maps an output column to the column it sums;
    each also gets ``<output>_total``, the sum over all rows.
    """
    running_sums = running_sums or {}
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33)
    local = ranged.select("*", part.alias("_part"), (position + 1).alias("_local_rank"))
    if running_sums:
        upto_here = Window.partitionBy("_part").orderBy("_local_rank").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local = local.withColumns({f"_local_{out}": F.sum(src).over(upto_here) for out, src in running_sums.items()})
    local = cut_lineage(local)

    per_part = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"),
        *[F.sum(src).alias(f"_part_{out}") for out, src in running_sums.items()],
    )
    # One row per partition: a window without partitioning is bounded here.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_part_{out}").over(before), F.lit(0)).alias(f"_offset_{out}") for out in running_sums],
        *[F.sum(f"_part_{out}").over(everything).alias(f"{out}_total") for out in running_sums],
    )
    ranked = local.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_local_rank")).cast("bigint")
    )
    for out in running_sums:
        ranked = ranked.withColumn(out, F.col(f"_offset_{out}") + F.col(f"_local_{out}"))
    helper = ["_part", "_local_rank", "_offset"]
    helper += [f"_{kind}_{out}" for out in running_sums for kind in ("local", "offset")]
    return ranked.drop(*helper)


def ranked_senders_with_share(traffic: DataFrame) -> DataFrame:
    """Sender ranking with rank number, share of all bytes sent and the running
    cumulative share; both shares are null when nothing was sent."""
    order = by_measure("bytes_sent")
    ranked = with_rank(traffic.select("host", "bytes_sent"), order, "rank", {"cum_bytes": "bytes_sent"})
    total = F.col("cum_bytes_total")
    share = F.when(total != 0, F.col("bytes_sent") / total)
    cumulative = F.when(total != 0, F.col("cum_bytes") / total)
    return ranked.select(
        "host", "bytes_sent", "rank", share.alias("share"), cumulative.alias("cumulative_share")
    ).orderBy("rank")


def running_totals(rows: DataFrame, keys: Sequence[str], by: str, value: str, into: str, span: int) -> DataFrame:
    """Adds the running sum of ``value`` per ``keys`` in order of the whole number ``by``.

    Sums run within ranges of ``span`` and each range starts from the sum of those before
    it, so the rows of a busy key are spread over as many groups as it has ranges."""
    ranged = rows.withColumn("_range", F.col(by) - F.pmod(by, F.lit(span)))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum")).select(
        *keys, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried")
    )
    within = Window.partitionBy(*keys, "_range").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_within", F.sum(value).over(within)).join(carried, [*keys, "_range"])
    return summed.withColumn(into, F.col("_carried") + F.col("_within")).drop("_range", "_within", "_carried")
