"""Per-host aggregates over the typed records.

Every aggregate here is a single hash aggregation: Spark computes a partial
aggregate inside each scan task and shuffles one row per (task, key), so a
host that takes part in a third of all lines costs no more shuffle than any
other host.  Measures that share a grouping key are computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.session import cut_lineage


def _count_by_host(hosts: DataFrame) -> DataFrame:
    return hosts.groupBy("host").agg(F.count(F.lit(1)).alias("n"))


def host_counts(recs: DataFrame) -> DataFrame:
    """Endpoint appearances per host under the endpoint rule."""
    return _count_by_host(R.endpoint_hosts(recs))


def receive_counts(recs: DataFrame) -> DataFrame:
    """Records received per host under the receiver rule; pure senders are absent."""
    return _count_by_host(R.receiver_hosts(recs))


def _sum_legs(legs: DataFrame, *keys: str) -> DataFrame:
    return legs.groupBy(*keys, "host").agg(
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
    )


def host_traffic(recs: DataFrame, *keys: str) -> DataFrame:
    """Bytes sent and received per host over clean records; a one-way host has
    0 in its other column.  With ``keys``, kept columns of ``recs``, per their values too."""
    return _sum_legs(R.traffic_legs(recs, keys), *keys)


def cache_traffic(traffic: DataFrame) -> DataFrame:
    """Keeps per-host totals cached (memory, spilling to disk) for repeated
    rankings, thresholds and lookups.  Release with ``unpersist()``."""
    return traffic.persist()


def deduplicated_host_traffic(recs: DataFrame) -> DataFrame:
    """Per-host totals counting each (path, line_no) position once, so a file
    delivered twice is not counted twice while equal text at different
    positions still is.  ``recs`` must carry ``path`` and ``line_no``.

    Rows at one position are copies, so refused rows can be dropped and the
    roles resolved before deduplicating: the shuffle then carries positions
    and three small fields instead of the raw line, in hash aggregations."""
    clean = R.with_roles(R.clean_records(recs)).select("path", "line_no", "sender", "receiver", "n_bytes")
    return _sum_legs(R.legs_of(clean.distinct()))


def host_summary(recs: DataFrame) -> DataFrame:
    """One profile row per host: endpoint appearances, records received and
    bytes sent and received, each under its own acceptance rule.

    All four measures come from one generator and one aggregation: each line
    emits up to two rows (left and right host) whose measure columns follow
    the line's rules, so no join between separate aggregates is needed.
    """
    used = R.usable_for_counts()
    directed = used & R.has_direction()
    clean = R.is_clean()
    d = F.col("direction")
    n_bytes = F.col("n_bytes")
    zero = F.lit(0).cast("bigint")

    def side(host: str, receives: F.Column, sends: F.Column) -> F.Column:
        return F.struct(
            F.col(host).alias("host"),
            F.when(used, 1).otherwise(0).cast("bigint").alias("n_appearances"),
            F.when(directed & receives, 1).otherwise(0).cast("bigint").alias("n_received"),
            F.when(clean & sends, n_bytes).otherwise(zero).alias("bytes_sent"),
            F.when(clean & receives, n_bytes).otherwise(zero).alias("bytes_received"),
        )

    sides = recs.where(used).select(
        F.inline(
            F.array(
                side("left_host", d == "<", d == ">"),
                side("right_host", d == ">", d == "<"),
            )
        )
    )
    return sides.groupBy("host").agg(
        F.sum("n_appearances").alias("n_appearances"),
        F.sum("n_received").alias("n_received"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
    )


def one_way_hosts(recs: DataFrame) -> DataFrame:
    """Hosts that only send or only receive in clean records, with the bytes of
    that one role.  Roles come from occurrence, so a zero-byte send still
    counts as sending."""
    legs = R.with_roles(R.clean_records(recs)).select(
        F.inline(
            F.array(
                F.struct(F.col("sender").alias("host"), F.lit(True).alias("sends"), F.col("n_bytes").alias("n_bytes")),
                F.struct(F.col("receiver").alias("host"), F.lit(False).alias("sends"), F.col("n_bytes").alias("n_bytes")),
            )
        )
    )
    per_host = legs.groupBy("host").agg(
        F.max(F.col("sends").cast("int")).alias("_any_send"),
        F.min(F.col("sends").cast("int")).alias("_all_send"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return per_host.where(F.col("_any_send") == F.col("_all_send")).select(
        "host",
        F.when(F.col("_any_send") == 1, F.lit("send_only")).otherwise(F.lit("receive_only")).alias("role"),
        "n_bytes",
    )


def host_pair_traffic(recs: DataFrame) -> DataFrame:
    """Records and bytes per directed (sender, receiver) pair over clean records."""
    return (
        R.with_roles(R.clean_records(recs))
        .groupBy("sender", "receiver")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("n_bytes").alias("n_bytes"))
    )


def endpoint_port_traffic(recs: DataFrame) -> DataFrame:
    """Bytes sent and received, and records, per endpoint (host and port).

    A record whose two endpoints are the same text counts once for that
    endpoint's ``n_records`` while adding both its sent and received bytes."""
    clean = R.clean_records(recs)
    d = F.col("direction")
    zero = F.lit(0).cast("bigint")
    same = F.col("left_endpoint") == F.col("right_endpoint")

    def side(endpoint: str, sends: F.Column, n_records: F.Column) -> F.Column:
        return F.struct(
            T.host_of(endpoint).alias("host"),
            T.port_of(endpoint).alias("port"),
            F.when(sends, F.col("n_bytes")).otherwise(zero).alias("bytes_sent"),
            F.when(sends, zero).otherwise(F.col("n_bytes")).alias("bytes_received"),
            n_records.cast("bigint").alias("n_records"),
        )

    legs = clean.select(
        F.inline(
            F.array(
                side("left_endpoint", d == ">", F.lit(1)),
                side("right_endpoint", d == "<", F.when(same, 0).otherwise(1)),
            )
        )
    )
    return legs.groupBy("host", "port").agg(
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
        F.sum("n_records").alias("n_records"),
    )


def subnet_traffic_rollup(traffic: DataFrame) -> DataFrame:
    """Per-host totals rolled up to address prefixes: level 4 is the host,
    levels 3, 2 and 1 its text up to the third, second and first dot (the
    whole host when it has fewer dots), level 0 the grand total with a null
    prefix.  Each host emits one row per level from a generator and one
    aggregation sums them, so the rollup costs a single shuffle of at most
    five rows per host."""

    def prefix(level: int) -> F.Column:
        if level == 0:
            return F.lit(None).cast("string")
        if level == 4:
            return F.col("host")
        return F.substring_index(F.col("host"), ".", level)

    levels = traffic.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(level).alias("level"),
                        prefix(level).alias("prefix"),
                        F.col("bytes_sent").alias("bytes_sent"),
                        F.col("bytes_received").alias("bytes_received"),
                    )
                    for level in range(5)
                ]
            )
        )
    )
    return levels.groupBy("level", "prefix").agg(
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
        F.count(F.lit(1)).alias("n_hosts"),
    )


def service_port_traffic(recs: DataFrame) -> DataFrame:
    """Traffic per service port: the port of the right endpoint, which a
    monitor writes on the server side.  Per port: clean records, bytes sent
    towards it (``>``) and from it (``<``), and exact numbers of distinct
    server and client hosts.

    The trace is read once into a table per (port, server, client), written
    to the shared folder; the sums and both distinct counts are groupings
    over that compact table."""
    zero = F.lit(0).cast("bigint")
    d = F.col("direction")
    compact = cut_lineage(
        R.clean_records(recs)
        .groupBy(
            T.port_of("right_endpoint").alias("port"),
            F.col("right_host").alias("server"),
            F.col("left_host").alias("client"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum(F.when(d == ">", F.col("n_bytes")).otherwise(zero)).alias("bytes_to_service"),
            F.sum(F.when(d == "<", F.col("n_bytes")).otherwise(zero)).alias("bytes_from_service"),
        ),
        "service_ports",
    )
    per_port = compact.groupBy("port").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("bytes_to_service").alias("bytes_to_service"),
        F.sum("bytes_from_service").alias("bytes_from_service"),
    )
    servers = compact.groupBy("port", "server").agg(F.lit(1).alias("_one")).groupBy("port").agg(
        F.count(F.lit(1)).alias("n_servers")
    )
    clients = compact.groupBy("port", "client").agg(F.lit(1).alias("_one")).groupBy("port").agg(
        F.count(F.lit(1)).alias("n_clients")
    )
    return per_port.join(servers, "port").join(clients, "port")


def client_server_pairs(recs: DataFrame) -> DataFrame:
    """Client-server view of clean records: the left endpoint's host is the
    client and the right endpoint's host the server, as a monitor writes
    them.  Per (client, server): request records and bytes (``>``, client to
    server), response records and bytes (``<``), and the distinct server ports
    used, counted by a two-step grouping over one scan."""
    zero = F.lit(0).cast("bigint")
    d = F.col("direction")
    per_port = R.clean_records(recs).groupBy(
        F.col("left_host").alias("client"), F.col("right_host").alias("server"),
        T.port_of("right_endpoint").alias("port"),
    ).agg(
        F.sum(F.when(d == ">", 1).otherwise(0)).cast("bigint").alias("requests"),
        F.sum(F.when(d == ">", F.col("n_bytes")).otherwise(zero)).alias("request_bytes"),
        F.sum(F.when(d == "<", 1).otherwise(0)).cast("bigint").alias("responses"),
        F.sum(F.when(d == "<", F.col("n_bytes")).otherwise(zero)).alias("response_bytes"),
    )
    return per_port.groupBy("client", "server").agg(
        F.sum("requests").alias("requests"),
        F.sum("request_bytes").alias("request_bytes"),
        F.sum("responses").alias("responses"),
        F.sum("response_bytes").alias("response_bytes"),
        F.count(F.lit(1)).alias("n_ports"),
    )
