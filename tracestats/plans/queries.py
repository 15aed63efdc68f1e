"""Ready-made queries over a folder of trace tables.

Every function takes a SparkSession and the folder that holds
``adu_lines.parquet`` (and, where needed, ``trace_files.parquet`` and
``menu_requests.parquet``) and returns a lazy DataFrame.  Queries that write
files put them in a fresh folder under the session's ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from tracestats import session
from tracestats.operators import (
    billing,
    connections,
    exchanges,
    graph,
    load_changes,
    menu,
    periods,
    prefixes,
    profiles,
    quality,
    ranking,
    records,
    seen_hosts,
    sketches,
    timeline,
    totals,
)
from tracestats.plans import jobs
from tracestats.sources import tables


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_records(tables.trace_lines(spark, tables_dir))


def _traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.host_traffic(_records(spark, tables_dir))


# Records and row generators


def parse_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed record per trace line with the first failed check."""
    return _records(spark, tables_dir)


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines passing the byte job's six checks, as typed records."""
    return records.clean_records(_records(spark, tables_dir)).select(
        "line", "direction", "left_host", "right_host", "n_bytes"
    )


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused line with its reason."""
    return records.rejected_lines(_records(spark, tables_dir))


def endpoint_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both hosts of every line with two dotted endpoints."""
    return records.endpoint_hosts(_records(spark, tables_dir))


def receiver_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receiving host of every line with a known direction."""
    return records.receiver_hosts(_records(spark, tables_dir))


def traffic_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sending and a receiving leg per clean record."""
    return records.traffic_legs(_records(spark, tables_dir))


# Per-host aggregates


def host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint appearances per host."""
    return totals.host_counts(_records(spark, tables_dir))


def receive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received per host."""
    return totals.receive_counts(_records(spark, tables_dir))


def host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent and received per host over clean records."""
    return _traffic(spark, tables_dir)


def cache_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host totals, cached; the caller releases them with ``unpersist()``."""
    return totals.cache_traffic(_traffic(spark, tables_dir))


def host_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearances, records received and bytes per host in one pass."""
    return totals.host_summary(_records(spark, tables_dir))


def deduplicated_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host totals counting each (path, line_no) once."""
    recs = records.parse_records(tables.adu_lines(spark, tables_dir), keep=("path", "line_no"))
    return totals.deduplicated_host_traffic(recs)


def one_way_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that only send or only receive."""
    return totals.one_way_hosts(_records(spark, tables_dir))


def host_pair_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per directed host pair."""
    return totals.host_pair_traffic(_records(spark, tables_dir))


def endpoint_port_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and records per endpoint (host and port)."""
    return totals.endpoint_port_traffic(_records(spark, tables_dir))


def client_server_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and responses per client-server pair."""
    return totals.client_server_pairs(_records(spark, tables_dir))


def service_port_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, servers and clients per service port."""
    return totals.service_port_traffic(_records(spark, tables_dir))


def subnet_traffic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte totals rolled up to /24, /16, /8 and overall."""
    return totals.subnet_traffic_rollup(_traffic(spark, tables_dir))


# Rankings and thresholds


def rank_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hosts by bytes sent."""
    return ranking.rank_senders(_traffic(spark, tables_dir))


def rank_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hosts by bytes received."""
    return ranking.rank_receivers(_traffic(spark, tables_dir))


def top_senders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n hosts that sent the most bytes."""
    return ranking.top_senders(_traffic(spark, tables_dir), n)


def top_receivers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n hosts that received the most bytes."""
    return ranking.top_receivers(_traffic(spark, tables_dir), n)


def top_receive_counts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k hosts that received the most records."""
    return ranking.top_receive_counts(totals.receive_counts(_records(spark, tables_dir)), k)


def frequent_receivers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Hosts that received at least k records."""
    return ranking.frequent_receivers(totals.receive_counts(_records(spark, tables_dir)), k)


def senders_at_least(spark: SparkSession, tables_dir: str, mb: int = 2000) -> DataFrame:
    """Hosts that sent at least mb megabytes."""
    return ranking.senders_at_least(_traffic(spark, tables_dir), mb)


def receivers_at_least(spark: SparkSession, tables_dir: str, mb: int = 1500) -> DataFrame:
    """Hosts that received at least mb megabytes."""
    return ranking.receivers_at_least(_traffic(spark, tables_dir), mb)


def lookup_host(spark: SparkSession, tables_dir: str, ip: str = "198.18.0.10") -> DataFrame:
    """Both byte totals of one host."""
    return ranking.lookup_host(_traffic(spark, tables_dir), ip)


def ranked_senders_with_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender ranking with rank, share and cumulative share."""
    return ranking.ranked_senders_with_share(_traffic(spark, tables_dir))


def top_host_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k directed pairs that moved the most bytes."""
    return ranking.top_host_pairs(totals.host_pair_traffic(_records(spark, tables_dir)), k)


# Data quality


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per status with their share."""
    return quality.reject_reason_counts(_records(spark, tables_dir))


def record_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and clean lines per record tag."""
    return quality.record_tag_counts(_records(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clean, refused and repeated rows per file."""
    recs = records.parse_records(tables.adu_lines(spark, tables_dir), keep=("path", "line_no"))
    return quality.file_quality_report(recs)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts held by two or more rows."""
    return quality.duplicate_lines(tables.adu_lines(spark, tables_dir))


def traffic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row balance check of lines and byte totals."""
    return quality.traffic_reconciliation(_records(spark, tables_dir))


def distinct_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts under each acceptance rule."""
    return quality.distinct_host_counts(_records(spark, tables_dir))


def distinct_peers_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct peers each host sent to and received from."""
    return quality.distinct_peers_per_host(_records(spark, tables_dir))


# Size distributions and summaries


def adu_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ADU sizes in power-of-two buckets per direction."""
    return sketches.adu_size_histogram(_records(spark, tables_dir))


def adu_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate size quantiles per direction."""
    return sketches.adu_size_quantiles(_records(spark, tables_dir))


def approx_distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct hosts."""
    return sketches.approx_distinct_hosts(_records(spark, tables_dir))


def approx_distinct_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct peers per host."""
    return sketches.approx_distinct_peers(_records(spark, tables_dir))


def approx_top_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter receivers by bytes, from bounded summaries."""
    return sketches.approx_top_receivers(_records(spark, tables_dir))


def approx_receive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received per host, never under the true count."""
    return sketches.approx_receive_counts(_records(spark, tables_dir))


# Graph measures


def host_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the host graph."""
    return graph.host_components(_records(spark, tables_dir))


def host_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of hosts on the sender-to-receiver graph."""
    return graph.host_pagerank(_records(spark, tables_dir))


# Time and deliveries


def host_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each host sits in the densely connected core of the network."""
    return graph.host_core_numbers(_records(spark, tables_dir))


def hosts_reachable_in_time(
    spark: SparkSession, tables_dir: str, host: str = "198.18.0.10", start: str = "2026-03-02T12:00:00+00:00"
) -> DataFrame:
    """Hosts that something on ``host`` could have spread to from ``start`` on, when and from whom."""
    start_micros = round(dt.datetime.fromisoformat(start).timestamp() * 1_000_000)
    return graph.hosts_reachable_in_time(_timed_records(spark, tables_dir), host, start_micros)


def heavy_prefixes(spark: SparkSession, tables_dir: str, share: str = prefixes.HEAVY_SHARE) -> DataFrame:
    """Networks of any size that receive much of the traffic without their heavy parts."""
    return prefixes.heavy_prefixes(_records(spark, tables_dir), share)


def _timed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.parse_records(tables.trace_lines(spark, tables_dir), with_time=True)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records and bytes per UTC hour of record time."""
    return timeline.hourly_traffic(_timed_records(spark, tables_dir))


def hourly_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent and received per host and UTC hour."""
    return timeline.hourly_host_traffic(_timed_records(spark, tables_dir))


def host_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last record time per host."""
    return timeline.host_first_last_seen(_timed_records(spark, tables_dir))


def host_traffic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts clustered by traffic profile with a name per cluster."""
    return profiles.host_traffic_clusters(_timed_records(spark, tables_dir))


def hourly_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-hours whose volume deviates strongly from the host's usual."""
    return profiles.hourly_volume_anomalies(_timed_records(spark, tables_dir))


def host_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of activity per host split by idle gaps."""
    return timeline.host_activity_sessions(_timed_records(spark, tables_dir))


def late_records_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines timed before their file's capture hour, per file."""
    lines = tables.adu_lines(spark, tables_dir, ("path", "line"))
    return timeline.late_records_per_file(lines, tables.trace_files(spark, tables_dir))


def missing_trace_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link-hours without a delivered file."""
    return timeline.missing_trace_hours(tables.trace_files(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once."""
    return timeline.redelivered_files(tables.trace_files(spark, tables_dir))


def link_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, clean records and bytes per link and capture hour."""
    recs = records.parse_records(tables.adu_lines(spark, tables_dir, ("path", "line")), keep=("path",))
    return timeline.link_hourly_traffic(recs, tables.trace_files(spark, tables_dir))


# Interactive tool requests


def menu_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every logged tool request."""
    return menu.menu_request_validation(tables.menu_requests(spark, tables_dir), _traffic(spark, tables_dir))


def menu_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, span, invalid requests and exit per session."""
    return menu.menu_session_summary(tables.menu_requests(spark, tables_dir))


def popular_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most looked-up hosts and from how many sessions."""
    return menu.popular_lookups(tables.menu_requests(spark, tables_dir))


def lookup_hosts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed host lookup answered in one join."""
    return menu.lookup_hosts_batch(tables.menu_requests(spark, tables_dir), _traffic(spark, tables_dir))


def interactive_menu_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All answers of all logged requests against totals computed once.  The
    totals are checkpointed (a reliable cut of the lineage), so every request
    kind reads the same materialized table."""
    traffic = session.cut_lineage(_traffic(spark, tables_dir))
    return menu.interactive_menu_session(tables.menu_requests(spark, tables_dir), traffic)


# Text output and whole jobs


def host_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes host: n appearance lines and returns them parsed back."""
    out = session.new_work_dir(spark, "host_count_job")
    return jobs.host_count_job(spark, tables.trace_lines(spark, tables_dir), out)


def receive_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes host: n receive-count lines and returns them parsed back."""
    out = session.new_work_dir(spark, "receive_count_job")
    return jobs.receive_count_job(spark, tables.trace_lines(spark, tables_dir), out)


def receive_count_top100_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the top 100 receive counts in rank order."""
    out = session.new_work_dir(spark, "receive_count_top100_job")
    return jobs.receive_count_top100_job(spark, tables.trace_lines(spark, tables_dir), out)


def traffic_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports tab-separated byte totals and returns them parsed back."""
    out = session.new_work_dir(spark, "traffic_totals_job")
    written, _ = jobs.traffic_totals_job(spark, tables.trace_lines(spark, tables_dir), out)
    return written


def trace_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads typed records and a quarantine, returns the records."""
    out = session.new_work_dir(spark, "trace_ingest_job")
    typed, _ = jobs.trace_ingest_job(spark, tables.adu_lines(spark, tables_dir), out)
    return typed


def anonymised_trace_job(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Writes a copy of the trace with pseudonyms for hosts.  Without a ``key`` a new one
    is drawn, so that nobody can link the copy to another."""
    out = session.new_work_dir(spark, "anonymised_trace_job")
    return jobs.anonymised_trace_job(tables.adu_lines(spark, tables_dir), key or secrets.token_hex(32), out)


def hourly_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the trace by record time and returns the archived lines with their places."""
    out = session.new_work_dir(spark, "hourly_archive_job")
    index, _ = jobs.hourly_archive_job(tables.adu_lines(spark, tables_dir), tables.trace_files(spark, tables_dir), out)
    return index


# Connections and links


def request_response_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request-response exchanges of the edge trace, written as a table and read back."""
    found = exchanges.request_response_exchanges(tables.edge_lines(spark, tables_dir))
    return session.cut_lineage(found, "exchanges")


def server_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median response time per server and hour against the server's usual one."""
    return exchanges.server_response_times(tables.edge_lines(spark, tables_dir))


def port_scan_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that probe many server ports with tiny units within a minute."""
    return exchanges.port_scan_suspects(tables.edge_lines(spark, tables_dir))


def peak_open_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most connections each server had open at once, and when."""
    log = connections.connections(connections.connection_events(tables.edge_lines(spark, tables_dir)))
    return connections.peak_open_connections(log)


def link_billing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th percentile and peak of each link's load in 5-minute slots."""
    return billing.link_billing_report(tables.adu_lines(spark, tables_dir), tables.trace_files(spark, tables_dir))


def link_load_changes(spark: SparkSession, tables_dir: str, day: dt.date = dt.date(2026, 3, 2)) -> DataFrame:
    """Stretches of steady load of each link on one day."""
    return load_changes.link_load_changes(tables.adu_lines(spark, tables_dir), tables.trace_files(spark, tables_dir), day)


MORNING = (dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 12))
AFTERNOON = (dt.datetime(2026, 3, 2, 12), dt.datetime(2026, 3, 3))


def hosts_seen_between(
    spark: SparkSession, tables_dir: str, span_a: seen_hosts.Span = MORNING, span_b: seen_hosts.Span = AFTERNOON
) -> DataFrame:
    """Hosts each link saw in two spans of hours, in either and in both, from stored hourly summaries."""
    lines = tables.adu_lines(spark, tables_dir, ("path", "line"))
    summaries = seen_hosts.hourly_host_summaries(lines, tables.trace_files(spark, tables_dir))
    return seen_hosts.hosts_seen_between(session.cut_lineage(summaries, "seen_hosts"), span_a, span_b)


def periodic_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest period of each pair of hosts that connects often enough to have one."""
    return periods.periodic_connections(tables.edge_lines(spark, tables_dir))
