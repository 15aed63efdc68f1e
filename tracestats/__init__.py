"""tracestats: per-host analytics of network traffic traces on Spark.

A trace is text, one line per application data unit (ADU) passed between two
IPv4 endpoints.  The library turns lines into typed records, sets malformed
lines aside with a reason, and computes per-host counts and byte totals with
rankings, thresholds, lookups, time views, sketches and graph measures on
top, as DataFrame plans that run the same on one machine or a cluster.
"""

from tracestats.operators.records import (
    clean_records,
    endpoint_hosts,
    parse_records,
    receiver_hosts,
    rejected_lines,
    traffic_legs,
)
from tracestats.operators.totals import cache_traffic, host_counts, host_traffic, receive_counts
from tracestats.operators.ranking import (
    lookup_host,
    rank_receivers,
    rank_senders,
    receivers_at_least,
    senders_at_least,
    top_receive_counts,
    top_receivers,
    top_senders,
)

__all__ = [
    "parse_records",
    "clean_records",
    "rejected_lines",
    "endpoint_hosts",
    "receiver_hosts",
    "traffic_legs",
    "host_counts",
    "receive_counts",
    "host_traffic",
    "rank_senders",
    "rank_receivers",
    "top_senders",
    "top_receivers",
    "top_receive_counts",
    "senders_at_least",
    "receivers_at_least",
    "lookup_host",
    "cache_traffic",
]
