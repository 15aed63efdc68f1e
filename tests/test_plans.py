"""Physical plans of the core queries: one scan reading only the line column,
the line split once, one exchange per aggregate, bounded top-N, and no
Python evaluation in the JVM-side operators."""

import pytest

from datasets import tables_dir
from tracestats.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(spark):
    return tables_dir("sf0.01")


@pytest.mark.parametrize(
    "name", ["host_traffic", "host_counts", "receive_counts", "host_summary", "reject_reason_counts", "host_pair_traffic"]
)
def test_single_key_aggregates_shuffle_once(spark, sf, name):
    text = plan(getattr(queries, name)(spark, sf))
    # One exchange for the aggregate (the small-scan spread adds a round robin one).
    hash_exchanges = text.count("Exchange hashpartitioning")
    assert hash_exchanges == 1, text
    assert "partial_" in text
    assert "Python" not in text


def test_scan_reads_only_the_line(spark, sf):
    text = queries.host_traffic(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in text or "struct<line:string>" in text


def test_line_is_split_once(spark, sf):
    text = plan(queries.host_traffic(spark, sf))
    assert text.count("split(rtrim(") == 1, text


def test_top_n_is_take_ordered(spark, sf):
    for name in ("top_senders", "top_receivers", "top_receive_counts", "top_host_pairs"):
        assert "TakeOrderedAndProject" in plan(getattr(queries, name)(spark, sf)), name


def test_lookup_filters_below_the_aggregate(spark, sf):
    optimized = queries.lookup_host(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    agg_at = optimized.find("Aggregate")
    filter_at = optimized.find("Filter", agg_at)
    assert filter_at > agg_at, optimized


ONE_SCAN = [
    "host_summary", "traffic_reconciliation", "service_port_traffic", "distinct_host_counts",
    "distinct_peers_per_host", "one_way_hosts", "file_quality_report", "duplicate_lines",
    "deduplicated_host_traffic", "hourly_host_traffic", "host_first_last_seen", "endpoint_port_traffic",
    "subnet_traffic_rollup", "client_server_pairs", "approx_receive_counts", "approx_top_receivers", "adu_size_quantiles",
    "hourly_volume_anomalies", "link_hourly_traffic", "late_records_per_file", "menu_request_validation",
]


@pytest.mark.parametrize("name", ONE_SCAN)
def test_trace_is_read_at_most_once(spark, sf, name):
    lines = plan(getattr(queries, name)(spark, sf)).splitlines()
    scans = [line for line in lines if "FileScan" in line and "adu_lines" in line]
    assert len(scans) <= 1, "\n".join(lines)
