"""Estimates against exact answers computed from the same records."""

import pytest
from pyspark.sql import functions as F

from datasets import tables_dir
from tracestats.operators import records, sketches, totals
from tracestats.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def recs(spark, request):
    return records.parse_records(tables.trace_lines(spark, tables_dir(request.param))).persist()


def test_histogram_buckets_are_exact(spark, recs):
    rows = sketches.adu_size_histogram(recs).collect()
    clean = records.clean_records(recs).select("direction", "n_bytes").collect()
    want = {}
    for r in clean:
        b = -2 if r.n_bytes < 0 else -1 if r.n_bytes == 0 else r.n_bytes.bit_length() - 1
        n, s = want.get((r.direction, b), (0, 0))
        want[(r.direction, b)] = (n + 1, s + r.n_bytes)
    assert {(r.direction, r.bucket): (r.n, r.n_bytes) for r in rows} == want


def test_quantiles_meet_rank_bounds(recs):
    values = {}
    for r in records.clean_records(recs).select("direction", "n_bytes").collect():
        values.setdefault(r.direction, []).append(r.n_bytes)
    rows = sketches.adu_size_quantiles(recs).collect()
    assert {(r.direction, r.p) for r in rows} == {(d, p) for d in values for p in sketches.QUANTILE_PROBABILITIES}
    for r in rows:
        v = values[r.direction]
        assert r.size in v
        below = sum(1 for x in v if x < r.size) / len(v)
        at_or_below = sum(1 for x in v if x <= r.size) / len(v)
        assert below <= r.p + 0.001 and at_or_below >= r.p - 0.001


def test_distinct_hosts_within_five_percent(recs):
    exact = records.clean_records(recs).select(F.explode(F.array("left_host", "right_host"))).distinct().count()
    est = sketches.approx_distinct_hosts(recs).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_peers_within_five_percent(recs):
    from tracestats.operators import quality

    exact = {r.host: r.n_peers for r in quality.distinct_peers_per_host(recs).collect()}
    est = {r.host: r.peers_estimate for r in sketches.approx_distinct_peers(recs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_heavy_receivers(recs):
    exact = {r.host: r.bytes_received for r in totals.host_traffic(recs).collect()}
    t = records.clean_records(recs).agg(F.sum(F.abs("n_bytes"))).first()[0]
    got = {r.host: r.bytes_estimate for r in sketches.approx_top_receivers(recs).collect()}
    assert {h for h, v in exact.items() if v >= 0.01 * t} <= set(got)
    assert not {h for h in got if exact.get(h, 0) < 0.005 * t}
    assert all(abs(got[h] - exact[h]) <= 0.001 * t for h in got)


def test_heavy_receivers_among_many_small_ones(spark, lines_df):
    # Made up for the test: many small receivers, one heavy one, and the
    # smallest 64-bit size, which has no positive counterpart.
    lines = [f"ADU: 1.0 10.0.0.1.5 > 192.0.{i % 250}.{i % 7}.80 {1 + i % 5}" for i in range(3000)]
    lines += [f"ADU: 1.0 10.0.0.1.5 > 198.18.0.10.80 {900}" for _ in range(40)]
    recs_ = records.parse_records(lines_df(lines).repartition(4))
    got = {r.host: r.bytes_estimate for r in sketches.approx_top_receivers(recs_, share=0.1).collect()}
    assert got == {"198.18.0.10": 36000.0}
    least = records.parse_records(lines_df([*lines, f"ADU: 1.0 10.0.0.1.5 > 198.18.0.11.80 {-(2**63)}"]))
    assert sketches.approx_top_receivers(least).collect() == []


def test_receive_counts_never_under_and_rarely_over(recs):
    exact = {r.host: r.n for r in totals.receive_counts(recs).collect()}
    n = sum(exact.values())
    est = {r.host: r.n_estimate for r in sketches.approx_receive_counts(recs).collect()}
    assert set(est) == set(exact)
    assert all(est[h] >= exact[h] for h in exact)
    close = sum(1 for h in exact if est[h] <= exact[h] + 0.001 * n)
    assert close >= 0.99 * len(exact)


def test_receive_counts_of_many_hosts_are_exact(lines_df):
    lines = [f"ADU: 1.0 10.0.0.1.5 > 198.18.{i // 250}.{i % 250}.80 1" for i in range(20000)]
    recs_ = records.parse_records(lines_df(lines + lines[:5000]))
    got = {(r.n_estimate, r["count"]) for r in sketches.approx_receive_counts(recs_).groupBy("n_estimate").count().collect()}
    assert got == {(1, 15000), (2, 5000)}
