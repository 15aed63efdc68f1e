"""Exchanges, response times, scans and billing on small traces worked out by hand."""

import datetime as dt
import random
import statistics

import pytest

from tracestats.operators import billing, exchanges

HOUR = 1_700_002_800  # 14 November 2023, 23:00 UTC


def unit(at, way, size, client="10.0.0.1.5", server="198.18.0.10.80", tag="ADU:"):
    return f"{tag} {HOUR + at}.000000 {client} {way} {server} {size}"


@pytest.fixture
def edge(spark):
    """A made-up connection: two exchanges, an unanswered request, then a new connection."""
    lines = [
        f"SYN: {HOUR}.0 10.0.0.1.5 > 198.18.0.10.80", unit(0.5, "<", 7), unit(1, ">", 10), unit(2, ">", 20), unit(4, "<", 100),
        unit(5, "<", 200), unit(9, ">", 1), unit(10, "<", 2), unit(20, ">", 3), f"SYN: {HOUR + 30}.0 10.0.0.1.5 > 198.18.0.10.80",
        unit(31, "<", 5), unit(32, ">", 4), unit(38, "<", 6), "ADU: broken", unit(32, ">", 4),
    ]
    lines = [line.replace(f"{HOUR + 0.5}.000000", f"{HOUR}.500000") for line in lines]
    return spark.createDataFrame([(k, "l1", line) for k, line in enumerate(lines)], "line_id long, link string, line string")


def test_exchanges(edge):
    rows = sorted(tuple(r) for r in exchanges.request_response_exchanges(edge).drop("link", "client", "server", "requested_at").collect())
    assert rows == [(2, 30, 300, 2.0, 4.0), (6, 1, 2, 1.0, 10.0), (8, 3, 0, None, None), (11, 4, 6, 6.0, None)]


def test_response_times(edge):
    assert [tuple(r)[2:] for r in exchanges.server_response_times(edge).collect()] == [(3, 2.0, 2.0, 1.0)]


def test_scan_peaks_match_trying_every_start(spark):
    chance = random.Random(1)
    seen = [(f"10.0.0.{chance.randint(1, 3)}", chance.randint(0, 300), chance.randint(1, 40)) for _ in range(500)]
    lines = [unit(at, ">", chance.choice([1, 64]), f"{host}.5", f"198.18.0.{target}.80") for host, at, target in seen]
    lines += [unit(1, ">", 65, "10.0.0.9.5", f"198.18.1.{k}.80") for k in range(90)] + lines[:50]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    want = []
    for host in {h for h, _, _ in seen}:
        own = [(at, target) for h, at, target in seen if h == host]
        peak = max(len({target for at, target in own if start <= at < start + 60}) for start, _ in own)
        want.append((host, peak, len({target for _, target in own})))
    assert sorted(map(tuple, exchanges.port_scan_suspects(frame, min_targets=5).collect())) == sorted(want)


def test_billing_takes_the_95th_percentile_with_empty_slots(spark):
    lines = [("f1", k, unit(300 * k, ">", 3000 * (k + 1))) for k in range(12)]
    lines += [("f1", 3, unit(900, ">", 12000)), ("f2", 1, unit(10, "<", 37500)), ("f1", 99, unit(3700, ">", 10**9)), ("x", 1, unit(1, ">", 9))]
    at = dt.datetime(2023, 11, 14, 23)
    files = [(1, "f1", "a", at, at), (2, "f1", "a", at, at), (3, "f2", "b", at, at), (4, "f3", "b", at - dt.timedelta(hours=2), at)]
    report = billing.link_billing_report(
        spark.createDataFrame(lines, "path string, line_no long, line string"),
        spark.createDataFrame(files, "delivery_id long, path string, link string, hour_start timestamp, arrived_at timestamp"),
    )
    assert sorted(map(tuple, report.collect())) == [("a", 12, 960.0, 960.0), ("b", 24, 0.0, 1000.0)]


def test_billing_of_a_line_that_claims_nearly_all_64_bits(spark):
    at = dt.datetime(2023, 11, 14, 23)
    lines = [("f1", k, unit(1, ">", size)) for k, size in enumerate([2 * 10**18, 9 * 10**18, 9 * 10**18])]
    report = billing.link_billing_report(
        spark.createDataFrame(lines, "path string, line_no long, line string"),
        spark.createDataFrame([(1, "f1", "a", at, at)], "delivery_id long, path string, link string, hour_start timestamp, arrived_at timestamp"),
    )
    assert [tuple(r) for r in report.collect()] == [("a", 12, 20e18 * 8 / 300, 20e18 * 8 / 300)]


def test_medians_of_a_busy_key_that_spans_many_ranges(spark):
    chance = random.Random(2)
    values = [("busy", int(chance.expovariate(1e-5))) for _ in range(3001)] + [("calm", 7), ("calm", 20_000)]
    frame = spark.createDataFrame(values, "server string, micros long")
    got = {r["server"]: (r["median"], r["n_values"]) for r in exchanges.exact_medians(frame, ("server",), "micros", "median").collect()}
    assert got == {"busy": (statistics.median(v for k, v in values if k == "busy"), 3001), "calm": (10003.5, 2)}
