"""Edge lines for the three acceptance rules.

Each case is (line, endpoint hosts, receiver, reject_reason, summed bytes).
An empty host list marks a line that the endpoint rule drops.  Lines are
spelled with escapes so that tabs, double spaces and odd digits are exact."""

import pytest

from tracestats.operators import records, totals

# Made up for the test: deliberately malformed lines with invented addresses.
CASES = [
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 10", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", None, 10),
    ("xADUx 1.0 10.0.0.1.5 < 192.0.2.7.80 10", ["10.0.0.1", "192.0.2.7"], "10.0.0.1", None, 10),
    ("ADU:  10.0.0.1.5 > 192.0.2.7.80 10", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", None, 10),
    ("ADU: 1.0 a.b.c.d.e > 192.0.2.7.80 10", ["a.b.c.d", "192.0.2.7"], "192.0.2.7", None, 10),
    ("ADU: 1.0 ....5 > 192.0.2.7.80 10", ["...", "192.0.2.7"], "192.0.2.7", None, 10),
    ("ADU: 1.0 10.0.0.1.5. < 192.0.2.7.80 10", ["10.0.0.1.5", "192.0.2.7"], "10.0.0.1.5", None, 10),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 0", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", None, 0),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 +007", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", None, 7),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 -5", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", None, -5),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 9223372036854775807", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", None, 9223372036854775807),
    ("", [], None, "too_few_tokens", None),
    ("ADU:\t1.0\t10.0.0.1.5\t>\t192.0.2.7.80\t10", [], None, "too_few_tokens", None),
    ("SYN: 1.0 10.0.0.1.5 < 192.0.2.7.80", ["10.0.0.1", "192.0.2.7"], "10.0.0.1", "too_few_tokens", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80  ", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "too_few_tokens", None),
    ("adu: 1.0 10.0.0.1.5 > 192.0.2.7.80 10", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "not_adu", None),
    (" ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 10", [], None, "not_adu", None),
    ("ADU: 1.0  10.0.0.1.5 > 192.0.2.7.80 10", [], None, "bad_left_endpoint", None),
    ("ADU: 1.0 nodot > 192.0.2.7.80 10", [], None, "bad_left_endpoint", None),
    ("ADU: 1.0 10.0.0.1 < 192.0.2.7.80 10", ["10.0.0", "192.0.2.7"], "10.0.0", "bad_left_endpoint", None),
    ("ADU: 1.0 10.0.0.1. < 192.0.2.7.80 10", ["10.0.0.1", "192.0.2.7"], "10.0.0.1", "bad_left_endpoint", None),
    ("ADU: 1.0 .5 < 192.0.2.7.80 10", ["", "192.0.2.7"], "", "bad_left_endpoint", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80.1 10", ["10.0.0.1", "192.0.2.7.80"], "192.0.2.7.80", "bad_right_endpoint", None),
    ("ADU: 1.0 10.0.0.1.5 ? 192.0.2.7.80 10", ["10.0.0.1", "192.0.2.7"], None, "bad_direction", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 1.5", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 1e3", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 5\t", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 5\r", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 9223372036854775808", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 ٥", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 0x1f", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 1_000", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
    ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 12a", ["10.0.0.1", "192.0.2.7"], "192.0.2.7", "bad_bytes", None),
]


@pytest.mark.parametrize("line,hosts,receiver,reason,size", CASES)
def test_edge_line(lines_df, line, hosts, receiver, reason, size):
    recs = records.parse_records(lines_df([line]))
    row = recs.first()
    assert row.line == line
    assert row.reject_reason == reason
    assert sorted(r.host for r in records.endpoint_hosts(recs).collect()) == sorted(hosts)
    assert [r.host for r in records.receiver_hosts(recs).collect()] == ([receiver] if receiver is not None else [])
    legs = records.traffic_legs(recs).collect()
    if size is None:
        assert legs == []
    else:
        assert sum(r.bytes_sent for r in legs) == size
        assert sum(r.bytes_received for r in legs) == size
        assert row.n_bytes == size


def test_all_edge_lines_together_partition(lines_df):
    recs = records.parse_records(lines_df([c[0] for c in CASES]))
    clean = records.clean_records(recs).count()
    rejected = records.rejected_lines(recs).count()
    assert clean + rejected == len(CASES)
    counts = {r.host: r.n for r in totals.host_counts(recs).collect()}
    assert sum(counts.values()) == 2 * sum(1 for c in CASES if c[1])


def test_null_line_is_refused_and_unused(spark):
    recs = records.parse_records(spark.createDataFrame([(None,), ("ADU: 1.0 10.0.0.1.5 > 192.0.2.7.80 10",)], "line string"))
    assert sorted((r.reject_reason or "") for r in recs.collect()) == ["", "too_few_tokens"]
    assert records.endpoint_hosts(recs).count() == 2
    assert records.receiver_hosts(recs).count() == 1
    assert records.traffic_legs(recs).count() == 2
