"""Laws that hold for any trace, checked on generated lines.

Lines are drawn from a small grammar of well-formed and broken fields
(made-up addresses, odd sizes, wrong separators), so every acceptance rule
and every reject reason is exercised."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from line_rules import parse
from tracestats.operators import records, totals

# Made up for the test: invented addresses, tags and sizes, many of them broken.
HOSTS = ["10.0.0.1", "10.0.0.2", "192.0.2.7", "198.18.0.10", "a.b.c.d", "10.0.0", "...", "", "10.0.0.1.5"]
PORTS = ["80", "443", "", "5000"]
TAGS = ["ADU:", "SYN:", "adu:", "xADUx", "", "RTT:"]
DIRS = [">", "<", "?", ">>", ""]
SIZES = ["0", "1", "+7", "-5", "1460", "3000000000", "9223372036854775807", "9223372036854775808",
         "1.5", "1e3", "12a", "0x1f", "", "٥", "5\t", "5\r"]


@st.composite
def endpoint(draw):
    h = draw(st.sampled_from(HOSTS))
    if draw(st.booleans()):
        return h
    return f"{h}.{draw(st.sampled_from(PORTS))}"


@st.composite
def trace_line(draw):
    fields = [
        draw(st.sampled_from(TAGS)),
        draw(st.sampled_from(["1.0", "1772409609.486758", ""])),
        draw(endpoint()),
        draw(st.sampled_from(DIRS)),
        draw(endpoint()),
        draw(st.sampled_from(SIZES)),
    ]
    fields += draw(st.lists(st.sampled_from(["SEQ", "CONC", "0.25", ""]), max_size=2))
    cut = draw(st.integers(min_value=0, max_value=len(fields)))
    sep = draw(st.sampled_from([" ", " ", " ", "  ", "\t"]))
    text = sep.join(fields[:cut] if draw(st.booleans()) else fields)
    return text + draw(st.sampled_from(["", "", " ", "  ", "\r"]))


@st.composite
def clean_line(draw):
    ends = [f"{draw(st.sampled_from(['10.0.0.1', '10.0.0.2', '192.0.2.7', 'a.b.c.d']))}.{draw(st.sampled_from(['80', '443']))}" for _ in "ab"]
    return f"ADU: 1.0 {ends[0]} {draw(st.sampled_from('<>'))} {ends[1]} {draw(st.integers(-10**6, 10**12))} SEQ"


LINES = st.lists(trace_line(), min_size=1, max_size=60)
# Mostly clean lines, whose sums stay in the 64-bit range, with some of any kind between them.
SUMMED_LINES = st.lists(
    st.one_of(clean_line(), clean_line(), clean_line(), trace_line().filter(lambda line: "922337203685477580" not in line)),
    min_size=10,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])


def swapped(line: str) -> str:
    """The same unit seen from the other side: endpoints swapped, arrow flipped."""
    t = line.rstrip(" ").split(" ")
    if len(t) < 5:
        return line
    flip = {">": "<", "<": ">"}
    t[2], t[4] = t[4], t[2]
    t[3] = flip.get(t[3], t[3])
    return " ".join(t)


@SETTINGS
@given(LINES)
def test_parse_matches_plain_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.asDict() for r in records.parse_records(df).collect()]
    want = [parse(x) for x in lines]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@SETTINGS
@given(SUMMED_LINES)
def test_laws(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    recs = records.parse_records(df)
    n = len(lines)
    assert records.clean_records(recs).count() + records.rejected_lines(recs).count() == n
    traffic = totals.host_traffic(recs).agg(F.sum("bytes_sent"), F.sum("bytes_received")).first()
    clean_bytes = records.clean_records(recs).agg(F.sum("n_bytes")).first()[0]
    assert traffic[0] == traffic[1] == clean_bytes
    used = recs.where(records.usable_for_counts()).count()
    assert (totals.host_counts(recs).agg(F.sum("n")).first()[0] or 0) == 2 * used


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(SUMMED_LINES)
def test_swapping_sides_changes_no_aggregate(spark, lines):
    a = records.parse_records(spark.createDataFrame([(x,) for x in lines], "line string"))
    b = records.parse_records(spark.createDataFrame([(swapped(x),) for x in lines], "line string"))
    assert as_set(totals.host_traffic(a)) == as_set(totals.host_traffic(b))
    assert as_set(totals.receive_counts(a)) == as_set(totals.receive_counts(b))
    assert as_set(totals.host_counts(a)) == as_set(totals.host_counts(b))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_partitioning_and_order_do_not_matter(spark, lines_df, parts):
    lines = [f"ADU: {i}.0 10.0.{i % 3}.{i % 7}.{i} {'<' if i % 2 else '>'} 192.0.2.{i % 5}.80 {i * 37}" for i in range(200)]
    base = records.parse_records(lines_df(lines))
    shuffled = records.parse_records(lines_df(list(reversed(lines))).repartition(parts))
    assert as_set(totals.host_traffic(base)) == as_set(totals.host_traffic(shuffled))
    assert as_set(totals.host_counts(base)) == as_set(totals.host_counts(shuffled))
