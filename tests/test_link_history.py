"""Load changes, hosts seen between hours, periodic connections and the hourly archive."""

import cmath
import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tracestats.operators import archive, load_changes, periods, seen_hosts
from tracestats.plans import jobs

DAY = dt.date(2023, 11, 14)
START = 1_699_920_000  # the day's first second, UTC
LINES = "path string, line_no long, line string"
FILES = "delivery_id long, path string, link string, hour_start timestamp, arrived_at timestamp"


def unit(at, size=10, left="10.0.0.1", right="198.18.0.1", tag="ADU:"):
    return f"{tag} {START + at:.6f} {left}.5 > {right}.80 {size}"


@pytest.fixture
def files(spark):
    at = dt.datetime(2023, 11, 14)
    rows = [(1, "f1", "a", at, at), (2, "f1", "b", at, at), (3, "f2", "b", at, at), (4, "f3", "quiet", at, at)]
    return spark.createDataFrame(rows, FILES)


def cost_of(levels, cuts, per_stretch):
    edges = [0, *cuts, len(levels)]
    parts = [levels[a:b] for a, b in itertools.pairwise(edges)]
    return sum(((part - part.mean()) ** 2).sum() + per_stretch for part in parts)


def test_stretches_cost_no_more_than_any_other_cut():
    chance = np.random.default_rng(1)
    for _ in range(20):
        levels = np.round(np.repeat(chance.normal(10, 4, 3), 3) + chance.normal(0, 1, 9), 2)
        per_stretch = 2.0 * np.mean(np.diff(levels) ** 2) / 2
        every = [cuts for k in range(9) for cuts in itertools.combinations(range(1, 9), k)]
        found = load_changes.steady_stretches(levels, 2.0)
        assert [a for a, _ in found] == [0, *[b for _, b in found[:-1]]] and found[-1][1] == 9
        best = min(cost_of(levels, cuts, per_stretch) for cuts in every)
        assert cost_of(levels, [a for a, _ in found[1:]], per_stretch) == pytest.approx(best)


def test_equal_levels_make_one_stretch():
    assert load_changes.steady_stretches(np.full(288, 0.1)) == [(0, 288)]
    assert load_changes.steady_stretches(np.array([3.0])) == [(0, 1)]


def test_a_moved_load_is_found_and_a_steady_one_stays_whole(spark, files):
    chance = random.Random(3)
    lines = [("f1", k, unit(300 * k, 1000 + chance.randint(0, 200) if k < 100 else 64_000 + chance.randint(0, 9000))) for k in range(288)]
    lines += [("f2", k, unit(300 * k + 1, chance.randint(1000, 2000))) for k in range(288)]
    lines += lines[:50] + [("f2", 900, unit(-1, 10**12)), ("f2", 901, unit(86_400, 10**12)), ("gone", 1, unit(5, 10**12))]
    found = load_changes.link_load_changes(spark.createDataFrame(lines, LINES), files, DAY).collect()
    rows = {(r["link"], r["started_at"].replace(tzinfo=dt.timezone.utc).timestamp() - START, r["n_slots"]) for r in found}
    assert rows == {("a", 0, 100), ("a", 30_000, 188), ("b", 0, 288), ("quiet", 0, 288)}
    assert {r["mean_level"] for r in found if r["link"] == "quiet"} == {0.0}


def test_hosts_seen_in_two_spans(spark, files):
    hour = 3_600
    lines = [("f1", k, unit(hour * (k % 3), left=f"10.0.{k % 3}.{k}")) for k in range(90)]
    lines += [("f2", 1, unit(2 * hour, right="198.18.0.2")), ("f2", 2, "ADU: broken"), ("gone", 1, unit(0))] + lines[:9]
    stored = seen_hosts.hourly_host_summaries(spark.createDataFrame(lines, LINES), files)
    at = lambda h: dt.datetime(2023, 11, 14, h)
    ask = lambda *spans: {tuple(r) for r in seen_hosts.hosts_seen_between(stored, *spans).collect()}
    assert ask((at(0), at(2)), (at(1), at(3))) == {("a", 61, 61, 91, 31), ("b", 0, 2, 2, 0), ("quiet", 0, 0, 0, 0)}
    assert ask((at(5), at(9)), (at(0), at(1))) == {("a", 0, 31, 31, 0), ("b", 0, 0, 0, 0), ("quiet", 0, 0, 0, 0)}
    with pytest.raises(ValueError):
        ask((at(0).replace(minute=5), at(2)), (at(1), at(3)))


def test_summaries_of_many_hosts_stay_small_and_close(spark, files):
    line = lambda shift: f"concat('ADU: {START + shift}.0 ', id + {shift}, '.0.0.1.5 > ', id + {shift}, '.0.0.2.80 1')"
    lines = spark.range(60_000).selectExpr("'f1' AS path", f"{line(0)} AS line").union(
        spark.range(60_000).selectExpr("'f1' AS path", f"{line(36_000)} AS line")
    )
    stored = seen_hosts.hourly_host_summaries(lines, files).where("link = 'a'")
    assert max(len(r["hosts"]) for r in stored.collect()) < 150_000
    at = lambda h: dt.datetime(2023, 11, 14, h)
    (row,) = seen_hosts.hosts_seen_between(stored, (at(0), at(10)), (at(10), at(20))).collect()
    assert row["hosts_a"] == pytest.approx(120_000, rel=0.05) and row["hosts_b"] == pytest.approx(120_000, rel=0.05)
    assert row["hosts_either"] == pytest.approx(192_000, rel=0.05)
    assert row["hosts_both"] == pytest.approx(48_000, abs=0.05 * 192_000)


def strongest(times):
    """Tries every period, one opening at a time."""
    longest = min(3600, int((max(times) - min(times)) / 10))
    mean = lambda p: abs(sum(cmath.exp(2j * cmath.pi * (t - times[0]) / p) for t in times)) / len(times)
    strengths = {p: mean(p) for p in range(10, longest + 1)}
    top = max(strengths.values())
    return max(p for p, s in strengths.items() if s >= top - 1e-6), top


@pytest.mark.parametrize("part_openings", [7, 10_000])
def test_periods_match_trying_each(spark, part_openings):
    chance = random.Random(4)
    openings = {
        "10.0.0.1": [60 * k for k in range(40)],
        "10.0.0.2": [round(300 * k + chance.uniform(-20, 20), 6) + 30 for k in range(12)],
        "10.0.0.3": [round(chance.uniform(0, 5000), 6) for _ in range(30)],
        "10.0.0.4": [60 * k for k in range(9)],
        "10.0.0.5": [k for k in range(50)],
    }
    lines = [unit(at, "", left=host, tag="SYN:") for host, times in openings.items() for at in times]
    lines += lines[:20] + [unit(7, 5), unit(3, "", tag="syn:"), "SYN: 12345678901 10.0.0.4.5 > 198.18.0.1.80", "", None]
    found = periods.periodic_connections(spark.createDataFrame([(line,) for line in lines], "line string"), part_openings)
    assert found.columns == ["client", "server", "n_openings", "period_seconds", "strength"]
    got = {r["client"]: (r["n_openings"], r["period_seconds"], pytest.approx(r["strength"])) for r in found.collect()}
    assert got == {host: (len(openings[host]), *strongest(openings[host])) for host in ("10.0.0.1", "10.0.0.2", "10.0.0.3")}
    assert got["10.0.0.1"][1] == 60


def test_archive_puts_late_and_repeated_lines_in_their_hour(spark, files, tmp_path):
    lines = [
        ("f1", 1, unit(3_601)), ("f1", 2, unit(5)), ("f1", 3, unit(5)), ("f1", 4, "RTT: 1699920004 x y z  "), ("f1", 5, "ADU: 1 2 3"),
        ("f1", 6, None), ("f1", 7, f"ADU: 0{START} a > b 1"), ("f1", 8, unit(4.5) + "\r"), ("f2", 1, unit(0)), ("gone", 9, unit(1)),
    ]
    trace = spark.createDataFrame(lines + lines[:4], LINES)
    index, refused = jobs.hourly_archive_job(trace, files, str(tmp_path / "archive"))
    text = dict(((path, n), line) for path, n, line in lines)
    hour = lambda h: dt.datetime(2023, 11, 14, h)
    want = [
        ("a", hour(0), 1, text["f1", 4]), ("a", hour(0), 2, text["f1", 8]), ("a", hour(0), 3, text["f1", 2]),
        ("a", hour(0), 4, text["f1", 3]), ("a", hour(1), 1, text["f1", 1]), ("b", hour(0), 1, text["f2", 1]),
    ]
    assert sorted(tuple(r) for r in index.drop("recorded_at").collect()) == want
    assert sorted((r["path"], r["line_no"]) for r in refused.collect()) == [("f1", 5), ("f1", 6), ("f1", 7), ("gone", 9)]
    parts = sorted((tmp_path / "archive" / "lines" / "link=a" / "hour=2023-11-14T00").glob("part-*.txt"))
    assert b"".join(p.read_bytes() for p in parts).decode() == "".join(f"{line}\n" for link, at, _, line in want[:4])


def test_the_time_of_a_line_is_read_without_splitting_it(spark, files):
    times = {
        None: None, "": None, "ADU: 12 a > b": 12_000_000, "ADU: 12 a > ": None, "ADU: 12 a >  b": 12_000_000, " 12.5 a > b ": 12_500_000,
        "ADU: 0000000012.000001 a > \n": 12_000_001, "ADU: 9999999999.999999 a > b 1": 9_999_999_999_999_999, "ADU: 12345678901 a > b": None,
        "ADU:  12 a > b": None, "ADU: 1.1234567 a > b": None, "ADU: 12. a > b": None, "ADU: -12 a > b": None, "ADU: 12\t a > b": None,
    }
    lines = spark.createDataFrame([("f1", k, line) for k, line in enumerate(times)], LINES)
    known = archive.lines_with_link(lines, files)
    assert {r["line"]: r["at"] for r in known.collect()} == times
    # The time is worked out again for each filter on it, so it has to be cheap.
    assert "split(" not in known.where(archive.is_archived())._jdf.queryExecution().optimizedPlan().toString()


def test_archive_places_run_on_over_the_seconds_of_an_hour(spark):
    chance = random.Random(5)
    rows = [("a", f"f{chance.randint(1, 3)}", k, "x", chance.randint(0, 7_200 * 4) * 250_000) for k in range(3_000)]
    placed = archive.placed_by_hour(spark.createDataFrame(rows, "link string, path string, line_no long, line string, at long"))
    got = sorted((r["hour_start"], r["line_no"], r["recorded_at"]) for r in placed.collect())
    for _, hour in itertools.groupby(got, key=lambda r: r[0]):
        hour = list(hour)
        assert [r[1] for r in hour] == list(range(1, len(hour) + 1))
        assert [r[2] for r in hour] == sorted(r[2] for r in hour)


def test_archive_places_come_from_stored_order(spark):
    rows = [("a", "f1", k, "x", 1_000_000 * (k % 7)) for k in range(40)] * 2
    placed = archive.placed_by_hour(spark.createDataFrame(rows, "link string, path string, line_no long, line string, at long"))
    assert sorted(r["line_no"] for r in placed.collect()) == list(range(1, 41))
    # Only the lines' counts are shuffled once the lines are stored; the lines would need a sort.
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan and "RepartitionByExpression" not in plan
