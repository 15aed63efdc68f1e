"""Threshold answers, exports with unusual hosts, and questions to a text trace."""

import pytest

from tracestats import __main__ as command_line
from tracestats.operators import menu, records
from tracestats.plans import jobs

TRAFFIC = [("a.b.c.d", 2_000_000_000, 0), ("e", 1_000_000_000, 5), ("f", 999_999_999, 150_000_000), ("g", 0, 100_000_000)]


@pytest.fixture
def traffic(spark):
    return spark.createDataFrame(TRAFFIC, "host string, bytes_sent long, bytes_received long")


def answers(spark, traffic, asked):
    requests = spark.createDataFrame(
        [(k, 1, choice, text) for k, (choice, text) in enumerate(asked)], "request_id long, session_id long, choice int, argument string"
    )
    found = menu.interactive_menu_session(requests, traffic).collect()
    return sorted((r["request_id"], r["position"], r["host"]) for r in found)


def test_threshold_that_no_host_reaches_gives_no_rows(spark, traffic):
    assert answers(spark, traffic, [(3, "5000"), (4, "2147483647")]) == []


@pytest.mark.parametrize("block", [10_000, 1, 2])
def test_threshold_answers_are_whole_over_position_blocks(spark, traffic, monkeypatch, block):
    monkeypatch.setattr(menu, "POSITION_BLOCK", block)
    got = answers(spark, traffic, [(3, "1000"), (4, "100"), (3, "2001"), (3, "1000")])
    assert got == [(0, 1, "a.b.c.d"), (0, 2, "e"), (1, 1, "f"), (1, 2, "g"), (3, 1, "a.b.c.d"), (3, 2, "e")]


def test_host_with_tabs_survives_the_export(spark, lines_df, tmp_path):
    trace = lines_df(["ADU: 1.0 a\tb.0.0.1.5 > 192.0.2.7.80 -12 SEQ"])
    totals, n_hosts = jobs.traffic_totals_job(spark, trace, str(tmp_path / "out"))
    assert n_hosts == 2
    assert sorted(map(tuple, totals.collect())) == [("192.0.2.7", 0, -12), ("a\tb.0.0.1", -12, 0)]


@pytest.fixture
def text_trace(tmp_path):
    lines = [f"ADU: 1.0 10.0.0.{k}.5 > 198.18.0.10.80 {k * 600_000_000} SEQ" for k in (1, 2, 3)]
    (tmp_path / "a.log").write_text("\n".join(lines[:2]) + "\n")
    (tmp_path / "b.log").write_text(lines[2] + "\r\nnoise\n")
    return str(tmp_path / "*.log")


def test_questions_to_a_text_trace(spark, text_trace):
    asked = [(1, 2), (3, 1200), (5, "198.18.0.10"), (4, 4000), (5, "1.2.3.4")]
    got = [tuple(r)[:3] for r in jobs.text_trace_query_job(spark, text_trace, asked).collect()]
    assert sorted(got) == [
        (1, 1, "10.0.0.3"), (1, 2, "10.0.0.2"), (2, 1, "10.0.0.3"), (2, 2, "10.0.0.2"), (3, 1, "198.18.0.10"),
    ]


@pytest.mark.parametrize("question", [(0, 1), (6, 1), (1, 0), (1, 101), (2, "x"), (3, 999), (4, 99), (5, "1.2.3"), (5, 7)])
def test_wrong_questions_are_refused(spark, text_trace, question):
    with pytest.raises(ValueError):
        jobs.text_trace_query_job(spark, text_trace, [question])


def test_command_line_asks_and_passes_arguments(spark, text_trace, tmp_path, monkeypatch):
    out = str(tmp_path / "answers")
    assert command_line.main(["ask", text_trace, "1:1", "5:10.0.0.1", "--out", out]) == 0
    assert sorted(tuple(r)[:3] for r in spark.read.parquet(out).collect()) == [(1, 1, "10.0.0.3"), (2, 1, "10.0.0.1")]
    given = {}
    monkeypatch.setattr(command_line, "_query", lambda name: lambda spark, path, **args: given.update(args) or spark.range(1))
    command_line.main(["lookup_host", "folder", "--set", "ip=10.0.0.1", "--set", "n=5", "--show", "1"])
    assert given == {"ip": "10.0.0.1", "n": 5}
