"""Streaming queries over a folder that receives files in two deliveries.

The first run processes what is there, a second delivery adds more files,
and a second run from the same checkpoint must end where a single batch
computation over all lines ends: nothing lost, nothing counted twice."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from datasets import tables_dir
from tracestats.operators import ranking, records, totals
from tracestats.sources import tables
from tracestats.streaming import hourly, ingest, menu, runner, sources
from tracestats.streaming import totals as stotals


@pytest.fixture(scope="module")
def lines(spark):
    return tables.adu_lines(spark, tables_dir("sf0.001")).persist()


@pytest.fixture
def landing(spark, lines):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "landing")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    return folder, first, second


def deliver(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def stream(spark, folder):
    return sources.landing_stream(spark, folder, max_files_per_trigger=2)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def two_runs(spark, landing, run):
    folder, first, second = landing
    root = tempfile.mkdtemp(prefix="run-")
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    deliver(first, folder, 3)
    run(stream(spark, folder), out, ck)
    deliver(second, folder, 3)
    return run(stream(spark, folder), out, ck), out


def test_traffic_totals_resume(spark, lines, landing):
    got, _ = two_runs(spark, landing, stotals.streaming_traffic_totals)
    assert rows(got) == rows(totals.host_traffic(records.parse_records(lines)))


def test_counts_resume(spark, lines, landing):
    got, _ = two_runs(spark, landing, stotals.streaming_receive_counts)
    assert rows(got) == rows(totals.receive_counts(records.parse_records(lines)))


def test_host_counts_resume(spark, lines, landing):
    got, _ = two_runs(spark, landing, stotals.streaming_host_counts)
    assert rows(got) == rows(totals.host_counts(records.parse_records(lines)))


def test_quarantine_has_each_failing_row_once(spark, lines, landing):
    got, _ = two_runs(spark, landing, ingest.streaming_quarantine)
    want = records.rejected_lines(records.parse_records(lines, keep=("path", "line_no")), keep=("path", "line_no"))
    assert rows(got) == rows(want)


def test_top_senders_published_every_batch(spark, lines, landing):
    got, out = two_runs(spark, landing, stotals.streaming_top_senders)
    want = ranking.top_senders(totals.host_traffic(records.parse_records(lines)), 10)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    assert runner.BatchOutputs(out).committed(spark).count() >= 2


def test_receiver_alerts_fire_once(spark, lines, landing):
    def run(s, out, ck):
        return stotals.streaming_receiver_alerts(s, out, ck, mb=100)

    got, out = two_runs(spark, landing, run)
    traffic = totals.host_traffic(records.parse_records(lines))
    assert rows(got) == rows(traffic.where(F.col("bytes_received") >= 100_000_000).select("host", "bytes_received"))
    alerts = runner.BatchOutputs(os.path.join(out, "alerts")).read_all(spark, stotals.ALERT_SCHEMA)
    assert alerts.count() > 0
    assert alerts.groupBy("host").count().where("count > 1").count() == 0


def hour(n):
    return dt.datetime(2026, 3, 2, n)


def sent(n, minute=0, size=10):
    """A made-up record of the n-th hour of 2 March 2026, in UTC."""
    seconds = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) + n * 3600 + minute * 60
    return f"ADU: {seconds}.000000 10.0.0.1.5 > 198.18.0.10.80 {size}"


def test_every_record_is_counted_or_set_aside(spark):
    files = {
        "a": (1, [sent(1), sent(1, 59), sent(0, 30)]),
        "b": (2, [sent(2), sent(900), "ADU: broken"]),  # one clock is weeks ahead
        "c": (3, [sent(3), sent(2, 5), sent(1, 5)]),
        "d": (9, [sent(9), sent(3, 1), sent(8)]),  # hour 3 has closed by hour 9
        "e": (3, [sent(3, 2), sent(9, 5)]),
    }
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "landing")
    captures = spark.createDataFrame([(path, hour(n)) for path, (n, _) in files.items()], "path string, hour_start timestamp")
    root = tempfile.mkdtemp(prefix="run-")
    for path, (_, texts) in files.items():
        rows_of = [(path, k, text) for k, text in enumerate(texts, 1)]
        deliver(spark.createDataFrame(rows_of, "path string, line_no long, line string"), folder, 1)
        counted, aside = hourly.streaming_hourly_traffic_watermark(  # resumes after each delivery
            sources.landing_stream(spark, folder, 1), captures, os.path.join(root, "out"), os.path.join(root, "ck"), lateness_hours=4
        )
    assert rows(counted) == [
        (hour(0), 1, 10), (hour(1), 3, 30), (hour(2), 2, 20), (hour(3), 2, 20), (hour(8), 1, 10), (hour(9), 1, 10),
    ]
    set_aside = sorted((r["path"], r["line"], r["reason"]) for r in aside.collect())
    assert set_aside == [("b", sent(900), "ahead"), ("e", sent(3, 2), "late"), ("e", sent(9, 5), "ahead")]


def test_replayed_batch_output_counts_once(spark):
    outs = runner.BatchOutputs(os.path.join(tempfile.mkdtemp(prefix="run-"), "out"))
    df = spark.createDataFrame([("a", 1)], "host string, n bigint")
    outs.write(df, 0)
    # A restart replays batch 0 from a new run, then runs batch 1.
    replay = runner.BatchOutputs(outs.root)
    replay.write(df, 0)
    replay.write(spark.createDataFrame([("b", 2)], "host string, n bigint"), 1)
    assert sorted(tuple(r) for r in replay.read_all(spark, df.schema).collect()) == [("a", 1), ("b", 2)]
    assert [tuple(r) for r in replay.read_latest(spark, df.schema).collect()] == [("b", 2)]


def test_a_question_asked_later_sees_more_of_the_trace(spark):
    root = tempfile.mkdtemp(prefix="run-")
    asked_at = dt.datetime(2026, 3, 9)
    for k in range(8):
        line = [("f", k, f"ADU: 1.0 10.0.0.1.5 > 10.0.0.2.80 {10 ** k}")]
        deliver(spark.createDataFrame(line, "path string, line_no long, line string"), f"{root}/lines", 1)
    for k in range(3):
        ask = [(k, 1, asked_at, 5, "10.0.0.1")]
        schema = "request_id long, session_id long, asked_at timestamp, choice int, argument string"
        deliver(spark.createDataFrame(ask, schema), f"{root}/requests", 1)
    requests = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/requests")
    lines = sources.landing_stream(spark, f"{root}/lines", max_files_per_trigger=1)
    answers = menu.answer_while_totals_grow(lines, requests, f"{root}/out", f"{root}/ck")
    sent = [r["bytes_sent"] for r in answers.orderBy("request_id").collect()]
    assert len(sent) == 3 and 0 < sent[0] < sent[1] <= sent[2] <= 11_111_111


def test_a_question_asked_often_is_answered_once(spark):
    """Requests and totals made up for the test."""
    root = tempfile.mkdtemp(prefix="run-")
    asked = [(i, 1, "2026", 1 + i % 2, " 5") for i in range(50)]
    spark.createDataFrame(asked, "request_id long, session_id long, asked_at string, choice int, argument string").write.parquet(f"{root}/requests")
    traffic = spark.createDataFrame([(f"10.0.0.{i}", i, 9 - i) for i in range(9)], stotals.TRAFFIC_SCHEMA)
    requests = spark.readStream.schema(spark.read.parquet(f"{root}/requests").schema).parquet(f"{root}/requests")
    answers = menu.answer_requests_stream(requests, lambda: traffic, f"{root}/out", f"{root}/ck")
    assert answers.count() == 250
    assert {(r.position, r.host) for r in answers.where("request_id = 4").collect()} == {(p, f"10.0.0.{9 - p}") for p in range(1, 6)}
    assert spark.read.parquet(f"{root}/out/answers/data/*").count() == 10
