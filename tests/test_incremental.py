"""The incremental totals store: batches, stops and restarts."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from datasets import tables_dir
from tracestats.operators import records, totals
from tracestats.plans import incremental
from tracestats.sources import tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_resume_after_stop_matches_one_pass(spark):
    d = tables_dir("sf0.001")
    lines, files = tables.adu_lines(spark, d), tables.trace_files(spark, d)
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "store")
    partial = incremental.incremental_traffic_upsert(spark, lines, files, store, files_per_batch=3, max_batches=2)
    assert incremental.committed_version(spark, store) == 2
    assert partial.count() > 0
    final = incremental.incremental_traffic_upsert(spark, lines, files, store, files_per_batch=5)
    assert rows(final) == rows(totals.host_traffic(records.parse_records(lines.select("line"))))
    again = incremental.incremental_traffic_upsert(spark, lines, files, store, files_per_batch=5)
    assert rows(again) == rows(final)


def test_uncommitted_version_is_written_again(spark):
    d = tables_dir("sf0.001")
    lines, files = tables.adu_lines(spark, d), tables.trace_files(spark, d)
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "store")
    incremental.incremental_traffic_upsert(spark, lines, files, store, files_per_batch=4, max_batches=1)
    # A stop between the totals write and the commit leaves a version with no path log.
    stray = incremental.stored_totals(spark, store).limit(3)
    stray.write.parquet(os.path.join(store, "totals", "v=2-stopped"))
    assert incremental.committed_version(spark, store) == 1
    final = incremental.incremental_traffic_upsert(spark, lines, files, store, files_per_batch=4)
    assert rows(final) == rows(totals.host_traffic(records.parse_records(lines.select("line"))))


def test_commit_is_one_file_and_an_unreadable_log_is_no_empty_one(spark):
    d = tables_dir("sf0.001")
    lines, files = tables.adu_lines(spark, d), tables.trace_files(spark, d)
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "store")
    incremental.incremental_traffic_upsert(spark, lines, files, store, files_per_batch=5, max_batches=1)
    commits = [name for _, _, names in os.walk(os.path.join(store, "processed")) for name in names if name.endswith(".parquet")]
    assert len(commits) == 1
    unreadable = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(1,)], "n int").write.parquet(os.path.join(unreadable, "processed", "a=1"))
    spark.createDataFrame([(1,)], "n int").write.parquet(os.path.join(unreadable, "processed", "b=1"))
    with pytest.raises(Exception) as failure:
        incremental.committed_version(spark, unreadable)
    assert not isinstance(failure.value, AnalysisException) or failure.value.getCondition() != "PATH_NOT_FOUND"


def test_many_files_make_few_batches(spark):
    rows_of = [(f"f{i:03}", f"ADU: 1.0 10.0.0.{i % 7}.5 > 198.18.0.1.80 {i}") for i in range(300)]
    lines = spark.createDataFrame(rows_of, "path string, line string")
    files = lines.selectExpr("path", "cast(substr(path, 2) as bigint) as delivery_id", "timestamp'2026-03-02' as arrived_at", "'a' as link", "timestamp'2026-03-02' as hour_start")
    store = os.path.join(tempfile.mkdtemp(prefix="run-"), "store")
    final = incremental.incremental_traffic_upsert(spark, lines, files, store)
    assert 1 < incremental.committed_version(spark, store) <= 12
    assert rows(final) == rows(totals.host_traffic(records.parse_records(lines.select("line"))))
