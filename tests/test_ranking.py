"""Distributed rank numbering against a plain sort."""

import random

from pyspark.sql import functions as F

from tracestats.operators import ranking


def test_with_rank_matches_a_sort(spark):
    rnd = random.Random(5)
    # Made up for the test: hosts with repeated byte values so ties need the host order.
    rows = [(f"h{i:04d}", rnd.choice([0, 7, 7, 100, 2**40, -3, rnd.randrange(10**6)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "host string, bytes_sent bigint").repartition(5)
    ranked = ranking.with_rank(df, ranking.by_measure("bytes_sent"), "rank", {"running": "bytes_sent"})
    got = sorted((r["rank"], r.host, r.running, r.running_total) for r in ranked.collect())
    expected_order = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = sum(r[1] for r in rows)
    running, want = 0, []
    for i, (host, value) in enumerate(expected_order, start=1):
        running += value
        want.append((i, host, running, total))
    assert got == want


def test_with_rank_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "host string, bytes_sent bigint")
    assert ranking.with_rank(df, ranking.by_measure("bytes_sent")).count() == 0


def test_ranks_are_dense_across_partitions(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("host"), (F.col("id") % 97).alias("bytes_sent"))
    ranks = [r["rank"] for r in ranking.with_rank(df, ranking.by_measure("bytes_sent")).select("rank").collect()]
    assert sorted(ranks) == list(range(1, 5001))


def test_running_totals_carry_over_ranges(spark):
    changes = [("s", k * 7 - 40, 1 if k % 3 else -1) for k in range(30)] + [("t", 5, 9)]
    got = ranking.running_totals(spark.createDataFrame(changes, "s string, at long, d long"), ("s",), "at", "d", "total", 20)
    total, want = 0, [("t", 5, 9)]
    for key, at, change in changes[:-1]:
        total += change
        want.append((key, at, total))
    assert sorted((r["s"], r["at"], r["total"]) for r in got.collect()) == sorted(want)
