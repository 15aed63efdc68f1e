"""Host pairs that connect at regular intervals.

For a period P, every opening is a unit vector whose angle is its place within P.  The
vectors of regular openings point the same way and their mean has length 1; those of
irregular ones cancel out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.session import cut_lineage

PAIR = ("client", "server")
MIN_PERIOD, MAX_PERIOD = 10, 3_600
MIN_OPENINGS = 10
MIN_CYCLES = 10
SAME_STRENGTH = 1e-6
# Openings of one pair that a task turns into vectors at a time.
PART_OPENINGS = 10_000
_BLOCK = 1 << 20


def opening_times(lines: DataFrame) -> DataFrame:
    """When each client opened a connection to each server: ``client``, ``server`` and
    ``at`` in microseconds, each time once, on all links and ports together."""
    recs = R.parse_records(lines, with_time=True)
    whole = T.has_five_parts("left_endpoint") & T.has_five_parts("right_endpoint")
    openings = recs.where((F.col("tag") == "SYN:") & whole & T.is_timed())
    return openings.select(
        F.col("left_host").alias("client"), F.col("right_host").alias("server"), F.col("record_micros").alias("at")
    ).distinct()


def vector_sums(seconds: np.ndarray, longest: int) -> np.ndarray:
    """The sum of the openings' unit vectors, as a complex number, for each whole period
    from ``MIN_PERIOD`` to ``longest`` seconds."""
    periods = np.arange(MIN_PERIOD, longest + 1)
    width = max(1, _BLOCK // len(seconds))
    blocks = [periods[k : k + width] for k in range(0, len(periods), width)]
    return np.concatenate([np.exp(2j * np.pi * np.divide.outer(seconds, block)).sum(axis=0) for block in blocks])


def _sums(offsets: pd.Series, longest: pd.Series) -> pd.DataFrame:
    sums = [vector_sums(micros / T.MICROS_PER_SECOND, upto) for micros, upto in zip(offsets, longest)]
    return pd.DataFrame({"x": [s.real for s in sums], "y": [s.imag for s in sums]})


def _strongest(offsets: pd.Series, longest: pd.Series) -> pd.DataFrame:
    found = []
    for micros, upto in zip(offsets, longest):
        strengths = np.abs(vector_sums(micros / T.MICROS_PER_SECOND, upto)) / len(micros)
        best = np.flatnonzero(strengths >= strengths.max() - SAME_STRENGTH)[-1]
        found.append((MIN_PERIOD + best, strengths.max()))
    return pd.DataFrame(found, columns=["period", "strength"])


def periodic_connections(lines: DataFrame, part_openings: int = PART_OPENINGS) -> DataFrame:
    """The strongest period of each pair of hosts with at least ten openings, out of the
    whole seconds from 10 to 3,600 that fit ten times between its first and last opening.

    ``strength`` is 1 for perfectly regular openings; of periods equally strong the longest
    is given, as its divisors are periods too.  The openings of a busy pair are dealt over
    parts of about ``part_openings``, whose vectors are summed apart and then added."""
    times = cut_lineage(opening_times(lines), "openings")
    span = F.max("at") - F.min("at")
    longest = F.least(F.floor(span / (MIN_CYCLES * T.MICROS_PER_SECOND)), F.lit(MAX_PERIOD)).cast("int")
    pairs = times.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_openings"), F.min("at").alias("first"), longest.alias("longest")
    )
    wanted = pairs.where((F.col("n_openings") >= MIN_OPENINGS) & (F.col("longest") >= MIN_PERIOD))
    n_parts = F.ceil(F.col("n_openings") / part_openings)
    parts = cut_lineage(
        times.join(wanted, list(PAIR))
        .groupBy(*PAIR, "n_openings", "longest", n_parts.alias("n_parts"), F.pmod(F.xxhash64("at"), n_parts).alias("part"))
        .agg(F.collect_list(F.col("at") - F.col("first")).alias("offsets")),
        "openings",
    )
    strongest = F.pandas_udf(_strongest, "period bigint, strength double")
    whole = parts.where("n_parts = 1").withColumn("best", strongest("offsets", "longest"))
    sums = F.pandas_udf(_sums, "x array<double>, y array<double>")
    busy = parts.where("n_parts > 1").withColumn("sums", sums("offsets", "longest"))
    by_period = busy.select(*PAIR, "n_openings", F.posexplode(F.arrays_zip("sums.x", "sums.y")).alias("step", "sum"))
    strengths = by_period.select(*PAIR, "n_openings", (F.col("step") + MIN_PERIOD).cast("bigint").alias("period"), "sum.*")
    strengths = strengths.groupBy(*PAIR, "n_openings", "period").agg(
        (F.hypot(F.sum("x"), F.sum("y")) / F.col("n_openings")).alias("strength")
    )
    top = F.max("strength")
    ranked = strengths.groupBy(*PAIR, "n_openings").agg(
        top.alias("strength"), F.collect_list(F.struct("period", "strength")).alias("all")
    )
    near = F.filter("all", lambda s: s["strength"] >= F.col("strength") - SAME_STRENGTH)
    columns = (*PAIR, "n_openings", "period_seconds", "strength")
    return (
        whole.select(*PAIR, "n_openings", F.col("best.period").alias("period_seconds"), "best.strength")
        .unionByName(ranked.withColumn("period_seconds", F.array_max(near)["period"]).select(*columns))
        .select(*columns)
    )
