"""When a link's load moved to a new level and stayed there.

A day is cut into stretches of steady load.  More stretches fit the load better, but
each costs a penalty in proportion to how much the load jumps about from one slot to
the next, so a busy but steady link stays in one piece.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import billing

SLOTS = 24 * 3_600 // billing.SLOT_SECONDS
PENALTY = 17.0
# Sums of a day's squared levels are exact to about this much.
ROUNDING = 1e-7


def steady_stretches(levels: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """Start and end (excluded) of the stretches of smallest total cost.

    A stretch costs the squared distances of its levels from their mean, plus
    ``penalty`` times half the mean squared step between neighbouring levels.
    Of equally cheap cuts, one with the fewest stretches is taken."""
    n = len(levels)
    per_stretch = penalty * np.mean(np.diff(levels) ** 2) / 2 if n > 1 else 0.0
    centred = levels - levels.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    cost, pieces, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
        total = cost[:end] + np.maximum(spread, 0) + per_stretch
        cheapest = np.flatnonzero(total <= total.min() + ROUNDING)
        begin[end] = cheapest[np.argmin(pieces[cheapest])]
        cost[end], pieces[end] = total[begin[end]], pieces[begin[end]] + 1
    found, end = [], n
    while end:
        found.append((int(begin[end]), end))
        end = begin[end]
    return found[::-1]


def link_load_changes(lines: DataFrame, files: DataFrame, day: dt.date, penalty: float = PENALTY) -> DataFrame:
    """One row per stretch of steady load of each link on the UTC ``day``: ``link``,
    ``started_at``, ``n_slots`` of 5 minutes and ``mean_level``.

    A slot's level is log2(1 + bytes), so halving and doubling weigh alike; slots without
    traffic, or with a negative sum, have level 0.  A link has at most 288 slots with
    traffic, which one task cuts."""
    start = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp()) * T.MICROS_PER_SECOND
    of_day = F.col("slot").between(start, start + SLOTS * billing.SLOT_MICROS - 1)
    loads = billing.slot_bytes(lines, files).where(of_day).select(
        "link",
        ((F.col("slot") - start) / billing.SLOT_MICROS).cast("int").alias("slot"),
        F.log2(1 + F.greatest(F.col("n_bytes").cast("double"), F.lit(0.0))).alias("level"),
    )

    def cut(slots: pd.DataFrame) -> pd.DataFrame:
        levels = np.zeros(SLOTS)
        busy = slots.dropna(subset=["slot"])
        levels[busy["slot"].astype(int)] = busy["level"]
        rows = [(slots["link"].iloc[0], a, b - a, levels[a:b].mean()) for a, b in steady_stretches(levels, penalty)]
        return pd.DataFrame(rows, columns=["link", "slot", "n_slots", "mean_level"])

    # Links without traffic that day have one row without a slot.
    days = files.select("link").distinct().join(loads, "link", "left")
    found = days.groupBy("link").applyInPandas(cut, "link string, slot bigint, n_slots bigint, mean_level double")
    started = T.micros_to_timestamp(F.col("slot") * billing.SLOT_MICROS + start)
    return found.select("link", started.alias("started_at"), "n_slots", "mean_level")
