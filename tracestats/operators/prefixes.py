"""Heavy hitters among address prefixes: networks that stay heavy without their heavy parts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R

HEAVY_SHARE = "0.01"
# Prefixes longer than this are judged group by group; a group has 65,536 addresses at most.
GROUP_BITS = 16


def _heavy_up(addresses: pd.DataFrame, longest: int, shortest: int, least: int) -> pd.DataFrame:
    """Judges the prefixes from ``longest`` to ``shortest`` bits over rows of one prefix length.

    Returns the heavy ones, and with ``bits`` -1 what is left at ``shortest`` bits."""
    level = addresses[["network", "own_bytes", "all_bytes"]]
    found = []
    for bits in range(longest, shortest - 1, -1):
        mask = (1 << 32) - (1 << 32 - bits)
        level = level.assign(network=level["network"] & mask).groupby("network", as_index=False).sum()
        heavy = (level["own_bytes"] > 0) & (level["own_bytes"] >= least)
        found.append(level[heavy].assign(bits=bits))
        level = level.assign(own_bytes=np.where(heavy, 0, level["own_bytes"]))
    return pd.concat([*found, level.assign(bits=-1)])[["network", "bits", "own_bytes", "all_bytes"]]


def heavy_prefixes(recs: DataFrame, share: str | float = HEAVY_SHARE) -> DataFrame:
    """Prefixes of 0 to 32 bits whose addresses receive at least ``share`` of all bytes,
    not counting addresses in longer heavy prefixes.

    Returns ``prefix`` (a.b.c.d/bits), ``own_bytes`` (without heavy parts) and
    ``all_bytes``.  Clean records with IPv4 receivers count.  Bytes are summed per
    address first; /16 networks are then judged side by side, and the shorter prefixes
    from one row per /16 network, so no step holds more than 65,536 rows."""
    share = Decimal(str(share))
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    received = R.with_roles(R.clean_records(recs)).where(T.is_ipv4("receiver"))
    octets = F.split("receiver", r"\.").cast("array<bigint>")
    network = F.aggregate(octets, F.lit(0).cast("bigint"), lambda number, octet: number * 256 + octet)
    hosts = received.groupBy("receiver").agg(F.sum("n_bytes").alias("own_bytes"))
    hosts = hosts.select(network.alias("network"), "own_bytes", F.col("own_bytes").alias("all_bytes")).persist()
    total = hosts.agg(F.sum("own_bytes").alias("total")).first()["total"] or 0
    least = math.ceil(share * total)
    schema = "network bigint, bits int, own_bytes bigint, all_bytes bigint"

    def within(group: pd.DataFrame) -> pd.DataFrame:
        return _heavy_up(group, 32, GROUP_BITS, least)

    def above(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.concat([pd.DataFrame({"network": [], "own_bytes": [], "all_bytes": []}, dtype="int64"), *groups])
        yield _heavy_up(rest, GROUP_BITS - 1, 0, least)

    long = hosts.groupBy(F.shiftright("network", 32 - GROUP_BITS)).applyInPandas(within, schema).persist()
    short = long.where("bits = -1").coalesce(1).mapInPandas(above, schema)
    parts = [F.pmod(F.shiftright("network", shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]
    prefix = F.concat(F.concat_ws(".", *parts), F.lit("/"), F.col("bits").cast("string"))
    return long.unionByName(short).where("bits >= 0").select(prefix.alias("prefix"), "own_bytes", "all_bytes")
