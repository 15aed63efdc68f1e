"""Copies of a trace fit for sharing: hosts replaced by pseudonyms.

Pseudonyms keep common address prefixes: whether a bit is flipped depends on the secret
key and the bits before it only, so two addresses share exactly as many leading bits as
their pseudonyms (Xu, Fan, Ammar and Moon, 2002).  All flips below one octet come from one
keyed digest of the octets before it.
"""

from __future__ import annotations

import hmac
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R

CACHED_HOSTS = 1 << 17


@lru_cache(CACHED_HOSTS)
def _flips(key: bytes, octets_before: str) -> int:
    """512 pseudo-random bits, of which 1 to 255 decide on the bits of the next octet."""
    return int.from_bytes(hmac.digest(key, octets_before.encode(), "sha512"))


@lru_cache(CACHED_HOSTS)
def pseudonym(key: bytes, host: str) -> str:
    """The IPv4 address that stands for ``host`` under ``key``."""
    before, octets = "", []
    for octet in host.split("."):
        flips, value = _flips(key, before), int(octet)
        # Bits of an octet form a binary tree; a node is numbered by its level and the path to it.
        flipped = sum((flips >> (1 << level | value >> 8 - level) & 1) << 7 - level for level in range(8))
        octets.append(str(value ^ flipped))
        before += octet + "."
    return ".".join(octets)


def pseudonym_column(host: Column, key: str) -> Column:
    """Pseudonyms of a column of IPv4 addresses.  The key does not show in query plans.

    Several such columns of a frame are worked out in one exchange with Python, which
    Spark does not do for functions over iterators of batches."""
    secret = key.encode()

    @F.pandas_udf("string")
    def named(hosts: pd.Series) -> pd.Series:
        codes, different = pd.factorize(hosts)
        return pd.Series([pseudonym(secret, host) for host in different], dtype=object).take(codes)

    return named(host)


def anonymised_trace(lines: DataFrame, key: str) -> DataFrame:
    """The clean records of ``lines`` (path, line_no, line) between two IPv4 hosts, repeats
    included, with both hosts replaced by their pseudonyms and all else unchanged.

    Every line is rewritten where it is read; nothing is shuffled."""
    if not key:
        raise ValueError("a secret key is needed")
    recs = R.clean_records(R.parse_records(lines, keep=("path", "line_no")))
    known = recs.where(T.is_ipv4("left_host") & T.is_ipv4("right_host")).withColumns(
        {"left_name": pseudonym_column(F.col("left_host"), key), "right_name": pseudonym_column(F.col("right_host"), key)}
    )

    def renamed(endpoint: str, host: str, name: str) -> Column:
        return F.concat(name, F.col(endpoint).substr(F.length(host) + 1, F.length(endpoint)))

    start, upto = F.substring_index("line", " ", 2), F.substring_index("line", " ", 5)
    rest = F.col("line").substr(F.length(upto) + 1, F.length("line"))
    left, right = renamed("left_endpoint", "left_host", "left_name"), renamed("right_endpoint", "right_host", "right_name")
    line = F.concat(F.concat_ws(" ", start, left, "direction", right), rest)
    return known.select("path", "line_no", line.alias("line"))
