"""Allow and block rules for web addresses, matched by a sort-merge range join.

With its host labels reversed, an address sorts next to its parents: everything
under ``example.com/en/`` lies in one interval of such keys.  Addresses and rules
are sorted together, and one sweep keeps the stack of rules whose intervals are
open.  The rules are never broadcast, so their number is not limited.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _range_of(cuts: list[str]):
    """Range number of the first and the last place that a string begins."""

    @F.pandas_udf("struct<first int, last int>")
    def ranges(places: pd.Series) -> pd.DataFrame:
        found = [(bisect_right(cuts, place), bisect_right(cuts, place + _LAST)) for place in places]
        return pd.DataFrame(found, columns=["first", "last"])

    return ranges


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives each address the longest open rule; rows come by range and place."""
    current, active = None, []
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if row.range != current:
                current, active = row.range, []
            while active and not row.place.startswith(active[-1].key):
                active.pop()
            if row.is_rule:
                active.append(row)
                continue
            rule = next((rule for rule in reversed(active) if row.key.startswith(rule.key)), None)
            found.append((row.row, rule and rule.rule, rule and rule.verdict))
        yield pd.DataFrame(found, columns=["row", "rule", "verdict"])


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Judges every address by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the address's path starts with the rule's.  Of rules
    of equal length the one with the longer host wins, of contradicting copies
    of a rule the one that blocks.  Rules without host are ignored.

    Returns per row the id, ``host``, ``path``, ``rule`` (host and path, null
    if none fits) and ``verdict`` (``default`` if none fits).  Null and broken
    addresses have empty host and path and fit no rule; repeated rows are
    returned once each; other columns are not read.

    An address is looked up once per parent domain, but never for more labels
    than the longest rule has.  The sorted keys are cut into ranges of equal
    size, a much-repeated address over several; each range also gets the rules
    that are open at its start."""
    wanted = (
        rules.where("host <> ''")
        .groupBy(F.translate("host", _UPPER, _UPPER.lower()).alias("host"), F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _key(_labels(F.col("host")), F.col("path")).alias("key"),
            F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("labels"), "host", "path").alias("rule"),
            F.size(_labels(F.col("host"))).alias("n_labels"),
            "verdict",
        )
    )
    deepest = wanted.agg(F.max("n_labels")).first()[0] or 1
    host, path = host_and_path(F.col("url"))
    addresses = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
        .select("page_id", host.alias("host"), path.alias("path"))
        .groupBy("page_id", "host", "path")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    labels = _labels(F.col("host"))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest)))
    keyed = addresses.select(
        F.struct("page_id", "host", "path", "copies").alias("row"),
        F.explode(F.transform(depths, lambda n: _key(F.slice(labels, 1, n), F.col("path")))).alias("key"),
    ).withColumn("place", F.concat("key", F.lit("\0"), F.hex(F.xxhash64("row"))))
    n_ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = keyed.repartitionByRange(n_ranges, "place").groupBy(F.spark_partition_id()).agg(F.min("place").alias("place"))
    cuts = sorted(row["place"] for row in firsts.collect())[1:]
    ranges = _range_of(cuts)
    row_type = keyed.schema["row"].dataType
    events = keyed.select(
        ranges("place")["first"].alias("range"), "place", F.lit(False).alias("is_rule"), "key", "row",
        F.lit(None).cast(wanted.schema["rule"].dataType).alias("rule"), F.lit(None).cast("string").alias("verdict"),
    ).unionByName(
        wanted.withColumn("ranges", ranges("key")).select(
            F.explode(F.sequence("ranges.first", "ranges.last")).alias("range"), F.col("key").alias("place"),
            F.lit(True).alias("is_rule"), "key", F.lit(None).cast(row_type).alias("row"), "rule", "verdict",
        )
    )
    ordered = events.repartition(n_ranges, "range").sortWithinPartitions("range", "place", F.desc("is_rule"))
    schema = f"row {row_type.simpleString()}, rule {wanted.schema['rule'].dataType.simpleString()}, verdict string"
    best = ordered.mapInPandas(_sweep, schema).groupBy("row").agg(
        F.max("rule").alias("rule"), F.max_by("verdict", "rule").alias("verdict")
    )
    return best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("row.copies").cast("int")))).select(
        F.col("row.page_id").alias(id_col),
        "row.host",
        "row.path",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the address of every row of ``pages``."""
    pages = read_texts(spark, tables_dir, "pages", ("page_id", "url"))
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
