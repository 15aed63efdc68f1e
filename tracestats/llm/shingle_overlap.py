"""Near-duplicate documents by the exact overlap of their word shingles.

Candidates come from fast similarity sketches (Dahlgaard, Knudsen and Thorup,
2017): in each round every shingle is hashed into one of the sketch's bins, a bin
keeps the smallest value of the first round that reached it, and after as many
rounds as there are bins each bin is served in turn, so none stays empty.  Two
sketches agree in a bin as often as their sets overlap.  Bins are banded: sets
that agree in a whole band share a bucket.  Every link is confirmed on full sets.

A bucket is never expanded into all its pairs.  Its members are first compared
with the one that meets most others; what that joins counts as one class from then
on.  Members of different classes are compared further only if their sketches and
their counts of shingles per hash range allow the overlap.  The counts give a strict
bound: what one set has more in a range, the other lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.near_duplicates import shingle_hashes
from tracestats.llm.texts import read_texts
from tracestats.operators.graph import smallest_connected
from tracestats.session import cut_lineage

SHINGLE_WORDS = 3
MIN_PERCENT = 85
BANDS = 30
BAND_BINS = 5
# Share of bins that must agree before two sets are compared in full: with 150
# bins, five standard deviations below the least overlap.
SKETCH_SLACK = 0.15
BLOCK_MEMBERS = 256
HASH_RANGES = 512


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def similarity_sketch(hashes: np.ndarray, bins: int) -> np.ndarray:
    """One 64-bit value per bin for a set of distinct hashes; an empty one fills no bin.

    The round number leads each value, so a bin keeps the smallest value of the
    earliest round that reached it.  Rounds are taken several at a time."""
    sketch = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    done, at_once = 0, 1 + 3 * bins // max(1, len(hashes))
    while len(hashes) and done < 2 * bins:
        rounds = np.arange(done, min(done + at_once, 2 * bins), dtype=np.uint64)[:, None]
        values = _mixed(hashes[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        dealt = ((values & np.uint64(0xFFFFFFFF)) * np.uint64(bins)) >> np.uint64(32)
        at = np.where(rounds < bins, dealt, rounds - np.uint64(bins) * (rounds >= bins)).astype(np.int64)
        np.minimum.at(sketch, at.ravel(), ((rounds << np.uint64(48)) | (values >> np.uint64(16))).ravel())
        done += at_once
        if sketch.max() != np.iinfo(np.uint64).max:
            break
    return sketch


def _band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """A bucket number per band, equal where all bins of the band agree."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch.reshape(bands, -1).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _range_counts(hashes: np.ndarray) -> np.ndarray:
    """Number of hashes per hash range, 255 at most; a lower count never widens a difference."""
    return np.minimum(np.bincount((hashes % np.uint64(HASH_RANGES)).astype(np.int64), minlength=HASH_RANGES), 255)


def _set_marks(text: Column, shingle_words: int, bands: int) -> Column:
    """Per text: a 128-bit name of its shingle set, the set's size, its buckets."""

    @F.pandas_udf("name binary, n_shingles long, buckets array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = np.unique(shingle_hashes(text, shingle_words))
                buckets = _band_keys(similarity_sketch(shingles, bands * BAND_BINS), bands)
                rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), len(shingles), buckets))
            yield pd.DataFrame(rows, columns=["name", "n_shingles", "buckets"])

    return of(text)


def _full_sets(text: Column, shingle_words: int, bands: int) -> Column:
    """Per text: the name of its shingle set, all its hashes, its sketch (two bytes a
    bin) and its counts by hash range (one byte each)."""

    @F.pandas_udf("name binary, shingles array<long>, sketch binary, counts binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = np.unique(shingle_hashes(text, shingle_words))
                sketch = _mixed(similarity_sketch(shingles, bands * BAND_BINS)).astype(np.uint16).tobytes()
                counts = _range_counts(shingles).astype(np.uint8).tobytes()
                rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), shingles.view(np.int64), sketch, counts))
            yield pd.DataFrame(rows, columns=["name", "shingles", "sketch", "counts"])

    return of(text)


def _overlapping(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``u``, ``v`` whose full sets overlap by ``min_percent`` of their union."""
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - F.col("shared")
    return (
        pairs.join(left, "u").join(right, "v")
        .select("u", "v", "a", "b", shared.alias("shared"))
        .where(100 * F.col("shared") >= min_percent * union)
        .select("u", "v")
    )


def _plausible_pairs(min_percent: int, bands: int):
    bins = bands * BAND_BINS
    least = (min_percent / 100 - SKETCH_SLACK) * bins

    def columns(block: np.ndarray) -> tuple[np.ndarray, ...]:
        nodes, roots, sizes = (np.array([m[name] for m in block], np.int64) for name in ("node", "root", "n"))
        sketches = np.frombuffer(b"".join(m["sketch"] for m in block), np.uint16).reshape(-1, bins)
        counts = np.frombuffer(b"".join(m["counts"] for m in block), np.uint8).reshape(-1, HASH_RANGES)
        return nodes, roots, sizes, sketches, counts.astype(np.int16)

    @F.pandas_udf("array<struct<u bigint, v bigint>>")
    def pairs(left: pd.Series, right: pd.Series) -> pd.Series:
        """Of two blocks of one bucket, the pairs of different classes that may overlap enough."""
        found = []
        for a, b in zip(left, right):
            nodes, roots, sizes, sketches, counts = columns(b)
            near = set()
            for node, root, size, sketch, count in zip(*columns(a)):
                may = np.flatnonzero((roots != root) & (100 * np.minimum(sizes, size) >= min_percent * np.maximum(sizes, size)))
                may = may[(sketches[may] == sketch).sum(axis=1) >= least]
                more = np.maximum(counts[may] - count, 0).sum(axis=1, dtype=np.int64)
                less = np.maximum(count - counts[may], 0).sum(axis=1, dtype=np.int64)
                shared = np.minimum(sizes[may] - more, size - less)
                may = may[100 * shared >= min_percent * (sizes[may] + size - shared)]
                near.update((int(min(node, v)), int(max(node, v))) for v in nodes[may])
            found.append([{"u": u, "v": v} for u, v in near])
        return pd.Series(found)

    return pairs


def overlap_links(members: DataFrame, sets: DataFrame, min_percent: int, bands: int) -> DataFrame:
    """Links ``u``, ``v`` between sets that connect all sets which overlap enough.

    ``members`` has a row ``bucket``, ``node`` for each set in a shared bucket,
    ``sets`` each set's ``node``, ``shingles``, ``sketch`` and ``counts``."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    met = members.join(sizes, "bucket").groupBy("node").agg(F.sum("n").alias("met"))
    centres = (
        members.join(met, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("met", "node"))["node"].alias("centre"))
    )
    pairs = members.join(centres, "bucket").where("node != centre")
    pairs = pairs.select(F.least("node", "centre").alias("u"), F.greatest("node", "centre").alias("v")).distinct()
    links = cut_lineage(_overlapping(pairs, sets, min_percent), "overlaps")
    roots = smallest_connected(links)

    classed = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    classed = cut_lineage(classed, "overlaps")
    mixed = (
        classed.groupBy("bucket")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low != high and n > 2")
        .select("bucket", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks"))
    )
    member = F.struct("node", "root", F.size("shingles").alias("n"), "sketch", "counts")
    blocks = cut_lineage(
        classed.join(mixed, "bucket")
        .join(sets, "node")
        .groupBy("bucket", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(member).alias("held")),
        "overlaps",
    )
    other = blocks.select("bucket", F.col("block").alias("other"), F.col("held").alias("beside"))
    facing = blocks.join(other, "bucket").where("block <= other")
    further = facing.select(F.inline(_plausible_pairs(min_percent, bands)("held", "beside"))).distinct()
    return links.unionByName(_overlapping(further, sets, min_percent))


def overlap_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
) -> DataFrame:
    """Groups documents whose sets of word shingles share at least ``min_percent``
    per cent of their union, directly or through others.

    Returns per document the id, ``n_shingles`` (size of its set), ``component_id``
    (smallest id of its group) and ``kept`` (true for that document).  A text with
    fewer than ``shingle_words`` words has them all as its one shingle.  Null texts
    and texts without words have empty sets and are linked with nothing.  A row
    without an id cannot name a group: it gets a null one and is kept.  Repeated
    rows are returned once each.  An empty table gives no rows; other columns are
    not read.  A pair at the least overlap shares no band once in 10^8 pairs (30
    bands of 5 bins, 85 per cent)."""
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    marked = cut_lineage(
        own.select("doc_id", _set_marks(F.col("text"), shingle_words, bands).alias("set")).select("doc_id", "set.*"),
        "shingle-sets",
    )
    named = marked.where("doc_id is not null and n_shingles > 0")
    distinct = cut_lineage(
        named.groupBy("name")
        .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    in_buckets = distinct.select("node", F.explode("buckets").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = cut_lineage(in_buckets.join(shared, "bucket").select("bucket", "node"), "shingle-sets")
    wanted = distinct.join(members.select("node").distinct(), "node").select("node", "name", "first_id")
    wanted = cut_lineage(wanted, "shingle-sets")
    texts = own.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    full = texts.select(_full_sets(F.col("text"), shingle_words, bands).alias("set")).select("set.*")
    full = cut_lineage(full, "shingle-sets")
    sets = full.join(wanted.select("node", "name"), "name").dropDuplicates(["node"]).drop("name")
    sets = cut_lineage(sets, "shingle-sets")
    roots = smallest_connected(overlap_links(members, sets, min_percent, bands))
    rooted = distinct.select("name", "first_id", "node").join(roots, "node", "left")
    rooted = cut_lineage(rooted.select("name", "first_id", F.coalesce("root", "node").alias("root")), "shingle-sets")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = cut_lineage(rooted.join(firsts, "root").select("name", "component_id"), "shingle-sets")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        marked.select("doc_id", "n_shingles", "name")
        .join(groups, "name", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .select(
            F.col("doc_id").alias(id_col),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def document_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of overlapping documents over the whole ``documents`` table."""
    return overlap_groups(read_texts(spark, tables_dir, "documents", ("doc_id", "text")))
