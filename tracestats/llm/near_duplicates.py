"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, bit by bit, the majority over the hashes
of its word shingles; near copies differ in few bits.  Fingerprints are looked
up under structured bit masks (Pagh, 2016): each bit gets a vector of r + 1
binary digits, and each of the 2^(r+1) - 1 masks keeps the bits whose vectors
have an odd overlap with one such vector.  For any r differing bits some vector
overlaps evenly with all of theirs, so that mask hides them all: no pair within
r bits is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts, spaced_words
from tracestats.operators.graph import smallest_connected
from tracestats.session import cut_lineage

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SHINGLE_SEED = 42
MASK_FAMILIES = 3
BUCKET_SIZE = 512


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """XXH64 of each run of ``shingle_words`` words, or of all words if there
    are fewer; A-Z count as a-z."""
    words = [word.lower() for word in spaced_words(text)]
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(b" ".join(run), SHINGLE_SEED) for run in runs], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes, as a signed 64-bit number."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column; zero for texts without words."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(shingle_hashes(text, shingle_words)) for text in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int, family: int = 0) -> list[int]:
    """Masks such that any ``radius`` bits are all hidden by at least one, as
    signed numbers.  Each family deals the vectors to the bits in its own way."""
    vectors = (1 << radius + 1) - 1
    of_bit = [(bit + family * (bit // vectors)) % vectors + 1 for bit in range(FINGERPRINT_BITS)]
    masks = [
        sum(1 << bit for bit, own in enumerate(of_bit) if (own & vector).bit_count() % 2)
        for vector in range(1, vectors + 1)
    ]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _keyed(members: DataFrame, radius: int, family: int) -> DataFrame:
    """One row per fingerprint and mask; ``kept`` are the bits its key consists of."""
    masks = F.array(*map(F.lit, covering_masks(radius, family)))
    kept = F.col("kept").bitwiseOR(F.col("mask"))
    return members.select("fp", "path", "kept", F.posexplode(masks).alias("table", "mask")).select(
        "fp",
        (F.col("path") * len(covering_masks(radius)) + F.col("table")).alias("path"),
        kept.alias("kept"),
        F.col("fp").bitwiseAND(kept).alias("key"),
    )


def _bucket_links(radius: int):
    @F.pandas_udf("array<struct<u bigint, v bigint>>")
    def links(buckets: pd.Series) -> pd.Series:
        """Each bucket's fingerprints linked into trees, by search over the near ones."""
        found = []
        for bucket in buckets:
            pairs, left = [], np.asarray(bucket, np.int64)
            while len(left):
                root, left = left[0], left[1:]
                reached = [root]
                while reached and len(left):
                    near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= radius
                    reached.extend(left[near])
                    pairs.extend({"u": int(root), "v": int(other)} for other in left[near])
                    left = left[~near]
            found.append(pairs)
        return pd.Series(found)

    return links


def near_links(fingerprints: DataFrame, radius: int = MAX_BITS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links ``u``, ``v`` that join every pair within ``radius`` bits, directly
    or through others; ``fingerprints`` has distinct values ``fp``.

    Fingerprints that share a key form a bucket.  One with more than
    ``bucket_size`` members is dealt out again under a further family of masks,
    which again covers every near pair; after the last family at most 16 bits
    are free, so no bucket grows with the data.  Within a bucket trees are
    returned, never all pairs."""
    links = None
    members = fingerprints.select("fp", F.lit(0).alias("path"), F.lit(0).cast("long").alias("kept"))
    for family in range(MASK_FAMILIES):
        keyed = cut_lineage(_keyed(members, radius, family), "buckets")
        sizes = keyed.groupBy("path", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sizes = cut_lineage(sizes, "buckets")
        fits = F.col("n") <= bucket_size if family + 1 < MASK_FAMILIES else F.lit(True)
        buckets = keyed.join(sizes.where(fits), ["path", "key"]).groupBy("path", "key").agg(
            F.collect_list("fp").alias("bucket")
        )
        found = buckets.select(F.inline(_bucket_links(radius)("bucket"))).distinct()
        links = found if links is None else links.unionByName(found)
        crowded = sizes.where(~fits)
        if crowded.limit(1).count() == 0:
            break
        members = keyed.join(crowded, ["path", "key"]).select("fp", "path", "kept")
    return links


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Groups documents whose fingerprints differ in at most ``max_bits`` bits,
    directly or through others.

    Returns per document the id, its ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id of its group.  Texts without words,
    null ones included, share fingerprint zero and are linked like any other.
    Repeated rows are returned once each; a null id never names a group that
    has another.  Equal fingerprints are reduced to one row before any
    comparison, so exact copies cost nothing further.  An empty table gives no
    rows; other columns are not read."""
    marked = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col).cast("string"), shingle_words).alias("fp")),
        "fingerprints",
    )
    distinct = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = smallest_connected(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    rooted = cut_lineage(rooted, "fingerprints")
    groups = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "fingerprints")
    named = cut_lineage(rooted.join(groups, "root").select("fp", "component_id"), "fingerprints")
    return marked.join(named, "fp").select(
        F.col("doc_id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_texts(spark, tables_dir, "documents", ("doc_id", "text")))
