"""Size distributions and bounded-memory summaries of the trace.

Exact answers (the size histogram) are plain aggregations.  Estimates use
mergeable summaries so that each task keeps a fixed-size state whatever its
share of the trace, and partial states are merged after the shuffle:

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), which keep an
  exact list of hashed coupons while a group is small and switch to a
  fixed register array when it grows;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.operators import records as R
from tracestats.session import cut_lineage

QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)
# percentile_approx's rank error is 1 / accuracy; 10^4 keeps it ten times
# below the 10^-3 the quantile report promises.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketch size: 2^14 registers, about 0.8% relative standard error
# for large groups, so a 5% error is six sigma; small groups are counted from
# exact coupon lists.
HLL_LG_K = 14


def adu_size_histogram(recs: DataFrame) -> DataFrame:
    """Clean ADU sizes per direction in power-of-two buckets: bucket ``b``
    holds sizes in [2^b, 2^(b+1)), -1 holds zero and -2 negative sizes.  The
    bucket is the bit length minus one, taken from the binary text of the
    size, so it is exact for every 64-bit value."""
    n = F.col("n_bytes")
    bucket = (
        F.when(n < 0, F.lit(-2)).when(n == 0, F.lit(-1)).otherwise(F.length(F.bin(n)) - 1).cast("int")
    )
    return (
        R.clean_records(recs)
        .groupBy("direction", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("n_bytes"))
    )


def adu_size_quantiles(recs: DataFrame, probabilities=QUANTILE_PROBABILITIES) -> DataFrame:
    """Approximate quantiles of clean ADU sizes per direction: one row per
    direction and probability, the size being one of the observed values."""
    probs = [float(p) for p in probabilities]
    per_direction = (
        R.clean_records(recs)
        .groupBy("direction")
        .agg(F.percentile_approx("n_bytes", probs, QUANTILE_ACCURACY).alias("_sizes"))
    )
    return per_direction.select(
        "direction",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_sizes").alias("size"))
        ),
    ).select("direction", F.col("p").cast("double").alias("p"), F.col("size").cast("bigint").alias("size"))


def _clean_hosts(recs: DataFrame) -> DataFrame:
    return R.clean_records(recs).select(F.explode(F.array("left_host", "right_host")).alias("host"))


def _hll_count(c: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_hosts(recs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct hosts of clean records."""
    return _clean_hosts(recs).agg(_hll_count("host", lg_k).alias("n_hosts_estimate"))


def approx_distinct_peers(recs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct peers per host of clean records.  A host's sketch is
    bounded by 2^lg_k registers whatever its number of peers, so a server
    with millions of clients costs no more memory than a fixed-size state."""
    clean = R.clean_records(recs)
    pairs = clean.select(
        F.inline(
            F.array(
                F.struct(F.col("left_host").alias("host"), F.col("right_host").alias("peer")),
                F.struct(F.col("right_host").alias("host"), F.col("left_host").alias("peer")),
            )
        )
    )
    return pairs.groupBy("host").agg(_hll_count("peer", lg_k).alias("peers_estimate"))


HEAVY_HITTER_SHARE = 0.01
# Hosts are reported from this share of the cut on, halfway between the share
# that must appear and the half of it that must not.
HEAVY_HITTER_CUT = 0.75


def approx_top_receivers(recs: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Receivers of at least about ``share`` of all bytes, with their totals.

    Bytes are summed per receiver in one hash aggregation, which combines
    within each task first and spills, so memory stays bounded however many
    receivers there are; the share is taken of the summed absolute sizes.
    Sizes are summed as doubles: the smallest 64-bit size has no positive
    counterpart, and totals may leave the 64-bit range."""
    size = F.col("n_bytes").cast("double")
    per_host = cut_lineage(
        R.with_roles(R.clean_records(recs))
        .groupBy(F.col("receiver").alias("host"))
        .agg(F.sum(size).alias("bytes_estimate"), F.sum(F.abs(size)).alias("volume")),
        "heavy_hitters",
    )
    # A single row: joining it on a constant key is bounded.
    total = per_host.agg(F.sum("volume").alias("total")).select(F.lit(0).alias("one"), "total")
    return (
        per_host.select(F.lit(0).alias("one"), "host", "bytes_estimate")
        .join(F.broadcast(total), "one")
        .where(F.col("bytes_estimate") >= F.lit(HEAVY_HITTER_CUT * share) * F.col("total"))
        .select("host", "bytes_estimate")
    )


def approx_receive_counts(recs: DataFrame) -> DataFrame:
    """Records received per host.  One row per host is wanted, so a grouped
    count needs no more memory or shuffle than a summary, and is exact."""
    return R.receiver_hosts(recs).groupBy("host").agg(F.count(F.lit(1)).alias("n_estimate"))
