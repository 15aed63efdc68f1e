"""Per-host traffic profiles: clustering hosts by behaviour and flagging
unusual hours.

Features are plain aggregates over clean records.  Clustering uses Spark
MLlib's k-means, whose training passes run on the executors; only the k
centres travel to the driver.  Anomalies use a robust per-host model (median
and median absolute deviation of the log hourly volume), computed with
grouped approximate percentiles: a host's group holds one row per active
hour, so even the busiest host is a small group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.operators import timeline
from tracestats.session import cut_lineage

FEATURES = ("bytes_sent", "bytes_received", "n_records", "n_peers", "hours_active")


def host_features(recs: DataFrame) -> DataFrame:
    """One row per host of clean records: bytes sent and received, records it
    took part in, distinct peers, and distinct UTC hours with a timed record.
    ``recs`` must carry ``record_micros``.

    The trace is read once: records are summed per (host, peer, hour) and
    that compact table is written; the per-host measures, including the two
    distinct counts, are groupings over it, so no task holds a large set."""
    clean = R.with_roles(R.clean_records(recs))
    self_traffic = F.col("sender") == F.col("receiver")
    zero = F.lit(0).cast("bigint")
    hour = T.hour_start_of("record_micros")
    sides = clean.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("sender").alias("host"),
                    F.col("receiver").alias("peer"),
                    hour.alias("hour"),
                    F.lit(1).cast("bigint").alias("n"),
                    F.col("n_bytes").alias("sent"),
                    zero.alias("received"),
                ),
                F.struct(
                    F.col("receiver").alias("host"),
                    F.col("sender").alias("peer"),
                    hour.alias("hour"),
                    F.when(self_traffic, 0).otherwise(1).cast("bigint").alias("n"),
                    zero.alias("sent"),
                    F.col("n_bytes").alias("received"),
                ),
            )
        )
    )
    compact = cut_lineage(
        sides.groupBy("host", "peer", "hour").agg(
            F.sum("n").alias("n"), F.sum("sent").alias("sent"), F.sum("received").alias("received")
        ),
        "host_features",
    )
    per_host = compact.groupBy("host").agg(
        F.sum("sent").alias("bytes_sent"),
        F.sum("received").alias("bytes_received"),
        F.sum("n").alias("n_records"),
    )
    peers = compact.groupBy("host", "peer").agg(F.lit(1).alias("_one")).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_peers")
    )
    hours = (
        compact.where(F.col("hour").isNotNull())
        .groupBy("host", "hour")
        .agg(F.lit(1).alias("_one"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("hours_active"))
    )
    return (
        per_host.join(peers, "host")
        .join(hours, "host", "left")
        .select("host", *FEATURES[:-1], F.coalesce("hours_active", F.lit(0)).cast("bigint").alias("hours_active"))
    )


def _model_features(df: DataFrame) -> DataFrame:
    """Log-scaled features plus two shape features: fan-out (distinct peers
    per record, near 1 for a host that meets a new peer on every record) and
    the share of its bytes a host sends."""
    # Negative byte totals are possible in dirty traces; clamp before the log.
    clamped = {c: F.greatest(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES}
    total = clamped["bytes_sent"] + clamped["bytes_received"]
    return df.withColumns(
        {
            **{f"log_{c}": F.log1p(v) for c, v in clamped.items()},
            "fan_out": F.col("n_peers") / F.greatest(F.col("n_records"), F.lit(1)),
            "sent_share": F.when(total > 0, clamped["bytes_sent"] / total).otherwise(F.lit(0.5)),
        }
    )


MODEL_COLUMNS = tuple(f"log_{c}" for c in FEATURES) + ("fan_out", "sent_share")


def host_traffic_clusters(recs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Clusters hosts by traffic profile with k-means on standardized
    features (log bytes, records, peers and active hours, fan-out and sent
    share) and names each cluster by its centre: among clusters with more
    peers than the average cluster, the one with the fewest bytes per record
    is ``scanner`` when its hosts meet a new peer on most records (fan-out
    at least 0.8); otherwise a cluster is ``server`` when its hosts send more
    than they receive (answers outweigh requests), and ``client`` if not."""
    # Written once: scaling, training and naming the clusters all read the features.
    feats = cut_lineage(_model_features(host_features(recs)), "host_features")
    cols = list(MODEL_COLUMNS)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
            KMeans(featuresCol="_scaled", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    model = pipeline.fit(feats)
    assigned = model.transform(feats).drop("_raw", "_scaled")
    per_byte = F.log1p(
        (F.col("bytes_sent") + F.col("bytes_received")).cast("double") / F.greatest(F.col("n_records"), F.lit(1))
    )
    centres = assigned.groupBy("cluster").agg(
        F.avg("log_bytes_sent").alias("_sent"),
        F.avg("log_bytes_received").alias("_recv"),
        F.avg("log_n_peers").alias("_peers"),
        F.avg("fan_out").alias("_fan_out"),
        F.avg(F.greatest(per_byte, F.lit(0.0))).alias("_per_record"),
    )
    # At most k rows: windows over the cluster centres are bounded.
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wide = centres.withColumn("_wide", F.col("_peers") > F.avg("_peers").over(everything))
    lowest = F.min(F.when(F.col("_wide"), F.col("_per_record"))).over(everything)
    labelled = wide.select(
        "cluster",
        F.when(
            F.col("_wide") & (F.col("_per_record") == lowest) & (F.col("_fan_out") >= 0.8),
            F.lit("scanner"),
        )
        .when(F.col("_sent") > F.col("_recv"), F.lit("server"))
        .otherwise(F.lit("client"))
        .alias("profile"),
    )
    return assigned.join(F.broadcast(labelled), "cluster").select(
        "host", F.col("cluster").cast("int").alias("cluster"), "profile", *FEATURES
    )


# A host-hour is unusual when its robust z-score reaches this value; hosts need
# this many active hours before their usual volume is trusted, and must be
# active in this share of their hours before a silent one means anything.
ANOMALY_Z = 3.5
MIN_ACTIVE_HOURS = 6
MIN_ACTIVE_SHARE = 0.75
MAD_TO_SIGMA = 1.4826
MEAN_DEVIATION_TO_SIGMA = 1.2533
# Least spread of the log volume: hosts never repeat an hour more exactly than
# to about a tenth.
MIN_SIGMA = 0.1


def _with_silences(hourly: DataFrame) -> DataFrame:
    """Adds, for each gap between two active hours of a host, its first silent
    hour with no bytes: one row per gap, however long it is."""
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour_start").over(Window.partitionBy("host").orderBy("hour_start"))
    silent = hourly.withColumn("next", following).where(F.col("next") > F.col("hour_start") + hour)
    return hourly.withColumn("silent", F.lit(False)).unionByName(
        silent.select(
            "host", (F.col("hour_start") + hour).alias("hour_start"), F.lit(0).cast("bigint").alias("n_bytes"), F.lit(True).alias("silent")
        )
    )


def hourly_volume_anomalies(recs: DataFrame, z: float = ANOMALY_Z, min_hours: int = MIN_ACTIVE_HOURS) -> DataFrame:
    """Host-hours whose bytes (sent plus received) deviate strongly from the
    host's usual hourly volume: robust z-score of the log volume against the
    host's median over its active hours.

    The spread is the median absolute deviation; for a host so steady that it
    is zero, the mean absolute deviation, and never less than ``MIN_SIGMA``.
    A host that is active nearly every hour is also flagged, as ``drop``, for
    the first hour of each silence.  ``recs`` must carry ``record_micros``."""
    # Written once: the host-hour table is read by the steps below.
    hourly = cut_lineage(
        timeline.hourly_host_traffic(recs).select(
            "host", "hour_start", (F.col("bytes_sent") + F.col("bytes_received")).alias("n_bytes")
        ),
        "hourly_volume",
    )
    log_volume = F.log1p(F.greatest(F.col("n_bytes").cast("double"), F.lit(0.0)))
    span_hours = (F.unix_timestamp(F.max("hour_start")) - F.unix_timestamp(F.min("hour_start"))) / 3600 + 1
    usual = hourly.groupBy("host").agg(
        F.percentile_approx(log_volume, 0.5, 10_000).alias("median"),
        F.count(F.lit(1)).alias("active_hours"),
        (F.count(F.lit(1)) / span_hours).alias("active_share"),
    )
    usual = cut_lineage(usual.where(F.col("active_hours") >= min_hours), "hourly_volume")
    away = F.abs(log_volume - F.col("median"))
    spread = hourly.join(usual, "host").groupBy("host").agg(
        F.percentile_approx(away, 0.5, 10_000).alias("mad"), F.avg(away).alias("mean_deviation")
    )
    sigma = F.when(F.col("mad") > 0, F.col("mad") * MAD_TO_SIGMA).otherwise(F.col("mean_deviation") * MEAN_DEVIATION_TO_SIGMA)
    scored = (
        _with_silences(hourly)
        .join(usual, "host")
        .join(spread, "host")
        .where(~F.col("silent") | (F.col("active_share") >= MIN_ACTIVE_SHARE))
        .withColumn("robust_z", (log_volume - F.col("median")) / F.greatest(sigma, F.lit(MIN_SIGMA)))
    )
    return scored.where(F.abs("robust_z") >= z).select(
        "host",
        "hour_start",
        "n_bytes",
        F.round(F.expm1("median")).cast("bigint").alias("expected_bytes"),
        "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind"),
        "active_hours",
    )
