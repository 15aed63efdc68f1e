"""Running per-host totals over a stream of trace lines.

The aggregations are ordinary ``groupBy`` plans on a streaming DataFrame:
Spark keeps the running sums in its checkpointed state store, so a restart
resumes from the last committed batch and no line is counted twice.  Each
batch publishes the complete current result as a snapshot (see
:class:`tracestats.streaming.runner.BatchOutputs`); the newest committed
snapshot is the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tracestats.operators import ranking, records, totals
from tracestats.streaming import runner


def _run_snapshot(lines: DataFrame, aggregate, out_dir: str, checkpoint_dir: str) -> DataFrame:
    result = aggregate(records.parse_records(lines))
    snapshots = runner.BatchOutputs(out_dir)
    runner.run(result, snapshots.write, checkpoint_dir, "complete")
    return snapshots.read_latest(lines.sparkSession, result.schema)


def start_traffic_totals(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> tuple[StreamingQuery, runner.BatchOutputs]:
    """Starts keeping per-host byte totals without waiting for the end of the lines.
    Returns the running query and the snapshots that it publishes."""
    snapshots = runner.BatchOutputs(out_dir)
    traffic = totals.host_traffic(records.parse_records(lines))
    return runner.start(traffic, snapshots.write, checkpoint_dir, "complete"), snapshots


def streaming_traffic_totals(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Per-host bytes sent and received over all streamed lines."""
    return _run_snapshot(lines, totals.host_traffic, out_dir, checkpoint_dir)


def streaming_host_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Endpoint appearances per host over all streamed lines."""
    return _run_snapshot(lines, totals.host_counts, out_dir, checkpoint_dir)


def streaming_receive_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Records received per host over all streamed lines."""
    return _run_snapshot(lines, totals.receive_counts, out_dir, checkpoint_dir)


def streaming_top_senders(lines: DataFrame, out_dir: str, checkpoint_dir: str, n: int = 10) -> DataFrame:
    """Keeps per-host totals in state and, after every batch, publishes the
    current top ``n`` senders; the committed batches under ``out_dir`` are the
    history, the newest one the current list."""
    n = ranking.check_top_n(n)
    traffic = totals.host_traffic(records.parse_records(lines))
    published = runner.BatchOutputs(out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        published.write(ranking.top_senders(batch, n), batch_id)

    runner.run(traffic, publish, checkpoint_dir, "complete")
    schema = StructType([StructField("host", StringType()), StructField("bytes_sent", LongType())])
    return published.read_latest(lines.sparkSession, schema).orderBy(*ranking.by_measure("bytes_sent"))


TRAFFIC_SCHEMA = StructType(
    [
        StructField("host", StringType(), True),
        StructField("bytes_sent", LongType(), True),
        StructField("bytes_received", LongType(), True),
    ]
)

ALERT_SCHEMA = StructType(
    [StructField("host", StringType(), True), StructField("alert_bytes_received", LongType(), True)]
)


def streaming_receiver_alerts(lines: DataFrame, out_dir: str, checkpoint_dir: str, mb: int = 1500) -> DataFrame:
    """One alert per host when its running received bytes first reach ``mb``
    x 10^6.  The alerts of batch ``k`` are the hosts over the threshold that no
    committed batch before ``k`` alerted, so a replayed batch computes the
    same alerts again.  Returns the alerted hosts whose final total is still
    at or above the threshold, with that final total."""
    mb = ranking.require_int(mb, "mb", ranking.RECEIVER_MB_MIN)
    threshold = mb * ranking.BYTES_PER_MB
    spark = lines.sparkSession
    traffic = totals.host_traffic(records.parse_records(lines))
    alerts = runner.BatchOutputs(f"{out_dir}/alerts")
    snapshots = runner.BatchOutputs(f"{out_dir}/totals")

    def alert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            snapshots.write(batch, batch_id)
            earlier = alerts.read_all(spark, ALERT_SCHEMA, before=batch_id)
            fresh = batch.where(F.col("bytes_received") >= F.lit(threshold)).join(
                earlier.select("host"), "host", "left_anti"
            )
            alerts.write(fresh.select("host", F.col("bytes_received").alias("alert_bytes_received")), batch_id)
        finally:
            batch.unpersist()

    runner.run(traffic, alert, checkpoint_dir, "complete")
    final = snapshots.read_latest(spark, traffic.schema)
    alerted = alerts.read_all(spark, ALERT_SCHEMA).select("host")
    return final.join(alerted, "host").where(F.col("bytes_received") >= F.lit(threshold)).select(
        "host", "bytes_received"
    )
