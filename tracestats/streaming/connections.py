"""A log of connections kept current while the edge trace streams.

Spark's checkpointed state holds the events of each pair of endpoints as a set.
Lines may arrive in any order, late or twice: every batch works out anew the
connections of the endpoints it touched, from all their events so far.  The log takes
the newest version of each pair of endpoints, so a restart continues open connections.

State grows with the trace; with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) it lies on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.operators import connections as C
from tracestats.streaming import runner

VERSION_SCHEMA = (
    "first_line_id bigint, link string, client string, server string, started_at timestamp, ended_at timestamp, "
    "bytes_up bigint, bytes_down bigint, n_units bigint, closed boolean, version bigint"
)


def streaming_connection_log(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """One row per connection over all lines (line_id, link, line) streamed so far."""
    events = C.connection_events(lines).groupBy(*C.ENDPOINTS).agg(F.collect_set(F.struct(*C.EVENT)).alias("events"))
    versions = runner.BatchOutputs(out_dir)

    def log(batch: DataFrame, batch_id: int) -> None:
        found = C.connections(batch.select(*C.ENDPOINTS, F.inline("events")))
        versions.write(found.withColumn("version", F.lit(batch_id).cast("bigint")), batch_id)

    runner.run(events, log, checkpoint_dir, "update")
    logged = versions.read_all(lines.sparkSession, VERSION_SCHEMA)
    newest = F.max("version").over(Window.partitionBy(*C.ENDPOINTS))
    return logged.withColumn("newest", newest).where("version = newest").drop("version", "newest")
