"""Event-time hourly traffic over a stream of delivered trace files.

Record time comes from the line itself.  An hour closes once a record has been
seen that is later than the hour's end by the allowed lateness; what still
arrives for it then is kept in a table of its own.  So is every record timed
long after its file's capture hour: a single wrong clock would otherwise close
all hours at once.  Each record is thus either counted or listed with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tracestats.functions import trace as T
from tracestats.operators import records
from tracestats.streaming import runner

LATENESS_HOURS = 6
AHEAD_HOURS = 2

HOURS_SCHEMA = StructType(
    [StructField("hour_start", TimestampType()), StructField("n_records", LongType()), StructField("n_bytes", LongType())]
)
LATEST_SCHEMA = StructType([StructField("latest", LongType())])
ASIDE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line", StringType()),
        StructField("hour_start", TimestampType()),
        StructField("n_bytes", LongType()),
        StructField("reason", StringType()),
    ]
)


def streaming_hourly_traffic_watermark(
    lines: DataFrame,
    captures: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    lateness_hours: int = LATENESS_HOURS,
    ahead_hours: int = AHEAD_HOURS,
) -> tuple[DataFrame, DataFrame]:
    """Clean records and bytes per UTC hour of record time, and the records set aside.

    ``captures`` has one row per ``path`` with the capture hour ``hour_start``.
    The second table lists each record that came after its hour had closed
    (``late``) or is timed ``ahead_hours`` or more after the start of its file's
    capture hour (``ahead``).  When the input ends, the hours still open are
    final too.  A stream that resumes from its checkpoint goes on where it was."""
    spark = lines.sparkSession
    hours, latest, aside = (runner.BatchOutputs(f"{out_dir}/{name}") for name in ("hours", "latest", "aside"))
    known = captures.select("path", F.unix_micros("hour_start").alias("captured"))

    def count(batch: DataFrame, batch_id: int) -> None:
        seen = latest.read_latest(spark, LATEST_SCHEMA, before=batch_id).first()
        closed = F.lit(None if seen is None or seen.latest is None else seen.latest - lateness_hours * T.MICROS_PER_HOUR)
        time = F.col("record_micros")
        hour = time - F.pmod(time, F.lit(T.MICROS_PER_HOUR))
        reason = F.when(time >= F.col("captured") + ahead_hours * T.MICROS_PER_HOUR, "ahead").when(
            hour + T.MICROS_PER_HOUR <= closed.cast("bigint"), "late"
        )
        clean = records.clean_records(records.parse_records(batch, keep=("path",), with_time=True))
        judged = (
            clean.where(time.isNotNull())
            .join(known, "path", "left")
            .select("path", "line", F.timestamp_micros(hour).alias("hour_start"), "n_bytes", reason.alias("reason"), "record_micros")
            .persist()
        )
        try:
            counted = judged.where("reason is null")
            aside.write(judged.where("reason is not null").drop("record_micros"), batch_id)
            hours.write(
                counted.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_records"), F.sum("n_bytes").alias("n_bytes")),
                batch_id,
            )
            before = F.lit(None if seen is None else seen.latest).cast("bigint")
            latest.write(counted.agg(F.greatest(F.max("record_micros"), before).alias("latest")), batch_id)
        finally:
            judged.unpersist()

    runner.run(lines, count, checkpoint_dir)
    summed = hours.read_all(spark, HOURS_SCHEMA).groupBy("hour_start").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_bytes").alias("n_bytes")
    )
    return summed, aside.read_all(spark, ASIDE_SCHEMA)
