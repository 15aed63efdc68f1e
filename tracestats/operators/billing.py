"""Billing figures of monitored links: the 95th percentile of their load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import trace as T
from tracestats.operators import records as R
from tracestats.operators import timeline

SLOT_SECONDS = 300
SLOT_MICROS = SLOT_SECONDS * T.MICROS_PER_SECOND


def slot_bytes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Bytes per ``link`` and 5-minute ``slot`` (its start in microseconds) of record time.

    A file's line counts once however often the file was delivered.  Bytes are summed per
    file and slot before the join, so it sees a few rows per file."""
    clean = R.clean_records(R.parse_records(lines, keep=("path", "line_no"), with_time=True))
    # A single line may claim nearly 2^63 bytes: sums and bits are taken in decimals.
    size = F.col("n_bytes").cast("decimal(28,0)").alias("n_bytes")
    once = clean.where(T.is_timed()).select("path", "line_no", "record_micros", size).distinct()
    slot = F.col("record_micros") - F.pmod("record_micros", F.lit(SLOT_MICROS))
    sums = once.groupBy("path", slot.alias("slot")).agg(F.sum("n_bytes").alias("n_bytes"))
    per_file = sums.join(timeline.first_deliveries(files).select("path", "link"), "path")
    return per_file.groupBy("link", "slot").agg(F.sum("n_bytes").alias("n_bytes"))


def link_billing_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per link the number of 5-minute slots, the load at their 95th percentile
    and the highest load, in bits per second.

    A link's slots are those of the hours it delivered files for; slots without
    traffic count with load zero."""
    per_link = slot_bytes(lines, files)
    hour = F.unix_micros(T.hour_start_of(F.unix_micros("hour_start")))
    slots = files.select("link", hour.alias("hour")).distinct().select(
        "link", F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.col("hour") + k.cast("bigint") * SLOT_MICROS)).alias("slot")
    )
    load = (F.coalesce("n_bytes", F.lit(0)) * 8).cast("double") / SLOT_SECONDS
    # A link has twelve slots per hour it was watched: a small ordered group.
    of_link = Window.partitionBy("link")
    ranked = slots.join(per_link, ["link", "slot"], "left").select("link", load.alias("bps")).withColumns(
        {"place": F.row_number().over(of_link.orderBy("bps")), "n_slots": F.count(F.lit(1)).over(of_link)}
    )
    return ranked.groupBy("link").agg(
        F.max("n_slots").alias("n_slots"),
        F.max(F.when(F.col("place") == F.ceil(F.col("n_slots") * 95 / 100), F.col("bps"))).alias("p95_bps"),
        F.max("bps").alias("peak_bps"),
    )
