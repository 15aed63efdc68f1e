"""Stateless streaming ingest: typed clean records and a quarantine.

Each micro-batch is read, parsed and written once: clean records with their typed
fields, refused lines with their text and reason.  The record table and the quarantine
are the two parts of what is stored, so one commit makes both visible.  Batches have
folders with a commit log (see :class:`tracestats.streaming.runner.BatchOutputs`), so a batch replayed after
a restart neither loses nor repeats rows, and the checkpoint's offset log
makes sure no file is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.operators import records
from tracestats.streaming import runner

CLEAN_COLUMNS = ("path", "line_no", "sender", "receiver", "n_bytes")
QUARANTINE_COLUMNS = ("path", "line_no", "line", "reject_reason")
STORED_SCHEMA = (
    "path string, line_no bigint, sender string, receiver string, n_bytes bigint, line string, reject_reason string"
)


def _ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> tuple[DataFrame, DataFrame]:
    stored = runner.BatchOutputs(out_dir)

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = records.with_roles(records.parse_records(batch, keep=("path", "line_no")))
        clean = {c: F.when(records.is_clean(), F.col(c)) for c in CLEAN_COLUMNS[2:]}
        refused = F.when(~records.is_clean(), F.col("line"))
        stored.write(parsed.select("path", "line_no", *[v.alias(c) for c, v in clean.items()], refused.alias("line"), "reject_reason"), batch_id)

    runner.run(lines, split, checkpoint_dir, "append")
    both = stored.read_all(lines.sparkSession, STORED_SCHEMA)
    return both.where(records.is_clean()).select(*CLEAN_COLUMNS), both.where(~records.is_clean()).select(*QUARANTINE_COLUMNS)


def streaming_quarantine(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Appends every streamed line that fails the shape checks to the
    quarantine table (clean lines go on to the record table) and returns the
    quarantine."""
    return _ingest(lines, out_dir, checkpoint_dir)[1]


def streaming_file_ingest(files: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Ingests delivered trace files, in arrival order, into a table of clean
    records (path, line_no, sender, receiver, n_bytes); refused lines go to
    the quarantine.  Returns the clean record table."""
    return _ingest(files, out_dir, checkpoint_dir)[0]
