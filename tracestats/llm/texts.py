"""Byte-level word rules and keys shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.sources.tables import read_table

BATCH_ROWS = 1000

# Every byte but digits, letters and non-ASCII text becomes a space; A-Z become a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def hand_over_few_rows(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Makes the session hand texts to Python ``rows`` at a time.

    Spark's default of 10,000 suits short rows; with whole documents each batch
    is held several times over, by the executor and by its Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def read_texts(spark: SparkSession, tables_dir: str, name: str, columns: tuple[str, ...]) -> DataFrame:
    """A stored table of long texts, to be handled in small batches."""
    hand_over_few_rows(spark)
    return read_table(spark, tables_dir, name, columns)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters, in UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, in UTF-8."""
    return (text or "").encode().split()


def sha256_of(joined: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string column; null counts as empty."""
    return F.sha2(F.coalesce(joined, F.lit("")), 256)
