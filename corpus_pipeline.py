"""Turns stored documents into training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one packs them.  ``run`` writes every
stage's result below the session's ``spark.checkpoint.dir`` and reads it back,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.contamination import find_contamination
from tracestats.llm.languages import identify_languages, learn_dictionaries
from tracestats.llm.near_duplicates import near_duplicate_groups
from tracestats.llm.packing import pack_documents
from tracestats.llm.secret_scan import find_secrets, labelled_strings, learn_log_ratios, masked
from tracestats.llm.texts import hand_over_few_rows
from tracestats.session import cut_lineage
from tracestats.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language, null and letterless texts
    included; fills in missing languages.  Learns from all labelled documents.
    Without any label there is nothing to compare with, and all stay."""
    hand_over_few_rows(spark)
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        return docs
    found = _unused(docs, "language")
    known = identify_languages(docs, dictionaries, into=found).where(F.col(f"{found}.accepted"))
    return known.withColumn("lang", F.coalesce("lang", f"{found}.lang")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the smallest id, null
    last.  Of repeated rows one stays; texts without words form one group."""
    hand_over_few_rows(spark)
    key = _unused(docs, "key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    numbered = cut_lineage(docs.withColumn(key, order), "documents")
    groups = near_duplicate_groups(numbered, id_col=key)
    firsts = groups.where(F.col(key) == F.col("component_id")).select(key)
    return numbered.join(firsts, key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage.  Null and empty texts hold none."""
    hand_over_few_rows(spark)
    key = _unused(docs, "key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("mark")))
    judged = find_contamination(keyed, read_table(spark, sf_dir, "benchmark", ("item_id", "text")), id_col=key)
    return keyed.join(judged.where("contaminated").select(key), key, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret by a mask; all documents stay, null texts as they are."""
    found = _unused(docs, "secrets")
    scanned = find_secrets(docs, learn_log_ratios(labelled_strings(docs)), into=found)
    text = scanned.withColumn("text", masked(F.col("text"), F.col(found)))
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    hand_over_few_rows(spark)
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences made from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
