"""Removal of passages that occur more than once in a corpus, to the byte.

Every string of ``LENGTH`` bytes that starts at more than one place is removed
wherever it occurs.  Finding them takes the order of all suffixes of the corpus;
prefix-free parsing gets there without sorting them all.  A rolling hash picks a
trigger in every window of that length, from the window's content alone, and
consecutive places with the same trigger form a phrase.  Equal strings have
equal triggers, so:

* a phrase whose trigger occurs once holds nothing that is repeated;
* a phrase that itself occurs again (the parse repeats) is repeated throughout;
* only phrases that share a trigger but differ go into a dictionary, whose
  suffixes are sorted trigger by trigger; equal neighbours are repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts
from tracestats.session import cut_lineage

LENGTH = 200
TRIGGER_BYTES = 32
CHUNK_BYTES = 1 << 20
SORTED_PHRASES = 20_000
_FACTOR = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on; ``size`` is a power of two."""
    rolled, width, factor = data.astype(np.uint64) + np.uint64(1), 1, _FACTOR
    while width < size:
        rolled = rolled[:-width] * np.uint64(factor) + rolled[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    rolled ^= rolled >> np.uint64(31)
    rolled *= np.uint64(0x7FB5D329728EA185)
    return rolled ^ rolled >> np.uint64(27)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    covered, low = 1, values
    while 2 * covered <= width:
        low = np.minimum(low[:-covered], low[covered:])
        covered *= 2
    last = len(values) - width + 1
    return np.minimum(low[:last], low[width - covered : width - covered + last])


def phrases_of(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, places, trigger, hash of the phrase) for each phrase of a text.

    A phrase's places are where its strings of ``length`` bytes start; they all
    contain the one trigger, so none of them can be equal."""
    for begin in range(0, len(data) - length + 1, CHUNK_BYTES):
        part = data[begin : begin + CHUNK_BYTES + length - 1]
        hashes = rolling_hashes(np.frombuffer(part, np.uint8), TRIGGER_BYTES)
        triggers = window_minima(hashes, length - TRIGGER_BYTES + 1)
        passed = hashes[: len(triggers)] == triggers
        cuts = np.flatnonzero((triggers[1:] != triggers[:-1]) | passed[:-1]) + 1
        starts = np.concatenate([[0], cuts]).tolist()
        ends = np.concatenate([cuts, [len(triggers)]]).tolist()
        chosen = triggers.view(np.int64)[starts].tolist()
        for start, end, trigger in zip(starts, ends, chosen):
            digest = xxhash.xxh3_64_intdigest(part[start : end + length - 1]) - (1 << 63)
            yield begin + start, end - start, trigger, digest


def parse(docs: DataFrame, length: int) -> DataFrame:
    """The phrases of all documents (columns ``doc`` and ``data``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, data in enumerate(batch["data"]):
                phrases = list(phrases_of(data.as_py(), length))
                rows.extend([row] * len(phrases))
                found.extend(phrases)
            table = np.array(found, np.int64).reshape(-1, 4)
            columns = [batch["doc"].take(pa.array(rows, pa.int64())), *(pa.array(table[:, k]) for k in range(4))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "places", "trigger", "phrase"])

    doc_type = docs.schema["doc"].dataType.simpleString()
    schema = f"doc {doc_type}, start bigint, places bigint, trigger bigint, phrase bigint"
    return docs.mapInArrow(cut, schema)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return ranks


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes, by prefix doubling."""
    keys, width = data.astype(np.uint64), 1
    while width < 8:
        keys = keys[:-width] << np.uint64(8 * width) | keys[width:]
        width *= 2
    ranks = _ranks(keys)
    while width < length:
        step = min(width, length - width)
        ranks = _ranks(ranks[:-step].astype(np.uint64) << np.uint64(32) | ranks[step:])
        width += step
    return ranks


def _sort_suffixes(phrases: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated places of a dictionary's phrases, from its sorted suffixes."""
    sizes = phrases["data"].map(len).to_numpy()
    ranks = suffix_ranks(np.frombuffer(b"".join(phrases["data"]), np.uint8), length)
    places = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), places)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(places) - places, places)
    own = ranks[np.repeat(np.cumsum(sizes) - sizes, places) + offset]
    repeated = np.flatnonzero(np.bincount(own)[own] > 1)
    owner, offset = owner[repeated], offset[repeated]
    first = np.flatnonzero((np.diff(repeated, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
    source = phrases.iloc[owner[first]]
    return pd.DataFrame(
        {
            "doc": source["doc"].to_numpy(),
            "start": source["start"].to_numpy() + offset[first],
            "places": np.diff(np.append(first, len(repeated))),
        }
    )


def repeated_in_dictionary(phrases: DataFrame, length: int, sorted_phrases: int) -> DataFrame:
    """Repeated places among phrases that share triggers: ``doc``, ``start``, ``places``.

    Phrases are brought together by trigger and sorted in lots of whole
    triggers, about ``sorted_phrases`` at a time."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held) > sorted_phrases:
                triggers = held["trigger"].to_numpy()
                changes = np.flatnonzero(triggers[1:] != triggers[:-1]) + 1
                at = np.searchsorted(changes, sorted_phrases, "right") - 1
                if at < 0 and not len(changes):
                    break
                cut = changes[max(at, 0)]
                yield _sort_suffixes(held.iloc[:cut], length)
                held = held.iloc[cut:].reset_index(drop=True)
        if len(held):
            yield _sort_suffixes(held, length)

    doc_type = phrases.schema["doc"].dataType.simpleString()
    together = phrases.repartition("trigger").sortWithinPartitions("trigger")
    return together.mapInPandas(solve, f"doc {doc_type}, start bigint, places bigint")


def repeated_in_crowd(phrases: DataFrame, length: int) -> DataFrame:
    """The same for triggers with very many phrases, counted string by string,
    so that no task ever holds all phrases of a trigger."""
    strings = F.transform(F.sequence(F.lit(1), F.col("places").cast("int")), lambda at: F.xxhash64(F.substring("data", at, F.lit(length))))
    places = phrases.select("doc", "start", "trigger", F.posexplode(strings).alias("at", "string"))
    again = places.groupBy("trigger", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return places.join(cut_lineage(again, "passages"), ["trigger", "string"]).select(
        "doc", (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("long").alias("places")
    )


def repeated_places(docs: DataFrame, length: int = LENGTH, sorted_phrases: int = SORTED_PHRASES) -> DataFrame:
    """Where repeated strings start: ``doc``, ``start`` and the number of ``places`` from there on."""
    phrases = cut_lineage(parse(docs, length), "passages")
    triggers = phrases.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("n"), (F.min("phrase") == F.max("phrase")).alias("alike")
    )
    shared = cut_lineage(triggers.where("n > 1").select("trigger", "alike"), "passages")
    candidates = cut_lineage(phrases.join(shared, "trigger"), "passages")
    differing = candidates.where("not alike")
    dictionary = cut_lineage(
        differing.groupBy("trigger", "phrase").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start", "places")).alias("first")
        ),
        "passages",
    )
    crowds = dictionary.groupBy("trigger").agg((F.count(F.lit(1)) > sorted_phrases).alias("crowded"))
    wanted = (
        dictionary.join(cut_lineage(crowds, "passages"), "trigger")
        .groupBy("first.doc")
        .agg(F.collect_list(F.struct("trigger", "crowded", "first.start", "first.places")).alias("wanted"))
    )
    texts = docs.join(cut_lineage(wanted, "passages"), "doc").select("doc", "data", F.explode("wanted").alias("phrase"))
    cut = F.substring("data", (F.col("phrase.start") + 1).cast("int"), (F.col("phrase.places") + length - 1).cast("int"))
    with_text = cut_lineage(texts.select("doc", "phrase.*", cut.alias("data")), "passages")
    copied = differing.join(dictionary.where("copies > 1").select("trigger", "phrase"), ["trigger", "phrase"])
    found = (
        candidates.where("alike").select("doc", "start", "places")
        .unionByName(copied.select("doc", "start", "places"))
        .unionByName(repeated_in_dictionary(with_text.where("not crowded"), length, sorted_phrases))
    )
    if with_text.where("crowded").limit(1).count():
        found = found.unionByName(repeated_in_crowd(with_text.where("crowded"), length))
    return found


def without_spans(data: Column, spans: Column, length: int) -> Column:
    """Struct of ``kept`` bytes, ``n_removed`` and ``n_spans`` for a binary column."""

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            kept, upto, removed, n_spans = [], 0, 0, 0
            for start, places in sorted((span["start"], span["places"]) for span in found):
                end = start + places + length - 1
                if start > upto or n_spans == 0:
                    kept.append(text[upto:start])
                    n_spans += 1
                removed += max(0, end - max(start, upto))
                upto = max(upto, end)
            rows.append((b"".join([*kept, text[upto:]]), removed, n_spans))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return remove(data, spans)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    sorted_phrases: int = SORTED_PHRASES,
) -> DataFrame:
    """Removes every byte that a repeated string of ``length`` bytes covers.

    Texts count as UTF-8.  A string is repeated if it also starts anywhere else,
    in the same document or another; this is judged on the input, so all copies
    go.  Strings never run over the end of a document.

    Returns per row the id, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    stretches removed) and the remaining bytes as ``kept``.  Null texts count as
    empty; each of several repeated rows counts as an occurrence and is returned;
    other columns are not read; an empty table gives no rows."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(
        F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("mark")).alias("doc"), text.cast("binary").alias("data")
    )
    spans = repeated_places(source, length, sorted_phrases)
    by_doc = cut_lineage(spans.groupBy("doc").agg(F.collect_set(F.struct("start", "places")).alias("spans")), "passages")
    joined = source.join(by_doc, "doc", "left")
    cut = joined.withColumn("cut", without_spans(F.col("data"), F.coalesce("spans", F.array().cast(by_doc.schema["spans"].dataType)), length))
    return cut.select(
        F.col("doc.doc_id").alias(id_col),
        F.length("data").cast("long").alias("n_bytes"),
        "cut.n_removed",
        "cut.n_spans",
        "cut.kept",
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    left = remove_repeated_passages(read_texts(spark, tables_dir, "documents", ("doc_id", "text")))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
