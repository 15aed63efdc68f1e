"""Language prediction by compression.

Text compresses best with a dictionary of its own language.  For each language
a raw-content zstandard dictionary is filled with the words that are most
frequent in a labelled sample; a document is compressed once per dictionary
and takes the language of the smallest result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 512
SAMPLE_CHARS = 1500
DICTIONARY_BYTES = 16_384
BLOCK_BYTES = 2048
LEVEL = 9
# A block that saves only a byte or two is stored as it is; a run before each
# block always saves some, so that the matches of very short texts count too.
FILLER = b"\n" * 32
MIN_MARGIN = 0.005

# Marks belong to the letters before them, as vowel signs of Hindi do; number signs are no letters.
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")


def letters_only(text: str) -> bytes:
    """Lower-cased words of letters in UTF-8, a space before, between and after
    them; empty if there are none."""
    words = _NOT_LETTERS.sub(" ", text.lower()).strip()
    return f" {words} ".encode() if any(map(str.isalpha, words)) else b""


def learn_dictionaries(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    samples: int = SAMPLES_PER_LANGUAGE,
    sample_chars: int = SAMPLE_CHARS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Frequent words of each language, the most frequent last, where matches are cheapest.

    Learns from at most ``samples`` documents per language, ``sample_chars``
    characters from a place of each.  Documents are dealt over ``samples``
    hash buckets and one is kept of each, so the sample is fixed by the texts
    and no group is ever gathered.  Rows without text or language are skipped."""
    key = F.xxhash64("text")
    place = F.pmod(key, F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1) + 1
    sample = (
        labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
        .where("lang is not null and text is not null")
        .select("lang", key.alias("key"), F.substring("text", place.cast("int"), F.lit(sample_chars)).alias("part"))
        .groupBy("lang", F.pmod("key", F.lit(samples)).alias("bucket"))
        .agg(F.min_by("part", "key").alias("part"))
    )
    words: dict[str, Counter] = {}
    for row in sample.toLocalIterator():
        words.setdefault(row["lang"], Counter()).update(letters_only(row["part"]).split())
    learned = {}
    for lang, counts in sorted(words.items()):
        ranked = sorted(counts, key=lambda word: (-counts[word], word))
        sizes = np.cumsum([len(word) + 1 for word in ranked])
        if kept := ranked[: int(np.searchsorted(sizes, dictionary_bytes, "right"))]:
            learned[lang] = b" %b " % b" ".join(reversed(kept))
    return learned


def _compressors(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in dictionaries.values():
        parameters = zstandard.ZstdCompressionParameters.from_level(
            LEVEL,
            source_size=BLOCK_BYTES,
            dict_size=len(content),
            write_content_size=False,
            write_checksum=False,
            write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
    return made


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    The whole text counts, in blocks that each start from the dictionary alone.
    The score is the share by which the best language beats the next; ties go
    to the first language in order.  Text that is null or has no letter is
    ``und`` with score 0."""
    names = list(dictionaries)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries)
        for texts in batches:
            found = []
            for value in texts:
                data = letters_only(value) if value is not None else b""
                if not data or not names:
                    found.append((UNDETERMINED, 0.0))
                    continue
                blocks = [FILLER + data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
                sizes = [sum(len(c.compress(block)) for block in blocks) for c in compressors]
                best, *others = sorted(range(len(sizes)), key=sizes.__getitem__)
                score = 1 - sizes[best] / sizes[others[0]] if others else 1.0
                found.append((names[best], score))
            yield pd.DataFrame(found, columns=["lang", "score"])

    # Marked so that a filter on the result does not compress every text again.
    return predict.asNondeterministic()(text)


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
    into: str = "language",
) -> DataFrame:
    """``docs`` with one more column ``into``: a struct of ``lang``, ``score``
    and ``accepted``, which is false where no language wins by ``min_margin``.

    Repeated rows are judged alike; an empty table stays empty; a column
    already named ``into`` is replaced."""
    found = docs.withColumn(into, language_of(F.col(text_col).cast("string"), dictionaries))
    accepted = (F.col(f"{into}.lang") != UNDETERMINED) & (F.col(f"{into}.score") >= min_margin)
    return found.withColumn(into, F.col(into).withField("accepted", accepted))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that is never learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(5)) == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled four fifths."""
    docs = read_texts(spark, tables_dir, "documents", ("doc_id", "text", "lang"))
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
