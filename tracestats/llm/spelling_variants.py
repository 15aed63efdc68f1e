"""Groups of spelling variants: words one edit apart, led by the more frequent form.

Words are found through grams of variable length (VGRAM; Li, Wang and Yang, 2007).
The gram at a place is extended until few words hold it, so no gram's list grows with
the vocabulary; a gram that stays frequent up to its greatest length is not indexed.
An edit can only affect grams that span it.  If at most ``m`` grams of a word span any
one place, a word one edit away shares one of its ``m + 1`` first grams in a fixed
order, at the same distance from the start or from the end.  Candidates are verified.

Words whose grams might all be affected have no such bound.  Two of these are found
by a letter left out of either: they share what remains.  Long ones share one half.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts
from tracestats.session import cut_lineage

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
# One in so many occurrences gets a letter left out, to plant variants of known origin.
TYPO_EVERY = 97
MIN_GRAM, MAX_GRAM = 3, 8
LIST_WORDS = 100
LONG_WORD = 40
GRAMS_AT_ONCE = 50_000
SIZES = 16
KEY_BITS = (1 << 63) - 1
# A word is taken for a variant of one that occurs at least so many times as often.
FORM_RATIO = 2
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def count_words(docs: DataFrame, id_col: str, text_col: str, typo_every: int | None) -> DataFrame:
    """Words of all texts with their number of occurrences: ``word``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter()
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                runs = Counter(LETTERS.findall((text or "").encode().translate(_LOWER).decode()))
                if typo_every:
                    start = zlib.crc32(f"{doc}:".encode())
                    for run in list(runs):
                        mark = zlib.crc32(run.encode(), start)
                        if mark % typo_every == 0:
                            cut = mark % len(run)
                            words[run[:cut] + run[cut + 1 :]] += runs.pop(run)
                words.update(runs)
            words = {word: n for word, n in words.items() if len(word) >= MIN_LETTERS}
            columns = [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    own = docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_grams(word: str) -> Iterator[tuple[int, str]]:
    """All grams with their places (start * SIZES + size); the end of the word counts as a letter."""
    ended = word + "$"
    for start in range(len(ended) + 1 - MIN_GRAM):
        for size in range(MIN_GRAM, min(MAX_GRAM, len(ended) - start) + 1):
            yield start * SIZES + size, ended[start : start + size]


def rests(word: str) -> set[str]:
    """Parts of which a word shares at least one with every word one edit away: what
    remains without one letter, or of long words either half, give or take a letter."""
    found = set()
    if len(word) <= LONG_WORD + 1:
        found |= {word} | {word[:k] + word[k + 1 :] for k in range(len(word))}
    if len(word) > LONG_WORD:
        half = len(word) // 2
        found |= {word[:half] + "<", word[: half + 1] + "<", ">" + word[half + 1 :], ">" + word[half + 2 :]}
    return found


def index_keys(word: str, frequent: set[int]) -> set[int]:
    """Keys of which a word shares at least one with every word one edit away.

    ``frequent`` holds the places (start * SIZES + size) of the word's frequent grams."""
    ended, grams, changes = word + "$", [], [0] * (len(word) + 1)
    for start in range(len(ended) + 1 - MIN_GRAM):
        size = MIN_GRAM
        while start * SIZES + size in frequent:
            size += 1
        if size <= min(MAX_GRAM, len(ended) - start):
            grams.append((xxhash.xxh64_intdigest(ended[start : start + size]), start))
            changes[start] += 1
            changes[min(start + size, len(word))] -= 1
    affected = max(accumulate(changes))
    keys = set()
    for gram, start in sorted(grams)[: affected + 1]:
        keys.add(gram + 2 * start + 1 & KEY_BITS)
        keys.add(gram - 2 * (len(word) - start) & KEY_BITS)
    if len(grams) <= affected:
        keys.update(xxhash.xxh64_intdigest(rest) & KEY_BITS for rest in rests(word))
    return keys


def _frequent_grams(words: DataFrame, list_words: int) -> DataFrame:
    """Per word number ``id`` the places ``at`` of its grams that over ``list_words`` words hold."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, word in zip(batch["id"].to_pylist(), batch["word"].to_pylist()):
                seen = set()
                for place, gram in word_grams(word):
                    rows.append((number, place, gram, gram not in seen))
                    seen.add(gram)
                if len(rows) >= GRAMS_AT_ONCE:
                    yield gram_rows(rows)
                    rows = []
            if rows:
                yield gram_rows(rows)

    def gram_rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["id", "place", "gram", "new"])

    placed = words.select("id", "word").mapInArrow(split, "id bigint, place bigint, gram string, new boolean")
    held = placed.where("new").groupBy("gram").agg(F.count(F.lit(1)).alias("words"))
    frequent = cut_lineage(held.where(F.col("words") > list_words).select("gram"), "grams")
    return placed.join(frequent, "gram").groupBy("id").agg(F.collect_list("place").alias("at"))


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """All pairs of ``words`` (id, word, n) that one inserted, deleted or replaced letter
    turns into each other, in both directions: ``word``, ``near``, ``near_n``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [], [], []
            for word, n, at in zip(*(batch[name].to_pylist() for name in ("word", "n", "at"))):
                keys = index_keys(word, set(at or ()))
                for column, values in zip(rows, (keys, [word] * len(keys), [n] * len(keys))):
                    column.extend(values)
            types = pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], ["key", "word", "n"])

    with_grams = words.join(_frequent_grams(words, list_words), "id", "left").select("word", "n", "at")
    keyed = cut_lineage(with_grams.mapInArrow(index, "key bigint, word string, n bigint"), "grams")
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_edit = (
        (F.col("word") < F.col("near"))
        & (F.abs(F.length("word") - F.length("near")) <= 1)
        & (F.levenshtein("word", "near", 1) == 1)
    )
    pairs = keyed.join(other, "key").where(one_edit).select("word", "n", "near", "near_n").distinct()
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), back)))


def _last_forms(forms: DataFrame) -> DataFrame:
    """The end of each chain of forms: ``word``, ``root``.  Every step at least doubles
    the count, and each pass the steps taken, so a few passes do."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        longer = cut_lineage(longer, "forms")
        roots = longer.select("word", "root")
        if longer.where("next is not null").limit(1).count() == 0:
            return roots


def spelling_variants(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
    typo_every: int | None = TYPO_EVERY,
    list_words: int = LIST_WORDS,
) -> DataFrame:
    """Groups the words of all texts that differ by one letter.

    Words are runs of Latin letters, A-Z as a-z, of at least five letters and
    ``min_count`` occurrences.  A word's ``form`` is the most frequent word one edit
    away (the first in order among equals) if that occurs at least twice as often;
    ``root`` is where following the forms ends, the word itself if it has none.  With
    ``typo_every``, one in so many words of a text loses a letter, chosen by a checksum
    of id and word, so that the result can be held against known variants.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and
    ``form_n``.  Null and empty texts hold no words, repeated rows count each time, an
    empty table gives no rows, and other columns are not read."""
    counted = count_words(docs, id_col, text_col, typo_every).where(F.col("n") >= min_count)
    words = cut_lineage(counted.withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, list_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    led = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(led, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(led, -F.col("best.rank")).alias("form_n"),
    )
    found = cut_lineage(found, "forms")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of the whole ``documents`` table."""
    return spelling_variants(read_texts(spark, tables_dir, "documents", ("doc_id", "text")))
