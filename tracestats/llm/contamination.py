"""Benchmark passages in training documents, found with a positional index.

The documents' words are indexed once: for each shard of documents and each
word that a benchmark uses, the sorted list of its positions.  A benchmark
passage of consecutive words occurs where the position lists of its words,
each shifted by the word's place in the passage, meet.  The lists are
intersected from the corpus's rarest word on, so nearly all passages are
dismissed after one or two short lists.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import plain_words, read_texts, sha256_of
from tracestats.session import cut_lineage

WINDOW_WORDS = 10
NEAR_TERMS = 4
NEAR_WORDS = 20
BLOCK_CHARS = 20_000_000
SHARDS_PER_TASK = 1 << 24

Windows = list[tuple[str | None, tuple[bytes, ...]]]


def item_windows(items: list[tuple[str | None, str | None]], window_words: int) -> Windows:
    """(item, words) for each run of ``window_words`` consecutive words of an
    item; an item with fewer words, but not none, is one window."""
    found = set()
    for item, text in items:
        words = plain_words(text)
        for at in range(max(min(len(words), 1), len(words) - window_words + 1)):
            found.add((item, tuple(words[at : at + window_words])))
    return sorted(found, key=lambda window: (window[0] or "", window[1]))


def index_positions(docs: DataFrame, terms: frozenset[bytes]) -> DataFrame:
    """Writes the positional index of ``docs`` (columns row, doc_id, text) for ``terms``.

    Two kinds of rows: per shard and term the sorted ``positions`` in the
    shard; per document its ``start`` in the shard and its ``n_words``.  One
    place between documents stays free, so that no run of words crosses them."""
    numbers = {term: k for k, term in enumerate(sorted(terms))}
    names = pa.array([term.decode() for term in numbers], pa.string())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"shard bigint, row bigint, doc_id {id_type}, start int, n_words int, term string, positions array<int>"
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() * SHARDS_PER_TASK
        for batch in batches:
            shard += 1
            found, counts = [], []
            for text in batch["text"]:
                words = plain_words(text.as_py())
                counts.append(len(words))
                found.append(np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words)))
                found.append(np.array([-1], np.int32))
            term_at = np.concatenate(found) if found else np.empty(0, np.int32)
            used = np.flatnonzero(term_at >= 0).astype(np.int32)
            by_term = used[np.argsort(term_at[used], kind="stable")]
            present, first = np.unique(term_at[by_term], return_index=True)
            positions = pa.ListArray.from_arrays(
                pa.array(np.append(first, len(by_term)), pa.int32()), pa.array(by_term, pa.int32())
            )
            n_docs, n_terms = len(counts), len(present)
            starts = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])[:n_docs]
            columns = {
                "shard": (pa.array([shard] * n_docs, pa.int64()), pa.array([shard] * n_terms, pa.int64())),
                "row": (batch["row"], None),
                "doc_id": (batch["doc_id"], None),
                "start": (pa.array(starts, pa.int32()), None),
                "n_words": (pa.array(counts, pa.int32()), None),
                "term": (None, names.take(pa.array(present))),
                "positions": (None, positions),
            }
            for k, size in enumerate((n_docs, n_terms)):
                kinds = {name: next(p.type for p in pair if p is not None) for name, pair in columns.items()}
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(size, kinds[n]) if pair[k] is None else pair[k] for n, pair in columns.items()],
                    list(columns),
                )

    return cut_lineage(docs.mapInArrow(index, schema), "positions")


def _meet(lists: dict[bytes, np.ndarray], window: list[tuple[int, bytes]]) -> np.ndarray:
    """Starts of a window's exact occurrences; ``window`` is rarest word first."""
    starts = None
    for place, term in window:
        at = lists.get(term)
        if at is None:
            return np.empty(0, np.int64)
        if starts is None:
            starts = at - place
        else:
            k = np.searchsorted(at, starts + place)
            starts = starts[at[np.minimum(k, len(at) - 1)] == starts + place]
        if not len(starts):
            break
    return starts


def _near(lists: dict[bytes, np.ndarray], terms: list[bytes], within: int) -> np.ndarray:
    """Places of the first term that have all the others at most ``within`` words away."""
    places = lists.get(terms[0], np.empty(0, np.int64))
    for term in terms[1:]:
        at = lists.get(term)
        if at is None or not len(places):
            return places[:0]
        k = np.searchsorted(at, places - within)
        places = places[(k < len(at)) & (at[np.minimum(k, len(at) - 1)] <= places + within)]
    return places


def _matcher(windows: Windows, frequency: dict[str, int], near_terms: int, near_words: int) -> Callable:
    plans = []
    for item, words in windows:
        rarest = sorted(enumerate(words), key=lambda w: (frequency.get(w[1].decode(), 0), w[1], w[0]))
        distinct = list(dict.fromkeys(term for _, term in rarest))[:near_terms]
        plans.append((item, len(words), rarest, distinct))

    def match(shard: pa.Table) -> pa.Table:
        is_doc = shard["n_words"].is_valid()
        docs = shard.filter(is_doc).sort_by("start")
        postings = shard.filter(shard["term"].is_valid())
        lists = {
            term.as_py().encode(): np.asarray(at.values, np.int64)
            for term, at in zip(postings["term"], postings["positions"])
        }
        starts = docs["start"].to_numpy()
        exact: dict[int, dict[str | None, list]] = {}
        near: dict[int, set[str | None]] = {}
        for item, size, rarest, distinct in plans:
            if distinct[0] not in lists:
                continue
            for at in _meet(lists, rarest).tolist():
                doc = int(np.searchsorted(starts, at, "right")) - 1
                begin = at - int(starts[doc])
                exact.setdefault(doc, {}).setdefault(item, []).append({"begin": begin, "end": begin + size})
            if len(distinct) == near_terms:
                for at in _near(lists, distinct, near_words).tolist():
                    near.setdefault(int(np.searchsorted(starts, at, "right")) - 1, set()).add(item)
        runs, items, close = [], [], []
        for doc in range(len(starts)):
            hits = exact.get(doc, {})
            runs.append([run for found in hits.values() for run in found])
            items.append(sorted(item for item in hits if item is not None))
            close.append(sorted(item for item in near.get(doc, ()) if item is not None))
        run_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        return pa.table(
            {
                "row": docs["row"],
                "doc_id": docs["doc_id"],
                "n_words": docs["n_words"],
                "runs": pa.array(runs, run_type),
                "items": pa.array(items, pa.list_(pa.string())),
                "near_items": pa.array(close, pa.list_(pa.string())),
            }
        )

    return match


def _covered(runs: str) -> F.Column:
    """Words inside at least one of the runs."""
    return F.expr(
        f"""aggregate(array_sort({runs}), named_struct('n', 0L, 'upto', 0),
            (a, r) -> named_struct('n', a.n + greatest(0, r.end - greatest(a.upto, r.begin)),
                                   'upto', greatest(a.upto, r.end)),
            a -> a.n)"""
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    near_terms: int = NEAR_TERMS,
    near_words: int = NEAR_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Marks the words of each document that lie in a benchmark window.

    Returns per document the id, ``n_words``, ``n_hit`` (words inside any exact
    window of ``window_words``), ``n_items``, ``items_sha256`` (of the sorted
    item ids, comma-joined), ``contaminated``, and the item ids themselves:
    ``items`` with exact windows, ``near_items`` with the ``near_terms`` rarest
    words of a window within ``near_words`` of each other in any order (across
    neighbouring documents of a shard the count may run over; it is a hint for
    review, not a verdict).

    Null and empty texts have no words; items without an id are matched too,
    but no list names them; repeated rows are judged once each; with an empty
    benchmark nothing is hit.  The
    benchmark is matched in blocks of about ``block_chars`` characters, which
    bounds what each task holds of it; larger benchmarks take more passes."""
    source = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-chars // block_chars) or 1
    if n_blocks > 1:  # every pass must see the same row numbers
        source = cut_lineage(source, "documents")
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = (
        f"row bigint, doc_id {id_type}, n_words int, runs array<struct<begin int, end int>>, "
        "items array<string>, near_items array<string>"
    )
    matched = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        windows = item_windows([tuple(r) for r in rows], window_words)
        index = index_positions(source, frozenset(word for _, words in windows for word in words))
        terms = index.where("term is not null").groupBy("term").agg(F.sum(F.size("positions")).alias("n"))
        frequency = {r["term"]: r["n"] for r in terms.collect()}
        found = index.groupBy("shard").applyInArrow(_matcher(windows, frequency, near_terms, near_words), schema)
        matched = found if matched is None else matched.unionByName(found)
    if n_blocks > 1:
        matched = matched.groupBy("row").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            *(F.flatten(F.collect_list(c)).alias(c) for c in ("runs", "items", "near_items")),
        )
    items_of = F.array_sort(F.array_distinct("items"))
    return matched.select(
        F.col("doc_id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        _covered("runs").alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"),
        sha256_of(F.array_join(items_of, ",")).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
        items_of.alias("items"),
        F.array_sort(F.array_distinct("near_items")).alias("near_items"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    docs = read_texts(spark, tables_dir, "documents", ("doc_id", "text"))
    return find_contamination(docs, read_texts(spark, tables_dir, "benchmark", ("item_id", "text")))
