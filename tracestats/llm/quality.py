"""Document quality by weak supervision.

No single rule decides.  Each rule votes for or against a document or abstains;
expectation-maximisation over all documents estimates how often each rule
votes each way on good and on bad text, and a document is judged by the
probability that these votes come from good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts
from tracestats.session import cut_lineage

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED = 0.3
MIN_GOOD = 0.5

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_capital_words", "n_signs", "n_ended_lines",
)

# name: (vote against, vote for); a rule abstains where neither holds
RULES = {
    "symbols": ("n_symbols > 0.05 * word_chars", "n_symbols < 0.01 * word_chars"),
    "signs": ("n_signs > 0.2 * n_words", "n_signs < 0.05 * n_words"),
    "capitals": ("n_capital_words > 0.3 * n_words", "n_capital_words < 0.1 * n_words"),
    "repetition": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "vocabulary": ("n_words >= 50 and n_distinct_words < 0.1 * n_words", "n_distinct_words > 0.4 * n_words"),
    "lines": ("n_lines >= 4 and n_dup_lines > 0.5 * n_lines", "n_lines >= 4 and n_dup_lines < 0.1 * n_lines"),
    "endings": ("n_lines >= 4 and n_ended_lines < 0.2 * n_lines", "n_ended_lines > 0.7 * n_lines"),
    "word_length": ("not word_chars between 2.5 * n_words and 12 * n_words", "word_chars between 3.5 * n_words and 7 * n_words"),
}
AGAINST, ABSTAINS, FOR = 0, 1, 2
# How often a rule is expected to vote against, abstain and vote for, before any data.
EXPECTED = {"good": (0.01, 0.19, 0.8), "bad": (0.3, 0.3, 0.4)}
EXPECTED_WEIGHT = 0.02


def _repeated(words: list[bytes], window: int) -> int:
    """Words inside a run of ``window`` words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    rolled = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + rolled[k : k + len(runs)]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; words are runs without ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)) - len(data) + len(text),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated(words, WINDOW_WORDS),
        len(set(words)),
        sum(map(bytes.isupper, words)),
        sum(len(word) < 4 and not word.isalnum() and word.isascii() and not word.strip(SYMBOLS) for word in words),
        sum(line.rstrip()[-1:] in b".!?" for line in lines),
    )


def counts_of(text: Column) -> Column:
    """Struct of ``COUNTS`` for a text column."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(value) for value in texts], columns=COUNTS)

    return count(text)


def votes() -> Column:
    """One digit per rule: 0 against, 1 abstains, 2 for."""
    return F.concat(
        *(F.when(F.expr(against), "0").when(F.expr(favour), "2").otherwise("1") for against, favour in RULES.values())
    )


def probability_good(patterns: dict[str, int], rounds: int = 200, tolerance: float = 1e-6) -> dict[str, float]:
    """Posterior probability of good text for each pattern of votes.

    ``patterns`` counts the documents of each; there are at most 3 per rule to
    the power of the rules, however many documents there are.  The estimate
    starts from the view that one vote against is enough.  The expected votes
    weigh as much as a small share of the documents; they keep the two classes
    from changing places where one kind of text is rare."""
    names = sorted(patterns)
    if not names:
        return {}
    weight = np.array([patterns[name] for name in names], float)
    cast = np.array([[int(vote) for vote in name] for name in names])
    is_vote = np.stack([cast == vote for vote in (AGAINST, ABSTAINS, FOR)], axis=2).astype(float)
    good = np.where((cast == AGAINST).any(axis=1), 0.01, 0.99)
    held = 1 + EXPECTED_WEIGHT * weight.sum()
    for _ in range(rounds):
        log_odds = 0.0
        for kind, share, sign in (("good", good, 1), ("bad", 1 - good, -1)):
            mass = weight * share
            seen = np.einsum("p,prv->rv", mass, is_vote) + held * np.array(EXPECTED[kind])
            chance = seen / seen.sum(axis=1, keepdims=True)
            log_odds = log_odds + sign * (np.log(mass.sum() + 1) + np.einsum("prv,rv->p", is_vote, np.log(chance)))
        updated = 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
        moved, good = np.abs(updated - good).max(), updated
        if moved < tolerance:
            break
    return dict(zip(names, good.tolist()))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    min_good: float = MIN_GOOD,
) -> DataFrame:
    """Judges every document by the votes of all rules.

    Returns per document the id, its counts, ``base_failed`` (under
    ``min_words`` words, or over ``max_repeated`` of them in repeated runs),
    ``votes``, ``p_good`` and ``kept``: no base failure and a probability of at
    least ``min_good``.  A null text counts as empty; repeated rows are judged
    once each; an empty table gives no rows; other columns are not read."""
    counted = docs.select(F.col(id_col).alias("doc_id"), counts_of(F.col(text_col).cast("string")).alias("counts"))
    judged = cut_lineage(counted.select("doc_id", "counts.*").withColumn("votes", votes()), "quality")
    patterns = {row["votes"]: row["n"] for row in judged.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    good = judged.sparkSession.createDataFrame(
        list(probability_good(patterns).items()), "votes string, p_good double"
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judged.join(F.broadcast(good), "votes").select(
        F.col("doc_id").alias(id_col),
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= min_good)).alias("kept"),
        "votes",
        "p_good",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table."""
    judged = judge_quality(read_texts(spark, tables_dir, "documents", ("doc_id", "text")))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "votes", "p_good")
