"""Secrets in texts: fixed patterns, and strings that look random.

Passwords and keys in known forms are found by pattern.  Others are found by
how they are spelled: two character-level Markov models, one of random strings
and one of ordinary words and identifiers, each say how likely a long token is,
and the logarithm of the ratio decides.  Everything is built from Spark SQL
functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts, sha256_of

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z0-9+/_=-]{8,}"
ALPHABET = 67
ASCII = 128
MIN_VALUE = 8
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
SAMPLES = 4096
SAMPLE_CHARS = 2000
DIGESTS = 8
ORDINARY, FOUND, DIGEST = "ordinary", "found", "digest"
UNSEEN = 0.1
MIN_LOG_RATIO = 12.0
MIN_LOG_RATIO_PER_CHAR = 0.75
MASK = "[secret]"

SPAN = "struct<start: int, rank: int, end: int>"
BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_order(
    values: Column, carry: Column, carry_type: str, found_type: str, step: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    """What ``step`` finds along an array: it takes the carry and the next value, and
    returns the next carry and an array with nothing or one find.

    Arrays cannot grow in place: each find copies those before it.  So finds are gathered
    in blocks, which keeps the time for long arrays nearly in proportion to their length."""

    def within(state: Column, value: Column) -> Column:
        carried, found = step(state["carry"], value)
        return F.struct(carried.alias("carry"), F.concat(state["found"], found).alias("found"))

    def next_block(blocks: Column, block: Column) -> Column:
        last = F.coalesce(F.get(blocks, F.size(blocks) - 1)["carry"], carry)
        nothing = F.array().cast(f"array<{found_type}>")
        return F.array_append(blocks, F.aggregate(block, F.struct(last.alias("carry"), nothing.alias("found")), within))

    cut = lambda all: F.transform(F.sequence(F.lit(0), F.size(all), F.lit(BLOCK)), lambda at: F.slice(all, at + 1, F.lit(BLOCK)))
    none_yet = F.array().cast(f"array<struct<carry: {carry_type}, found: array<{found_type}>>>")
    return F.flatten(F.aggregate(bound(values, cut), none_yet, next_block, lambda blocks: blocks["found"]))


def _if(condition: Column, found: Column, found_type: str) -> Column:
    """An array of ``found``, or an empty one."""
    return F.when(condition, F.array(found)).otherwise(F.array().cast(f"array<{found_type}>"))


def located(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches that ``keep`` accepts.

    SQL returns matches without their places, so these are counted up from the
    lengths of the matches and of the pieces of text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(between, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(at: Column, found: Column) -> tuple[Column, Column]:
        start = at + found["gap"]
        end = start + F.coalesce(F.length(found["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        wanted = found["match"].isNotNull() if keep is None else found["match"].isNotNull() & keep(found["match"])
        return end, _if(wanted, span, SPAN)

    return in_order(steps, F.lit(0), "int", SPAN, step)


def _is_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= MIN_VALUE


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start, then kind."""
    found = (
        located(text, ASSIGN, "assign", _is_long_value),
        located(text, ACCESS, "access"),
        located(text, HEX, "hex"),
    )
    return F.array_sort(F.concat(*found))


def labelled_strings(docs: DataFrame, text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Sample to learn from: ``value`` and ``label``.

    Random strings are the values that the fixed patterns find, and digests of
    the texts in base64, as written and in lower case: found values are often
    all hexadecimal, and keys use the whole alphabet.  Ordinary strings are the
    words of the same texts outside the patterns.  Texts and values are dealt
    over ``samples`` hash buckets, of which each keeps one, so the sample is
    bounded, fixed by the data and never gathers a group."""
    text = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    secrets = F.concat(
        F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)),
        F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
        F.regexp_extract_all("text", F.lit(HEX), F.lit(0)),
    )
    secret = text.select(F.explode(secrets).alias("value")).where(F.length("value") >= MIN_VALUE)
    random = secret.groupBy(F.pmod(F.xxhash64("value"), F.lit(samples))).agg(F.min("value").alias("value"))
    key = F.xxhash64("text")
    place = F.pmod(key, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    parts = (
        text.select(key.alias("key"), F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("part"))
        .groupBy(F.pmod("key", F.lit(samples)))
        .agg(F.min_by("part", "key").alias("part"))
    )
    digest = lambda n: F.base64(F.unhex(F.sha2(F.concat("part", n.cast("string")), 256)))
    digests = F.transform(F.sequence(F.lit(1), F.lit(DIGESTS)), digest)
    plain = parts.withColumn("keys", F.concat(digests, F.transform(digests, F.lower)))
    for pattern in (ASSIGN, ACCESS, HEX):
        plain = plain.withColumn("part", F.regexp_replace("part", pattern, " "))
    labelled = lambda values, label: F.transform(
        values, lambda value: F.struct(value.alias("value"), F.lit(label).alias("label"))
    )
    words = F.regexp_extract_all("part", F.lit(WORD), F.lit(0))
    made = plain.select(F.inline(F.concat(labelled(words, ORDINARY), labelled(F.col("keys"), DIGEST))))
    return random.select("value", F.lit(FOUND).alias("label")).unionByName(made)


def _codes(value: Column) -> Column:
    return F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))


def learn_log_ratios(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of neighbouring
    characters, at index 128 x first + second.

    Found values and digests have a model each, and a pair counts by the one
    that makes it likelier, so neither alphabet thins out the other.  Only the
    counts of character pairs reach the driver.  Each model gives the
    share ``UNSEEN`` to all characters alike, so a pair that neither has seen
    decides nothing, and a model without examples is uniform.  Only pairs of
    two different letters or digits count: rulers and dashes are no secrets."""
    codes = labelled.select("label", _codes(F.col("value")).alias("codes"))
    pairs = codes.select(
        "label",
        F.explode(F.zip_with("codes", F.slice("codes", 2, F.size("codes")), lambda a, b: a * ASCII + b)).alias("pair"),
    ).where(F.col("pair").between(0, ASCII * ASCII - 1))
    counts: dict[str, dict[int, int]] = {ORDINARY: {}, FOUND: {}, DIGEST: {}}
    for row in pairs.groupBy("label", "pair").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row["label"]][row["pair"]] = row["n"]
    after = {label: [0] * ASCII for label in counts}
    for label, seen in counts.items():
        for pair, n in seen.items():
            after[label][pair // ASCII] += n

    def log_chance(label: str, pair: int) -> float:
        seen = after[label][pair // ASCII]
        learned = counts[label].get(pair, 0) / seen if seen else 1 / ALPHABET
        return math.log((1 - UNSEEN) * learned + UNSEEN / ALPHABET)

    def ratio(first: int, second: int) -> float:
        if first == second or not (chr(first).isalnum() and chr(second).isalnum()):
            return 0.0
        pair = first * ASCII + second
        return max(log_chance(FOUND, pair), log_chance(DIGEST, pair)) - log_chance(ORDINARY, pair)

    return [ratio(first, second) for first in range(ASCII) for second in range(ASCII)]


def log_ratio(token: Column, log_ratios: list[float]) -> Column:
    """How much likelier ``token`` is as a random string than as an ordinary one."""
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ",").cast("array<double>")
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(
        _codes(token),
        start,
        lambda state, code: F.struct(
            code.alias("last"),
            (state["sum"] + F.coalesce(F.get(table, state["last"] * ASCII + code), F.lit(0.0))).alias("sum"),
        ),
        lambda state: state["sum"],
    )


def find_secrets(
    docs: DataFrame,
    log_ratios: list[float],
    text_col: str = "text",
    into: str = "secrets",
    min_log_ratio: float = MIN_LOG_RATIO,
    min_per_char: float = MIN_LOG_RATIO_PER_CHAR,
) -> DataFrame:
    """``docs`` with one more column ``into``: structs of ``start``, ``rank``
    (the kind's place in ``KINDS``) and ``end``, by start, then kind.

    Places are code points, ends exclusive.  Tokens that fixed patterns cover
    from end to end are not reported again as random.  Null and empty texts have no spans;
    repeated rows are treated alike; a column already named ``into`` is
    replaced."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def looks_random(token: Column) -> Column:
        ratio = log_ratio(token, log_ratios)
        return ratio >= F.greatest(F.lit(min_log_ratio), F.length(token) * min_per_char)

    found = docs.withColumn(into, F.struct(base_spans(text).alias("base"), located(text, TOKEN, "random", looks_random).alias("random")))
    base, random = F.col(f"{into}.base"), F.col(f"{into}.random")
    return found.withColumn(into, F.array_sort(F.concat(base, _not_covered(random, base))))


def _not_covered(spans: Column, base: Column) -> Column:
    """Those of ``spans`` that the spans in ``base`` do not cover from end to end.

    One pass over both, with each of ``spans`` at its end: what begins later cannot cover it."""
    event = lambda at, order: lambda s: F.struct(s[at].alias("at"), F.lit(order).alias("order"), s.alias("span"))
    events = F.array_sort(F.concat(F.transform(spans, event("end", 0)), F.transform(base, event("start", 1))))

    def step(run: Column, event: Column) -> tuple[Column, Column]:
        span, covers = event["span"], event["order"] == 1
        joins = span["start"] <= run["end"]
        longer = F.struct(
            F.when(joins, run["start"]).otherwise(span["start"]).alias("start"),
            F.when(joins, F.greatest(run["end"], span["end"])).otherwise(span["end"]).alias("end"),
        )
        inside = (run["start"] <= span["start"]) & (span["end"] <= run["end"])
        return F.when(covers, longer).otherwise(run), _if(~covers & ~inside, span, SPAN)

    nowhere = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    return in_order(events, nowhere, "struct<start: int, end: int>", SPAN, step)


def masked(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with each run of overlapping spans replaced by ``mask``.

    In UTF-32 every code point takes four bytes, so a piece is cut out without counting
    through the text before it.  A byte order mark in front keeps one that is text."""

    def joined(wide: Column) -> Column:
        cut = lambda start, end: F.substring(wide, start * 4 + 1, (end - start) * 4)
        piece = lambda start, end: F.decode(F.concat(F.unhex(F.lit("0000FEFF")), cut(start, end)), "UTF-32")

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            return F.greatest(at, span["end"]), _if(span["start"] >= at, piece(at, span["start"]), "string")

        before = in_order(spans, F.lit(0), "int", "string", step)
        last = F.array_max(F.transform(spans, lambda span: span["end"]))
        return F.array_join(F.array_append(before, piece(last, (F.length(wide) / 4).cast("int"))), mask)

    return F.when(F.size(spans) > 0, bound(F.encode(text, "UTF-32"), joined)).otherwise(text)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    docs = read_texts(spark, tables_dir, "documents", ("doc_id", "text"))
    found = find_secrets(docs, learn_log_ratios(labelled_strings(docs)))
    spans = F.col("secrets")
    of_rank = lambda rank: F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id",
        *(of_rank(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)),
        sha256_of(joined_spans(F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS)))).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
    )
