"""Personal data in texts, found by anchor expansion.

One pass of an Aho-Corasick automaton marks the few places that can belong to
personal data: at-signs, plus signs, digits, ``://`` and words that announce an
account.  A small parser for each kind then expands from the anchor to the exact
boundaries and validates what it found; all other text is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracestats.llm.texts import read_texts, sha256_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
ACCOUNT_CUES = ("account", "iban", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([A-Za-z0-9._%+-]+(?::[^\s/@]*)?)@[A-Za-z0-9]")
_ACCOUNT = re.compile(r"(?:\x20?(?:number|no\.?|nr\.?|id))?\x20?[:#=]?\x20?([A-Z]{0,2}[0-9](?:[\x20-]?[A-Z0-9]){5,33})\b")
_DIGITS = frozenset("0123456789")

Match = re.Match[str] | None


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if c in _DIGITS)


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(_digits(found)) <= 19 and passes_luhn(_digits(found))
    if kind == "phone":
        return 9 <= len(_digits(found)) <= 15
    if kind == "account":
        return len(_digits(found)) >= 6
    return True


def _email(text: str, at: int, done: int) -> Match:
    start = at
    while start > done and text[start - 1] in _LOCAL:
        start -= 1
    return _EMAIL.match(text, start) if start < at else None


def _account(text: str, at: int, done: int) -> Match:
    begins = at == 0 or not text[at - 1].isalnum()
    cue = next(cue for cue in ACCOUNT_CUES if text[at : at + len(cue)].lower() == cue)
    return _ACCOUNT.match(text, at + len(cue)) if begins else None


_AT_DIGITS = (("ip", lambda text, at, done: _IP.match(text, at)), ("card", lambda text, at, done: _CARD.match(text, at)))
_PARSERS: dict[str, tuple[tuple[str, Callable[[str, int, int], Match]], ...]] = {
    "@": (("email", _email),),
    "+": (("phone", lambda text, at, done: _PHONE.match(text, at)),),
    "://": (("login", lambda text, at, done: _LOGIN.match(text, at)),),
    **dict.fromkeys("0123456789", _AT_DIGITS),
    **{form: (("account", _account),) for cue in ACCOUNT_CUES for form in (cue, cue.upper(), cue.title())},
}


def _automaton() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for anchor in _PARSERS:
        anchors.add_word(anchor, anchor)
    anchors.make_automaton()
    return anchors


def personal_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each piece of personal data, by kind, then start.

    Within a kind, matches are leftmost and do not overlap; a match that fails
    its validation is dropped whole."""
    found = []
    done = dict.fromkeys(KINDS, 0)
    last_digit = -2
    for end, anchor in anchors.iter(text):
        at = end + 1 - len(anchor)
        if anchor in _DIGITS:
            last_digit, follows = at, at == last_digit + 1
            if follows:
                continue
        for kind, parse in _PARSERS[anchor]:
            if at < done[kind] or (match := parse(text, at, done[kind])) is None:
                continue
            group = 1 if kind in ("login", "account") else 0
            done[kind] = match.end(group)
            if _valid(kind, match[group]):
                found.append((kind, match.start(group), match.end(group)))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def spans_of(text: Column) -> Column:
    """Array of structs ``kind``, ``start``, ``end`` (code points, end exclusive)."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = _automaton()
        for texts in batches:
            yield pd.Series(
                [
                    [{"kind": kind, "start": start, "end": end} for kind, start, end in personal_spans(text or "", anchors)]
                    for text in texts
                ]
            )

    return find(text)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` with one more column ``into``: the array of personal-data spans.

    Kinds are email addresses, IPv4 addresses, payment cards (Luhn), phone
    numbers with country code, logins inside web addresses, and account numbers
    that a cue word announces.  Null and empty texts have no spans; repeated
    rows are treated alike; a column already named ``into`` is replaced."""
    return docs.withColumn(into, spans_of(F.col(text_col).cast("string")))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    found = find_personal_data(read_texts(spark, tables_dir, "documents", ("doc_id", "text")))
    spans = F.col("personal")
    return found.select(
        "doc_id",
        *(F.size(of_kinds(spans, (kind,))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        sha256_of(joined_spans(of_kinds(spans, BASE_KINDS))).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
    )
