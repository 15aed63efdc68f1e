import random
import re

import pytest

from tracestats.llm.personal_data import BASE_KINDS, _automaton, find_personal_data, passes_luhn, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    """The same kinds by searching the whole text with one pattern each."""
    digits = lambda found: re.sub(r"\D", "", found)
    valid = {
        "email": lambda found: True,
        "ip": lambda found: all(int(part) < 256 for part in found.split(".")),
        "card": lambda found: 13 <= len(digits(found)) <= 19 and passes_luhn(digits(found)),
        "phone": lambda found: 9 <= len(digits(found)) <= 15,
    }
    return [
        (kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid[kind](m[0])
    ]


@pytest.fixture(scope="module")
def anchors():
    return _automaton()


def found(text, anchors):
    return [(kind, text[start:end]) for kind, start, end in personal_spans(text, anchors)]


def test_anchors_find_what_the_patterns_find(anchors):
    chance = random.Random(1)
    # Made-up fragments; the long number is a public test card number.
    parts = ["1", "2", "4", "0", "9", ".", ".", "-", " ", "@", "+", "a", "b.c", "(", ")", "é", "255", "4111111111111111", "://"]
    for _ in range(30000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 40)))
        assert [s for s in personal_spans(text, anchors) if s[0] in BASE_KINDS] == by_patterns(text), text


def test_logins_and_announced_accounts(anchors):
    # Made-up addresses and numbers.
    assert found("see https://ann:pw@host.example/x", anchors) == [("email", "pw@host.example"), ("login", "ann:pw")]
    assert found("Account no. 1234-5678 90, paid", anchors) == [("account", "1234-5678 90")]
    assert found("accountants in 1984, on account of 12", anchors) == []


def test_nulls_repeats_long_texts_and_clashing_columns(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a@b.c " * 20000, 0), (4, "1" * 300000, 0), (4, "1" * 300000, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, personal int")
    sizes = sorted((r["doc_id"], len(r["personal"])) for r in find_personal_data(docs).collect())
    assert sizes == [(1, 0), (2, 0), (3, 20000), (4, 0), (4, 0)]
    assert find_personal_data(docs.limit(0)).collect() == []
