import random
from collections import Counter

import pytest

from tracestats.llm.repeated_passages import remove_repeated_passages

LENGTH = 200


def left_by_counting(docs):
    """Counts every string of LENGTH bytes and blanks out the repeated ones."""
    texts = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(b[p : p + LENGTH] for _, b in texts for p in range(len(b) - LENGTH + 1))
    left = []
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - LENGTH + 1):
            if seen[b[p : p + LENGTH]] > 1:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(b)))
        left.append((i, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(left, key=repr)


def generated(seed):
    chance = random.Random(seed)
    shared = ["".join(chance.choice("ab cdé") for _ in range(chance.randint(50, 700))) for _ in range(12)]
    docs = []
    for _ in range(120):
        parts = [chance.choice(shared)[chance.randint(0, 200) :][: chance.randint(1, 600)] for _ in range(chance.randint(1, 4))]
        docs.append((chance.randint(0, 80), str(chance.random()).join(parts)))
    odd = [(1, None), (2, ""), (3, "a" * 900), (4, "ab" * 300), (5, "x" * 199), (5, "x" * 199), (None, shared[0]), (6, "y" * 200)]
    return docs + odd + docs[:5]


@pytest.mark.parametrize("sorted_phrases", [2000, 3])
def test_same_as_counting_every_string(spark, sorted_phrases):
    docs = generated(5)
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), sorted_phrases=sorted_phrases)
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=repr) == left_by_counting(docs)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "t", "x", "y")], "doc_id int, text string, doc string, data string")
    assert [tuple(r)[:4] for r in remove_repeated_passages(docs).collect()] == [(1, 1, 0, 0)]
    assert remove_repeated_passages(docs.limit(0)).collect() == []
