import random
import re

import numpy as np

from tracestats.llm.shingle_overlap import overlap_groups, similarity_sketch


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def groups_by_pairs(docs):
    """Smallest reachable id and set size per document, by comparing all pairs."""
    sets = {doc: shingles(text) for doc, text in docs}
    first = {doc: doc for doc in sets}
    moved = True
    while moved:
        moved = False
        for a, x in sets.items():
            for b, y in sets.items():
                if first[b] < first[a] and x and 100 * len(x & y) >= 85 * len(x | y):
                    first[a], moved = first[b], True
    return sorted((doc, len(sets[doc]), first[doc], first[doc] == doc) for doc in sets)


def test_bins_agree_as_often_as_sets_overlap():
    chance = np.random.default_rng(1)
    for size in (1, 5, 40, 3000):
        agree = []
        for _ in range(40):
            both = chance.integers(0, 2**63, 9 * size, np.uint64)
            a, b = both[: 8 * size], both[size:]
            first, second = similarity_sketch(a, 150), similarity_sketch(b, 150)
            assert max(first.max(), second.max()) < 2**64 - 1
            agree.append((first == second).mean())
        assert abs(np.mean(agree) - 7 / 9) < 0.05


def test_same_groups_as_all_pairs(spark):
    chance = random.Random(3)
    base = [[f"W{chance.randint(0, 5000)}é" for _ in range(size)] for size in (6, 30, 120, 120, 400)]
    docs = []
    for k in range(160):
        words = list(chance.choice(base))
        for _ in range(chance.randint(0, 3) * len(words) // 60):
            words[chance.randrange(len(words))] = f"other{k}"
        docs.append((500 - k, chance.choice([" ", "\n", " \t "]).join(words)))
    docs += [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one"), (7, "one two three")]
    docs += [(900, "long " * 300_000), (901, "long " * 3)]
    want = groups_by_pairs(docs)
    frame = spark.createDataFrame(docs + docs[:2], "doc_id int, text string")
    assert sorted(map(tuple, overlap_groups(frame).distinct().collect())) == want
    assert 20 < sum(row[3] for row in want) < 120


def test_group_of_many_copies_that_drift_apart(spark):
    """Each copy differs a little more from the first, so most are linked through others only."""
    words = [f"w{k}" for k in range(300)]
    docs = []
    for k in range(330):
        docs.append((k, " ".join(words[k // 3 :] + [f"new{j}" for j in range(k // 3)])))
    docs.append((999, " ".join(words[:200] + [f"far{j}" for j in range(100)])))
    got = {r["doc_id"]: r["component_id"] for r in overlap_groups(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    assert got == {doc: first for doc, _, first, _ in groups_by_pairs(docs)}


def test_empty_table_missing_ids_and_clashing_columns(spark):
    rows = [(None, "a b c d", "x", 1), (3, "a b c d", "y", 2), (2, "a b c d", "z", 3), (2, None, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, name string, node int")
    assert {tuple(r) for r in overlap_groups(docs).collect()} == {
        (None, 2, None, True), (3, 2, 2, False), (2, 2, 2, True), (2, 0, 2, True)
    }
    assert overlap_groups(docs.limit(0)).collect() == []
