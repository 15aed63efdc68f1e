import random
import re

import pytest

from tracestats.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_windows(docs, items):
    """Looks every window of every document up among those of the items."""
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(min(len(own), 1), len(own) - 9)):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item)
    judged = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if matched := windows.get(tuple(own[at : at + size])):
                    found |= matched
                    hit.update(range(at, at + size))
        judged.append((doc, len(own), len(hit), sorted(found - {None})))
    return sorted(judged, key=repr)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(7)
    vocabulary = ["the", "of", "Épée", "b2", "c", "d", "E"]
    some = lambda n: chance.choice([" ", ", ", "\n"]).join(chance.choice(vocabulary) for _ in range(n))
    items = [(f"i{k}", some(chance.choice([3, 9, 10, 14, 30]))) for k in range(12)]
    items += [("i1", some(12)), ("none", None), ("blank", "--"), (None, some(12)), items[0]]
    docs = []
    for k in range(80):
        text = chance.choice(items)[1] or ""
        docs.append((k, some(chance.randint(0, 20)) + " " + text[chance.randint(0, 9) :].upper() + "! " + some(chance.randint(0, 9))))
    return docs + [(90, None), (91, ""), (91, ""), (None, items[3][1]), (92, "the " * 30000)], items


@pytest.mark.parametrize("block_chars", [10**6, 150])
def test_same_as_looking_up_every_window(spark, texts, block_chars):
    docs, items = texts
    judged = find_contamination(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame(items, "item_id string, text string"),
        block_chars=block_chars,
    )
    got = sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in judged.collect()), key=repr)
    assert got == by_windows(docs, items)


def test_reordered_passage_is_near_but_no_hit(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "ten nine eight seven six five four three two one"), (2, "one two")], "doc_id int, text string")
    judged = find_contamination(docs, spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert {r["doc_id"]: (r["contaminated"], r["near_items"]) for r in judged.collect()} == {1: (False, ["a"]), 2: (False, [])}


def test_items_without_an_id_are_hit_but_not_named(spark):
    docs = spark.createDataFrame([(1, "x a b c d"), (2, "x y")], "doc_id int, text string")
    items = spark.createDataFrame([(None, "a b c"), ("i", "b c d"), (None, "a b c")], "item_id string, text string")
    judged = {r["doc_id"]: (r["n_hit"], r["contaminated"], r["n_items"], r["items"]) for r in find_contamination(docs, items).collect()}
    assert judged == {1: (4, True, 1, ["i"]), 2: (0, False, 0, [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", 3)], "doc_id int, text string, n_words int")
    items = spark.createDataFrame([("x", "a b c")], "item_id string, text string")
    assert find_contamination(docs, items.limit(0)).first()["contaminated"] is False
    assert find_contamination(docs.limit(0), items).collect() == []
    assert find_contamination(docs, items).first()["n_hit"] == 3
