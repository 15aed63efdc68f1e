import random
import re

import pytest
import xxhash

from tracestats.llm.near_duplicates import covering_masks, near_duplicate_groups, near_links
from tracestats.operators.graph import smallest_connected


def fingerprint_by_counting(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(ids, prints, radius=3):
    """Smallest reachable id, by comparing all pairs."""
    first = dict(enumerate(ids))
    moved = True
    while moved:
        moved = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if (prints[i] ^ prints[j]).bit_count() <= radius and first[j] < first[i]:
                    first[i], moved = first[j], True
    return first


@pytest.mark.parametrize("family", [0, 1, 2])
def test_some_mask_hides_any_three_bits(family):
    masks = covering_masks(3, family)
    chance = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in chance.sample(range(64), 3))
        assert any(bits & mask == 0 for mask in masks)


def test_same_groups_as_all_pairs(spark):
    chance = random.Random(2)
    words = ["Alpha", "beta", "gamma,", "délta", "e", "zeta", "eta"]
    base = [" ".join(chance.choice(words) + str(chance.randint(0, 99)) for _ in range(400)) for _ in range(8)]
    docs = []
    for k in range(70):
        text = chance.choice(base).split()
        for _ in range(chance.randint(0, 3)):
            text[chance.randrange(len(text))] = "other"
        docs.append((100 - k, chance.choice([" ", "\n"]).join(text)))
    docs += [(200, None), (201, ""), (202, " \t"), (203, "One"), (204, "one"), (205, "one two"), (30, docs[0][1])]
    ids, prints = [d[0] for d in docs], [fingerprint_by_counting(d[1]) for d in docs]
    first = groups_by_pairs(ids, prints)
    want = sorted((i, f"{p:016x}", first[k]) for k, (i, p) in enumerate(zip(ids, prints)))
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id int, text string"))
    assert sorted(map(tuple, got.collect())) == want
    assert len({row[2] for row in want}) < len(want) - 10


def test_crowded_buckets_lose_no_link(spark):
    chance = random.Random(4)
    prints = {0}
    while len(prints) < 400:
        prints.add(chance.choice(sorted(prints)) ^ 1 << chance.randrange(62) ^ 1 << chance.randrange(62))
    prints = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    roots = {r["node"]: r["root"] for r in smallest_connected(near_links(frame, 3, bucket_size=4)).collect()}
    first = groups_by_pairs(prints, prints)
    assert {p: roots.get(p, p) for p in prints} == {p: first[k] for k, p in enumerate(prints)}


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id int, text string, fp int")
    assert near_duplicate_groups(docs).count() == 1
    assert near_duplicate_groups(docs.limit(0)).collect() == []
