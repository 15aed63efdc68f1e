import random
import re
import zlib
from collections import Counter

from tracestats.llm.spelling_variants import near_words, rests, spelling_variants

LETTERS = "abcdeéÿ×"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def by_all_pairs(docs):
    n = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{doc}:{run}".encode())
            if mark % 97 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            n[run] += 1
    n = {word: k for word, k in n.items() if len(word) >= 5 and k >= 3}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {word: min(found, key=lambda w: (-n[w], w)) for word, found in near.items() if found}
    form = {word: lead for word, lead in form.items() if n[lead] >= 2 * n[word]}
    rows = []
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n[word], len(near[word]), n.get(form.get(word))))
    return sorted(rows)


def varied_words(chance, size):
    """Words of few letters and common parts, many of them one edit apart."""
    words = {"".join(chance.choice(["tion", "ab", "c", "éé", "ment", "d"]) for _ in range(chance.randint(2, 6))) for _ in range(size)}
    for word in sorted(words):
        at = chance.randrange(len(word) + 1)
        words.add(word[:at] + chance.choice(LETTERS) + word[at + chance.randint(0, 1) :])
    return sorted(word for word in words if len(word) >= 5)


def test_finds_every_pair_whatever_the_length_of_the_lists(spark):
    words = varied_words(random.Random(7), 500)
    frame = spark.createDataFrame([(k, word, k) for k, word in enumerate(words)], "id long, word string, n long")
    want = sorted((a, b) for a in words for b in words if one_edit(a, b))
    for list_words in (0, 20, 10_000):
        got = near_words(frame, list_words).collect()
        assert sorted((r["word"], r["near"]) for r in got) == want
    assert len(want) > 600


def test_same_groups_as_all_pairs(spark):
    chance = random.Random(8)
    words = varied_words(chance, 60)
    docs = []
    for k in range(300):
        picked = [words[int(len(words) * chance.random() ** 4)] for _ in range(chance.randint(0, 60))]
        docs.append((k, "".join(w.title() + chance.choice([" ", "-", "1", "\n", "œ"]) for w in picked)))
    docs += [(900, None), (901, ""), (902, "a" * 50_000), (903, "a" * 50_000), (904, "b" + "a" * 50_000), docs[5]]
    docs += [(k, f"{'a' * 50_000} b{'a' * 50_000}") for k in (905, 906)]
    got = spelling_variants(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted(map(tuple, got)) == by_all_pairs(docs)
    assert sum(row["form"] is not None for row in got) >= 10


def test_words_one_edit_apart_share_a_rest():
    chance = random.Random(9)
    for size in (5, 12, 39, 40, 41, 42, 43, 90):
        for _ in range(300):
            word = "".join(chance.choice("ab") for _ in range(size))
            at, cut = chance.randrange(size + 1), chance.randint(0, 1)
            other = word[:at] + chance.choice(["", "c"]) + word[at + cut :]
            assert other == word or not one_edit(word, other) or rests(word) & rests(other)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Apple apple APPLE", 5, "x")], "doc_id int, text string, n int, word string")
    assert [tuple(r) for r in spelling_variants(docs, typo_every=None).collect()] == [("apple", None, "apple", 3, 0, None)]
    assert spelling_variants(docs.limit(0)).collect() == []
