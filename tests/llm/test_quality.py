import re
from collections import Counter

import pytest

from tracestats.llm.quality import COUNTS, judge_quality, probability_good, text_counts

PROSE = "A small {0} town lies by {0} the river, and its people {0} know every path {0} along the water. "


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize(
    "text",
    ["", " \n\t", "a", "é ü b\r\n\nb\r\n", "a b c d e f g h " * 3, "x " * 50, "# * $a%\n# * $a%\n#", "a b c d e f g h i " + "b c d e f g h i j"],
)
def test_counts_follow_their_definitions(text):
    found = dict(zip(COUNTS, text_counts(text)))
    assert tuple(found[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == by_definition(text)


def test_votes_that_go_together_decide():
    good = probability_good({"22222222": 800, "22222122": 100, "02222221": 40, "00222221": 40, "22222221": 5})
    assert {votes for votes, chance in good.items() if chance < 0.5} == {"02222221", "00222221"}
    assert probability_good({}) == {}


def test_prose_stays_and_junk_goes(spark):
    prose = [(k, "".join(PROSE.format(f"no{k}x{i}") for i in range(6))) for k in range(60)]
    junk = [(100 + k, " ".join(f"w{k}{i}*** |" for i in range(60))) for k in range(8)]
    odd = [(200, None), (201, ""), (202, "word " * 5000), (0, prose[0][1])]
    docs = spark.createDataFrame(prose + junk + odd, "doc_id int, text string")
    kept = Counter(r["doc_id"] for r in judge_quality(docs).where("kept").collect())
    assert kept == Counter([k for k, _ in prose] + [0])
    assert judge_quality(docs.limit(0)).collect() == []
