import random
import re

from tracestats.llm.url_rules import RULES, judge_urls

RULE_COLUMNS = "host string, path string, verdict string"


def fitting(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    raw = re.match(r"[^/?#]*", rest)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), raw)
    path = re.match(r"[^?#]*", rest[len(raw):])[0]
    fits = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_longest_rule_wins_on_label_boundaries(spark):
    urls = {
        "https://www.example.com/en/1?x=/fr/": ("www.example.com/en/", "allow"),
        "http://M.Example.COM/en/2": ("example.com/en/", "block"),
        "http://notexample.com/en/2": ("com/", "allow"),
        "http://a.example.net/fr/3#top": ("net/fr/", "block"),
        "http://a.example.net/de/3": (None, "allow"),
        "http://example.com": (None, "allow"),
        "example.com/en/": (None, "allow"),
        "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, spark.createDataFrame(RULES, RULE_COLUMNS)).collect()}
    assert found == dict(enumerate(urls.values()))


def test_matches_trying_every_rule_on_generated_addresses(spark):
    chance = random.Random(3)
    label = lambda: chance.choice(["a", "b", "com", "", "A", "é", "x\0f"])
    host = lambda n: ".".join(label() for _ in range(chance.randint(1, n)))
    path = lambda: chance.choice(["", "/"]) and "/" + "".join(chance.choice(["/", "a", "\0", "é", "en/"]) for _ in range(chance.randint(0, 4)))
    urls = [(chance.randint(0, 50), "http://" + host(5) + path() + chance.choice(["", "?q=/a", "#b"])) for _ in range(1200)]
    urls += [(1, None), (None, "http://a.com/a"), (2, "no scheme"), *urls[:20], *[(7, "http://a.b.com/a")] * 300]
    made = {(h, p): (h, p, chance.choice(["allow", "block"])) for h, p in ((host(3).lower(), path()) for _ in range(200)) if h}
    rules = list(made.values())
    got = judge_urls(spark.createDataFrame(urls, "page_id int, url string"), spark.createDataFrame(rules, RULE_COLUMNS))
    assert rows(got) == sorted(((i, *fitting(u, rules)) for i, u in urls), key=repr)


def test_blocking_copy_of_a_rule_wins_and_empty_tables_work(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", "extra")], "page_id int, url string, rule string")
    twice = spark.createDataFrame([("a.com", "/", "allow"), ("A.com", "/", "block"), ("", "/", "block")], RULE_COLUMNS)
    assert rows(judge_urls(pages, twice)) == [(1, "a.com", "/x", "a.com/", "block")]
    assert rows(judge_urls(pages, twice.limit(0))) == [(1, "a.com", "/x", None, "allow")]
    assert rows(judge_urls(pages.limit(0), twice)) == []
