"""Core numbers against peeling, and spread in time against a sweep, on small made-up traces."""

import datetime as dt
import random

from datasets import tables_dir
from tracestats.operators import graph, records
from tracestats.sources import tables


def peeled(pairs):
    """Core numbers by removing the host with the fewest neighbours again and again."""
    near = {}
    for a, b in pairs:
        near.setdefault(a, set())
        near.setdefault(b, set())
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        host = min(near, key=lambda h: len(near[h]))
        k = max(k, len(near[host]))
        core[host] = k
        for other in near.pop(host):
            near[other].discard(host)
    return core


def test_core_numbers_match_peeling(spark, lines_df):
    chance = random.Random(4)
    pairs = [(f"h{chance.randint(0, 30) ** 2 // 20}", f"h{chance.randint(0, 60)}") for _ in range(300)]
    pairs += [("hub", f"leaf{k}") for k in range(80)] + [("self", "self")]
    pairs += [(f"clique{a}", f"clique{b}") for a in range(9) for b in range(a)] + [("clique0", "hub")]
    lines = [f"ADU: 1 0.0.0.{a}.1 {chance.choice('<>')} 0.0.0.{b}.2 5" for a, b in pairs]
    got = graph.host_core_numbers(records.parse_records(lines_df(lines + lines[:40])))
    want = {f"0.0.0.{host}": core for host, core in peeled(pairs).items()}
    assert {r["host"]: r["core_number"] for r in got.collect()} == want
    assert max(want.values()) == 8 and want["0.0.0.self"] == 0


def test_core_numbers_on_trace(spark):
    recs = records.parse_records(tables.trace_lines(spark, tables_dir("odd")))
    pairs = records.clean_records(recs).select("left_host", "right_host").collect()
    assert {r["host"]: r["core_number"] for r in graph.host_core_numbers(recs).collect()} == peeled(pairs)


def swept(contacts, host, start):
    """Earliest arrivals by one pass in time order; records of one moment see the state before it."""
    reached, via = {host: start}, {}
    for moment in sorted({at for _, _, at in contacts if at > start}):
        now = {}
        for sender, receiver, at in contacts:
            if at == moment and reached.get(sender, moment) < moment and receiver not in reached:
                now[receiver] = min(sender, now.get(receiver, sender))
        for receiver, sender in now.items():
            reached[receiver], via[receiver] = moment, sender
    return sorted((other, reached[other], sender) for other, sender in via.items())


def test_spread_in_time_matches_a_sweep(spark, lines_df):
    chance = random.Random(6)
    for size in (12, 60):
        contacts = [(f"1.1.1.{chance.randint(0, size)}", f"1.1.1.{chance.randint(0, size)}", chance.randint(0, 200)) for _ in range(300)]
        lines = [
            f"ADU: {at} {b}.1 < {a}.2 5" if chance.random() < 0.5 else f"ADU: {at}.000 {a}.1 > {b}.2 5" for a, b, at in contacts
        ]
        recs = records.parse_records(lines_df(lines + ["SYN: 21 1.1.1.0.1 > 9.9.9.9.1 5"]), with_time=True)
        got = graph.hosts_reachable_in_time(recs, "1.1.1.0", 20_000_000).collect()
        zero = dt.datetime.fromtimestamp(0)
        assert sorted((r["host"], (r["reached_at"] - zero).total_seconds(), r["via"]) for r in got) == swept(contacts, "1.1.1.0", 20)
        assert len(got) > 5


def test_nobody_is_reached_from_an_unknown_host(spark, lines_df):
    recs = records.parse_records(lines_df(["ADU: 5 1.1.1.1.1 > 1.1.1.2.1 5"]), with_time=True)
    assert graph.hosts_reachable_in_time(recs, "1.1.1.9", 0).collect() == []
