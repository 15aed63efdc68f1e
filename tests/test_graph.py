"""Components against union-find and PageRank against a dense power method."""

import numpy as np
import pytest

from datasets import tables_dir
from tracestats.operators import graph, records
from tracestats.sources import tables


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def chain_lines(n):
    """A long path graph plus a separate triangle and a self loop (made up for
    the test, with invented addresses)."""
    hosts = [f"10.{i // 65536}.{(i // 256) % 256}.{i % 256}" for i in range(n)]
    lines = [f"ADU: 1.0 {hosts[i]}.1 > {hosts[i + 1]}.2 10" for i in range(n - 1)]
    lines += ["ADU: 1.0 192.0.2.1.1 > 192.0.2.2.2 5", "ADU: 1.0 192.0.2.2.1 < 192.0.2.3.2 5",
              "ADU: 1.0 192.0.2.3.1 > 192.0.2.1.2 5", "ADU: 1.0 203.0.113.9.1 > 203.0.113.9.2 5"]
    return lines


def test_components_on_a_long_chain(spark, lines_df):
    lines = chain_lines(300)
    recs = records.parse_records(lines_df(lines))
    got = {r.host: (r.component, r.component_size) for r in graph.host_components(recs).collect()}
    pairs = [(r.left_host, r.right_host) for r in records.clean_records(recs).collect()]
    assert got == union_find(pairs)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_on_trace(spark, scale):
    recs = records.parse_records(tables.trace_lines(spark, tables_dir(scale)))
    got = {r.host: (r.component, r.component_size) for r in graph.host_components(recs).collect()}
    pairs = [(r.left_host, r.right_host) for r in records.clean_records(recs).select("left_host", "right_host").collect()]
    assert got == union_find(pairs)


def dense_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _ in edges} | {v for _, v in edges})
    idx = {h: i for i, h in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in edges:
        w[idx[u], idx[v]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = (1 - damping) / n + damping * (r @ p + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_power_method(spark, lines_df):
    lines = [
        "ADU: 1.0 10.0.0.1.5 > 10.0.0.2.80 1", "ADU: 1.0 10.0.0.1.5 > 10.0.0.2.80 1",
        "ADU: 1.0 10.0.0.2.5 > 10.0.0.3.80 1", "ADU: 1.0 10.0.0.3.5 < 10.0.0.1.80 1",
        "ADU: 1.0 10.0.0.4.5 > 10.0.0.4.80 1", "ADU: 1.0 10.0.0.5.5 > 10.0.0.1.80 1",
        "ADU: 1.0 10.0.0.1.5 > 10.0.0.6.80 1", "SYN: 1.0 10.0.0.7.5 > 10.0.0.1.80 1",
    ]
    recs = records.parse_records(lines_df(lines))
    roles = records.with_roles(records.clean_records(recs)).select("sender", "receiver").collect()
    want = dense_pagerank([(r.sender, r.receiver) for r in roles])
    got = {r.host: r.rank for r in graph.host_pagerank(recs).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-6
    assert all(abs(got[h] - want[h]) <= 1e-3 * want[h] for h in want)


def test_pagerank_on_trace_within_tolerance(spark):
    recs = records.parse_records(tables.trace_lines(spark, tables_dir("sf0.001")))
    roles = records.with_roles(records.clean_records(recs)).select("sender", "receiver").collect()
    want = dense_pagerank([(r.sender, r.receiver) for r in roles])
    got = {r.host: r.rank for r in graph.host_pagerank(recs).collect()}
    assert set(got) == set(want)
    assert all(abs(got[h] - want[h]) <= 1e-3 * want[h] for h in want)


def test_ranks_between_clients_and_servers_settle_in_few_rounds(spark, lines_df):
    """Made-up clients that talk to two servers only, where plain rounds swing for long."""
    lines = [f"ADU: 1.0 10.0.0.{i}.5 {'<>'[i % 3 > 0]} 198.18.0.{1 + i % 2}.80 1" for i in range(40)]
    lines += [f"ADU: 1.0 10.0.0.{i}.5 < 198.18.0.{1 + i % 2}.80 1" for i in range(40)]
    recs = records.parse_records(lines_df(lines))
    roles = records.with_roles(records.clean_records(recs)).select("sender", "receiver").collect()
    want = dense_pagerank([(r.sender, r.receiver) for r in roles])
    got = {r.host: r.rank for r in graph.host_pagerank(recs, max_iterations=15).collect()}
    assert set(got) == set(want) and all(abs(got[h] - want[h]) <= 1e-3 * want[h] for h in want)
