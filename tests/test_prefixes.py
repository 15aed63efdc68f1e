"""Heavy prefixes against the definition, tried prefix by prefix on small made-up traces."""

import random
from collections import Counter

import pytest

from tracestats.operators.prefixes import heavy_prefixes
from tracestats.operators.records import parse_records


def by_definition(received, percent):
    total, heavy, rows = sum(received.values()), set(), []
    for bits in range(32, -1, -1):
        own, every = Counter(), Counter()
        for address, size in received.items():
            every[address >> 32 - bits] += size
            own[address >> 32 - bits] += 0 if any(address >> 32 - b == p for b, p in heavy) else size
        for prefix, size in own.items():
            if size > 0 and 100 * size >= percent * total:
                start = prefix << 32 - bits
                dotted = ".".join(str(start >> shift & 255) for shift in (24, 16, 8, 0))
                rows.append((f"{dotted}/{bits}", size, every[prefix]))
                heavy.add((bits, prefix))
    return sorted(rows)


@pytest.mark.parametrize("seed, percent", [(1, 1), (2, 10), (3, 100)])
def test_same_as_the_definition(spark, seed, percent):
    chance = random.Random(seed)
    lines, received = [], Counter()
    for _ in range(400):
        address = chance.choice([10 << 24, 198 << 24 | 18 << 16]) | chance.getrandbits(chance.choice([3, 10, 20]))
        size = int(chance.paretovariate(0.7)) - chance.choice([0, 0, 0, 5])
        host = ".".join(str(address >> shift & 255) for shift in (24, 16, 8, 0))
        lines.append((f"ADU: 1 192.0.2.1.5 > {host}.80 {size}",))
        received[address] += size
    lines += [("ADU: 1 192.0.2.1.5 > 010.0.0.1.80 99999999",), ("SYN: 1 192.0.2.1.5 > 10.0.0.1.80 99999999",)]
    got = heavy_prefixes(parse_records(spark.createDataFrame(lines, "line string")), percent / 100)
    assert sorted(map(tuple, got.collect())) == by_definition(received, percent)


def test_empty_trace(spark):
    assert heavy_prefixes(parse_records(spark.createDataFrame([], "line string"))).collect() == []
