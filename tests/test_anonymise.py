"""Laws of the pseudonyms, and the text copy that is written with them."""

import ipaddress
import os
import random
import tempfile

import pytest

from tracestats.operators.anonymise import anonymised_trace, pseudonym


def number(host):
    return int(ipaddress.IPv4Address(host))


def shared_bits(a, b):
    return 32 - (number(a) ^ number(b)).bit_length()


def test_pseudonyms_keep_exactly_the_common_prefix():
    chance = random.Random(1)
    hosts = ["0.0.0.0", "255.255.255.255", "10.0.0.1"]
    for _ in range(600):
        near = number(chance.choice(hosts)) ^ chance.getrandbits(chance.randint(1, 32))
        hosts.append(str(ipaddress.IPv4Address(near)))
    names = [pseudonym(b"made up for the test", host) for host in hosts]
    for _ in range(20_000):
        a, b = chance.randrange(len(hosts)), chance.randrange(len(hosts))
        assert shared_bits(hosts[a], hosts[b]) == shared_bits(names[a], names[b])
    assert sum(a == b for a, b in zip(hosts, names)) < 2
    assert sum(pseudonym(b"another", host) == name for host, name in zip(hosts, names)) < 2


def test_both_hosts_of_a_line_are_renamed_in_one_pass(spark):
    frame = spark.createDataFrame([], "path string, line_no long, line string")
    plan = anonymised_trace(frame, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1, plan
