"""Validation and answers of logged tool requests on rows built here."""

import datetime as dt

import pytest

from tracestats.operators import menu

T0 = dt.datetime(2026, 3, 9, 12, 0, 0)

# Made up for the test: invented requests with padded, malformed and null arguments.
# (request_id, session_id, choice, argument, expected status)
REQUESTS = [
    (1, 1, 0, None, "export"),
    (2, 1, 6, "junk", "exit"),
    (3, 1, 7, "10", "bad_choice"),
    (4, 1, -1, None, "bad_choice"),
    (5, 2, 1, " 10\t", "ok"),
    (6, 2, 1, "0", "bad_argument"),
    (7, 2, 2, "101", "bad_argument"),
    (8, 2, 2, "+100", "ok"),
    (9, 2, 1, "10.5", "bad_argument"),
    (10, 2, 1, None, "bad_argument"),
    (11, 3, 3, "999", "bad_argument"),
    (12, 3, 3, "1000", "ok"),
    (13, 3, 4, "99", "bad_argument"),
    (14, 3, 4, "100\r\n", "ok"),
    (15, 3, 4, "99999999999", "bad_argument"),
    (16, 4, 5, "10.0.0.1", "ok"),
    (17, 4, 5, " 10.0.0.1 ", "ok"),
    (18, 4, 5, "10.0.0.1.", "not_found"),
    (19, 4, 5, "10.0.0", "bad_argument"),
    (20, 4, 5, "10.0.0.1.5000", "bad_argument"),
    (21, 4, 5, "010.000.000.001", "not_found"),
    (22, 4, 5, "10．0.0.1", "bad_argument"),
    (23, 4, 5, None, "bad_argument"),
    (24, 4, 5, "", "bad_argument"),
]


@pytest.fixture
def requests(spark):
    rows = [(r[0], r[1], T0 + dt.timedelta(minutes=r[0]), r[2], r[3]) for r in REQUESTS]
    return spark.createDataFrame(
        rows, "request_id bigint, session_id bigint, asked_at timestamp, choice int, argument string"
    )


@pytest.fixture
def traffic(spark):
    rows = [("10.0.0.1", 3_000_000_000, 5), ("10.0.0.2", 2_000_000_000, 200_000_000), ("10.0.0.3", 0, 100_000_000)]
    return spark.createDataFrame(rows, "host string, bytes_sent bigint, bytes_received bigint")


def test_statuses(requests, traffic):
    got = {r.request_id: r.status for r in menu.menu_request_validation(requests, traffic).collect()}
    assert got == {r[0]: r[4] for r in REQUESTS}


def test_session_summary(requests):
    rows = {r.session_id: r for r in menu.menu_session_summary(requests).collect()}
    assert rows[1].n_requests == 4 and rows[1].exited and rows[1].n_invalid == 2
    assert rows[2].n_invalid == 4 and not rows[2].exited
    assert rows[4].n_invalid == 5
    assert rows[3].first_asked_at == T0 + dt.timedelta(minutes=11)


def test_lookups_batch(requests, traffic):
    got = {r.request_id: (r.ip, r.found, r.bytes_sent) for r in menu.lookup_hosts_batch(requests, traffic).collect()}
    assert got[16] == ("10.0.0.1", True, 3_000_000_000)
    assert got[17] == ("10.0.0.1", True, 3_000_000_000)
    assert got[18] == ("10.0.0.1.", False, None)
    assert 19 not in got and 23 not in got


def test_popular_lookups(requests):
    got = {r.ip: (r.n_requests, r.n_sessions) for r in menu.popular_lookups(requests).collect()}
    assert got["10.0.0.1"] == (2, 1)
    assert got[""] == (1, 1)
    assert "None" not in got


def test_answers(requests, traffic):
    rows = menu.interactive_menu_session(requests, traffic).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r.request_id, []).append((r.position, r.host))
    assert sorted(by_request[5]) == [(1, "10.0.0.1"), (2, "10.0.0.2"), (3, "10.0.0.3")]
    assert sorted(by_request[8]) == [(1, "10.0.0.2"), (2, "10.0.0.3"), (3, "10.0.0.1")]
    assert sorted(by_request[12]) == [(1, "10.0.0.1"), (2, "10.0.0.2")]
    assert sorted(by_request[14]) == [(1, "10.0.0.2"), (2, "10.0.0.3")]
    assert by_request[16] == [(1, "10.0.0.1")]
    assert set(by_request) == {5, 8, 12, 14, 16, 17}
