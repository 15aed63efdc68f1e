"""Request validation on generated arguments against a plain-Python rule set.

Arguments are drawn from fragments of numbers, addresses and junk (made up
for the test), with padding and odd characters."""

import re
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tracestats.operators import menu

WHITESPACE = " \t\r\n"
INT = re.compile(r"[+-]?[0-9]+")
HOSTS_SEEN = {"10.0.0.1", "198.18.0.10"}

FRAGMENTS = ["0", "1", "10", "100", "101", "999", "1000", "+5", "-3", "2147483648", "10.5", "1e3", "١٢",
             "10.0.0.1", "198.18.0.10", "10.0.0", "10.0.0.1.", "010.0.0.1", "a.b.c.d", "10．0.0.1", "", "x"]


def as_int(text):
    if not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def status(choice, argument):
    if choice == 0:
        return "export"
    if choice == 6:
        return "exit"
    if not 1 <= choice <= 5:
        return "bad_choice"
    if argument is None:
        return "bad_argument"
    a = argument.strip(WHITESPACE)
    if choice in (1, 2):
        n = as_int(a)
        return "ok" if n is not None and 1 <= n <= 100 else "bad_argument"
    if choice in (3, 4):
        n = as_int(a)
        low = 1000 if choice == 3 else 100
        return "ok" if n is not None and n >= low else "bad_argument"
    if len(a.rstrip(".").split(".")) != 4:
        return "bad_argument"
    return "ok" if a in HOSTS_SEEN else "not_found"


argument = st.one_of(
    st.none(),
    st.builds(
        lambda pre, body, post: pre + body + post,
        st.sampled_from(["", " ", "\t", " \r\n", "　"]),
        st.sampled_from(FRAGMENTS),
        st.sampled_from(["", " ", "\n", "\t ", "."]),
    ),
)
request = st.tuples(st.sampled_from([-1, 0, 1, 2, 3, 4, 5, 6, 7, 66]), argument)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(request, min_size=1, max_size=40))
def test_statuses_follow_the_rules(spark, reqs):
    t0 = dt.datetime(2026, 3, 9)
    rows = [(i, 1, t0, c, a) for i, (c, a) in enumerate(reqs)]
    requests = spark.createDataFrame(
        rows, "request_id bigint, session_id bigint, asked_at timestamp, choice int, argument string"
    )
    traffic = spark.createDataFrame([(h, 1, 1) for h in HOSTS_SEEN], "host string, bytes_sent bigint, bytes_received bigint")
    got = {r.request_id: r.status for r in menu.menu_request_validation(requests, traffic).collect()}
    assert got == {i: status(c, a) for i, (c, a) in enumerate(reqs)}
