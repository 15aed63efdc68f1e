"""Column expressions that read one trace line by position.

A trace line is split at single spaces after trailing spaces are dropped;
empty tokens are kept, so a double space shifts every later field, and a
tab is part of a token rather than a separator.  All expressions here are
built-in Spark SQL functions, so they run inside whole-stage codegen and
never leave the JVM.

Layout of a well-formed line (token index below each field)::

    ADU: 1238544000.000000 10.0.0.1.5000 > 192.0.2.7.80 1460 SEQ
    0    1                 2             3 4            5    6...
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line fails the byte job's shape checks, in the order they are tested.
REJECT_REASONS = (
    "too_few_tokens",
    "not_adu",
    "bad_left_endpoint",
    "bad_right_endpoint",
    "bad_direction",
    "bad_bytes",
)

# A size field: an optional sign, then ASCII digits only.  \A and \z anchor the
# whole token; a bare $ would also match before a trailing line terminator
# such as a carriage return.
SIZE_PATTERN = r"\A[+-]?[0-9]+\z"

# A record time: ASCII digits, optionally a dot and one to six fraction digits.
TIME_PATTERN = r"\A[0-9]+(\.[0-9]{1,6})?\z"

# The start of a line whose record time has at most ten digits of seconds.
TIMED_LINE_PATTERN = r"\A[^ ]* [0-9]{1,10}(\.[0-9]{1,6})?( |\z)"

# Four dot-joined numbers from 0 to 255 without leading zeros.
IPV4_PATTERN = r"\A((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(?!\z)|\z)){4}\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line: Column | str = "line") -> Column:
    """The line's fields: trailing spaces dropped, split at every single space."""
    return F.split(F.rtrim(_col(line)), " ", -1)


def token(toks: Column | str, i: int) -> Column:
    """Token ``i`` (0-based) of a token array, or null when the line is shorter."""
    return F.get(_col(toks), i)


def host_of(endpoint: Column | str) -> Column:
    """Endpoint text before its last dot; null when the endpoint has no dot."""
    e = _col(endpoint)
    port = F.substring_index(e, ".", -1)
    return F.when(e.contains("."), e.substr(F.lit(1), F.length(e) - F.length(port) - 1))


def port_of(endpoint: Column | str) -> Column:
    """Endpoint text after its last dot (may be empty); null without a dot."""
    e = _col(endpoint)
    return F.when(e.contains("."), F.substring_index(e, ".", -1))


def has_five_parts(endpoint: Column | str) -> Column:
    """True when the endpoint splits at '.' into exactly five parts once
    trailing dots are dropped.  Parts need not be digits or non-empty."""
    trimmed = F.rtrim(_col(endpoint), F.lit("."))
    n_dots = F.length(trimmed) - F.length(F.replace(trimmed, F.lit("."), F.lit("")))
    return F.coalesce(n_dots == 4, F.lit(False))


def is_ipv4(host: Column | str) -> Column:
    return F.coalesce(_col(host).rlike(IPV4_PATTERN), F.lit(False))


def parse_size(field: Column | str) -> Column:
    """A size token as a signed 64-bit integer, or null unless it is an optional
    sign followed by ASCII digits that fit in 64 bits."""
    t = _col(field)
    return F.when(t.rlike(SIZE_PATTERN), t.try_cast("bigint"))


def record_time_micros(field: Column | str) -> Column:
    """A record time token as microseconds since 1970-01-01 UTC, or null when it
    is not ASCII digits with an optional dot and one to six fraction digits."""
    t = _col(field)
    seconds = F.substring_index(t, ".", 1).try_cast("bigint")
    fraction = F.when(t.contains("."), F.substring_index(t, ".", -1)).otherwise(F.lit(""))
    micros = F.rpad(fraction, 6, "0").try_cast("bigint")
    return F.when(
        t.rlike(TIME_PATTERN),
        F.try_add(F.try_multiply(seconds, F.lit(MICROS_PER_SECOND)), micros),
    )


def is_plausible_time(micros: Column | str) -> Column:
    """A record time of at most ten digits of seconds; null is not plausible."""
    return F.coalesce(_col(micros) < F.lit(10**10 * MICROS_PER_SECOND), F.lit(False))


def is_timed(line: Column | str = "line") -> Column:
    """True for a line whose second field is a record time of one to ten digits of seconds."""
    return F.coalesce(_col(line).rlike(TIMED_LINE_PATTERN), F.lit(False))


def micros_to_timestamp(micros: Column | str) -> Column:
    return F.timestamp_micros(_col(micros))


def hour_start_of(micros: Column | str) -> Column:
    """Start of the UTC hour holding a microsecond instant.  Computed on the
    epoch number, so the session time zone cannot shift it."""
    m = _col(micros)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def reject_reason(
    n_tokens: Column | str = "n_tokens",
    tag: Column | str = "tag",
    left_endpoint: Column | str = "left_endpoint",
    direction: Column | str = "direction",
    right_endpoint: Column | str = "right_endpoint",
    n_bytes: Column | str = "n_bytes",
) -> Column:
    """First failed shape check of the byte job, or null for a clean line.
    A null line has no tokens, so it fails the first check."""
    return (
        F.when(F.coalesce(_col(n_tokens), F.lit(0)) < 6, F.lit("too_few_tokens"))
        .when(~_col(tag).contains("ADU"), F.lit("not_adu"))
        .when(~has_five_parts(left_endpoint), F.lit("bad_left_endpoint"))
        .when(~has_five_parts(right_endpoint), F.lit("bad_right_endpoint"))
        .when(~_col(direction).isin("<", ">"), F.lit("bad_direction"))
        .when(_col(n_bytes).isNull(), F.lit("bad_bytes"))
    )


def sender_of(direction: Column | str, left_host: Column | str, right_host: Column | str) -> Column:
    """Host that sends the unit: the left one for '>', the right one for '<'."""
    d = _col(direction)
    return F.when(d == ">", _col(left_host)).when(d == "<", _col(right_host))


def receiver_of(direction: Column | str, left_host: Column | str, right_host: Column | str) -> Column:
    """Host that receives the unit: the right one for '>', the left one for '<'."""
    d = _col(direction)
    return F.when(d == ">", _col(right_host)).when(d == "<", _col(left_host))
