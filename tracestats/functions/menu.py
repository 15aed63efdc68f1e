"""Column expressions for requests typed into the interactive totals tool.

Menu numbers: 0 export all totals, 1 top N senders, 2 top N receivers,
3 senders with at least K MB, 4 receivers with at least K MB, 5 one host's
totals, 6 exit.  N must be 1..100; K at least 1000 for senders and 100 for
receivers; a host must split at '.' into four parts once trailing dots are
dropped.  Arguments are trimmed of spaces, tabs, carriage returns and line
feeds before they are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT, TOP_SENDERS, TOP_RECEIVERS, SENDERS_AT_LEAST, RECEIVERS_AT_LEAST, LOOKUP, EXIT = range(7)

# Characters trimmed from both ends of an argument.
ARGUMENT_WHITESPACE = " \t\r\n"

INT_PATTERN = r"\A[+-]?[0-9]+\z"


def trimmed(argument: Column | str = "argument") -> Column:
    c = F.col(argument) if isinstance(argument, str) else argument
    return F.trim(c, F.lit(ARGUMENT_WHITESPACE))


def as_int32(text: Column) -> Column:
    """An optional sign and ASCII digits within 32-bit range, else null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def has_four_parts(text: Column) -> Column:
    """True when splitting at '.' after dropping trailing dots gives four parts."""
    return F.coalesce(F.size(F.split(F.rtrim(text, F.lit(".")), r"\.", -1)) == 4, F.lit(False))


def argument_ok(choice: Column | str = "choice", argument: Column | str = "argument") -> Column:
    """Whether a request's argument is acceptable for its choice (true for 0
    and 6, which take none; false for unknown choices)."""
    ch = F.col(choice) if isinstance(choice, str) else choice
    arg = trimmed(argument)
    n = as_int32(arg)
    return F.coalesce(
        F.when(ch.isin(EXPORT, EXIT), F.lit(True))
        .when(ch.isin(TOP_SENDERS, TOP_RECEIVERS), n.between(1, 100))
        .when(ch == SENDERS_AT_LEAST, n >= 1000)
        .when(ch == RECEIVERS_AT_LEAST, n >= 100)
        .when(ch == LOOKUP, has_four_parts(arg))
        .otherwise(F.lit(False)),
        F.lit(False),
    )
