"""Expected results of the queries, stated as DuckDB statements over the same tables.

Each statement is the shared ``trace_records.sql`` WITH block followed by the
query's own final SELECT in ``sql/<query>.sql``.  They state what a query
returns in a second engine and serve as tests of the Spark plans; the Spark
queries never run them.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "trace_records.sql"


def _sql_dir():
    return resources.files("tracestats.plans").joinpath("sql")


def names() -> list[str]:
    """Queries that have an expected-result statement."""
    return sorted(p.name[:-4] for p in _sql_dir().iterdir() if p.name.endswith(".sql") and p.name != PRELUDE)


def with_prelude(final: str) -> str:
    """The shared WITH block followed by a final SELECT."""
    prelude = _sql_dir().joinpath(PRELUDE).read_text()
    return f"{prelude}\n{final}"


def statement(name: str) -> str:
    """One complete statement: the shared WITH block and the query's SELECT."""
    return with_prelude(_sql_dir().joinpath(f"{name}.sql").read_text())
