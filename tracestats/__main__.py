"""Command-line runner: compute one query over a folder of trace tables.

    python -m tracestats top_senders /data/trace --show 10
    python -m tracestats top_senders /data/trace --set n=25
    python -m tracestats host_summary /data/trace --out /data/reports/host_summary
    python -m tracestats ask "/capture/2026/*.log" 1:25 3:2000 5:198.18.0.10

The first form reads a folder of Parquet tables; ``--set`` passes a query's own
arguments.  ``ask`` reads a plain text trace and answers questions, each a
choice and its argument: 1:N and 2:N, the N hosts that sent or received the most
bytes; 3:K and 4:K, all hosts that sent or received at least K x 10^6; 5:HOST.

Results are written as Parquet (``--out``) or printed (``--show N``).  The
session is built from the usual Spark settings (``spark-submit`` options or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name shared storage
for queries that write files or run streams.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tracestats.plans import jobs, queries, streams


def _query(name: str):
    for module in (queries, streams):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def _value(text: str) -> int | str:
    return int(text) if text.strip().lstrip("+-").isdecimal() else text


def _pairs(given: list[str], separator: str) -> list[tuple[str, int | str]]:
    """Splits ``name=value`` or ``choice:argument`` texts."""
    parts = [text.partition(separator) for text in given]
    for name, found, _ in parts:
        if not name or not found:
            raise SystemExit(f"expected two parts joined by {separator!r}, got {name!r}")
    return [(name, _value(value)) for name, _, value in parts]


def available() -> list[str]:
    names = set()
    for module in (queries, streams):
        names |= {n for n in dir(module) if _query(n) is not None}
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracestats", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", nargs="?", help="query name; omit to list them")
    parser.add_argument("path", nargs="?", help="folder holding adu_lines.parquet and the other tables; for ask, a text trace")
    parser.add_argument("questions", nargs="*", help="for ask: choice:argument, for example 1:10")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the query")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    if not args.query:
        print("\n".join(["ask", *available()]))
        return 0
    fn = jobs.text_trace_query_job if args.query == "ask" else _query(args.query)
    if fn is None or not args.path or (args.questions and args.query != "ask"):
        parser.error(f"unknown query {args.query!r}, missing path or stray arguments; run without arguments for the list")
    given: dict = dict(_pairs(args.set, "="))
    if args.questions:
        given["questions"] = [(_value(choice), argument) for choice, argument in _pairs(args.questions, ":")]
    spark = SparkSession.builder.appName(f"tracestats {args.query}").getOrCreate()
    df = fn(spark, args.path, **given)
    if args.out:
        df.write.parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
