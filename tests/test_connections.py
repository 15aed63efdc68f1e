"""Connections worked out by hand, and a log that grows while shuffled files arrive."""

import datetime as dt
import os
import tempfile

from datasets import tables_dir
from tracestats.operators import connections as C
from tracestats.sources import tables
from tracestats.streaming import connections as streaming

START = 1_700_000_000
LINES = [
    # Made up: a connection whose opening was missed, then two that were seen.
    (1, "ADU: 1700000001.5 10.0.0.1.5 > 198.18.0.10.80 100"),
    (2, "ADU: 1700000002 10.0.0.1.5 < 198.18.0.10.80 +900 SEQ"),
    (3, "SYN: 1700000010.0 10.0.0.1.5 > 198.18.0.10.80"),
    (4, "ADU: 1700000011.0 10.0.0.1.5 > 198.18.0.10.80 7"),
    (5, "ADU: 1700000011.0 10.0.0.1.5 > 198.18.0.10.80 7"),
    (6, "END: 1700000012.0 10.0.0.1.5 < 198.18.0.10.80"),
    (7, "SYN: 1700000020.0 10.0.0.1.5 > 198.18.0.10.80"),
    (8, "SYN: 1700000012.0 10.0.0.2.5 > 198.18.0.10.443"),
    (9, "END: 1700000021.0 10.0.0.2.5 > 198.18.0.10.443"),
    (10, "ADU: 17000000120 10.0.0.2.5 > 198.18.0.10.443 5"),
    (11, "ADU: 1700000013.0 10.0.0.2.5 ? 198.18.0.10.443 5"),
    (12, "RTT: 1700000013.0 10.0.0.2.5 > 198.18.0.10.443 5"),
]
LOG = [
    (1, "10.0.0.1.5", 1.5, 2.0, 100, 900, 2, False),
    (3, "10.0.0.1.5", 10.0, 12.0, 7, 0, 1, True),
    (7, "10.0.0.1.5", 20.0, 20.0, 0, 0, 0, False),
    (8, "10.0.0.2.5", 12.0, 21.0, 0, 0, 0, True),
]


def logged(df):
    def seconds(at):
        return (at - dt.datetime.fromtimestamp(START)).total_seconds()

    return sorted(
        (r.first_line_id, r.client, seconds(r.started_at), seconds(r.ended_at), r.bytes_up, r.bytes_down, r.n_units, r.closed)
        for r in df.collect()
    )


def edge(spark, lines):
    return spark.createDataFrame([(k, "a", line) for k, line in lines], "line_id long, link string, line string")


def test_connections_by_hand(spark):
    log = C.connections(C.connection_events(edge(spark, LINES)))
    assert logged(log) == LOG
    (peak,) = C.peak_open_connections(log).collect()
    assert (peak.server, peak.n_connections, peak.peak_open) == ("198.18.0.10", 4, 2)
    assert peak.peak_at == dt.datetime.fromtimestamp(START + 12)


def test_sums_beyond_64_bits_are_null(spark):
    lines = [(k, f"ADU: 170000000{k} 10.0.0.1.5 > 198.18.0.10.80 9000000000000000000") for k in (1, 2)]
    (row,) = C.connections(C.connection_events(edge(spark, lines))).collect()
    assert (row.bytes_up, row.bytes_down, row.n_units) == (None, 0, 2)


def stream(spark, folder):
    source = spark.readStream.schema("line_id long, link string, line string").option("maxFilesPerTrigger", 1)
    return source.parquet(folder)


def test_log_is_the_same_in_any_order_and_over_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    folder, out, ck = (os.path.join(root, name) for name in ("lines", "out", "ck"))
    # The opening of line 3 arrives last, so that an earlier run saw one long connection.
    for late in ([9, 4, 1], [7, 2, 5, 10, 6], [8, 11, 12, 9]):
        edge(spark, [LINES[k - 1] for k in late]).coalesce(1).write.mode("append").parquet(folder)
    early = logged(streaming.streaming_connection_log(stream(spark, folder), out, ck))
    assert [row[0] for row in early] == [1, 7, 8]
    edge(spark, [LINES[2]]).coalesce(1).write.mode("append").parquet(folder)
    assert logged(streaming.streaming_connection_log(stream(spark, folder), out, ck)) == LOG


def test_log_of_a_trace_in_shuffled_files(spark):
    lines = tables.edge_lines(spark, tables_dir("odd"))
    root = tempfile.mkdtemp(prefix="run-")
    folder, out, ck = (os.path.join(root, name) for name in ("lines", "out", "ck"))
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    for part in (first, second):
        part.repartition(2).write.mode("append").parquet(folder)
        got = streaming.streaming_connection_log(stream(spark, folder), out, ck)
    assert logged(got) == logged(C.connections(C.connection_events(lines)))
