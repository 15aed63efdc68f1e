"""Answers to the interactive totals tool's requests, computed in bulk.

The tool answered one typed request at a time against per-host totals held
in memory.  Here the logged requests are a table: every request is validated
by column expressions and all answers come out of a few joins against totals
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracestats.functions import menu as M
from tracestats.operators import ranking
from tracestats.session import cut_lineage

POSITION_BLOCK = 1_000
ANSWER_COLUMNS = ("request_id", "position", "host", "bytes_sent", "bytes_received")


def menu_request_validation(requests: DataFrame, traffic: DataFrame) -> DataFrame:
    """Status of every request: ``export``, ``exit``, ``bad_choice``,
    ``bad_argument``, ``not_found`` (a well-formed host with no clean role) or
    ``ok``."""
    ch = F.col("choice")
    is_lookup = (ch == M.LOOKUP) & M.argument_ok()
    status = (
        F.when(ch == M.EXPORT, F.lit("export"))
        .when(ch == M.EXIT, F.lit("exit"))
        .when(~ch.between(1, 5), F.lit("bad_choice"))
        .when(~M.argument_ok(), F.lit("bad_argument"))
        .otherwise(F.lit("ok"))
    )
    # Only well-formed lookups need the totals; the others would all share a null key.
    looked = lookup_hosts_batch(requests, traffic)
    return (
        requests.where(~F.coalesce(is_lookup, F.lit(False)))
        .select("request_id", status.alias("status"))
        .unionByName(looked.select("request_id", F.when(F.col("found"), "ok").otherwise("not_found").alias("status")))
    )


def menu_session_summary(requests: DataFrame) -> DataFrame:
    """Per session: requests, first and last time, invalid requests, and
    whether it ended with an exit request."""
    ch = F.col("choice")
    invalid = ~ch.between(0, 6) | (ch.between(1, 5) & ~M.argument_ok())
    return requests.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("asked_at").alias("first_asked_at"),
        F.max("asked_at").alias("last_asked_at"),
        F.count(F.when(invalid, 1)).alias("n_invalid"),
        F.max((ch == M.EXIT).cast("int")).cast("boolean").alias("exited"),
    )


def popular_lookups(requests: DataFrame) -> DataFrame:
    """How often each looked-up text (trimmed, otherwise unchanged) was asked
    for, and from how many sessions.  Sessions are deduplicated per ip by a
    grouping first, so counting them is a row count."""
    looked = requests.where((F.col("choice") == M.LOOKUP) & F.col("argument").isNotNull()).select(
        M.trimmed("argument").alias("ip"), "session_id"
    )
    per_session = looked.groupBy("ip", "session_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("ip").agg(
        F.sum("_n").alias("n_requests"), F.count(F.lit(1)).alias("n_sessions")
    )


def lookup_hosts_batch(requests: DataFrame, traffic: DataFrame) -> DataFrame:
    """Every well-formed host lookup with the host's totals, or ``found`` false
    and null totals.  One join of the lookups with the totals by host text."""
    arg = M.trimmed("argument")
    lookups = requests.where((F.col("choice") == M.LOOKUP) & M.argument_ok()).select(
        "request_id", arg.alias("ip")
    )
    totals = traffic.select(F.col("host").alias("ip"), "bytes_sent", "bytes_received", F.lit(True).alias("_found"))
    return lookups.join(totals, "ip", "left").select(
        "request_id",
        "ip",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "bytes_sent",
        "bytes_received",
    )


def _top_answers(requests: DataFrame, traffic: DataFrame, choice: int, measure: str) -> DataFrame:
    """Answers to top-N requests: the 100 best hosts are a bounded table, each
    request expands to positions 1..N, and an equi-join on position pairs them."""
    best = ranking.by_measure(measure)
    top = traffic.orderBy(*best).limit(ranking.TOP_N_MAX)
    # At most 100 rows: numbering them in one window is bounded.
    numbered = top.select(
        F.row_number().over(Window.orderBy(*best)).alias("position"), "host", "bytes_sent", "bytes_received"
    )
    asks = requests.where((F.col("choice") == choice) & M.argument_ok()).select(
        "request_id", F.explode(F.sequence(F.lit(1), M.as_int32(M.trimmed("argument")))).alias("position")
    )
    return asks.join(F.broadcast(numbered), "position")


def _threshold_answers(requests: DataFrame, ranked: DataFrame, choice: int, measure: str) -> DataFrame:
    """Answers to at-least-K requests.  Hosts over a threshold are a prefix of
    the ranking, so a request needs only the count c(K) of qualifying hosts:
    it asks for the blocks of ``POSITION_BLOCK`` positions that reach to c(K),
    these join the ranked hosts, and positions after c(K) fall away.

    c(K) comes from one ordered pass over host megabyte values and the asked
    thresholds together (a running count of hosts at or above each value),
    computed with the distributed running sum of :func:`ranking.with_rank`."""
    asks = requests.where((F.col("choice") == choice) & M.argument_ok()).select(
        "request_id", M.as_int32(M.trimmed("argument")).cast("bigint").alias("k")
    )
    # floor(bytes / 10^6) >= K is the same test as bytes >= K * 10^6 for integer K.
    host_mb = ranked.select(F.floor(F.col(measure) / F.lit(ranking.BYTES_PER_MB)).cast("bigint").alias("mb"))
    per_mb = host_mb.groupBy("mb").agg(F.count(F.lit(1)).alias("n"))
    marks = per_mb.select("mb", F.lit(0).alias("kind"), "n").unionByName(
        asks.select(F.col("k").alias("mb")).distinct().select("mb", F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("n"))
    )
    order = [F.col("mb").desc(), F.col("kind").asc()]
    counted = ranking.with_rank(marks, order, "_rank", {"n_at_least": "n"})
    limits = counted.where(F.col("kind") == 1).select(F.col("mb").alias("k"), "n_at_least")
    block = lambda position: F.expr(f"({position} - 1) div {POSITION_BLOCK}")
    blocks = asks.join(limits.where("n_at_least > 0"), "k").select(
        "request_id", "n_at_least", F.explode(F.sequence(F.lit(0).cast("bigint"), block("n_at_least"))).alias("block")
    )
    hosts = ranked.select(
        F.col("rank").alias("position"), block("rank").alias("block"), "host", "bytes_sent", "bytes_received"
    )
    return blocks.join(hosts, "block").where(F.col("position") <= F.col("n_at_least")).drop("block", "n_at_least")


def with_question(requests: DataFrame) -> DataFrame:
    """Requests that can be answered, as ``request_id`` and the ``question`` they ask."""
    asks = requests.where(F.col("choice").between(1, 5) & M.argument_ok())
    return asks.select("request_id", F.struct("choice", M.trimmed("argument").alias("argument")).alias("question"))


def answers_by_question(asked: DataFrame, traffic: DataFrame) -> DataFrame:
    """The answer lines of every different question of ``asked``: top N (1, 2), at least K MB
    (3, 4) and host lookups (5), each with its 1-based position.

    ``traffic`` should be stored by the caller: all five kinds of question read it."""
    questions = asked.select("question").distinct().select("question.*", F.col("question").alias("request_id"))
    full = ["host", "bytes_sent", "bytes_received"]
    by_sent = ranking.with_rank(traffic.select(*full), ranking.by_measure("bytes_sent"))
    by_received = ranking.with_rank(traffic.select(*full), ranking.by_measure("bytes_received"))
    lookups = lookup_hosts_batch(questions, traffic).where("found").select(
        "request_id", F.lit(1).alias("position"), F.col("ip").alias("host"), "bytes_sent", "bytes_received"
    )
    parts = [
        _top_answers(questions, traffic, M.TOP_SENDERS, "bytes_sent"),
        _top_answers(questions, traffic, M.TOP_RECEIVERS, "bytes_received"),
        _threshold_answers(questions, by_sent, M.SENDERS_AT_LEAST, "bytes_sent"),
        _threshold_answers(questions, by_received, M.RECEIVERS_AT_LEAST, "bytes_received"),
        lookups,
    ]
    answers = parts[0].select(*ANSWER_COLUMNS)
    for p in parts[1:]:
        answers = answers.unionByName(p.select(*ANSWER_COLUMNS))
    return answers.withColumn("position", F.col("position").cast("int")).withColumnRenamed("request_id", "question")


def answers_by_request(asked: DataFrame, answers: DataFrame, *keys: str) -> DataFrame:
    """Gives every request the answer lines of its question (and of its ``keys``).

    Few questions are asked again and again and have long answers, so these are dealt out
    in blocks of ``POSITION_BLOCK`` lines.  ``answers`` should be stored: it is read twice."""
    n_parts = int(answers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    on = [*keys, "question", "block"]
    lines = answers.withColumn("block", F.expr(f"(position - 1) div {POSITION_BLOCK}"))
    wanted = asked.join(lines.select(*on).distinct(), on[:-1]).repartition(n_parts, *on)
    return wanted.join(lines, on).select(*ANSWER_COLUMNS)


def interactive_menu_session(requests: DataFrame, traffic: DataFrame) -> DataFrame:
    """Every answer line of every logged request.  Each different question is answered once
    (see :func:`answers_by_question`), then its answer goes to all who asked it."""
    asked = with_question(requests)
    return answers_by_request(asked, cut_lineage(answers_by_question(asked, traffic), "answers"))
