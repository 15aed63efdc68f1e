"""Answering tool requests as they stream in.

A totals stream keeps the per-host byte totals table current; at the same time a
second stream answers each micro-batch of requests against the totals table as it
stands when the batch runs.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracestats.operators import menu
from tracestats.streaming import runner, totals

POLL_SECONDS = 0.5

QUESTION = "batch bigint, question struct<choice: int, argument: string>"
ASKED_SCHEMA = f"request_id bigint, {QUESTION}"
ANSWER_SCHEMA = f"{QUESTION}, position int, host string, bytes_sent bigint, bytes_received bigint"


def answer_requests_stream(
    requests: DataFrame, current_totals: Callable[[], DataFrame], out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Answers every streamed request batch against ``current_totals()`` as it
    stands when the batch runs; each batch's answers are committed once.

    A batch stores the answer to each different question once, beside the requests that
    asked it; reading the result gives every request its answer lines."""
    spark = requests.sparkSession
    asked, answers = runner.BatchOutputs(f"{out_dir}/asked"), runner.BatchOutputs(f"{out_dir}/answers")

    def answer(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint")
        questions = menu.with_question(batch).withColumn("batch", number)
        asked.write(questions, batch_id)
        answers.write(menu.answers_by_question(questions, current_totals()).withColumn("batch", number), batch_id)

    runner.run(requests, answer, checkpoint_dir, "append")
    return menu.answers_by_request(asked.read_all(spark, ASKED_SCHEMA), answers.read_all(spark, ANSWER_SCHEMA), "batch")


def answer_while_totals_grow(lines: DataFrame, requests: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Answers streamed requests while trace ``lines`` stream into the totals.

    Both streams run at once.  As long as the trace brings new totals, every batch of
    requests waits for totals newer than those its predecessor was answered from; so the
    same question asked later sees more of the trace."""
    spark = lines.sparkSession
    growing, snapshots = totals.start_traffic_totals(lines, f"{out_dir}/totals", f"{checkpoint_dir}/totals")
    used = snapshots.newest(spark)

    def fresh_totals() -> DataFrame:
        nonlocal used
        while snapshots.newest(spark) == used and growing.isActive:
            time.sleep(POLL_SECONDS)
        used = snapshots.newest(spark)
        return snapshots.read_latest(spark, totals.TRAFFIC_SCHEMA)

    try:
        answers = answer_requests_stream(requests, fresh_totals, f"{out_dir}/answers", f"{checkpoint_dir}/answers")
    except BaseException:
        growing.stop()
        raise
    runner.wait(growing)
    return answers
