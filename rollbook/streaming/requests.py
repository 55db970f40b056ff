"""Streaming jobs whose input must be applied in sequence number order.

They run the same steps as the batch jobs, once per micro-batch, so neither batch boundaries nor
restarts change the result. Each takes an ``inbox`` folder that producers write files to. Without
one, it processes the source table, split into at most ``installments`` batches.

Requests may reach an inbox out of order. Those within ``window`` of the highest sequence number
are buffered while lower ones are missing, and a run with a window of 0 flushes them. A request that
arrives even later triggers a replay of the affected batches, which may change their outcomes.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from rollbook.functions.numbers import is_even, majority_parity
from rollbook.operators.changes import INSERT, is_action
from rollbook.operators.grouping import union_by_name
from rollbook.sources.catalog import Source
from rollbook.sources.runs import Run
from rollbook.spec import TableSpec
from rollbook.statuses import ACCEPTED
from rollbook.steps.entries import import_lines
from rollbook.steps.reports import OUTCOMES
from rollbook.steps.requests import (
    apply_requests,
    apply_student_batch,
    load_requests,
    report_unhandled_requests,
)
from rollbook.streaming.runner import DEFAULT_NUM_BATCHES, Stream
from rollbook.tables import (
    GROUPS,
    GROUP_REQUESTS,
    LOG,
    LOG_LINES,
    STUDENTS,
    STUDENT_REQUESTS,
    VALUES,
    VALUE_REQUESTS,
)

PARITY = TableSpec(
    name="value_parity",
    columns={
        "row_count": "bigint",
        "even_count": "bigint",
        "odd_count": "bigint",
        "verdict": "string",
    },
)


def _read_accepted_rows(stream: Stream, columns: dict[str, str]) -> DataFrame:
    outcomes = stream.report(OUTCOMES, {**columns, "status": "string"})
    return outcomes.filter(col("status") == ACCEPTED).drop("status")


def _load_request_stream(
    stream: Stream, request_spec: TableSpec, table: TableSpec, *drain_args: Any
) -> DataFrame:
    def process_batch(run: Run, batch: DataFrame) -> None:
        load_requests(run, batch.filter(is_action(INSERT)), table)

    stream.drain_in_order(request_spec, process_batch, *drain_args)
    return _read_accepted_rows(stream, {"request_no": "bigint", **table.columns})


def stream_load_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    installments: int = DEFAULT_NUM_BATCHES,
    window: int = 0,
) -> DataFrame:
    """Validate and load student inserts as they arrive. Returns all rows accepted so far."""
    stream = Stream(spark, source, target, "stream_load_students")
    return _load_request_stream(
        stream, STUDENT_REQUESTS, STUDENTS, inbox, installments, window
    )


def stream_load_groups(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    installments: int = DEFAULT_NUM_BATCHES,
    window: int = 0,
) -> DataFrame:
    """Validate and load group inserts as they arrive. Returns all rows accepted so far."""
    stream = Stream(spark, source, target, "stream_load_groups")
    return _load_request_stream(
        stream, GROUP_REQUESTS, GROUPS, inbox, installments, window
    )


def stream_apply_student_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    installments: int = DEFAULT_NUM_BATCHES,
    window: int = 0,
) -> DataFrame:
    """Apply student requests as they arrive, updating the table, the counters and the log.

    Returns the ``status`` of every insert, update and delete so far.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        report_unhandled_requests(run, batch, STUDENT_REQUESTS)
        apply_student_batch(run, batch)

    stream = Stream(spark, source, target, "stream_apply_student_requests")
    stream.drain_in_order(STUDENT_REQUESTS, process_batch, inbox, installments, window)
    columns = {
        "request_no": "bigint",
        "action": "string",
        "id": "bigint",
        "status": "string",
    }
    return stream.report(OUTCOMES, columns)


def stream_import_log_lines(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    installments: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Watch a folder of numbered text lines and append each valid new log entry once.

    Invalid lines are quarantined and never stop the stream. Returns all entries imported so far.
    """
    stream = Stream(spark, source, target, "stream_import_log_lines")
    stream.drain_in_order(LOG_LINES, import_lines, inbox, installments, as_text=True)
    return _read_accepted_rows(stream, dict(LOG.columns))


def stream_parity_balance(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    inbox: str | None = None,
    installments: int = DEFAULT_NUM_BATCHES,
    window: int = 0,
) -> DataFrame:
    """Apply requests to the value table as they arrive, and publish its parity after each batch.

    Only the first batch counts the full table. Later batches update the counts incrementally.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        report_unhandled_requests(run, batch, VALUE_REQUESTS)
        applied = apply_requests(run, batch, VALUES)
        base_counts = (
            run.read(PARITY)
            if run.continues
            else _to_parity_counts(run.read(VALUES), col("val"), 1)
        )
        decrements = _to_parity_counts(
            applied.filter(isnotnull("before")), col("before.val"), -1
        )
        increments = _to_parity_counts(
            applied.filter(isnotnull("after")), col("after.val"), 1
        )
        run.replace(
            PARITY,
            _aggregate_parity_counts(
                union_by_name(base_counts, decrements, increments)
            ),
        )

    stream = Stream(spark, source, target, "stream_parity_balance")
    latest = stream.drain_in_order(
        VALUE_REQUESTS, process_batch, inbox, installments, window
    )
    if latest is stream.start:
        return _aggregate_parity_counts(
            _to_parity_counts(latest.read(VALUES), col("val"), 1)
        )
    return latest.read(PARITY)


def _to_parity_counts(rows: DataFrame, value: Column, weight: int) -> DataFrame:
    return rows.select(
        lit(weight).alias("row_count"),
        when(is_even(value), weight).alias("even_count"),
        when(~is_even(value), weight).alias("odd_count"),
    )


def _aggregate_parity_counts(partial_counts: DataFrame) -> DataFrame:
    count_columns = ("row_count", "even_count", "odd_count")
    totals = partial_counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    )
    return totals.withColumn(
        "verdict", majority_parity(col("even_count"), col("odd_count"))
    )
