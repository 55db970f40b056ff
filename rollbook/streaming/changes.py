"""Streaming jobs for change events that may be out of order, late or duplicated.

They read the source table in place, so producers simply add files to its folder.
``files_per_batch`` limits the micro-batch size for a large backlog. When a stream maintains a
table, the ``changed`` report lists each batch's keys with their new row, or null if deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from rollbook.functions.times import hour_start
from rollbook.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    table_to_patch,
    is_action,
    compute_net_patch,
)
from rollbook.operators.counters import to_membership_deltas
from rollbook.operators.selection import count_where
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run
from rollbook.spec import TableSpec
from rollbook.steps.entries import log_captured_changes
from rollbook.steps.feeds import feed_to_changes, get_group_moves, log_to_changes
from rollbook.steps.reports import NEW_ENTRIES
from rollbook.streaming.arrivals import BATCH, deduplicate_batch
from rollbook.streaming.runner import Step, Stream
from rollbook.tables import GROUPS, LOG, STUDENTS, STUDENT_CHANGES

CURRENT_STUDENTS = TableSpec(
    name="current_students", columns={**STUDENTS.columns, "log_id": "bigint"}, key="id"
)

GROUP_COUNTERS = TableSpec(
    name="group_counters",
    columns={
        "group_id": "bigint",
        "joins": "bigint",
        "leaves": "bigint",
        "c_val": "bigint",
    },
    key="group_id",
)

HOURLY_CHANGES = TableSpec(
    name="hourly_changes",
    columns={
        "hour_start": "timestamp_ntz",
        "changes": "bigint",
        "inserts": "bigint",
        "updates": "bigint",
        "deletes": "bigint",
        "moves": "bigint",
        "id_changes": "bigint",
    },
    key="hour_start",
)


def _publish_patch(run: Run, spec: TableSpec, patch: DataFrame) -> None:
    """Merge a batch's upserts and deletes into a table and record them in the ``changed`` report."""
    batch_patch = patch.select(lit(run.notes[BATCH]).alias(BATCH), "id", "row")
    run.merge(spec, run.keep("changed", batch_patch))


def _materialize_aggregate(
    stream: Stream, spec: TableSpec, patches: DataFrame
) -> DataFrame:
    """Materialize a streaming aggregate as a table and return that table."""
    latest = stream.drain(
        patches, lambda run, patch: _publish_patch(run, spec, patch), "update"
    )
    return latest.read_or_empty(spec)


def _process_changes_once(
    stream: Stream, step: Step, files_per_batch: int | None
) -> Catalog:
    """Pass each CDC event through ``step`` exactly once, however late a duplicate arrives."""
    return stream.drain(
        stream.watch(STUDENT_CHANGES, files_per_batch),
        lambda run, batch: step(
            run, deduplicate_batch(run, batch, STUDENT_CHANGES.key)
        ),
    )


def _accumulate_counts(
    run: Run, spec: TableSpec, batch_counts: DataFrame, count_columns: list[str]
) -> None:
    """Publish ``batch_counts``, keyed by ``id``, adding ``count_columns`` to the stored totals."""
    previous = table_to_patch(run.base.read_or_empty(spec), spec.key)
    totals = {name: col(name) + zeroifnull(col("row")[name]) for name in count_columns}
    accumulated = batch_counts.join(previous, "id", "left").withColumns(totals)
    _publish_patch(run, spec, table_to_patch(accumulated.select("id", *spec.payload)))


def stream_current_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ``current_students`` table by replaying log entries as they arrive.

    The state holds the latest event per id, including tombstones, so an older entry that arrives
    late neither overwrites a newer row nor restores a deleted id.
    """
    stream = Stream(spark, source, target, "stream_current_students")
    latest_events = compute_net_patch(
        log_to_changes(stream.watch(LOG, files_per_batch))
    )
    patches = latest_events.withColumn(
        "row", col("row").withField("log_id", col("seq"))
    )
    return _materialize_aggregate(stream, CURRENT_STUDENTS, patches)


def stream_merge_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge CDC events into the students table, keeping the latest change per id."""
    stream = Stream(spark, source, target, "stream_merge_students")
    patches = compute_net_patch(
        feed_to_changes(stream.watch(STUDENT_CHANGES, files_per_batch))
    )
    return _materialize_aggregate(stream, STUDENTS, patches)


def stream_group_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the group counters incrementally from CDC events.

    Returns the ``group_counters`` table: the join count, leave count and current counter of each
    group whose membership changed.
    """

    def process_batch(run: Run, changes: DataFrame) -> None:
        deltas = to_membership_deltas(get_group_moves(changes), "left", "joined")
        conditions = {"joins": col("step") > 0, "leaves": col("step") < 0}
        counts = count_where(deltas, conditions, by=col("parent_id").alias("id"))
        c_val = col("c_val") + col("joins") - col("leaves")
        groups = materialize(
            run.read(GROUPS).join(counts, "id").withColumn("c_val", c_val)
        )
        run.merge(GROUPS, table_to_patch(groups.select(*GROUPS.columns)))
        _accumulate_counts(run, GROUP_COUNTERS, groups, list(conditions))

    stream = Stream(spark, source, target, "stream_group_counts")
    return _process_changes_once(stream, process_batch, files_per_batch).read_or_empty(
        GROUP_COUNTERS
    )


def stream_hourly_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count inserts, updates, deletes, moves and id changes per clock hour, including late events."""
    conditions = {
        "changes": lit(True),
        "inserts": is_action(INSERT),
        "updates": is_action(UPDATE),
        "deletes": is_action(DELETE),
        "moves": is_action(UPDATE) & (col("old_group_id") != col("new_group_id")),
        "id_changes": is_action(UPDATE) & (col("old_id") != col("new_id")),
    }
    hour = hour_start(col("changed_at")).alias("id")

    def process_batch(run: Run, changes: DataFrame) -> None:
        _accumulate_counts(
            run,
            HOURLY_CHANGES,
            count_where(changes, conditions, by=hour),
            list(conditions),
        )

    stream = Stream(spark, source, target, "stream_hourly_changes")
    return _process_changes_once(stream, process_batch, files_per_batch).read_or_empty(
        HOURLY_CHANGES
    )


def stream_write_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one log entry per valid CDC event as it arrives.

    Returns all entries written so far, each with its ``change_no``.
    """
    stream = Stream(spark, source, target, "stream_write_log")
    _process_changes_once(stream, log_captured_changes, files_per_batch)
    return stream.report(NEW_ENTRIES, {"change_no": "bigint", **LOG.columns})
