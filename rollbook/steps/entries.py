"""Build, append and delete log entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from rollbook.functions.times import TimestampLike, time_literal, to_datetime
from rollbook.operators.changes import DELETE, INSERT, UPDATE, is_action, is_missing_key
from rollbook.operators.history import trim_log
from rollbook.operators.keys import assign_identity
from rollbook.operators.load import LoadResult, validated_load
from rollbook.operators.validate import with_validation_fault
from rollbook.sources.lines import POSITION_COLUMN, parse_fields
from rollbook.sources.runs import Run, repartition_by_day
from rollbook.steps.feeds import feed_to_changes
from rollbook.steps.reports import NEW_ENTRIES, OUTCOMES, QUARANTINE
from rollbook.tables import LOG


def to_log_entries(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert changes to log entries without ids. A DELETE records the deleted row."""
    row = when(is_action(DELETE), col("before")).otherwise(col("after"))
    return changes.select(
        "action",
        col("new_id").alias("new_student_id"),
        col("old_id").alias("old_student_id"),
        row["name"].alias("student_name"),
        row["group_id"].alias("group_id"),
        col("at").alias("action_date"),
        *extra_cols,
    )


def build_insert_entries(students: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build an INSERT log entry for each student, without an entry id or timestamp."""
    return students.select(
        lit(INSERT).alias("action"),
        col("id").alias("new_student_id"),
        lit(None).cast("bigint").alias("old_student_id"),
        col("name").alias("student_name"),
        "group_id",
        *extra_cols,
    )


def append_to_log(
    run: Run, entries: DataFrame, order: Sequence[str | Column], **maxima: object
) -> DataFrame:
    """Assign the next log ids to the entries in ``order``, then append and return them."""
    start_id = int(run.base.maxima(LOG)["id"] or 0) + 1
    entries, next_id = assign_identity(entries, "id", order, start_id)
    if next_id > start_id:
        run.append(LOG, entries, id=next_id - 1, **maxima)
    return entries


def append_as_latest(
    run: Run,
    entries: DataFrame,
    order: Sequence[str | Column],
    logged_at: TimestampLike | None,
) -> DataFrame:
    """Append entries so that they replay last.

    Their timestamp is the later of ``logged_at`` (default: now) and the log's latest timestamp.
    """
    candidates = (
        logged_at or datetime.now(),
        run.base.maxima(LOG)["action_date"] or datetime.min,
    )
    timestamp = max(map(to_datetime, candidates))
    timestamped_df = entries.withColumn("action_date", time_literal(timestamp))
    return append_to_log(run, timestamped_df, order, action_date=timestamp)


def action_student_sort_keys(old_id: str, new_id: str) -> list[Column]:
    """Return sort keys for unordered changes: deletes, then updates, then inserts, each by id."""
    action_rank = when(is_action(DELETE), 0).when(is_action(UPDATE), 1).otherwise(2)
    return [action_rank, coalesce(old_id, new_id)]


def log_unordered_changes(
    run: Run, changes: DataFrame, logged_at: TimestampLike, latest: bool = False
) -> None:
    """Log unordered changes at ``logged_at``, or later if ``latest`` needs them to replay last."""
    entries = to_log_entries(changes.withColumn("at", time_literal(logged_at)))
    sort_keys = action_student_sort_keys("old_student_id", "new_student_id")
    if latest:
        run.report(NEW_ENTRIES, append_as_latest(run, entries, sort_keys, logged_at))
    else:
        run.report(NEW_ENTRIES, append_to_log(run, entries, sort_keys))


def log_captured_changes(run: Run, feed: DataFrame) -> None:
    """Append a log entry for each valid CDC record and quarantine the invalid records."""
    changes = feed_to_changes(feed).withColumns(
        {"change_no": col("seq"), "keyless": is_missing_key()}
    )
    validated_df = with_validation_fault(
        to_log_entries(changes, "change_no", "keyless"), LOG
    )
    status = coalesce("fault", when(col("keyless"), "missing_id"))
    validated_df = validated_df.withColumn("status", status).drop("fault", "keyless")
    invalid_df = validated_df.filter(isnotnull("status")).select("change_no", "status")
    run.report(QUARANTINE, feed.join(invalid_df, "change_no"))
    valid_df = validated_df.filter(isnull("status")).drop("status")
    logged_df = append_to_log(run, valid_df, ["action_date", "change_no"])
    run.report(NEW_ENTRIES, logged_df.select("change_no", *LOG.columns))


def import_lines(run: Run, lines: DataFrame) -> None:
    """Append lines that parse as valid new entries, and quarantine the rest with their raw text."""
    parsed_df = parse_fields(lines, LOG)
    row_count, min_id, max_id = parsed_df.agg(
        count("*"), F.min("id"), F.max("id")
    ).first()
    # Ids increase in write order, so Parquet predicate pushdown skips most of the log.
    existing_df = run.base.read_or_empty(LOG).filter(col("id").between(min_id, max_id))
    outcomes, _ = validated_load(
        existing_df, parsed_df, LOG, POSITION_COLUMN, start=None
    )
    status = (
        when(col("malformed"), "malformed").otherwise(col("status")).alias("status")
    )
    result = LoadResult(
        run.keep(OUTCOMES, outcomes.select("line_no", status, *LOG.columns, "line"))
    )
    run.report(QUARANTINE, result.rejected.select("line_no", "line", "status"))
    run.append(LOG, repartition_by_day(result.accepted, LOG, row_count))


def drop_entries_since(run: Run, cutoff: TimestampLike) -> None:
    """Delete log entries at or after ``cutoff`` without rewriting earlier day partitions."""
    cutoff_date = to_datetime(cutoff).date()
    run.rewrite_days(LOG, lambda log: trim_log(log, cutoff, LOG.dated_by), cutoff_date)
