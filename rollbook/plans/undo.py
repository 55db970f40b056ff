"""Jobs that revert selected changes. Unlike a restore, they leave all other students unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from rollbook.functions.times import TimestampLike, time_literal, to_datetime
from rollbook.operators.changes import (
    DELETE,
    ORDER_COLUMNS,
    UPDATE,
    apply_patch,
    table_to_patch,
    derive_changes,
    is_action,
)
from rollbook.operators.grouping import (
    semi_join,
    latest_per_key,
    aggregate_by_key,
    union_by_name,
)
from rollbook.operators.history import row_versions, build_undo_patch
from rollbook.operators.lineage import trace_lineage
from rollbook.operators.load import LoadResult, validated_load
from rollbook.operators.validate import with_validation_fault
from rollbook.plans.moments import LATER_RESTORE_POINT
from rollbook.scratch import materialize
from rollbook.sources.catalog import Source
from rollbook.sources.runs import Run, commit_once
from rollbook.statuses import REFUSED, REVERTED, SUPERSEDED
from rollbook.steps.bookkeeping import adjust_counters, replace_students_and_recount
from rollbook.steps.entries import (
    append_as_latest,
    action_student_sort_keys,
    build_insert_entries,
)
from rollbook.steps.feeds import log_to_changes, read_history
from rollbook.steps.reports import OUTCOMES, SCRIPT_STEPS
from rollbook.steps.scripts import export_script
from rollbook.tables import GROUPS, LOG, STUDENTS


def undo_recent_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moment: TimestampLike = LATER_RESTORE_POINT,
) -> DataFrame:
    """Revert the changes logged after ``moment``, preserving changes that were never logged.

    Group counts are recomputed. Returns the updated students table, with ``reverted`` flagging the
    rows restored from the log.
    """

    def run_job(run: Run) -> None:
        patch = materialize(build_undo_patch(read_history(run.base), moment))
        students = apply_patch(run.read(STUDENTS), patch, lit(True).alias("reverted"))
        replace_students_and_recount(run, students.fillna({"reverted": False}))

    version = commit_once(
        spark, source, target, "undo_recent_changes", run_job, moment=moment
    )
    return version.report(STUDENTS.name)


def export_undo_script(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moment: TimestampLike = LATER_RESTORE_POINT,
) -> DataFrame:
    """Export a SQL script that applies ``undo_recent_changes`` to a database copy of the table.

    Writes one statement per affected student to the ``script`` text folder, ordered by ``step``.
    """

    def run_job(run: Run) -> None:
        restored = build_undo_patch(read_history(run.base), moment).toDF("id", "after")
        current = table_to_patch(run.read(STUDENTS)).toDF("id", "before")
        changes = materialize(derive_changes(restored.join(current, "id", "left")))
        student_id = coalesce("old_id", "new_id").alias("student_id")
        export_script(
            run, changes, action_student_sort_keys("old_id", "new_id"), student_id
        )

    version = commit_once(
        spark, source, target, "export_undo_script", run_job, moment=moment
    )
    return version.report(SCRIPT_STEPS)


def reinstate_mass_deleted(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    moment: TimestampLike,
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Reinsert the students removed by the DELETE at exactly ``moment``, regardless of its size.

    A student whose id was written again by a later log entry is marked 'superseded' and left
    unchanged. The others are loaded under their original ids with the usual validation: rows with
    a duplicate id or a missing group are rejected, and the rest are added to the group counts and
    logged. Returns each student with the ``log_id`` of the deletion and a status. Log partitions
    for days before the statement are pruned.
    """
    moment = to_datetime(moment)

    def run_job(run: Run) -> None:
        changes = log_to_changes(run.base.read(LOG, first=moment.date()))
        recent_changes = changes.filter(col("at") >= time_literal(moment))
        deletes = recent_changes.filter(
            is_action(DELETE) & (col("at") == time_literal(moment))
        )
        writes = recent_changes.withColumnRenamed("new_id", "id")
        deleted = (
            latest_per_key(
                deletes.filter(isnotnull("old_id")), ["old_id"], ORDER_COLUMNS
            )
            .select(
                col("seq").alias("log_id"),
                col("old_id").alias("id"),
                "after.*",
                *ORDER_COLUMNS,
            )
            .join(
                aggregate_by_key(writes, "id", last_set=F.max(struct(*ORDER_COLUMNS))),
                "id",
                "left",
            )
        )
        is_superseded = (col("last_set") > struct(*ORDER_COLUMNS)).eqNullSafe(True)
        candidates = deleted.filter(~is_superseded)
        validated, _ = validated_load(
            run.read(STUDENTS),
            candidates,
            STUDENTS,
            "log_id",
            start=None,
            parent=run.read(GROUPS),
        )
        outcomes = union_by_name(
            validated,
            deleted.filter(is_superseded).withColumn("status", lit(SUPERSEDED)),
        )
        load = LoadResult(
            run.keep(OUTCOMES, outcomes.select("log_id", *STUDENTS.columns, "status"))
        )
        run.append(STUDENTS, load.accepted)
        adjust_counters(run, load.accepted, None, "group_id")
        append_as_latest(
            run, build_insert_entries(load.accepted), ["new_student_id"], logged_at
        )

    parameters = {"moment": moment, "logged_at": logged_at}
    version = commit_once(
        spark, source, target, "reinstate_mass_deleted", run_job, **parameters
    )
    return version.report(OUTCOMES)


def revert_mass_update(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    moment: TimestampLike,
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Revert the name and group changes logged at exactly ``moment``.

    Students are tracked across id changes, which are not reverted. Each changed column is reverted
    unless a later log entry or the current row has a different value for it. The status is
    'superseded' if nothing is reverted, 'refused' if the result would fail validation, and
    'reverted' otherwise, in which case the group counts are adjusted and the change is logged.
    Returns the resulting rows of the affected students with that status.
    """
    moment = to_datetime(moment)

    def run_job(run: Run) -> None:
        students = run.read(STUDENTS)
        changed = _find_students_changed_at(read_history(run.base), moment).join(
            table_to_patch(students), "id"
        )
        candidates = changed.withColumns(
            {name: _reverted_value(name) for name in STUDENTS.payload}
        )
        status = (
            when(struct(*STUDENTS.payload) == col("row"), SUPERSEDED)
            .when(isnotnull("fault"), REFUSED)
            .otherwise(REVERTED)
        )
        result = when(status == REVERTED, struct(*STUDENTS.payload)).otherwise(
            col("row")
        )
        outcomes = (
            with_validation_fault(candidates, STUDENTS, run.read(GROUPS))
            .withColumns({"status": status, "result": result})
            .select(
                "id", "result.*", "status", col("row.group_id").alias("stored_group_id")
            )
        )
        reverted = run.keep(OUTCOMES, outcomes).filter(col("status") == REVERTED)
        run.replace(
            STUDENTS,
            apply_patch(students, table_to_patch(reverted.select(*STUDENTS.columns))),
        )
        adjust_counters(run, reverted, "stored_group_id", "group_id")
        update_columns = {
            "action": lit(UPDATE),
            "old_student_id": col("new_student_id"),
        }
        entries = build_insert_entries(reverted).withColumns(update_columns)
        append_as_latest(run, entries, ["new_student_id"], logged_at)

    parameters = {"moment": moment, "logged_at": logged_at}
    version = commit_once(
        spark, source, target, "revert_mass_update", run_job, **parameters
    )
    return version.report(OUTCOMES).drop("stored_group_id")


def _find_students_changed_at(changes: DataFrame, moment: TimestampLike) -> DataFrame:
    """Return the final ``id`` of each student whose row changed at ``moment``.

    ``before`` and ``after`` are the row images around that time. ``least`` and ``greatest`` hold
    the per-column minimum and maximum of the values written by later log entries.
    """
    valid_from = col("at")
    valid_to = col("end.at")
    change_time = time_literal(moment)
    valid_before = (valid_from < change_time) & (
        valid_to.isNull() | (valid_to >= change_time)
    )
    valid_after = (valid_from <= change_time) & (
        valid_to.isNull() | (valid_to > change_time)
    )

    def aggregate_later_values(agg_func: Callable[[Column], Column]) -> Column:
        values = {
            name: when(valid_from > change_time, col("row")[name])
            for name in STUDENTS.payload
        }
        return struct(*[agg_func(value).alias(name) for name, value in values.items()])

    lineages = trace_lineage(changes).select("seq", "first_seq")
    affected = semi_join(lineages, changes.filter(valid_from == change_time), "seq")
    return (
        row_versions(changes)
        .join(semi_join(lineages, affected, "first_seq"), "seq")
        .groupBy("first_seq")
        .agg(
            F.max(when(valid_to.isNull(), col("id"))).alias("id"),
            F.max(when(valid_before, col("row"))).alias("before"),
            F.max(when(valid_after, col("row"))).alias("after"),
            aggregate_later_values(F.min).alias("least"),
            aggregate_later_values(F.max).alias("greatest"),
        )
        .filter(col("before") != col("after"))
    )


def _reverted_value(name: str) -> Column:
    """Return the pre-update value if the column never changed again, else the current value."""
    current, before, after, later_min, later_max = (
        col(image)[name] for image in ("row", "before", "after", "least", "greatest")
    )
    is_unchanged = (least(current, later_min) == after) & (
        greatest(current, later_max) == after
    )
    return when(is_unchanged, before).otherwise(current)
