"""Point-in-time restore jobs for the students table.

``restore_students`` replays the log and enforces the table's constraints, as a database would. The
other restores skip validation, which is much cheaper and gives the same table for a consistent log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.times import TimestampLike, time_literal, to_datetime
from rollbook.operators import history
from rollbook.operators.changes import apply_patch, compute_net_patch
from rollbook.operators.replay import replay_log
from rollbook.plans.moments import LATER_RESTORE_POINT, MONTH_STARTS, RESTORE_POINT
from rollbook.scratch import new_scratch_path, materialize_and_clean_up
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.bookkeeping import replace_students_and_recount
from rollbook.steps.entries import drop_entries_since
from rollbook.steps.feeds import read_history, replay_history
from rollbook.steps.reports import OUTCOMES, QUARANTINE
from rollbook.tables import GROUPS, LOG, STUDENTS


def _commit_snapshot(
    spark: SparkSession, source: Source, target: str | None, moment: TimestampLike
) -> Catalog:
    def work(run: Run) -> None:
        run.replace(
            STUDENTS, history.restore_as_of(read_history(run.base, until=moment))
        )

    return commit_once(
        spark, source, target, "restore_as_of", work, moment=to_datetime(moment)
    )


def restore_as_of(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moment: TimestampLike = RESTORE_POINT,
) -> DataFrame:
    """Rebuild the students as of ``moment`` from the log's row images, including id changes."""
    return _commit_snapshot(spark, source, target, moment).read(STUDENTS)


def _conflict_report(conflict: DataFrame) -> DataFrame:
    return conflict.select(
        col("seq").alias("log_id"),
        col("at").alias("action_date"),
        col("new_id").alias("new_student_id"),
        col("status").alias("reason"),
        "rows_before",
    )


def restore_students(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moment: TimestampLike = RESTORE_POINT,
    call_time: TimestampLike | None = None,
) -> DataFrame:
    """Atomically restore the students to ``moment``, enforcing the table's constraints.

    On success the groups are recounted, and entries timestamped at or after ``call_time`` (default:
    now) are dropped. History between the two times is retained, so a restore can be undone. On a
    conflict no table changes, and the entry is written to the ``conflict`` report. Returns the
    resulting students, with ``restored`` indicating whether the restore succeeded.
    """

    def work(run: Run) -> None:
        cutoff = to_datetime(call_time or datetime.now())
        replay = replay_history(run.base, until=moment)
        run.report("conflict", _conflict_report(replay.first_conflict()))
        run.notes["restored"] = not replay.conflicts
        if replay.conflicts:
            return
        recent_entries = run.base.read(LOG, first=cutoff.date())
        if not recent_entries.filter(
            col(LOG.dated_by) >= time_literal(cutoff)
        ).isEmpty():
            drop_entries_since(run, cutoff)
        replace_students_and_recount(run, replay.table)

    parameters = {"moment": to_datetime(moment), "call_time": call_time}
    version = commit_once(spark, source, target, "restore_students", work, **parameters)
    restored = version.manifest["notes"]["restored"]
    return version.read(STUDENTS).withColumn("restored", lit(restored))


def restore_first_conflict(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run a strict restore of the whole log, and return the entry at which it would abort.

    ``rows_before`` is the table's row count at that point. The result is empty for a consistent log.
    """
    catalog = Catalog(spark, source)
    return materialize_and_clean_up(
        spark,
        lambda: _conflict_report(replay_history(catalog, names=False).first_conflict()),
    )


def restore_until_conflict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Restore the latest state that the log reaches without violating the table's constraints.

    This is the table just before the first conflicting entry, which is written to the ``conflict``
    report. A point-in-time restore cannot stop there if other entries share its timestamp. The
    groups are recounted and the log is unchanged. Returns the restored students.
    """

    def work(run: Run) -> None:
        replay = replay_history(run.base)
        run.report("conflict", _conflict_report(replay.first_conflict()))
        replace_students_and_recount(run, replay.table_before_conflict())

    return commit_once(spark, source, target, "restore_until_conflict", work).read(
        STUDENTS
    )


def replay_log_outcomes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay a corrupt log with constraints enforced, skipping entries that cannot be applied.

    The result replaces the students table, and the groups are recounted. Returns the ``status`` of
    every entry.
    """

    def work(run: Run) -> None:
        replay = replay_log(read_history(run.base), STUDENTS, run.read(GROUPS))
        run.report(
            OUTCOMES, replay.outcomes.select(col("seq").alias("log_id"), "status")
        )
        skipped = replay.skipped.select(col("seq").alias(LOG.key), "status")
        run.report(QUARANTINE, run.read(LOG).join(skipped, LOG.key))
        replace_students_and_recount(run, replay.table)

    return commit_once(spark, source, target, "replay_log_outcomes", work).report(
        OUTCOMES
    )


def advance_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moment: TimestampLike = LATER_RESTORE_POINT,
) -> DataFrame:
    """Roll a snapshot forward to ``moment``, reading only the log entries since it was taken.

    The source must be a version written by ``restore_as_of`` or this job. Returns the students,
    with ``from_snapshot`` marking rows unaffected by newer entries.
    """
    moment = to_datetime(moment)

    def work(run: Run) -> None:
        if run.base.manifest.get("job") not in ("restore_as_of", "advance_snapshot"):
            raise ValueError(f"{run.base.folders[0]} is not a complete snapshot.")
        taken_at = to_datetime(run.base.manifest["parameters"]["moment"])
        if taken_at > moment:
            raise ValueError(f"The snapshot of {taken_at} cannot go back to {moment}.")
        patch = compute_net_patch(read_history(run.base, after=taken_at, until=moment))
        students = apply_patch(
            run.read(STUDENTS), patch, lit(False).alias("from_snapshot")
        )
        run.replace(STUDENTS, students.fillna({"from_snapshot": True}))

    version = commit_once(
        spark, source, target, "advance_snapshot", work, moment=moment
    )
    return version.report(STUDENTS.name)


def roll_forward_restore(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    snapshot_at: TimestampLike = RESTORE_POINT,
    moment: TimestampLike = LATER_RESTORE_POINT,
) -> DataFrame:
    """Save a snapshot, unless an earlier attempt completed it, and advance it to ``moment``."""
    target = target or new_scratch_path(spark, "roll_forward")
    snapshot = _commit_snapshot(spark, source, f"{target}/snapshot", snapshot_at)
    return advance_snapshot(spark, snapshot.folders, target, moment)


def monthly_student_snapshots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moments: Sequence[TimestampLike] = MONTH_STARTS,
) -> DataFrame:
    """Build student snapshots for several timestamps in one pass, partitioned by ``snapshot_day``."""
    times = sorted({to_datetime(moment) for moment in moments})
    if not times or len({time.date() for time in times}) < len(times):
        raise ValueError("Name at least one moment, and no two on the same day.")

    def work(run: Run) -> None:
        snapshots = history.build_snapshots(
            read_history(run.base, until=times[-1]), times
        )
        day = col("snapshot_at").cast("date").alias("snapshot_day")
        run.report(
            "snapshots",
            snapshots.select(*STUDENTS.columns, day),
            partition_by="snapshot_day",
        )

    version = commit_once(
        spark, source, target, "monthly_student_snapshots", work, moments=times
    )
    return version.report("snapshots").select("snapshot_day", *STUDENTS.columns)
