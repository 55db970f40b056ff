"""Jobs that write, import, reorganize and export the change log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnotnull, isnull, when

from rollbook.functions.times import TimestampLike, time_literal, to_datetime
from rollbook.operators import history
from rollbook.operators.changes import (
    DELETE,
    ORDER_COLUMNS,
    UPDATE,
    WRITES,
    capture_changes,
    compare_rows,
    is_action,
    get_upserted_rows,
    compute_net_patch,
)
from rollbook.operators.keys import assign_identity
from rollbook.operators.mending import (
    change_error_reason,
    mended_changes,
    find_inconsistent_changes,
    with_effects,
)
from rollbook.operators.selection import filter_rows
from rollbook.operators.validate import check_foreign_key
from rollbook.plans.moments import LATER_RESTORE_POINT, RESTORE_POINT, TABLES_STORED_AT
from rollbook.scratch import materialize
from rollbook.sources.catalog import DAY_COLUMN, Catalog, Source
from rollbook.sources.lines import decode_lines, encode_lines, with_line_position
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.entries import (
    to_log_entries,
    drop_entries_since,
    import_lines,
    build_insert_entries,
    log_captured_changes,
    log_unordered_changes,
)
from rollbook.steps.feeds import log_to_changes, read_feed, read_history
from rollbook.steps.reports import NEW_ENTRIES, OUTCOMES, SCRIPT_STEPS
from rollbook.steps.scripts import export_script
from rollbook.tables import GROUPS, LOG, LOG_LINES, STUDENTS, STUDENT_CHANGES


def write_students_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Log the captured student changes in timestamp order, and return the new entries.

    An entry holds the after image for an INSERT or UPDATE, and the before image for a DELETE.
    """

    def execute(run: Run) -> None:
        log_captured_changes(run, materialize(read_feed(run.base, STUDENT_CHANGES)))

    version = commit_once(spark, source, target, "write_students_log", execute)
    return version.report(NEW_ENTRIES).drop("change_no")


def import_log_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Import a text export of log entries, enforcing the log's constraints.

    The export is saved as text files in ``export`` and parsed from there. Valid lines are
    deduplicated by id, keeping the first, and ids already in the log are rejected. Returns every
    line's status and fields.
    """

    def execute(run: Run) -> None:
        run.export("export", encode_lines(run.read(LOG_LINES)))
        import_lines(
            run,
            with_line_position(decode_lines(spark.read.text(run.completed("export")))),
        )

    version = commit_once(spark, source, target, "import_log_lines", execute)
    return version.report(OUTCOMES).drop("line")


def store_log_by_day(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Partition the log by day, so that restores read only the partitions they need.

    Each partition is sorted by timestamp, so reading a few hours skips the rest of the day.
    Rerunning overwrites the selected partitions, which also merges in late-arriving entries.
    Partitions outside ``first_day`` to ``last_day`` are kept. Returns the log as read back.
    """

    def execute(run: Run) -> None:
        run.rewrite_days(LOG, lambda df: df, first_day, last_day, by_day=True)

    job_params = {"first_day": first_day, "last_day": last_day}
    version = commit_once(
        spark, source, target, "store_log_by_day", execute, **job_params
    )
    return version.read(LOG).withColumn(DAY_COLUMN, col(LOG.dated_by).cast("date"))


def trim_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    call_time: TimestampLike,
) -> DataFrame:
    """Remove entries at or after a restore's ``call_time``, and return the remaining log."""

    def execute(run: Run) -> None:
        drop_entries_since(run, call_time)

    return commit_once(
        spark, source, target, "trim_log", execute, call_time=call_time
    ).read(LOG)


def compact_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    cutoff: TimestampLike,
) -> DataFrame:
    """Replace the history up to ``cutoff`` with one INSERT per student that exists at that time.

    Restores to the cutoff or later are unaffected. Returns the compacted log.
    """

    def compact(log_df: DataFrame) -> DataFrame:
        snapshot_df = get_upserted_rows(
            compute_net_patch(
                log_to_changes(log_df).filter(history.is_at_or_before(cutoff))
            ),
            *ORDER_COLUMNS,
        )
        metadata_cols = (col("seq").alias("id"), col("at").alias("action_date"))
        recent_df = log_df.filter(col("action_date") > time_literal(cutoff))
        return recent_df.unionByName(build_insert_entries(snapshot_df, *metadata_cols))

    def execute(run: Run) -> None:
        run.rewrite_days(LOG, compact, last=to_datetime(cutoff).date())

    return commit_once(
        spark, source, target, "compact_log", execute, cutoff=cutoff
    ).read(LOG)


def catch_up_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    logged_at: TimestampLike = TABLES_STORED_AT,
) -> DataFrame:
    """Backfill a missing or incomplete log so that replaying it reproduces the stored students.

    New entries use ``logged_at`` or the log's latest timestamp, whichever is later, so that they
    replay last. Returns the new entries, or an empty DataFrame if the log is up to date.
    """

    def execute(run: Run) -> None:
        replayed_df = history.restore_as_of(log_to_changes(run.base.read_or_empty(LOG)))
        missing_changes_df = materialize(
            capture_changes(replayed_df, run.read(STUDENTS))
        )
        log_unordered_changes(run, missing_changes_df, logged_at, latest=True)

    version = commit_once(
        spark, source, target, "catch_up_log", execute, logged_at=logged_at
    )
    return version.report(NEW_ENTRIES)


def mend_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Repair a log with gaps so that a strict restore finds no missing rows or id conflicts.

    Each entry is rewritten as its effect in a non-strict replay, so ``restore_as_of`` returns the
    same historical states. Entries keep their timestamps and order, and are renumbered from 1. The
    ``mended`` report lists the original entries that were changed or dropped, with the ``reason``,
    and ``missing_groups`` lists the groups that a restore still needs. Returns the new log, with
    the ``source_log_id`` of each entry.
    """

    def execute(run: Run) -> None:
        id_cols = ("new_student_id", "old_student_id")
        effects_df = with_effects(
            log_to_changes(run.read(LOG), **{name: col(name) for name in id_cols})
        )
        has_unexpected_id = array(*id_cols) != array("new_id", "old_id")
        originals_df = effects_df.select(
            col("seq").alias("id"),
            "action",
            *id_cols,
            col("after.name").alias("student_name"),
            "after.group_id",
            col("at").alias("action_date"),
            coalesce(change_error_reason(), when(has_unexpected_id, "stray_id")).alias(
                "reason"
            ),
            (isnull("cleared") & isnull("new_id")).alias("dropped"),
        )
        run.report("mended", originals_df.filter(isnotnull("reason")))

        entries_df = to_log_entries(mended_changes(effects_df), "seq", "step")
        entries_df, _ = assign_identity(entries_df, "id", ["seq", "step"])
        run.replace(
            LOG, entries_df.select(col("seq").alias("source_log_id"), *LOG.columns)
        )
        log_df = run.written(LOG.name)
        required_groups_df = (
            log_df.filter(~is_action(DELETE))
            .groupBy("group_id")
            .agg(
                count("*").alias("entries"), F.min("action_date").alias("first_needed")
            )
        )
        missing_groups_df = check_foreign_key(
            required_groups_df, run.read(GROUPS), "group_id"
        )
        run.report(
            "missing_groups", missing_groups_df.select(*required_groups_df.columns)
        )
        if (
            invalid_entry := find_inconsistent_changes(log_to_changes(log_df))
            .select("seq")
            .first()
        ):
            raise RuntimeError(
                f"Entry {invalid_entry.seq} of the mended log would not replay."
            )

    return commit_once(spark, source, target, "mend_log", execute).report(LOG.name)


def restore_correction_entries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    moment: TimestampLike = RESTORE_POINT,
    logged_at: TimestampLike = TABLES_STORED_AT,
) -> DataFrame:
    """Log the changes a restore to ``moment`` makes to the stored students, and return the entries.

    A restore keeps later history. Without these entries, changes made on top of the restored
    table would be replayed on top of that history instead.
    """

    def execute(run: Run) -> None:
        restored_df = history.restore_as_of(read_history(run.base, until=moment))
        corrections_df = materialize(compare_rows(run.read(STUDENTS), restored_df))
        log_unordered_changes(run, corrections_df, logged_at)

    job_params = {"moment": moment, "logged_at": logged_at}
    version = commit_once(
        spark, source, target, "restore_correction_entries", execute, **job_params
    )
    return version.report(NEW_ENTRIES)


def export_redo_script(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export the log as a SQL script that replays it in another database.

    Reading the text files in the ``script`` directory in filename order yields the statements in
    ``step`` order.
    """

    def execute(run: Run) -> None:
        changes_df = read_history(run.base).filter(is_action(*WRITES))
        export_script(run, changes_df, ORDER_COLUMNS, col("seq").alias("log_id"))

    return commit_once(spark, source, target, "export_redo_script", execute).report(
        SCRIPT_STEPS
    )


def filter_log_entries(
    spark: SparkSession,
    source: Source,
    after: TimestampLike = RESTORE_POINT,
    until: TimestampLike = LATER_RESTORE_POINT,
) -> DataFrame:
    """List the entries in a time range that removed a student id: deletes and id changes."""
    log_df = Catalog(spark, source).read_period(LOG, after, until)
    is_id_change = is_action(UPDATE) & (col("old_student_id") != col("new_student_id"))
    columns = ["id", "action", "old_student_id", "new_student_id", "action_date"]
    return filter_rows(log_df, is_action(DELETE) | is_id_change, columns)
