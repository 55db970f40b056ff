"""Reconcile groups, students, counters and the log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, zeroifnull

from rollbook.functions.times import TimestampLike
from rollbook.operators.changes import capture_changes
from rollbook.operators.counters import recount_children
from rollbook.operators.grouping import aggregate_by_key, union_by_name
from rollbook.operators.history import restore_as_of
from rollbook.operators.hot_joins import join_lookup
from rollbook.scratch import materialize
from rollbook.sources.catalog import Source
from rollbook.sources.runs import Run, commit_once
from rollbook.statuses import DUPLICATE_NAME
from rollbook.steps.entries import log_unordered_changes
from rollbook.steps.feeds import log_to_changes
from rollbook.steps.reports import NEW_ENTRIES
from rollbook.tables import GROUPS, LOG, MISSING_GROUP, STUDENTS


def repair_registry(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Fix duplicate group names, orphans, stale counters and unlogged changes in one commit.

    Students without a group are removed. Groups whose names are equal ignoring case are merged into
    the one with the smallest id, and all are recounted. Missing entries are appended so that the log
    replays to the repaired students. The ``removed_orphans`` and ``merged_groups`` reports list the
    removed rows and the reasons. The repair is idempotent.

    Returns the remaining groups, and each student who remains or is in the replayed log, with the
    ``log_action`` that was appended for them.
    """

    def work(run: Run) -> None:
        normalized = run.read(GROUPS).withColumn("folded", lower("name"))
        canonical_ids = aggregate_by_key(normalized, "folded", merged_into=F.min("id"))
        merges = materialize(normalized.join(canonical_ids, "folded"))
        is_canonical = col("id") == col("merged_into")
        duplicates = merges.filter(~is_canonical).drop("folded")
        run.report(
            "merged_groups", duplicates.withColumn("status", lit(DUPLICATE_NAME))
        )

        group_mapping = merges.select(col("id").alias("group_id"), "merged_into")
        orphans = join_lookup(
            run.read(STUDENTS), group_mapping, "group_id", "left_anti"
        )
        run.report("removed_orphans", orphans.withColumn("status", lit(MISSING_GROUP)))
        matched = join_lookup(run.read(STUDENTS), group_mapping, "group_id", "inner")
        run.replace(
            STUDENTS, matched.selectExpr("id", "name", "merged_into AS group_id")
        )

        students = run.written(STUDENTS.name)
        groups = merges.filter(is_canonical).select(*GROUPS.columns)
        run.replace(
            GROUPS, recount_children(groups, students, "id", "group_id", "c_val")
        )
        replayed = restore_as_of(log_to_changes(run.base.read_or_empty(LOG)))
        unlogged_changes = materialize(capture_changes(replayed, students))
        log_unordered_changes(
            run, unlogged_changes, logged_at or datetime.now(), latest=True
        )
        _verify_integrity(run.written(GROUPS.name), students)

    version = commit_once(
        spark, source, target, "repair_registry", work, logged_at=logged_at
    )
    logged = version.report(NEW_ENTRIES).select(
        coalesce("old_student_id", "new_student_id").alias("id"),
        col("action").alias("log_action"),
    )
    students = version.read(STUDENTS).join(logged, "id", "full")
    return union_by_name(
        students.withColumn("table_name", lit(STUDENTS.name)),
        version.read(GROUPS).withColumn("table_name", lit(GROUPS.name)),
    ).select("table_name", *STUDENTS.columns, "c_val", "log_action")


def _verify_integrity(groups: DataFrame, students: DataFrame) -> None:
    """Raise before the commit if the written tables have duplicate names, orphans or wrong counters."""
    group_sizes = students.groupBy(col("group_id").alias("id")).count()
    groups_with_counts = groups.join(group_sizes, "id", "full")
    checks = {
        "a repeated name": groups.groupBy(lower("name")).count().filter("count > 1"),
        "an orphan": groups_with_counts.filter(isnull("name")),
        "a wrong counter": groups_with_counts.filter(
            col("c_val") != zeroifnull("count")
        ),
    }
    violations = union_by_name(
        *[rows.select(lit(reason).alias("what")) for reason, rows in checks.items()]
    )
    if problem := violations.first():
        raise RuntimeError(f"The repaired registry still has {problem.what}.")
