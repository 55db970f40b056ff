"""Jobs that load, modify, look up and export students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
    zeroifnull,
)

from rollbook.functions.text import is_null_or_empty
from rollbook.functions.times import TimestampLike
from rollbook.operators.changes import (
    DELETE,
    INSERT,
    ORDER_COLUMNS,
    UPDATE,
    WRITES,
    apply_patch,
    is_action,
    compute_net_patch,
)
from rollbook.operators.counters import recount_children
from rollbook.operators.export import export_insert_statements
from rollbook.operators.grouping import latest_per_key, aggregate_by_key
from rollbook.operators.hot_joins import join_lookup, semi_join_by_key
from rollbook.operators.mutate import delete_by_key, update_key
from rollbook.operators.selection import lookup_by_key
from rollbook.operators.statements import (
    requests_to_statements,
    run_statements,
    was_applied,
)
from rollbook.operators.validate import check_foreign_key, with_parent_flag
from rollbook.plans.groups import commit_group_load
from rollbook.scratch import new_scratch_path, materialize
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.statuses import APPLIED, DELETED, UPDATED
from rollbook.steps.bookkeeping import adjust_counters
from rollbook.steps.feeds import feed_to_changes, read_feed, read_history
from rollbook.steps.reports import OUTCOMES, QUARANTINE
from rollbook.steps.requests import (
    apply_student_batch,
    load_requests,
    report_unhandled_requests,
)
from rollbook.tables import (
    GROUPS,
    LOOKUP,
    MISSING_GROUP,
    MOVE,
    STUDENTS,
    STUDENT_CHANGES,
    STUDENT_REQUESTS,
)


def _commit_student_load(
    spark: SparkSession, source: Source, target: str | None
) -> Catalog:
    def run_job(run: Run) -> None:
        load_requests(run, read_feed(run.base, STUDENT_REQUESTS, INSERT), STUDENTS)

    return commit_once(spark, source, target, "load_students", run_job)


def load_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply student insert requests and increment the group counters.

    Each student must have a name of 1 to 20 bytes, an existing group and a unique id. Returns every
    insert with its resulting id and status.
    """
    return _commit_student_load(spark, source, target).report(OUTCOMES)


def load_groups_then_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load new groups, then new students, which may reference those groups.

    The group load is committed as a separate version and reused on rerun. Returns all groups, with
    an ``is_new`` flag and the number of students ``added``.
    """
    target = target or new_scratch_path(spark, "intake")
    base_catalog = Catalog(spark, source)
    groups_catalog = commit_group_load(spark, source, f"{target}/group_load")
    final_catalog = _commit_student_load(
        spark, [*groups_catalog.folders, *base_catalog.folders], target
    )
    old_counts = base_catalog.read(GROUPS).select("id", col("c_val").alias("before"))
    return (
        final_catalog.read(GROUPS)
        .join(old_counts, "id", "left")
        .select(
            *GROUPS.columns,
            isnull("before").alias("is_new"),
            (col("c_val") - zeroifnull("before")).alias("added"),
        )
    )


def update_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update student names and groups by id in request order, and adjust the group counters.

    Updates that change the id are handled by ``apply_student_requests``. Returns each request with
    its status and, if it was 'updated', the previous name and group.
    """

    def run_job(run: Run) -> None:
        groups = run.read(GROUPS)
        requests = read_feed(run.base, STUDENT_REQUESTS, UPDATE).filter(
            isnull("new_id")
        )
        statements, _ = requests_to_statements(
            requests, STUDENTS, "request_no", parent=groups
        )
        outcomes = run_statements(
            run.read(STUDENTS), statements, STUDENTS, key_changes=False
        )
        outcomes = materialize(outcomes)
        applied = outcomes.filter(was_applied())
        run.merge(STUDENTS, compute_net_patch(applied))
        adjust_counters(run, applied, "before.group_id", "after.group_id")
        before_image = when(was_applied(), col("before"))
        results = outcomes.select(
            col("seq").alias("request_no"),
            col("old_id").alias("id"),
            "after.*",
            "status",
            before_image["name"].alias("old_name"),
            before_image["group_id"].alias("old_group_id"),
        )
        run.report(OUTCOMES, results.replace(APPLIED, UPDATED, ["status"]))
        run.report(QUARANTINE, results.filter(~was_applied()))

    return commit_once(spark, source, target, "update_students", run_job).report(
        OUTCOMES
    )


def move_students_by_name(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Move all students matching a request's name to the requested group, if it exists.

    The latest valid request per name wins, so each student joins to at most one request.
    Outcomes report how many students each request ``matched``. Returns the updated table, with the
    winning request number as ``moved_by``.
    """

    def run_job(run: Run) -> None:
        students = run.read(STUDENTS)
        requests = read_feed(run.base, STUDENT_REQUESTS, MOVE)
        requests = requests.select("request_no", "name", "group_id")
        requests = materialize(with_parent_flag(requests, run.read(GROUPS), "group_id"))
        valid_requests = requests.filter(
            col("has_parent") & ~is_null_or_empty(col("name"))
        )

        latest_requests = aggregate_by_key(
            valid_requests,
            "name",
            moved_by=F.max("request_no"),
            joined=max_by("group_id", "request_no"),
        )
        students_with_moves = join_lookup(students, latest_requests, "name")
        group_id = coalesce("joined", "group_id").alias("group_id")
        old_group_id = col("group_id").alias("old_group_id")
        run.replace(
            STUDENTS,
            students_with_moves.select(
                "id", "name", group_id, "moved_by", old_group_id
            ),
        )
        moved = run.written(STUDENTS.name).filter(isnotnull("moved_by"))
        adjust_counters(run, moved, "old_group_id", "group_id")

        match_counts = aggregate_by_key(moved, "name", matched=count("*"))
        outcomes = join_lookup(requests, match_counts, "name").select(
            "request_no",
            "name",
            "group_id",
            when(col("has_parent"), APPLIED).otherwise(MISSING_GROUP).alias("status"),
            zeroifnull(when(col("has_parent"), col("matched"))).alias("matched"),
        )
        run.report(OUTCOMES, outcomes)

    version = commit_once(spark, source, target, "move_students_by_name", run_job)
    return version.report(STUDENTS.name).drop("old_group_id")


def delete_students_and_recount(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested students, then recompute every group's student count.

    Returns the groups, with the number of students ``removed`` from each.
    """

    def run_job(run: Run) -> None:
        requests = read_feed(run.base, STUDENT_REQUESTS, DELETE)
        students = run.read(STUDENTS)
        remaining, outcomes = delete_by_key(students, requests, "id", "request_no")
        run.replace(STUDENTS, remaining)
        deleted = (
            run.keep(OUTCOMES, outcomes)
            .filter(col("status") == DELETED)
            .select("removed.*")
        )
        groups = recount_children(run.read(GROUPS), students, "id", "group_id", "c_val")
        groups = recount_children(groups, deleted, "id", "group_id", "removed")
        run.replace(GROUPS, groups.withColumn("c_val", col("c_val") - col("removed")))

    version = commit_once(spark, source, target, "delete_students_and_recount", run_job)
    return version.report(GROUPS.name)


def apply_student_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Apply student inserts, updates, id changes and deletes in request order, enforcing all rules.

    Writes an outcome per request, adjusts the group counters and logs each applied request at
    ``logged_at`` (default: the current time). Returns the updated students table.
    """

    def run_job(run: Run) -> None:
        report_unhandled_requests(run, run.read(STUDENT_REQUESTS), STUDENT_REQUESTS)
        apply_student_batch(
            run, read_feed(run.base, STUDENT_REQUESTS, *WRITES), logged_at
        )

    job_name = "apply_student_requests"
    return commit_once(
        spark, source, target, job_name, run_job, logged_at=logged_at
    ).read(STUDENTS)


def renumber_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all requested id changes atomically, so that students can swap ids.

    The table is updated only if the resulting ids are unique; rows with duplicate ids are written
    to ``conflicts``. Group counters are adjusted for students who change groups. Returns every
    student with ``old_id``, the resulting row and a ``conflict`` flag.
    """

    def run_job(run: Run) -> None:
        requests = run.read(STUDENT_REQUESTS).filter(
            is_action(UPDATE) & isnotnull("new_id")
        )
        id_changes = requests.select(
            col("id").alias("old_id"), "request_no", "new_id", *STUDENTS.payload
        )
        latest_changes = latest_per_key(id_changes, ["old_id"], ["request_no"])
        students = run.read(STUDENTS).withColumn("old_group_id", col("group_id"))
        renumbered = run.keep(
            OUTCOMES, update_key(students, latest_changes, "id", "old_id", "new_id")
        )
        conflicts = renumbered.filter("conflict")
        run.report("conflicts", conflicts)
        if conflicts.isEmpty():
            run.replace(STUDENTS, renumbered.select(*STUDENTS.columns))
            adjust_counters(run, renumbered, "old_group_id", "group_id")

    version = commit_once(spark, source, target, "renumber_students", run_job)
    return version.report(OUTCOMES).drop("old_group_id")


def merge_student_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge CDC records into the students table, skipping validation as they were applied upstream.

    The latest change per id wins, so duplicates have no effect and the merge is idempotent. Returns
    the updated table, with the ``change_no`` that last wrote each row.
    """

    def run_job(run: Run) -> None:
        patch = compute_net_patch(feed_to_changes(run.read(STUDENT_CHANGES)))
        change_no = col("seq").alias("change_no")
        run.replace(STUDENTS, apply_patch(run.read(STUDENTS), patch, change_no))

    return commit_once(spark, source, target, "merge_student_changes", run_job).report(
        STUDENTS.name
    )


def _find_last_existing_groups(
    orphans: DataFrame, changes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Find each orphan's latest log entry with an existing group, unless the id was later reused."""
    history = changes.select(
        col("new_id").alias("id"), "old_id", *ORDER_COLUMNS, "after.group_id"
    )
    orphan_history = materialize(semi_join_by_key(history, orphans, "id"))
    entry = struct(*ORDER_COLUMNS, "group_id")
    latest_valid_entries = (
        with_parent_flag(orphan_history, groups, "group_id")
        .groupBy("id")
        .agg(
            F.max(when(~col("id").eqNullSafe(col("old_id")), entry)).alias("arrival"),
            F.max(when(col("has_parent"), entry)).alias("home"),
        )
        .filter(isnull("arrival") | (col("home") >= col("arrival")))
    )
    return orphans.join(latest_valid_entries, "id", "left").select(
        "id",
        col("group_id").alias("old_group_id"),
        col("home.group_id").alias("new_group_id"),
        col("home.seq").alias("log_id"),
    )


def rehome_orphans(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reassign students of deleted groups to their most recently logged group that still exists.

    Ids can be reused, so only log entries since the id was last assigned are considered. Students
    with no such group are written to ``remaining_orphans``. Returns every orphan with its
    ``new_group_id`` and source ``log_id``, both null if no group was found.
    """

    def run_job(run: Run) -> None:
        students = run.read(STUDENTS)
        groups = run.read(GROUPS)
        orphans = materialize(check_foreign_key(students, groups, "group_id"))
        outcomes = run.keep(
            OUTCOMES,
            _find_last_existing_groups(orphans, read_history(run.base), groups),
        )
        reassigned = outcomes.filter(isnotnull("new_group_id"))
        group_id = coalesce("new_group_id", "group_id").alias("group_id")
        run.replace(
            STUDENTS,
            students.join(reassigned, "id", "left").select("id", "name", group_id),
        )
        adjust_counters(run, reassigned, None, "new_group_id")
        remaining = orphans.join(reassigned, "id", "left_anti")
        run.report("remaining_orphans", remaining.select(*STUDENTS.columns))

    return commit_once(spark, source, target, "rehome_orphans", run_job).report(
        OUTCOMES
    )


def lookup_students(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored student and group name for each LOOKUP request."""
    catalog = Catalog(spark, source)
    requests = read_feed(catalog, STUDENT_REQUESTS, LOOKUP).select("request_no", "id")
    results = lookup_by_key(catalog.read(STUDENTS), requests, "id")
    group_names = (
        catalog.read(GROUPS).select("id", "name").toDF("group_id", "group_name")
    )
    return join_lookup(results, group_names, "group_id")


def export_students_script(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all students to the ``script`` directory as text files of standard SQL INSERTs."""
    students = Catalog(spark, source).read(STUDENTS)
    statements = export_insert_statements(students, STUDENTS.name, "id")

    def run_job(run: Run) -> None:
        run.export("script", statements.select("statement"))

    commit_once(spark, source, target, "export_students_script", run_job)
    return statements
