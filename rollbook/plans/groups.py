"""Jobs that change the groups table or its student counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, when, zeroifnull

from rollbook.operators.changes import DELETE, INSERT, WRITES, is_action
from rollbook.operators.counters import adjust_child_counts, recount_children
from rollbook.operators.grouping import anti_join, aggregate_by_key
from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.mutate import cascade_delete, delete_by_key
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.feeds import get_group_moves, read_feed
from rollbook.steps.reports import OUTCOMES
from rollbook.steps.requests import (
    apply_requests,
    load_requests,
    report_unhandled_requests,
)
from rollbook.tables import GROUPS, GROUP_REQUESTS, STUDENTS, STUDENT_CHANGES


def commit_group_load(
    spark: SparkSession, source: Source, target: str | None
) -> Catalog:
    """Run the ``load_groups`` job and return the catalog of the committed version."""

    def apply_inserts(run: Run) -> None:
        load_requests(run, read_feed(run.base, GROUP_REQUESTS, INSERT), GROUPS)

    return commit_once(spark, source, target, "load_groups", apply_inserts)


def load_groups(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Insert the requested groups, enforcing uniqueness on id and on case-insensitive name.

    A group needs a name of 1 to 20 bytes and must start with a counter of 0, the default. Returns
    every insert with its resulting id and its status.
    """
    return commit_group_load(spark, source, target).report(OUTCOMES)


def apply_group_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply group inserts, renames, id changes and deletes in request order.

    Ids and names freed by a request can be reused by later ones, and updates preserve a group's
    counter. Students are not modified. Returns the updated groups table.
    """

    def process_requests(run: Run) -> None:
        report_unhandled_requests(run, run.read(GROUP_REQUESTS), GROUP_REQUESTS)
        apply_requests(run, read_feed(run.base, GROUP_REQUESTS, *WRITES), GROUPS)

    return commit_once(
        spark, source, target, "apply_group_requests", process_requests
    ).read(GROUPS)


def delete_groups_keep_students(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested groups without cascading to their students.

    Returns each request as 'deleted' or 'not_found', with the number of students it ``orphaned``.
    """

    def apply_deletes(run: Run) -> None:
        groups = run.read(GROUPS)
        requests = read_feed(run.base, GROUP_REQUESTS, DELETE)
        run.replace(GROUPS, anti_join(groups, requests, "id"))
        group_sizes = recount_children(
            groups, run.read(STUDENTS), "id", "group_id", "members"
        )
        _, outcomes = delete_by_key(group_sizes, requests, "id", "request_no")
        orphan_count = zeroifnull("removed.members").alias("orphaned")
        run.report(
            OUTCOMES, outcomes.select("*", "removed.name", orphan_count).drop("removed")
        )

    return commit_once(
        spark, source, target, "delete_groups_keep_students", apply_deletes
    ).report(OUTCOMES)


def cascade_delete_groups(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested groups and their students, reporting the latter in ``removed_students``.

    Both tables are committed atomically, so readers never see a partial cascade. Returns the
    remaining rows of both, labelled by ``table_name``.
    """

    def apply_deletes(run: Run) -> None:
        requests = run.read(GROUP_REQUESTS).filter(is_action(DELETE))
        cascade = cascade_delete(
            run.read(GROUPS), run.read(STUDENTS), requests, "id", "group_id"
        )
        run.replace(GROUPS, cascade.parent)
        run.replace(STUDENTS, cascade.child)
        run.report("removed_students", cascade.removed)

    version = commit_once(spark, source, target, "cascade_delete_groups", apply_deletes)
    students, groups = (
        version.read(spec).select(lit(spec.name).alias("table_name"), "*")
        for spec in (STUDENTS, GROUPS)
    )
    return students.unionByName(groups, allowMissingColumns=True)


def recount_groups(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Recompute every group's counter. ``drift`` is the stored count minus the actual count."""

    def recompute_counters(run: Run) -> None:
        groups = run.read(GROUPS).withColumn("drift", col("c_val"))
        recounted = recount_children(
            groups, run.read(STUDENTS), "id", "group_id", "c_val"
        )
        run.replace(GROUPS, recounted.withColumn("drift", col("drift") - col("c_val")))

    return commit_once(
        spark, source, target, "recount_groups", recompute_counters
    ).report(GROUPS.name)


def maintain_group_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update counters incrementally from the student change feed, without scanning students.

    ``c_val_without_deletes`` is the counter's value if deletes are ignored, the usual cause of
    upward drift. Existing drift is preserved; ``recount_groups`` repairs it.
    """

    def update_counters(run: Run) -> None:
        moves = get_group_moves(read_feed(run.base, STUDENT_CHANGES, *WRITES))
        groups = adjust_child_counts(
            run.read(GROUPS),
            moves,
            "id",
            "c_val",
            "left",
            "joined",
            by_deletes=is_action(DELETE),
        )
        count_without_deletes = (col("c_val") - col("by_deletes")).alias(
            "c_val_without_deletes"
        )
        run.replace(GROUPS, groups.select(*GROUPS.columns, count_without_deletes))

    return commit_once(
        spark, source, target, "maintain_group_counts", update_counters
    ).report(GROUPS.name)


def merge_duplicate_groups(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate groups by case-insensitive name, merging into the one with the smallest id.

    Students are reassigned and the surviving groups are recounted. Returns every original group
    with the id it was ``merged_into``, the number of students ``moved`` out of it and, for
    survivors, the new counter.
    """

    def merge_groups(run: Run) -> None:
        students = run.read(STUDENTS)
        group_sizes = recount_children(
            run.read(GROUPS), students, "id", "group_id", "members"
        )
        normalized = group_sizes.withColumn("folded", lower("name"))
        merge_targets = aggregate_by_key(
            normalized, "folded", merged_into=F.min("id"), total=F.sum("members")
        )
        is_survivor = col("id") == col("merged_into")
        merge_plan = normalized.join(merge_targets, "folded").select(
            "id",
            "name",
            "merged_into",
            when(is_survivor, 0).otherwise(col("members")).alias("moved"),
            when(is_survivor, col("total")).alias("c_val"),
        )
        merge_plan = run.keep(OUTCOMES, merge_plan)
        run.replace(GROUPS, merge_plan.filter(is_survivor).select(*GROUPS.columns))
        id_mapping = merge_plan.filter(~is_survivor).select(
            col("id").alias("group_id"), "merged_into"
        )
        group_id = coalesce("merged_into", "group_id").alias("group_id")
        run.replace(
            STUDENTS,
            join_lookup(students, id_mapping, "group_id").select(
                "id", "name", group_id
            ),
        )

    return commit_once(
        spark, source, target, "merge_duplicate_groups", merge_groups
    ).report(OUTCOMES)
