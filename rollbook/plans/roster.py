"""Jobs that validate and ingest a full student roster from an external source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from rollbook.functions.times import TimestampLike
from rollbook.operators.changes import table_to_patch, derive_changes, pair_key_changes
from rollbook.operators.grouping import anti_join, latest_per_key, union_by_name
from rollbook.operators.validate import check_primary_key, with_validation_fault
from rollbook.plans.moments import ROSTER_RECEIVED_AT
from rollbook.scratch import materialize
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.bookkeeping import adjust_counters
from rollbook.steps.entries import log_unordered_changes
from rollbook.steps.reports import NEW_ENTRIES, QUARANTINE
from rollbook.tables import GROUPS, ROSTER, STUDENTS


def check_roster_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return every roster line with a null or duplicate id."""
    violations = check_primary_key(Catalog(spark, source).read(ROSTER), "id")
    return violations.select(*ROSTER.columns, "rule", "occurrences")


def _compare_with_stored(run: Run, groups: DataFrame | None) -> DataFrame:
    """Quarantine invalid lines, and full-join each id's ``stored`` row to its last valid ``line``.

    ``listed`` is true if the id appears on any line, valid or not.
    """
    lines = with_validation_fault(run.read(ROSTER), ROSTER, groups)
    run.report(
        QUARANTINE,
        lines.filter(isnotnull("fault")).withColumnRenamed("fault", "status"),
    )
    last_valid = max_by(
        struct(*STUDENTS.payload), when(isnull("fault"), col("line_no"))
    )
    roster_by_id = (
        lines.filter(isnotnull("id"))
        .groupBy("id")
        .agg(last_valid.alias("line"), lit(True).alias("listed"))
    )
    stored = table_to_patch(run.read(STUDENTS)).withColumnRenamed("row", "stored")
    return stored.join(roster_by_id, "id", "full")


def upsert_roster(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the roster into the students table without deleting any rows.

    A line needs an id, a name of 1 to 20 bytes and an existing group; the last valid line per id is
    used. Returns the new table, with each row marked 'inserted', 'updated', 'unchanged' or 'kept'.
    """

    def work(run: Run) -> None:
        comparison = _compare_with_stored(run, run.read(GROUPS))
        outcome = (
            when(isnull("line"), "kept")
            .when(isnull("stored"), "inserted")
            .when(col("line") == col("stored"), "unchanged")
            .otherwise("updated")
        )
        upserted = comparison.withColumn("row", coalesce("line", "stored")).filter(
            isnotnull("row")
        )
        old_group_id = col("stored.group_id").alias("old_group_id")
        run.replace(
            STUDENTS,
            upserted.select("id", "row.*", outcome.alias("outcome"), old_group_id),
        )
        adjust_counters(run, run.written(STUDENTS.name), "old_group_id", "group_id")

    version = commit_once(spark, source, target, "upsert_roster", work)
    return version.report(STUDENTS.name).drop("old_group_id")


def capture_roster_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    logged_at: TimestampLike = ROSTER_RECEIVED_AT,
    follow_id_changes: bool = False,
) -> DataFrame:
    """Log the differences between the roster and the stored students, and return the new entries.

    A student is deleted only if the id appears on no line: an invalid line does not imply removal.
    An id change is logged as a DELETE and an INSERT, unless ``follow_id_changes`` is set.
    """

    def work(run: Run) -> None:
        desired_row = when(col("listed"), coalesce("line", "stored"))
        comparison = _compare_with_stored(run, None).select(
            "id", col("stored").alias("before"), desired_row.alias("after")
        )
        changes = materialize(derive_changes(comparison))
        if follow_id_changes:
            changes = pair_key_changes(
                changes, materialize(_detect_id_changes(run.base))
            )
        log_unordered_changes(run, changes, logged_at)

    parameters = {"logged_at": logged_at, "follow_id_changes": follow_id_changes}
    version = commit_once(
        spark, source, target, "capture_roster_changes", work, **parameters
    )
    return version.report(NEW_ENTRIES)


def capture_roster_id_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    logged_at: TimestampLike = ROSTER_RECEIVED_AT,
) -> DataFrame:
    """Log the roster's differences, recording id changes as UPDATEs to preserve student history."""
    return capture_roster_changes(
        spark, source, target, logged_at, follow_id_changes=True
    )


def detect_roster_id_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect students who appear in the roster under a different id.

    A removed id and a new id are paired if they are the only two with their name and group.
    """
    return _detect_id_changes(Catalog(spark, source))


def _detect_id_changes(tables: Catalog) -> DataFrame:
    """Pair ids by counting both sides per name and group, which avoids a many-to-many join."""
    students = tables.read(STUDENTS)
    lines = tables.read(ROSTER).filter(isnotnull("id"))
    removed = anti_join(students, lines, "id").withColumnRenamed("id", "old_id")
    added = latest_per_key(lines, ["id"], ["line_no"]).join(students, "id", "left_anti")
    unambiguous_ids = [
        when(count(id_col) == 1, F.max(id_col)).alias(id_col)
        for id_col in ("old_id", "new_id")
    ]
    return (
        union_by_name(removed, added.withColumnRenamed("id", "new_id"))
        .groupBy(*STUDENTS.payload)
        .agg(*unambiguous_ids)
        .dropna()
        .select("old_id", "new_id", *STUDENTS.payload)
    )
