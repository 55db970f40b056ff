"""Conditional UPDATE and DELETE on students and groups, maintaining counters and the change log.

A statement is a mapping with its ``table``, an optional SQL predicate ``where``, and for an update
``set``, which maps columns to SQL expressions. The SQL may query ``students``, ``study_groups`` and
``student_roster``, and sees the results of earlier statements. Prefer ``NOT EXISTS`` to ``NOT IN``,
which makes Spark broadcast the subquery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from rollbook.functions.times import TimestampLike
from rollbook.operators.changes import DELETE, INSERT, UPDATE, compare_rows
from rollbook.operators.counters import adjust_child_counts
from rollbook.operators.grouping import (
    semi_join,
    anti_join,
    aggregate_by_key,
    union_by_name,
)
from rollbook.operators.mutate import cascade_delete
from rollbook.operators.validate import with_validation_fault
from rollbook.scratch import materialize, materialize_counted
from rollbook.sources.catalog import Catalog, Source
from rollbook.sources.runs import Run, commit_once
from rollbook.spec import TableSpec
from rollbook.statuses import (
    APPLIED,
    DUPLICATE_ID,
    DUPLICATE_NAME,
    HAS_STUDENTS,
    NULL_ID,
    REFUSED,
)
from rollbook.steps.entries import (
    append_as_latest,
    to_log_entries,
    action_student_sort_keys,
)
from rollbook.steps.reports import OUTCOMES, QUARANTINE
from rollbook.tables import GROUPS, ROSTER, STUDENTS

Statement = Mapping[str, Any]

_SPECS = {spec.name: spec for spec in (STUDENTS, GROUPS)}
_REMOVED = "removed"


def update_registry_where(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    statements: Sequence[Statement],
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Run UPDATE statements in order. Each is atomic and sets only the specified columns.

    A statement is rejected if any matched row would violate a table constraint, even in an
    unmodified column, or if it changes the id of a group that has students. Group counters are
    adjusted for transfers, and every updated student is logged. The ``outcomes`` report holds each
    statement's status and ``matched`` row count, and ``quarantine`` holds the invalid rows.

    Returns the rows of both tables, with ``updated_by`` set to the number of the last statement
    that updated each row.
    """
    _validate_statements(statements, needs_assignments=True)

    def apply_updates(run: Run) -> None:
        tables = _ExecutionState(run, updated_by=lit(None).cast("int"))
        violations = [
            _run_update(tables, number, stmt)
            for number, stmt in enumerate(statements, 1)
        ]
        run.report(QUARANTINE, union_by_name(*violations))
        tables.commit(logged_at)

    options = {"statements": statements, "logged_at": logged_at}
    version = commit_once(
        spark, source, target, "update_registry_where", apply_updates, **options
    )
    return _union_table_reports(version).select(
        "table_name", *STUDENTS.columns, "c_val", "updated_by"
    )


def delete_registry_where(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    statements: Sequence[Statement],
    logged_at: TimestampLike | None = None,
) -> DataFrame:
    """Run DELETE statements in order. Deleting a group cascades to its students.

    Rows whose predicate evaluates to null are kept, and a statement without a predicate deletes
    every row. Group counters are adjusted, and every deleted student is logged. The ``outcomes``
    report holds each statement's ``matched`` and ``cascaded`` row counts.

    Returns the remaining and deleted rows of both tables, with ``deleted_by`` set to the number of
    the statement that deleted each row, if any.
    """
    _validate_statements(statements, needs_assignments=False)

    def apply_deletes(run: Run) -> None:
        tables = _ExecutionState(run)
        deleted = [
            _run_delete(tables, number, stmt)
            for number, stmt in enumerate(statements, 1)
        ]
        run.report(_REMOVED, union_by_name(*deleted))
        tables.commit(logged_at)

    options = {"statements": statements, "logged_at": logged_at}
    version = commit_once(
        spark, source, target, "delete_registry_where", apply_deletes, **options
    )
    rows = union_by_name(_union_table_reports(version), version.report(_REMOVED))
    return rows.select("table_name", *STUDENTS.columns, "c_val", "deleted_by")


class _ExecutionState:
    """Table state between statements, plus the pending outcomes and student changes."""

    def __init__(self, run: Run, **extra_columns: Column) -> None:
        self._run = run
        self._outcomes: list[DataFrame] = []
        self._changes: list[DataFrame] = []
        self.rows = {
            name: run.read(spec).withColumns(extra_columns)
            for name, spec in _SPECS.items()
        }
        if run.base.find(ROSTER.name):
            self.rows[ROSTER.name] = run.read(ROSTER)

    def matching(self, statement: Statement, columns: str) -> tuple[DataFrame, int]:
        """Return the matched rows, projected to the SQL ``columns``, and their count."""
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in self.rows)
        query = f"SELECT {columns} FROM {statement['table']} WHERE {statement.get('where', 'true')}"
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return materialize_counted(
            self._run.spark.sql(f"WITH {ctes} {escaped_query}", **self.rows)
        )

    def note(self, number: int, **outcome: object) -> None:
        """Record a statement's outcome."""
        columns = [lit(value).alias(name) for name, value in outcome.items()]
        one_row = self._run.spark.range(0, 1, numPartitions=1)
        self._outcomes.append(one_row.select(lit(number).alias("statement"), *columns))

    def follow(self, number: int, changes: DataFrame) -> None:
        """Apply a statement's student changes to the group counters and queue them for logging."""
        groups = adjust_child_counts(
            self.rows[GROUPS.name],
            changes,
            "id",
            "c_val",
            "before.group_id",
            "after.group_id",
        )
        self.rows[GROUPS.name] = materialize(groups.drop("change"))
        self._changes.append(changes.withColumn("statement", lit(number)))

    def commit(self, logged_at: TimestampLike | None) -> None:
        """Write both tables, the outcomes and the log entries."""
        for name, spec in _SPECS.items():
            self._run.replace(spec, self.rows[name])
        self._run.report(OUTCOMES, union_by_name(*self._outcomes))
        if self._changes:
            entries = to_log_entries(
                union_by_name(*self._changes).withColumn("at", lit(None)), "statement"
            )
            sort_keys = [
                "statement",
                *action_student_sort_keys("old_student_id", "new_student_id"),
            ]
            append_as_latest(self._run, entries, sort_keys, logged_at)


def _validate_statements(
    statements: Sequence[Statement], needs_assignments: bool
) -> None:
    """Reject malformed statements, since a misspelt ``where`` key would match every row."""
    allowed_keys = (
        {"table", "where", "set"} if needs_assignments else {"table", "where"}
    )
    if not statements:
        raise ValueError("There are no statements.")
    for statement in statements:
        spec = _SPECS.get(statement.get("table"))
        assigned_columns = set(statement.get("set", ()))
        if spec is None:
            raise ValueError(
                f"{statement} must name one of the tables {sorted(_SPECS)}."
            )
        if not statement.keys() <= allowed_keys:
            raise ValueError(f"{statement} may have only {sorted(allowed_keys)}.")
        if needs_assignments and not (
            assigned_columns and assigned_columns <= set(spec.columns)
        ):
            raise ValueError(f"{statement} must set columns of its table.")


def _run_update(
    tables: _ExecutionState, number: int, statement: Statement
) -> DataFrame:
    """Run one UPDATE and return any rows that violate a constraint."""
    spec = _SPECS[statement["table"]]
    table = tables.rows[statement["table"]]
    value_exprs = [
        f"CAST(({statement['set'].get(name, name)}) AS {data_type}) AS {name}"
        for name, data_type in spec.columns.items()
    ]
    before_expr = f"id AS old_id, struct({', '.join(spec.payload)}) AS before"
    matched, matched_count = tables.matching(
        statement, ", ".join([before_expr, *value_exprs])
    )
    updated = matched.select(*spec.columns, lit(number).alias("updated_by"))
    result = anti_join(table, matched.selectExpr("old_id AS id"), "id").unionByName(
        updated
    )

    sets_id = "id" in statement["set"]
    violations, violation_count = materialize_counted(
        _find_violations(matched, result, spec, tables, sets_id)
    )
    tables.note(
        number, status=REFUSED if violation_count else APPLIED, matched=matched_count
    )
    if matched_count and not violation_count:
        tables.rows[spec.name] = materialize(result)
        if spec is STUDENTS:
            tables.follow(number, _to_replayable_changes(matched))
    return _with_table_name(violations, spec).withColumn("statement", lit(number))


def _find_violations(
    matched: DataFrame,
    result: DataFrame,
    spec: TableSpec,
    tables: _ExecutionState,
    sets_id: bool,
) -> DataFrame:
    """Return matched rows that are invalid in ``result``, with the first violation as ``status``."""
    validated = with_validation_fault(
        matched,
        spec,
        tables.rows[GROUPS.name] if spec.foreign_key else None,
        lit(False),
    )
    checks = [col("fault"), when(isnull("id"), NULL_ID)]
    unique_keys = {DUPLICATE_ID: col("id")} if sets_id else {}
    if spec.unique_name:
        unique_keys[DUPLICATE_NAME] = lower(spec.unique_name)
    for status, key in unique_keys.items():
        duplicate_flags = aggregate_by_key(
            result.select(key.alias("value")), "value", **{status: count("*") > 1}
        )
        validated = validated.withColumn("value", key).join(
            duplicate_flags.filter(status), "value", "left"
        )
        checks.append(when(col(status), status))
    if spec is GROUPS and sets_id:
        members = tables.rows[STUDENTS.name].selectExpr("group_id AS old_id")
        validated = validated.join(
            aggregate_by_key(members, "old_id", members=count("*")), "old_id", "left"
        )
        creates_orphans = (col("id") != col("old_id")) & isnotnull("members")
        checks.append(when(creates_orphans, HAS_STUDENTS))
    statuses = validated.select(
        "old_id", *spec.columns, coalesce(*checks).alias("status")
    )
    return statuses.filter(isnotnull("status"))


def _to_replayable_changes(matched: DataFrame) -> DataFrame:
    """Convert simultaneous student updates into changes that can be replayed sequentially.

    An update that reuses an id freed by the same statement is split into a DELETE, replayed first,
    and an INSERT, replayed last.
    """
    changes = matched.select(
        "old_id",
        col("id").alias("new_id"),
        "before",
        struct(*STUDENTS.payload).alias("after"),
    )
    freed_ids = changes.filter("old_id <> new_id").selectExpr("old_id AS new_id")
    dependent_changes = semi_join(changes, freed_ids, "new_id")
    return union_by_name(
        anti_join(changes, freed_ids, "new_id").withColumn("action", lit(UPDATE)),
        dependent_changes.drop("new_id", "after").withColumn("action", lit(DELETE)),
        dependent_changes.drop("old_id", "before").withColumn("action", lit(INSERT)),
    )


def _run_delete(
    tables: _ExecutionState, number: int, statement: Statement
) -> DataFrame:
    """Run one DELETE and return the rows deleted from both tables."""
    matched, matched_count = tables.matching(statement, "*")
    groups = tables.rows[GROUPS.name]
    students = tables.rows[STUDENTS.name]
    deleted_students = matched
    deleted_groups = []
    cascaded_count = 0
    if statement["table"] == GROUPS.name:
        cascade = cascade_delete(groups, students, matched, "id", "group_id")
        tables.rows[GROUPS.name] = cascade.parent
        deleted_students, cascaded_count = materialize_counted(cascade.removed)
        deleted_groups.append(_with_table_name(matched, GROUPS))
    tables.rows[STUDENTS.name] = materialize(
        anti_join(students, deleted_students, "id")
    )
    tables.follow(number, compare_rows(deleted_students, deleted_students.limit(0)))
    tables.note(number, matched=matched_count, cascaded=cascaded_count)
    return union_by_name(
        _with_table_name(deleted_students, STUDENTS), *deleted_groups
    ).withColumn("deleted_by", lit(number))


def _with_table_name(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn("table_name", lit(spec.name))


def _union_table_reports(version: Catalog) -> DataFrame:
    return union_by_name(
        *[_with_table_name(version.report(name), spec) for name, spec in _SPECS.items()]
    )
