"""Replay a possibly incomplete change log while enforcing table constraints, as a database would.

Each change gets the first matching status: 'ignored' for an unknown action, 'no_match' for an
UPDATE or DELETE of a missing row, the *conflicts* 'null_id', missing parent and 'duplicate_id', and
otherwise 'applied'.

The log is never copied. The only changes materialized are those that contend for keys involved in
key changes and those that are skipped; everything else is re-read from the log when needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollbook.functions.times import date_literal
from rollbook.operators.changes import (
    DELETE,
    INSERT,
    ORDER_COLUMNS,
    UPDATE,
    WRITES,
    table_to_patch,
    is_action,
    to_key_events,
    get_upserted_rows,
)
from rollbook.operators.grouping import anti_join, latest_per_key, union_by_name
from rollbook.operators.statements import resolve_statement_statuses, was_applied
from rollbook.operators.validate import with_parent_flag
from rollbook.scratch import materialize, materialize_counted
from rollbook.session import fits_broadcast, max_rows_per_task
from rollbook.spec import FOREIGN_KEY, TableSpec
from rollbook.statuses import APPLIED, IGNORED, NOT_FOUND, NO_MATCH, NULL_ID

# Returns at least the changes in an inclusive date range. None leaves that end unbounded.
DayReader = Callable[[date | None, date | None], DataFrame]

_CONFLICT_COLUMNS = (*ORDER_COLUMNS, "new_id", "status")

# Each batch rewrites the table, and scans the full log unless it is partitioned by day. So the first
# batch gets at least this fraction of the log, and after this many tasks' worth of rows the
# remainder runs as one batch.
_FIRST_BATCH_FRACTION = 1 / 16
_DOUBLING_TASKS = 4


def _is_conflict() -> Column:
    return ~col("status").isin(APPLIED, NO_MATCH, IGNORED)


class ReplayResult(NamedTuple):
    """The result of replaying ``changes`` in order on the initial snapshot ``start``.

    ``skipped`` holds the unapplied changes with their ``status``, and ``conflicts`` is the number
    of those that violated a constraint.
    """

    key: str
    start: DataFrame
    changes: DataFrame
    skipped: DataFrame
    conflicts: int

    @property
    def outcomes(self) -> DataFrame:
        """Every change with its ``status``."""
        statuses = self.skipped.select("seq", "status")
        return self.changes.join(statuses, "seq", "left").fillna({"status": APPLIED})

    @property
    def table(self) -> DataFrame:
        """The table snapshot after all applied changes."""
        return self._after(self.changes)

    def table_before_conflict(self) -> DataFrame:
        """Return the snapshot just before the first conflict, or the final one if there is none."""
        return (
            self._after(self.changes.filter(self._is_early()))
            if self.conflicts
            else self.table
        )

    def first_conflict(self) -> DataFrame:
        """Return the first conflict, if any, with the table's prior row count as ``rows_before``.

        Before that change, every INSERT was applied, as was every DELETE that was not skipped.
        """
        if not self.conflicts:
            rows_before = lit(0).cast("bigint").alias("rows_before")
            return self.skipped.select(*_CONFLICT_COLUMNS, rows_before).limit(0)
        row_delta = when(is_action(INSERT), 1).when(is_action(DELETE), -1)
        deltas = union_by_name(
            self.start.select(lit(1).alias("step")),
            self.changes.filter(self._is_early()).select(row_delta.alias("step")),
            self.skipped.filter(self._is_early()).select((-row_delta).alias("step")),
        )
        total = deltas.agg(zeroifnull(F.sum("step")).alias("rows_before"))
        return total.withColumn("first", self._first(*_CONFLICT_COLUMNS)).select(
            "first.*", "rows_before"
        )

    def _first(self, *columns: str) -> Column:
        return self.skipped.filter(_is_conflict()).agg(F.min(struct(*columns))).scalar()

    def _is_early(self) -> Column:
        return struct(*ORDER_COLUMNS) < self._first(*ORDER_COLUMNS)

    def _after(self, changes: DataFrame) -> DataFrame:
        applied = changes.join(self.skipped.select("seq"), "seq", "left_anti")
        # The initial rows have null order columns, so they sort before all events.
        events = union_by_name(
            to_key_events(applied), table_to_patch(self.start, self.key)
        )
        return get_upserted_rows(
            latest_per_key(events, ["id"], ORDER_COLUMNS), key=self.key
        )


class RestoreResult(NamedTuple):
    """The restored ``table`` and an empty ``conflict``, or None and the first conflict."""

    table: DataFrame | None
    conflict: DataFrame


def replay_log(
    changes: DataFrame, spec: TableSpec, parent: DataFrame | None = None
) -> ReplayResult:
    """Replay all changes into an empty table, skipping conflicts."""
    return _replay(_empty_table(changes, spec), changes, spec, parent)


def replay_until_conflict(
    changes: DataFrame,
    spec: TableSpec,
    parent: DataFrame | None = None,
    read_days: DayReader | None = None,
) -> ReplayResult:
    """Replay changes into an empty table in batches of days, stopping at the first conflict.

    Each batch starts from the previous batch's snapshot, so no change is replayed twice. Up to
    three small batches, doubling in size, detect an early conflict cheaply, and a final batch covers
    the remainder. The number of passes over the log therefore does not grow with its length.
    Returns the result of the batch containing the conflict, or of the last batch if there is none.
    With ``read_days``, each batch reads only the files in its own date range.
    """
    result = None
    for batch in _split_into_day_batches(changes):
        start = materialize(result.table) if result else _empty_table(changes, spec)
        source = read_days(batch.first, batch.last) if read_days else changes
        result = _replay(start, batch.of(source), spec, parent, batch.size)
        if result.conflicts:
            break
    return result


def strict_restore(
    changes: DataFrame, spec: TableSpec, parent: DataFrame | None = None
) -> RestoreResult:
    """Replay a log into an empty table, returning no table if any change conflicts."""
    result = replay_until_conflict(changes, spec, parent)
    return RestoreResult(
        None if result.conflicts else result.table, result.first_conflict()
    )


class _DayBatch(NamedTuple):
    """A date range with ``size`` changes. Null timestamps go in the batch with no lower bound."""

    first: date | None
    last: date | None
    size: int

    def of(self, changes: DataFrame) -> DataFrame:
        day = col("at").cast("date")
        if self.first:
            changes = changes.filter(day >= date_literal(self.first))
        if self.last:
            changes = changes.filter(isnull("at") | (day <= date_literal(self.last)))
        return changes


def _split_into_day_batches(changes: DataFrame) -> Iterator[_DayBatch]:
    """Split the log by day into at most four batches; all but the last fill at least one task.

    Reads only the timestamp column, and collects one count per calendar day that has changes.
    """
    day = greatest(col("at").cast("date"), date_literal(date.min))
    daily_counts = sorted(
        changes.groupBy(least(day, date_literal(date.max))).count().collect()
    )
    rows_per_task = max_rows_per_task(changes.sparkSession)
    min_batch_size = max(
        rows_per_task, _FIRST_BATCH_FRACTION * sum(count for _, count in daily_counts)
    )
    first_day, size, batched_rows = None, 0, 0
    for current_day, count in daily_counts:
        if (
            size >= max(batched_rows, min_batch_size)
            and batched_rows < _DOUBLING_TASKS * rows_per_task
        ):
            yield _DayBatch(first_day, current_day - timedelta(days=1), size)
            first_day, size, batched_rows = current_day, 0, batched_rows + size
        size += count
    yield _DayBatch(first_day, None, size)


def _empty_table(changes: DataFrame, spec: TableSpec) -> DataFrame:
    return changes.limit(0).select(col("new_id").alias(spec.key), "after.*")


def _with_parent_flag(
    changes: DataFrame, parent: DataFrame, foreign_key: str
) -> DataFrame:
    """Add ``has_parent`` so that the result is cheap to read several times.

    Joining a large parent table would shuffle the changes on every read. Instead, the orphaned
    foreign keys are materialized once; there are few of them unless the log is badly corrupted.
    """
    if fits_broadcast(parent):
        return with_parent_flag(changes, parent, foreign_key)
    referenced_keys = changes.select(col(foreign_key).alias("id")).distinct()
    flagged = with_parent_flag(
        changes, materialize(anti_join(referenced_keys, parent, "id")), foreign_key
    )
    return flagged.withColumn("has_parent", isnotnull(foreign_key) & ~col("has_parent"))


def _replay(
    start: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    parent: DataFrame | None,
    size: int | None = None,
) -> ReplayResult:
    flagged = changes
    fault = when(isnull("new_id"), NULL_ID)
    if parent is not None:
        flagged = _with_parent_flag(changes, parent, f"after.{spec.foreign_key}")
        fault = fault.when(~col("has_parent"), spec.refusal(FOREIGN_KEY).status)
    fault = when(is_action(INSERT, UPDATE), fault)
    statements = flagged.select(*changes.columns, fault.alias("fault"))

    status = (
        when(~is_action(*WRITES), IGNORED)
        .when(col("status") == NOT_FOUND, NO_MATCH)
        .otherwise(col("status"))
    )
    outcomes = resolve_statement_statuses(
        start, statements, spec, unchecked=changes, size=size
    )
    statuses = outcomes.select(
        *ORDER_COLUMNS, "action", "new_id", status.alias("status")
    )
    skipped, conflict_count = materialize_counted(
        statuses.filter(~was_applied()), _is_conflict()
    )
    return ReplayResult(spec.key, start, changes, skipped, conflict_count)
