"""Read request feeds, change data capture (CDC) feeds and the log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from rollbook.functions.times import TimestampLike, to_datetime
from rollbook.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    normalize_changes,
    is_action,
)
from rollbook.operators.history import is_at_or_before
from rollbook.operators.replay import ReplayResult, replay_until_conflict
from rollbook.sources.catalog import Catalog
from rollbook.spec import TableSpec
from rollbook.tables import GROUPS, LOG, STUDENTS


def read_feed(catalog: Catalog, spec: TableSpec, *actions: str) -> DataFrame:
    """Read and deduplicate an at-least-once feed, filtering to ``actions`` if any are given."""
    feed = catalog.read(spec)
    return (feed.filter(is_action(*actions)) if actions else feed).distinct()


def _student_struct(name_col: str, group_id_col: str) -> Column:
    return struct(col(name_col).alias("name"), col(group_id_col).alias("group_id"))


def log_to_changes(log: DataFrame, **extra_cols: Column) -> DataFrame:
    """Convert log entries to normalized changes, adding any ``extra_cols``."""
    return normalize_changes(
        log,
        at="action_date",
        seq="id",
        old_id="old_student_id",
        new_id="new_student_id",
        after=_student_struct("student_name", "group_id"),
        **extra_cols,
    )


def feed_to_changes(feed: DataFrame) -> DataFrame:
    """Convert CDC records to normalized changes. Unlike log entries, they have a before image."""
    return normalize_changes(
        feed,
        at="changed_at",
        seq="change_no",
        old_id="old_id",
        new_id="new_id",
        before=_student_struct("old_name", "old_group_id"),
        after=_student_struct("new_name", "new_group_id"),
    )


def get_group_moves(feed: DataFrame) -> DataFrame:
    """Return each CDC record's ``action``, old group (``left``) and new group (``joined``)."""
    return feed.select(
        "action",
        when(is_action(UPDATE, DELETE), col("old_group_id")).alias("left"),
        when(is_action(INSERT, UPDATE), col("new_group_id")).alias("joined"),
    )


def read_history(
    catalog: Catalog,
    after: TimestampLike | None = None,
    until: TimestampLike | None = None,
) -> DataFrame:
    """Read the logged changes in the interval ``(after, until]``, pruning other day partitions."""
    return log_to_changes(catalog.read_period(LOG, after, until))


def drop_student_names(changes: DataFrame) -> DataFrame:
    """Prune student names from the changes so that they are neither read nor shuffled."""
    return changes.withColumn("after", struct("after.group_id"))


def replay_history(
    catalog: Catalog, until: TimestampLike | None = None, names: bool = True
) -> ReplayResult:
    """Replay the log up to ``until``, stopping at the first conflict with student constraints."""
    end_date = to_datetime(until).date() if until else date.max

    def read_days(first_day: date | None, last_day: date | None) -> DataFrame:
        changes = log_to_changes(
            catalog.read(LOG, first_day, min(last_day or end_date, end_date))
        )
        changes = changes if names else drop_student_names(changes)
        return changes.filter(is_at_or_before(until)) if until else changes

    return replay_until_conflict(
        read_days(None, None), STUDENTS, catalog.read(GROUPS), read_days
    )
