"""Repair a change log with gaps by rewriting each entry as its effect under lenient replay.

Lenient replay unconditionally clears an entry's old key and writes its new one. Strict replay skips
entries whose row is missing and aborts on a key conflict. On a repaired log, both produce the same
sequence of states as a lenient replay of the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when

from rollbook.operators.changes import (
    DELETE,
    INSERT,
    ORDER_COLUMNS,
    UPDATE,
    is_key_change,
    is_action,
    is_missing_key,
    explode_affected_keys,
)
from rollbook.operators.grouping import union_by_name
from rollbook.operators.history import with_prior_event
from rollbook.scratch import materialize
from rollbook.statuses import NULL_ID, UNKNOWN_ACTION

ABSENT_ROW = "absent_row"
OCCUPIED_ID = "occupied_id"
STALE_ROW = "stale_row"


def with_effects(changes: DataFrame) -> DataFrame:
    """Add the row that each change ``cleared`` at its old key, and the one that it ``overwrote``.

    Only key changes affect two keys, so only they need to be rejoined. They are materialized along
    with the changes that affect no key, so reading the result does not recompute a join or lookup.
    """
    effects_df = materialize(_effects_per_key(changes))
    changes_key = is_key_change().eqNullSafe(True)
    old_key_df = effects_df.filter(changes_key & (col("id") == col("old_id"))).select(
        "seq", "cleared"
    )
    new_key_df = effects_df.filter(changes_key & (col("id") == col("new_id"))).drop(
        "cleared"
    )
    keyless_df = changes.filter(isnull("old_id") & isnull("new_id"))
    rekeyed_or_keyless_df = materialize(
        union_by_name(new_key_df.join(old_key_df, "seq"), keyless_df).drop("id")
    )
    return union_by_name(
        effects_df.filter(~changes_key).drop("id"), rekeyed_or_keyless_df
    )


def mended_changes(effects: DataFrame) -> DataFrame:
    """Build repaired changes from ``with_effects``, sequenced by ``at``, ``seq`` and ``step``.

    Step 0 deletes an overwritten row, and step 1 is the change itself. Changes that neither
    cleared nor wrote a row are dropped.
    """
    clears_row = isnotnull("cleared")
    has_new_id = isnotnull("new_id")
    steps = when(isnull("overwrote"), lit([1])).otherwise(lit([0, 1]))
    steps_df = effects.filter(clears_row | has_new_id).withColumn(
        "step", explode(steps)
    )
    deletes_overwritten = col("step") == 0
    writes_row = has_new_id & ~deletes_overwritten
    return steps_df.select(
        *ORDER_COLUMNS,
        "step",
        when(~writes_row, DELETE)
        .when(clears_row, UPDATE)
        .otherwise(INSERT)
        .alias("action"),
        when(deletes_overwritten, col("new_id"))
        .when(clears_row, col("old_id"))
        .alias("old_id"),
        when(writes_row, col("new_id")).alias("new_id"),
        when(deletes_overwritten, col("overwrote"))
        .otherwise(col("cleared"))
        .alias("before"),
        when(writes_row, col("after")).alias("after"),
    )


def change_error_reason() -> Column:
    """Return the first reason a change from ``with_effects`` needs repair, or null if none applies.

    In order: 'unknown_action'; 'null_id' if a required key is missing; 'absent_row'; 'occupied_id';
    and 'stale_row' for a DELETE whose logged row differs from the row it removed.
    """
    return (
        when(~is_action(INSERT, UPDATE, DELETE).eqNullSafe(True), UNKNOWN_ACTION)
        .when(is_missing_key(), NULL_ID)
        .when(isnotnull("old_id") & isnull("cleared"), ABSENT_ROW)
        .when(isnotnull("overwrote"), OCCUPIED_ID)
        .when(is_action(DELETE) & (col("cleared") != col("after")), STALE_ROW)
    )


def find_inconsistent_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a missing row or a key conflict, one row per offending key ``id``."""
    is_row_missing = (col("id") == col("old_id")) & isnull("cleared")
    return _effects_per_key(changes).filter(is_row_missing | isnotnull("overwrote"))


def _effects_per_key(changes: DataFrame) -> DataFrame:
    key, prior_row = col("id"), col("prior.row")
    new_row = when(key == col("new_id"), col("after"))
    is_old_key = key.eqNullSafe(col("old_id"))
    return with_prior_event(
        explode_affected_keys(changes).withColumn("row", new_row)
    ).select(
        "id",
        *changes.columns,
        when(is_old_key, prior_row).alias("cleared"),
        when(~is_old_key, prior_row).alias("overwrote"),
    )
