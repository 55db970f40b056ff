"""Bulk inserts, updates and deletes. Each returns the new table state without modifying files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct, when

from rollbook.operators.grouping import semi_join, anti_join, aggregate_by_key
from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.load import validated_load
from rollbook.scratch import materialize
from rollbook.spec import TableSpec
from rollbook.statuses import ACCEPTED, DELETED, INSERTED, NOT_FOUND, UPDATED


class MutationResult(NamedTuple):
    """The new table state and the requests, each with its ``status``."""

    table: DataFrame
    outcomes: DataFrame


class CascadeResult(NamedTuple):
    """The parent and child tables after a cascading delete, and the removed child rows."""

    parent: DataFrame
    child: DataFrame
    removed: DataFrame


def insert_rows(
    table: DataFrame, rows: DataFrame, spec: TableSpec, order: str, start: int = 1
) -> tuple[MutationResult, int]:
    """Append rows, generating missing keys from ``start``.

    Each outcome is 'inserted' or names the violated constraint. Also returns the next unused key.
    """
    result = validated_load(table, rows, spec, order, start)
    outcomes_df = result.outcomes.drop("code", "message").replace(
        ACCEPTED, INSERTED, ["status"]
    )
    appended_df = table.unionByName(result.accepted.select(*spec.columns))
    return MutationResult(appended_df, outcomes_df), result.next_start


def update_by_key(
    table: DataFrame, requests: DataFrame, key: str, order: str
) -> MutationResult:
    """Overwrite the columns that ``requests`` shares with the table, even with null values.

    The latest request for each key is applied, and no rows are inserted. Outcomes are 'updated' or
    'not_found' and include the row's ``final`` values.
    """
    update_columns = [
        name for name in table.columns if name != key and name in requests.columns
    ]
    latest_df = aggregate_by_key(
        requests, key, final=max_by(struct(*update_columns), order)
    )
    matched_df = materialize(latest_df.join(table.select(key), key))
    is_matched = isnotnull("final")
    assignments = {name: col("final")[name] for name in update_columns}
    updated_df = update_where(
        table.join(matched_df, key, "left"), is_matched, assignments
    )
    status = when(is_matched, UPDATED).otherwise(NOT_FOUND)
    outcomes_df = join_lookup(requests, matched_df, key)
    return MutationResult(
        updated_df.select(*table.columns),
        outcomes_df.select(*requests.columns, status.alias("status"), "final"),
    )


def update_where(
    table: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Update columns on the rows that match ``condition``, treating a null condition as false.

    All expressions are evaluated against the original row, and column types are preserved. ``flag``
    names an optional boolean column that marks the updated rows.
    """
    schema = table.schema
    columns = {
        name: when(condition, value.cast(schema[name].dataType)).otherwise(col(name))
        for name, value in assignments.items()
    }
    if flag:
        columns[flag] = condition.eqNullSafe(True)
    return table.withColumns(columns)


def update_key(
    table: DataFrame, changes: DataFrame, key: str, old_key: str, new_key: str
) -> DataFrame:
    """Update all keys and values simultaneously, so that rows can swap keys.

    ``changes`` must have at most one row per ``old_key``. Returns every row of the table with its
    original key as ``old_key``, and ``conflict`` set on rows whose resulting key is a duplicate.
    """
    update_columns = [
        name for name in table.columns if name != key and name in changes.columns
    ]
    new_values_df = changes.select(
        old_key, struct(col(new_key).alias(key), *update_columns).alias("_new")
    )
    joined_df = table.withColumn(old_key, col(key)).join(new_values_df, old_key, "left")
    assignments = {name: col("_new")[name] for name in (key, *update_columns)}
    updated_df = materialize(
        update_where(joined_df, isnotnull("_new"), assignments).drop("_new")
    )
    duplicate_keys_df = aggregate_by_key(
        updated_df, key, conflict=count("*") > 1
    ).filter("conflict")
    return updated_df.join(duplicate_keys_df, key, "left").select(
        old_key, *table.columns, isnotnull("conflict").alias("conflict")
    )


def delete_by_key(
    table: DataFrame, requests: DataFrame, key: str, order: str
) -> MutationResult:
    """Delete the rows with the requested keys.

    The first request for an existing key is 'deleted' and includes the ``removed`` row. All others
    are 'not_found'.
    """
    first_requests_df = aggregate_by_key(requests, key, **{order: F.min(order)})
    matched_df = first_requests_df.join(table, key).select(
        order, struct(*table.columns).alias("removed")
    )
    status = when(isnotnull("removed"), DELETED).otherwise(NOT_FOUND)
    outcomes_df = requests.join(matched_df, order, "left")
    return MutationResult(
        anti_join(table, requests, key),
        outcomes_df.select(order, key, status.alias("status"), "removed"),
    )


def delete_where(table: DataFrame, condition: Column | None = None) -> DataFrame:
    """Delete rows matching ``condition``, or all rows if omitted. Null is treated as false."""
    return (
        table.limit(0)
        if condition is None
        else table.filter(~condition.eqNullSafe(True))
    )


def cascade_delete(
    parent: DataFrame, child: DataFrame, keys: DataFrame, key: str, foreign_key: str
) -> CascadeResult:
    """Delete parent rows together with their child rows.

    Deletes only cascade from existing parents, so orphans of a missing parent are not removed.
    """
    deleted_keys_df = semi_join(parent, keys, key).select(col(key).alias(foreign_key))
    return CascadeResult(
        parent=anti_join(parent, keys, key),
        child=join_lookup(child, deleted_keys_df, foreign_key, "left_anti"),
        removed=join_lookup(child, deleted_keys_df, foreign_key, "left_semi"),
    )
