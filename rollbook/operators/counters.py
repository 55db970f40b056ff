"""Maintain a denormalized child count on each parent row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)


def recount_children(
    parent: DataFrame, child: DataFrame, key: str, foreign_key: str, count_col: str
) -> DataFrame:
    """Set ``count_col`` to each parent's number of children, or 0 if it has none."""
    child_counts = child.groupBy(col(foreign_key).alias(key)).agg(
        count("*").alias("_children")
    )
    with_counts = parent.join(child_counts, key, "left").select(
        *parent.columns, "_children"
    )
    return with_counts.withColumn(count_col, zeroifnull("_children")).drop("_children")


def to_membership_deltas(
    changes: DataFrame, old_parent_col: str, new_parent_col: str, *keep_cols: str
) -> DataFrame:
    """Explode changes into ``(parent_id, step)`` deltas: -1 for the old parent, +1 for the new.

    The old parent is null for an inserted child, and the new parent is null for a deleted one. A
    child whose parent is unchanged produces no delta.
    """
    deltas = array(
        struct(col(old_parent_col).alias("parent_id"), lit(-1).alias("step")),
        struct(col(new_parent_col).alias("parent_id"), lit(1).alias("step")),
    )
    parent_changes = changes.filter(
        ~col(old_parent_col).eqNullSafe(col(new_parent_col))
    )
    return parent_changes.select(inline(deltas), *keep_cols).filter(
        isnotnull("parent_id")
    )


def adjust_child_counts(
    parent: DataFrame,
    changes: DataFrame,
    key: str,
    count_col: str,
    old_parent_col: str,
    new_parent_col: str,
    **conditions: Column,
) -> DataFrame:
    """Update ``count_col`` incrementally from ``changes``, without reading the child table.

    Adds the net delta as ``change``, plus one column per entry in ``conditions`` with the subtotal
    of the matching changes. Deltas for unknown parents are ignored, but the other side of such a
    change is still counted.
    """
    conditions = {"change": lit(True), **conditions}
    deltas = to_membership_deltas(
        changes.withColumns(conditions), old_parent_col, new_parent_col, *conditions
    )
    totals = deltas.groupBy(col("parent_id").alias(key)).agg(
        *[F.sum(when(col(name), col("step"))).alias(name) for name in conditions]
    )
    with_totals = parent.join(totals, key, "left").select(
        *parent.columns, *[zeroifnull(name).alias(name) for name in conditions]
    )
    return with_totals.withColumn(count_col, col(count_col) + col("change"))
