"""A common schema for row changes, and operators that apply them to a table.

Log entries, captured changes and requests are normalized to *changes* with these columns:

``at``, ``seq``
    The ordering columns. ``seq`` is unique; ``at`` is null when ordering by ``seq`` alone.
``action``
    INSERT, UPDATE or DELETE.
``old_id``, ``new_id``
    The key that the change removes and the key that it writes; null where not applicable.
``after``
    The after image: a struct of the written row's non-key columns.
``before``
    The before image, if the source provides one.

A change affects up to two keys, so it is split into *events* ``(id, row)``, where a null ``row``
is a tombstone. Events carry full row images, so the latest event per key determines the table's
state, regardless of intermediate key changes. A *patch* holds one event per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rollbook.operators.digests import filter_to_mismatched_ranges
from rollbook.operators.grouping import (
    semi_join,
    anti_join,
    latest_per_key,
    union_by_name,
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
WRITES = (INSERT, UPDATE, DELETE)

ORDER_COLUMNS = ("at", "seq")


def is_action(*actions: str) -> Column:
    """Return whether ``action`` exactly matches one of ``actions``."""
    return col("action").isin(*actions)


def is_key_change() -> Column:
    """Return whether a change modifies the row's key."""
    return col("old_id") != col("new_id")


def is_missing_key() -> Column:
    """Return whether a key required by the change's action is null."""
    missing_old_id = is_action(UPDATE, DELETE) & isnull("old_id")
    return missing_old_id | is_action(INSERT, UPDATE) & isnull("new_id")


def normalize_changes(
    rows: DataFrame,
    *,
    at: str,
    seq: str,
    old_id: str,
    new_id: str,
    **extra_cols: Column,
) -> DataFrame:
    """Convert a feed to the common change schema, nulling keys that an action does not use."""
    return rows.select(
        col(at).alias("at"),
        col(seq).alias("seq"),
        "action",
        when(is_action(UPDATE, DELETE), col(old_id)).alias("old_id"),
        when(is_action(INSERT, UPDATE), col(new_id)).alias("new_id"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def explode_affected_keys(changes: DataFrame) -> DataFrame:
    """Explode each change into one row per affected key, with that key as ``id``."""
    both_keys = array("old_id", "new_id")
    single_key = array(coalesce("old_id", "new_id"))
    affected_key = explode(when(is_key_change(), both_keys).otherwise(single_key))
    return changes.withColumn("id", affected_key).filter(isnotnull("id"))


def to_key_events(changes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one event per change and affected key, retaining ``keep_cols``."""
    row = when(col("id") == col("new_id"), col("after"))
    return explode_affected_keys(changes).select(
        "id", *ORDER_COLUMNS, row.alias("row"), *keep_cols
    )


def compute_net_patch(changes: DataFrame) -> DataFrame:
    """Return the latest event for each affected key."""
    return latest_per_key(to_key_events(changes), ["id"], ORDER_COLUMNS)


def combine_patches(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two patches, with ``later`` taking precedence for keys present in both."""
    combined = later.select("id", "row", lit(1).alias("layer")).unionByName(
        earlier.select("id", "row", lit(0).alias("layer"))
    )
    return latest_per_key(combined, ["id"], ["layer"]).drop("layer")


def table_to_patch(table: DataFrame, key: str = "id") -> DataFrame:
    """Convert a table to a patch with one upsert event per row."""
    payload_cols = [name for name in table.columns if name != key]
    return table.select(col(key).alias("id"), struct(*payload_cols).alias("row"))


def get_upserted_rows(
    patch: DataFrame, *extra_cols: str | Column, key: str = "id"
) -> DataFrame:
    """Return the rows that a patch upserts, flattened into top-level columns."""
    return patch.filter(isnotnull("row")).select(
        col("id").alias(key), "row.*", *extra_cols
    )


def apply_patch(
    table: DataFrame, patch: DataFrame, *extra_cols: str | Column, key: str = "id"
) -> DataFrame:
    """Apply a patch to a table. The patch's ``extra_cols`` are null on unaffected rows.

    Unlike an outer join, this does not shuffle the table when the patch is small.
    """
    unaffected = table.join(patch.select(col("id").alias(key)), key, "left_anti")
    return union_by_name(
        unaffected.select(*table.columns),
        get_upserted_rows(patch, *extra_cols, key=key),
    )


def derive_changes(row_pairs: DataFrame) -> DataFrame:
    """Convert ``(id, before, after)`` rows to unordered changes, dropping unchanged rows."""
    action = (
        when(isnull("before"), INSERT).when(isnull("after"), DELETE).otherwise(UPDATE)
    )
    return row_pairs.filter(~col("before").eqNullSafe(col("after"))).select(
        action.alias("action"),
        when(isnotnull("before"), col("id")).alias("old_id"),
        when(isnotnull("after"), col("id")).alias("new_id"),
        "before",
        "after",
    )


def compare_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Compute the changes between two table snapshots using a full outer join."""
    before_images = table_to_patch(before, key).withColumnRenamed("row", "before")
    after_images = table_to_patch(after, key).withColumnRenamed("row", "after")
    return derive_changes(before_images.join(after_images, "id", "full"))


def capture_changes(
    before: DataFrame,
    after: DataFrame,
    key: str = "id",
    key_changes: DataFrame | None = None,
) -> DataFrame:
    """Compute the changes that transform one table snapshot into another.

    A row whose key changed appears as a DELETE and an INSERT, unless ``key_changes`` pairs the
    two. No two changes affect the same key, so they can be replayed in any order.

    Only key ranges with mismatched digests are joined, so shuffle size scales with the changes,
    but both snapshots are scanned twice. If most ranges differ, ``compare_rows`` is a cheaper way
    to get the same result.
    """
    changes = compare_rows(*filter_to_mismatched_ranges(before, after, key), key)
    return changes if key_changes is None else pair_key_changes(changes, key_changes)


def pair_key_changes(changes: DataFrame, key_changes: DataFrame) -> DataFrame:
    """Merge DELETE/INSERT pairs into UPDATEs using a one-to-one ``(old_id, new_id)`` mapping."""
    key_updates = (
        key_changes.select(lit(UPDATE).alias("action"), "old_id", "new_id")
        .join(changes.filter(is_action(DELETE)).select("old_id", "before"), "old_id")
        .join(changes.filter(is_action(INSERT)).select("new_id", "after"), "new_id")
    )
    paired_ids = key_updates.select(explode(array("old_id", "new_id")).alias("id"))
    keyed_changes = changes.withColumn("id", coalesce("old_id", "new_id"))
    return (
        anti_join(keyed_changes, paired_ids, "id").drop("id").unionByName(key_updates)
    )


def get_stored_events(
    table: DataFrame, events: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the stored rows for the keys in ``events``. They lack ordering, so they sort first."""
    return semi_join(table_to_patch(table, key), events, "id")
