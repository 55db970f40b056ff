"""Track row lineage across key changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.changes import ORDER_COLUMNS, is_key_change, to_key_events
from rollbook.operators.components import connected_components
from rollbook.operators.grouping import aggregate_by_key
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize


def cluster_linked_keys(changes: DataFrame) -> DataFrame:
    """Return ``(id, cluster_id, cluster_size)`` for keys connected by key changes.

    A cluster's id is its smallest key. The direction and order of changes are ignored.
    """
    components_df = connected_components(changes.select("old_id", "new_id"))
    clusters_df = aggregate_by_key(
        components_df, "component", cluster_id=F.min("node"), cluster_size=count("*")
    )
    return components_df.join(clusters_df, "component").select(
        col("node").alias("id"), "cluster_id", "cluster_size"
    )


def trace_lineage(changes: DataFrame) -> DataFrame:
    """Trace every change that writes a row back to the change that created that row.

    Returns ``(seq, id, first_seq, first_id, key_changes)``. A *key lifetime* (``stay``) is the
    period during which a row has one key, identified by the ``seq`` that started it. A window per
    key assigns changes to lifetimes, so only key changes need linking, regardless of how often rows
    are updated.
    """
    events_df = materialize(_with_key_lifetimes(changes))
    key_changes_df = events_df.filter(~col("sets") & col("moves") & isnotnull("stay"))
    origins_df = _find_chain_origins(key_changes_df)
    return (
        events_df.filter("sets")
        .join(origins_df, "stay", "left")
        .select(
            "seq",
            "id",
            coalesce("origin.stay", "stay").alias("first_seq"),
            coalesce("origin.id", "id").alias("first_id"),
            zeroifnull("key_changes").alias("key_changes"),
        )
    )


def _with_key_lifetimes(changes: DataFrame) -> DataFrame:
    """Return key events with their lifetime id ``stay``, null if they only clear a missing row."""
    events_df = to_key_events(changes, "old_id", "new_id").select(
        "id",
        *ORDER_COLUMNS,
        col("id").eqNullSafe(col("new_id")).alias("sets"),
        col("id").eqNullSafe(col("old_id")).alias("clears"),
        is_key_change().alias("moves"),
    )
    timeline = Timeline(events_df, "id", ORDER_COLUMNS)
    clears_existing_row = col("clears") & coalesce("held", lit(False))
    start_seq = when(col("sets") & ~clears_existing_row, col("seq"))
    events_df = timeline.previous(
        timeline.previous(events_df, held=col("sets")), begun=start_seq
    )
    lifetime_id = when(clears_existing_row, col("begun")).otherwise(start_seq)
    return events_df.select(
        "id", *ORDER_COLUMNS, "sets", "moves", lifetime_id.alias("stay")
    )


def _find_chain_origins(key_changes: DataFrame) -> DataFrame:
    """Return the chain ``origin`` and chain position of each lifetime started by a key change."""
    chains_df = connected_components(key_changes.select("stay", "seq")).toDF(
        "seq", "chain"
    )
    linked_df = materialize(key_changes.join(chains_df, "seq"))
    timeline = Timeline(linked_df, "chain", ORDER_COLUMNS)
    chain_start = when(col("earlier") == 0, struct("stay", "id"))
    traced_df = timeline.previous(
        timeline.total_before(linked_df, earlier=lit(1)), origin=chain_start
    )
    return traced_df.select(
        col("seq").alias("stay"),
        coalesce("origin", chain_start).alias("origin"),
        (col("earlier") + 1).alias("key_changes"),
    )
