"""Reconstruct point-in-time table states from a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.times import TimestampLike, time_literal, to_datetime
from rollbook.operators.changes import (
    ORDER_COLUMNS,
    derive_changes,
    to_key_events,
    get_upserted_rows,
    compute_net_patch,
    get_stored_events,
)
from rollbook.operators.grouping import latest_per_key, union_by_name
from rollbook.operators.hot_joins import semi_join_by_key
from rollbook.operators.timeline import Timeline


def is_at_or_before(moment: TimestampLike) -> Column:
    """Return whether a change happened at or before ``moment``."""
    return col("at") <= time_literal(moment)


def restore_as_of(changes: DataFrame, moment: TimestampLike | None = None) -> DataFrame:
    """Rebuild the table from all changes up to and including ``moment``, without validating them.

    An UPDATE acts as an upsert even if its INSERT is missing from the log. See ``replay`` for the
    strict version.
    """
    return get_upserted_rows(
        compute_net_patch(
            changes if moment is None else changes.filter(is_at_or_before(moment))
        )
    )


def trim_log(log: DataFrame, cutoff: TimestampLike, time: str) -> DataFrame:
    """Return the entries whose ``time`` is strictly before ``cutoff``."""
    return log.filter(col(time) < time_literal(cutoff))


def build_snapshots(
    changes: DataFrame, timestamps: Sequence[TimestampLike]
) -> DataFrame:
    """Build a snapshot for each timestamp, tagged with ``snapshot_at``, in one pass over the log.

    Only a key's latest event between consecutive timestamps matters, so the window processes at
    most one row per key and timestamp.
    """
    snapshot_times = sorted({to_datetime(ts) for ts in timestamps})
    start_index = coalesce(
        *[when(is_at_or_before(ts), index) for index, ts in enumerate(snapshot_times)]
    )
    events = to_key_events(
        changes.filter(is_at_or_before(snapshot_times[-1]))
    ).withColumn("first", start_index)
    end_index = lead("first", default=len(snapshot_times)).over(
        Window.partitionBy("id").orderBy("first")
    )
    versions = latest_per_key(events, ["id", "first"], ORDER_COLUMNS).withColumn(
        "replaced", end_index
    )
    valid_times = F.slice(
        array(*map(time_literal, snapshot_times)),
        col("first") + 1,
        col("replaced") - col("first"),
    )
    return get_upserted_rows(versions, explode(valid_times).alias("snapshot_at"))


def _row_as_of(moment: TimestampLike) -> Column:
    return F.max(when(is_at_or_before(moment), struct(*ORDER_COLUMNS, "row")))["row"]


def net_changes(
    changes: DataFrame, since: TimestampLike, until: TimestampLike
) -> DataFrame:
    """Return one change per key whose row at ``until`` differs from its row at ``since``."""
    cutoff = max(to_datetime(since), to_datetime(until))
    events = to_key_events(changes.filter(is_at_or_before(cutoff)))
    row_pairs = events.groupBy("id").agg(
        _row_as_of(since).alias("before"), _row_as_of(until).alias("after")
    )
    return derive_changes(row_pairs)


def build_undo_patch(changes: DataFrame, moment: TimestampLike) -> DataFrame:
    """Build a patch that rolls back keys changed after ``moment``, deleting those absent then."""
    return (
        to_key_events(changes)
        .groupBy("id")
        .agg(_row_as_of(moment).alias("row"), F.max("at").alias("at"))
        .filter(~is_at_or_before(moment))
        .drop("at")
    )


def with_prior_event(events: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Add ``prior (seq, row)``: the key's previous event, falling back to its row in ``table``."""
    timeline = Timeline(events, "id", ORDER_COLUMNS)
    all_events = (
        events
        if table is None
        else union_by_name(events, get_stored_events(table, events))
    )
    return timeline.previous(all_events, prior=struct("seq", "row")).filter(
        isnotnull("seq")
    )


def row_versions(changes: DataFrame) -> DataFrame:
    """Return each row version with the ``end (at, seq)`` of its validity, null if still current."""
    events = to_key_events(changes)
    versions = Timeline(events, "id", ORDER_COLUMNS).following(
        events, end=struct(*ORDER_COLUMNS)
    )
    return versions.filter(isnotnull("row"))


def lookup_as_of(events: DataFrame, probes: DataFrame, time: str = "at") -> DataFrame:
    """Add ``match (seq, row)`` to each probe: the latest event for its ``id`` as of its ``time``.

    This as-of join unions and sorts probes with events instead of joining them, so the cost per id
    scales with the sum of its event and probe counts rather than their product.
    """
    probe_rows = probes.select("id", time, struct(*probes.columns).alias("probe"))
    # Add an arbitrary tiebreaker so probes with the same id and time can also be split into slices.
    probe_rows = probe_rows.withColumn("spread", xxhash64("probe"))
    order_cols = list(dict.fromkeys([time, "is_probe", "seq", "spread"]))

    def union_with_probes(event_rows: DataFrame) -> DataFrame:
        return union_by_name(event_rows, probe_rows).withColumn(
            "is_probe", isnotnull("probe")
        )

    timeline = Timeline(union_with_probes(events), "id", order_cols)
    event = when(~col("is_probe"), struct("seq", "row"))
    matched = timeline.previous(
        union_with_probes(semi_join_by_key(events, probes, "id")), match=event
    )
    return matched.filter("is_probe").select("probe.*", "match")
