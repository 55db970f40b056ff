"""Range join between intervals and events, with cost proportional to the output size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    xxhash64,
)

from rollbook.operators.grouping import semi_join, union_by_name
from rollbook.operators.numbering import number_rows
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize


def join_events_in_intervals(intervals: DataFrame, events: DataFrame) -> DataFrame:
    """Join each interval to the events on its ``track`` whose ``tick`` is strictly inside it.

    Intervals are bounded by ``since`` and ``until``; their remaining columns must identify them
    uniquely. A plain join would pair every interval and event of a hot track before filtering by
    tick. Instead, this numbers the events, finds the first and last event number within each
    interval, and equi-joins on the numbers in that range.
    """
    numbered_df, _ = number_rows(events, "_event", ["track", "tick"])
    id_columns = [
        name for name in intervals.columns if name not in ("track", "since", "until")
    ]
    # Bounds are exclusive: on the same tick, interval ends sort before events and starts after.
    bounds = [
        struct(col(name).alias("tick"), lit(side).alias("_side"))
        for name, side in (("until", -1), ("since", 1))
    ]
    bounds_df = semi_join(
        intervals.filter(col("since") < col("until")), numbered_df, "track"
    ).select("track", inline(array(*bounds)), struct(*id_columns).alias("_span"))
    event_ticks_df = numbered_df.select(
        "track", "tick", lit(0).alias("_side"), "_event"
    )
    df = materialize(
        union_by_name(event_ticks_df, bounds_df).withColumn(
            "_spread", xxhash64("_span")
        )
    )

    timeline = Timeline(df, "track", ["tick", "_side", "_spread"])
    df = timeline.following(
        timeline.previous(df, last=col("_event")), first=col("_event")
    )
    return (
        df.filter(col("_side") != 0)
        .groupBy("_span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .filter(col("first") <= col("last"))
        .select("_span.*", explode(sequence("first", "last")).alias("_event"))
        .join(numbered_df, "_event")
        .drop("_event")
    )
