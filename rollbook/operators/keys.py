"""Surrogate keys from identity columns and sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    coalesce,
    col,
    first,
    isnull,
    lead,
    lit,
    raise_error,
    row_number,
    struct,
)

from rollbook.operators.numbering import NumberedRows, number_rows
from rollbook.operators.timeline import Timeline
from rollbook.scratch import materialize_counted
from rollbook.session import max_rows_per_task

# Split each task-sized range of ids into this many blocks so they distribute evenly across tasks.
BLOCKS_PER_TASK = 16


def assign_identity(
    df: DataFrame, key: str, order: Sequence[str | Column], start: int = 1
) -> NumberedRows:
    """Emulate an identity column: generate ``key`` if the column is missing.

    Supplied keys are preserved, and a supplied null fails the job.
    """
    if key not in df.columns:
        numbered_df, next_start = number_rows(df, key, order, start)
        return NumberedRows(numbered_df.select(key, *df.columns), next_start)
    null_key_error = raise_error(lit(f"The identity column {key} cannot be null."))
    return NumberedRows(df.withColumn(key, coalesce(key, null_key_error)), start)


def fill_missing_ids(
    df: DataFrame, key: str, order: str, start: int = 1, where: Column | None = None
) -> NumberedRows:
    """Emulate a sequence: assign consecutive values to rows whose ``key`` is null.

    Supplied keys are preserved and do not advance the sequence, so a generated key may collide
    with one. ``where`` restricts which rows are assigned a value.
    """
    needs_id = isnull(key) if where is None else isnull(key) & where
    numbered_df, next_start = number_rows(df, "_drawn", [order], start, needs_id)
    return NumberedRows(
        numbered_df.withColumn(key, coalesce(key, "_drawn")).drop("_drawn"), next_start
    )


def find_used_id_ranges(
    ids: DataFrame, sequence: str, key: str, next_value: str
) -> DataFrame:
    """Find the ranges of consecutive used ids at or above each sequence's next value.

    Returns ``sequence``, ``first_id``, ``last_id`` and ``free_before``, the number of unused ids
    between the next value and the range. That count is constant within a range and differs between
    ranges, so it serves as the gaps-and-islands grouping key.
    """
    upcoming_df = ids.filter(col(key) >= col(next_value)).select(
        sequence, key, next_value
    )
    upcoming_df, row_count = materialize_counted(upcoming_df)
    free_before = col(key) - col("used_before") - col(next_value)
    counted_df = _with_used_before(upcoming_df, row_count, sequence, key).withColumn(
        "free_before", free_before
    )
    if row_count <= max_rows_per_task(ids.sparkSession):
        # Each sequence is already in one partition, where sorting uses less memory than aggregating.
        window = Window.partitionBy(sequence, "free_before").orderBy(key)
        window_columns = {
            "first_id": first(key).over(window),
            "_later": lead(key).over(window),
        }
        range_ends_df = counted_df.withColumns(window_columns).filter(isnull("_later"))
        ranges_df = range_ends_df.withColumn("last_id", col(key))
    else:
        bounds = F.min(key).alias("first_id"), F.max(key).alias("last_id")
        ranges_df = counted_df.groupBy(sequence, "free_before").agg(*bounds)
    return ranges_df.select(sequence, "first_id", "last_id", "free_before")


def _with_used_before(
    ids: DataFrame, row_count: int, sequence: str, key: str
) -> DataFrame:
    """Add ``used_before``, the number of smaller ids in the same sequence.

    ``ids`` is materialized and has ``row_count`` rows. A sequence with many ids is a hot key, and
    slicing it has a high per-row cost. Ids are therefore counted within blocks of consecutive
    values, and the timeline only sums the block sizes. If the ids are few, or too sparse to share
    blocks, they are passed to the timeline directly.
    """
    max_rows = max_rows_per_task(ids.sparkSession)
    block_number = call_function(
        "div", col(key), lit(max(1, max_rows // BLOCKS_PER_TASK))
    )
    block_key = struct(sequence, block_number.alias("_block_no"))
    if (
        row_count <= max_rows
        or 2 * ids.agg(approx_count_distinct(block_key)).first()[0] > row_count
    ):
        return Timeline(ids, sequence, [key], size=row_count).total_before(
            ids, used_before=lit(1)
        )

    bucketed_df = ids.withColumn("_block", block_key).drop(sequence)
    block_sizes_df, block_count = materialize_counted(
        bucketed_df.groupBy("_block").count().select("*", "_block.*")
    )
    timeline = Timeline(block_sizes_df, sequence, ["_block_no"], size=block_count)
    offsets_df = timeline.total_before(block_sizes_df, _offset=col("count"))
    index_in_block = row_number().over(Window.partitionBy("_block").orderBy(key)) - 1
    indexed_df = bucketed_df.withColumn("_place", index_in_block).join(
        offsets_df, "_block"
    )
    return indexed_df.select(
        *ids.columns, (col("_offset") + col("_place")).alias("used_before")
    )
