"""Gapless row numbering without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.types import LongType

from rollbook.functions.search import array_literal
from rollbook.operators.grouping import union_by_name
from rollbook.scratch import materialize

# Number of low-order bits monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """The numbered rows and the next unused number."""

    rows: DataFrame
    next_start: int


def number_rows(
    df: DataFrame,
    output_column: str,
    order: Sequence[str | Column],
    start: int = 1,
    where: Column | None = None,
) -> NumberedRows:
    """Add consecutive row numbers from ``start``, sorted by ``order``, which must not have ties.

    After a distributed sort, rows are numbered within each partition and offset by the cumulative
    partition sizes. The sorted rows are materialized, so a task retry cannot renumber them and the
    result is cheap to reread. Rows that do not match ``where`` get null. ``order`` can be empty if
    the input is already sorted.
    """
    filtered_df = df if where is None else df.filter(where)
    sorted_df = filtered_df.orderBy(*order) if order else filtered_df
    indexed_df = sorted_df.withColumn("_seat", monotonically_increasing_id())
    if where is not None:
        indexed_df = union_by_name(indexed_df, df.filter(~where.eqNullSafe(True)))
    indexed_df = materialize(indexed_df)

    partition_id = shiftright("_seat", _ROW_BITS).cast("int")
    partition_sizes = dict(
        indexed_df.filter(isnotnull("_seat")).groupBy(partition_id).count().collect()
    )
    ordered_sizes = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0) + 1)
    ]
    offsets = list(accumulate(ordered_sizes, initial=start))
    partition_offset = get(array_literal(offsets, LongType()), partition_id)
    row_number = partition_offset + col("_seat") % (1 << _ROW_BITS)
    return NumberedRows(
        indexed_df.withColumn(output_column, row_number).drop("_seat"), offsets[-1]
    )
