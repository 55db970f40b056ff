"""Approximate aggregates using mergeable sketches, which shuffle kilobytes per task instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from rollbook.functions.search import array_literal

# A frequent-items sketch of this size has a count error below 0.03% of the rows.
TRACKED_ITEMS = 10_000
# Sketches are merged in two stages, so that no single task has to merge all of them.
MERGE_GROUPS = 256
# 2**15 HyperLogLog buckets give a standard error of about 0.6%.
HLL_PRECISION = 15
# A quantile sketch with this accuracy has a rank error of at most 0.01% of the rows.
QUANTILE_ACCURACY = 10_000
_TIE_STEPS = 2_000


def approx_frequent_values(
    df: DataFrame, min_support: float, **exprs: Column
) -> DataFrame:
    """Return ``(kind, value, count)`` for values estimated to occur in at least ``min_support`` of rows.

    Each keyword argument is an expression to count; all are counted in one scan. Counts are never
    underestimated, so there are no false negatives. Nulls are not reported.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = max(TRACKED_ITEMS, 4 * top_k)
    values = df.select(
        (spark_partition_id() % MERGE_GROUPS).alias("_merge"),
        *[expr.alias(name) for name, expr in exprs.items()],
    )

    def apply_to_columns(function_name: str, size: int) -> list[Column]:
        return [
            call_function(function_name, col(name), lit(size)).alias(name)
            for name in exprs
        ]

    partial_sketches = values.groupBy("_merge").agg(
        count("*").alias("_rows"),
        *apply_to_columns("approx_top_k_accumulate", max_items_tracked),
    )
    # Group by a constant: Spark cannot combine zero sketches, as a global aggregate would on empty input.
    merged_sketches = partial_sketches.groupBy(lit(True)).agg(
        F.sum("_rows").alias("_rows"),
        *apply_to_columns("approx_top_k_combine", max_items_tracked),
    )
    return (
        merged_sketches.select(
            "_rows", *apply_to_columns("approx_top_k_estimate", top_k)
        )
        .unpivot("_rows", list(exprs), "kind", "_top")
        .select("_rows", "kind", inline("_top"))
        .filter(isnotnull("item") & (col("count") >= col("_rows") * min_support))
        .select("kind", col("item").alias("value"), "count")
    )


def approx_distinct_by_day(
    df: DataFrame, day_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return each day's row count (``rows``) and approximate distinct counts across ``columns``.

    ``that_day`` covers that day alone, and ``since`` covers that day and all later ones.
    """
    sketches = [hll_sketch_agg(column, HLL_PRECISION) for column in columns]
    merged_sketch = sketches[0]
    for sketch in sketches[1:]:
        merged_sketch = hll_union(merged_sketch, sketch)
    daily = df.groupBy(day_column).agg(
        count("*").alias("rows"), merged_sketch.alias("sketch")
    )
    # The window is unpartitioned, but its input is only one sketch per calendar day.
    since_window = Window.orderBy(desc(day_column)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.select(
        day_column,
        "rows",
        hll_sketch_estimate("sketch").alias("that_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(since_window)).alias("since"),
    )


def approx_decimal_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of a decimal column, returning values that occur in the data.

    Spark's sketch uses doubles, which lose precision on large decimals. The first pass estimates
    each percentile as a double. The second selects among the decimals that cast to that double by
    sketching their offsets from it, which are small enough to be exact.
    """
    decimal_value = col(column)
    decimal_type = df.schema[column].dataType
    df = df.select(column, decimal_value.cast("double").alias("_rough"))
    double_value = col("_rough")
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = df.agg(
        percentile_approx(double_value, quantiles, QUANTILE_ACCURACY)
    ).first()[0]
    tie_quantiles = array_literal(
        [step / _TIE_STEPS for step in range(_TIE_STEPS + 1)], DoubleType()
    )

    def refine_estimate(percentile: int, estimate: float) -> Column:
        base = lit(Decimal(f"{estimate:.{decimal_type.scale}f}")).cast(decimal_type)
        is_tied = double_value == estimate
        offsets = percentile_approx(
            when(is_tied, (decimal_value - base).cast("double")),
            tie_quantiles,
            QUANTILE_ACCURACY,
        )
        rank_in_ties = count(decimal_value) * percentile / 100 - count_if(
            double_value < estimate
        )
        step = F.round(try_divide(rank_in_ties, count_if(is_tied)) * _TIE_STEPS)
        step = greatest(lit(0), least(step, lit(_TIE_STEPS)))
        offset = get(offsets, step.cast("int"))
        value = (base + offset.cast(decimal_type)).cast(decimal_type)
        return struct(lit(percentile).alias("percentile"), value.alias(column))

    percentile_exprs = map(
        refine_estimate, percentiles, estimates or [0.0] * len(percentiles)
    )
    result = df.agg(array(*percentile_exprs).alias("picks")).select(inline("picks"))
    return result.filter(decimal_value.isNotNull())
