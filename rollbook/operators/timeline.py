"""Skew-aware running windows that spread a hot key's rows across tasks.

A plain window sorts all rows of a key in a single task. A timeline first samples its input, then
splits keys with too many rows for one task into slices of consecutive rows. Each slice gets its
own window, and a one-row summary of each slice propagates the running value to later slices.
The sample only determines the slice boundaries: results are exact for any boundaries, and without
a hot key the plan is a plain window. The sample and boundaries are DataFrames, so neither is
limited in size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.numbering import number_rows
from rollbook.scratch import materialize
from rollbook.session import max_rows_per_task

# The number of samples per task's worth of rows, and the minimum used to define a slice.
SAMPLES_PER_TASK = 200
MIN_SAMPLES_PER_SLICE = 10

# Children per node in the search tree over a key's boundaries, which assigns rows to slices.
FAN_OUT = 32


class _RunningAggregate(NamedTuple):
    """A running aggregate, defined by a window function, a per-slice aggregate and a merge step."""

    running: Callable[[Column], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _nearest_non_null(
    select_by: Callable[[Column, Column], Column],
) -> _RunningAggregate:
    return _RunningAggregate(
        running=lambda value: last(value, ignorenulls=True),
        of_slice=lambda value, sort_key: select_by(
            value, when(value.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


_RUNNING_SUM = _RunningAggregate(
    running=F.sum,
    of_slice=lambda value, sort_key: F.sum(value),
    combine=lambda slice_sum, offset: zeroifnull(slice_sum) + zeroifnull(offset),
)


class Timeline:
    """Running windows partitioned by ``key`` and sorted by ``order``, ascending with nulls first.

    ``rows`` is only sampled. The methods accept any DataFrame with the key and order columns, so a
    cheap DataFrame can be sampled in place of an expensive one with a similar key distribution.

    A key is split if it would cause a straggler task. With ``balance=False``, it is split only if
    it exceeds ``max_rows_per_task``. Rows that tie in ``order`` always share a slice, so the order
    should end in a tiebreaker column. ``size`` is an optional upper bound on the rows per key;
    sampling is skipped if that many rows fit in one task.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        balance: bool = True,
        size: int | None = None,
    ) -> None:
        self._key = key
        self._order = list(order)
        self._place = struct(*order)
        sort_keys = rows.select(struct(key).alias("key"), self._place.alias("place"))
        fits_in_task = size is not None and size <= max_rows_per_task(rows.sparkSession)
        self._levels = (
            [] if fits_in_task else _build_search_tree(_cuts(sort_keys, balance))
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is split into slices."""
        return bool(self._levels)

    def previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's last non-null value from the preceding rows of the same key."""
        return self._scan(rows, values, _nearest_non_null(max_by), asc)

    def following(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's first non-null value from the following rows of the same key."""
        return self._scan(rows, values, _nearest_non_null(min_by), desc)

    def total_before(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each expression's sum over the preceding rows of the same key, 0 if there are none."""
        totals = self._scan(rows, values, _RUNNING_SUM, asc)
        return totals.withColumns({name: zeroifnull(name) for name in values})

    def with_slice(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number: 0 for an unsplit key, and increasing from 1 for a hot key."""
        rows = rows.withColumn(name, lit(0))
        for stride, nodes in self._levels:
            first_slice = greatest(name, lit(1))
            node_key = struct(
                struct(self._key).alias("key"), first_slice.alias("first")
            )
            child_index = F.size(
                F.filter("_cuts", lambda boundary: boundary <= self._place)
            )
            slice_number = when(
                isnotnull("_cuts"), first_slice + stride * child_index
            ).otherwise(col(name))
            joined = join_lookup(rows.withColumn("_node", node_key), nodes, "_node")
            rows = joined.withColumn(name, slice_number).drop("_node", "_cuts")
        return rows

    def _scan(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        aggregate: _RunningAggregate,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_preceding_window(
            partition_columns: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_columns).orderBy(
                *map(direction, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        def with_running_values(df: DataFrame, *partition_columns: str) -> DataFrame:
            window = build_preceding_window(partition_columns, self._order)
            return df.withColumns(
                {
                    name: aggregate.running(value).over(window)
                    for name, value in values.items()
                }
            )

        if not self.has_hot_keys:
            return with_running_values(rows, self._key)

        sliced = self.with_slice(rows, "_number")
        sliced = sliced.withColumn("_slice", struct(self._key, "_number"))
        slice_aggs = [
            aggregate.of_slice(value, self._place).alias(name)
            for name, value in values.items()
        ]
        summaries = sliced.filter(col("_number") > 0).groupBy("_slice").agg(*slice_aggs)
        preceding_slices = build_preceding_window(
            [f"_slice.{self._key}"], ["_slice._number"]
        )
        prefix_exprs = [
            aggregate.running(col(name)).over(preceding_slices).alias(name)
            for name in values
        ]
        prefix_values = summaries.select(
            "_slice", struct(*prefix_exprs).alias("_carry")
        )
        combined = {
            name: aggregate.combine(col(name), col("_carry")[name]) for name in values
        }
        return (
            with_running_values(sliced, "_slice")
            .join(prefix_values, "_slice", "left")
            .withColumns(combined)
            .drop("_number", "_slice", "_carry")
        )


def _cuts(sort_keys: DataFrame, balance: bool) -> DataFrame | None:
    """Return the ``(key, place)`` start of each slice after a key's first, or None if no key is hot."""
    spark = sort_keys.sparkSession
    fraction = min(1.0, SAMPLES_PER_TASK / max_rows_per_task(spark))
    sample = sort_keys.sample(fraction=fraction, seed=0)
    total_samples, max_key_samples = (
        sample.groupBy("key").count().agg(F.sum("count"), F.max("count")).first()
    )
    samples_per_slice = int(max_rows_per_task(spark) * fraction)
    if balance:
        samples_per_slice = min(
            samples_per_slice,
            (total_samples or 0) // (2 * spark.sparkContext.defaultParallelism),
        )
    samples_per_slice = max(samples_per_slice, MIN_SAMPLES_PER_SLICE)
    if (max_key_samples or 0) <= samples_per_slice:
        return None

    ranked, _ = number_rows(materialize(sample), "rank", ["key", "place"])
    rank_ranges = ranked.groupBy("key").agg(
        (F.min("rank") + samples_per_slice).alias("second"), F.max("rank").alias("last")
    )
    ranks = explode(sequence("second", "last", lit(samples_per_slice))).alias("rank")
    boundary_ranks = rank_ranges.filter(col("second") <= col("last")).select(ranks)
    return ranked.join(boundary_ranks, "rank").drop("rank")


def _build_search_tree(boundaries: DataFrame | None) -> list[tuple[int, DataFrame]]:
    """Return ``(stride, nodes)`` for each tree level, starting at the root.

    The stride is the number of slices between a node's consecutive boundaries.
    """
    if boundaries is None:
        return []
    index = col("index")
    # The window's input is only one row per slice.
    numbered = materialize(
        boundaries.withColumn(
            "index", row_number().over(Window.partitionBy("key").orderBy("place"))
        )
    )
    max_index, stride, levels = numbered.agg(F.max(index)).first()[0] or 0, 1, []
    while stride <= max_index:
        offset = index % (stride * FAN_OUT)
        node_key = struct("key", (index - offset + 1).alias("first")).alias("_node")
        level_boundaries = numbered.filter((index % stride == 0) & (offset > 0))
        levels.append(
            (
                stride,
                level_boundaries.groupBy(node_key).agg(
                    collect_list("place").alias("_cuts")
                ),
            )
        )
        stride *= FAN_OUT
    return [(stride, materialize(nodes)) for stride, nodes in reversed(levels)]
