"""Filters, lookups and conditional counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit

from rollbook.functions.numbers import is_even, majority_parity
from rollbook.operators.hot_joins import join_lookup
from rollbook.operators.key_cover import prune_by_keys


def filter_rows(
    df: DataFrame, condition: Column, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` from the rows matching ``condition``; a null condition does not match."""
    return df.filter(condition).select(*(columns or df.columns))


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Left join ``keys`` to ``table`` and add a ``found`` flag for rows that matched.

    The keys are pushed down to the table scan, so a small lookup reads only matching row groups.
    """
    joined = join_lookup(
        keys, prune_by_keys(table, keys, key).withColumn("found", lit(True)), key
    )
    value_columns = [name for name in table.columns if name != key]
    return joined.select(
        *keys.columns, isnotnull("found").alias("found"), *value_columns
    )


def count_where(
    df: DataFrame, conditions: Mapping[str, Column], by: Column | None = None
) -> DataFrame:
    """Count the rows matching each named condition in one scan, optionally grouped on ``by``."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.agg(*counts) if by is None else df.groupBy(by).agg(*counts)


def parity_balance(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``even_count``, ``odd_count`` and their ``verdict``, ignoring nulls."""
    even = is_even(col(column))
    counts = count_where(df, {"even_count": even, "odd_count": ~even})
    return counts.withColumn(
        "verdict", majority_parity(col("even_count"), col("odd_count"))
    )
