"""Per-key aggregations and key filters that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Number of 64-bit words in the key bitmap. Bounds the broadcast size regardless of key count.
BITMAP_WORDS = 2**18


def aggregate_by_key(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a join with a DataFrame that may be skewed on that key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. Returning the key as an aggregate makes the join reshuffle this small side instead of
    reusing the aggregation's partitioning. It also avoids shuffling a bucketed table.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    grouped = rows.groupBy(col(key).alias("_group"))
    return grouped.agg(F.max(key).alias(key), *agg_exprs).drop("_group")


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, using map-side partial aggregation."""
    value_cols = [name for name in rows.columns if name not in (*key_cols, *order_cols)]
    latest = rows.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*")


def semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys``, which may contain duplicates."""
    return rows.join(aggregate_by_key(keys, key), key, "left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` does not occur in ``keys``."""
    return rows.join(aggregate_by_key(keys, key), key, "left_anti").select(
        *rows.columns
    )


def flag_likely_keys(
    rows: DataFrame, keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to mark rows whose ``key`` may occur in ``keys``, without shuffling ``rows``.

    Keys must have the same type in both DataFrames. They are hashed into a fixed-size bitmap (a
    single-hash Bloom filter), so there are no false negatives, but false positives increase as it
    fills. Equal keys get equal flags, and a null key is never flagged.
    """
    bit_index = pmod(xxhash64(key), lit(64 * BITMAP_WORDS))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = isnotnull(key) & getbit("_bits", bit_offset).eqNullSafe(1)
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.withColumn(flag_col, might_contain).drop("_word", "_bits")


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def left_join_nullable_key(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    spread: str,
    extra_condition: Column | bool = True,
) -> DataFrame:
    """Left-join on a frequently null ``key`` while avoiding null-key skew.

    Rows with a null key match nothing and are partitioned by their ``spread`` column instead.
    Matches must also satisfy ``extra_condition``.
    """
    join_key = coalesce(key, col(spread).cast(rows.schema[key].dataType))
    join_condition = (join_key == col("_other")) & isnotnull(key) & extra_condition
    return rows.join(
        other.withColumnRenamed(key, "_other"), join_condition, "left"
    ).drop("_other")
