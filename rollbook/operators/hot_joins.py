"""Many-to-one joins that handle skewed keys by salting.

Adaptive query execution (AQE) splits skewed join partitions only for some plan shapes, so these
joins build the split into the plan. Sampling identifies hot keys that exceed the per-task row
limit. Their rows are distributed across salt buckets, and the matching lookup row is replicated
once per bucket. Sampling affects only partitioning, so results are always exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, LongType

from rollbook.functions.search import array_literal, bucket_index
from rollbook.operators.grouping import left_join_nullable_key, aggregate_by_key
from rollbook.session import fits_broadcast, max_rows_per_task

# Expected number of sampled rows per max_rows_per_task input rows.
SAMPLES_PER_TASK = 200

_SALT_COLUMNS = ("_share", "_copy")


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    table_key: str | None = None,
) -> DataFrame:
    """Join ``df`` on ``key`` to a lookup ``table`` that is unique on ``table_key`` (default ``key``).

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. The result has the columns of ``df``
    followed by the table's non-key columns. A null key matches nothing and is salted like any
    other hot key. The salt is a hash of the row, so it is deterministic across task retries. Exact
    duplicates therefore get the same salt, and any skew they cause is left to AQE.

    A table that Spark will broadcast needs neither a shuffle nor sampling.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of the table's rows.")
    lookup = table.withColumnRenamed(table_key or key, "_one")
    join_condition = col(key) == col("_one")
    if hot_keys := _find_hot_keys(df, {key: (lookup, "_one")}).get(key):
        df = hot_keys.deal(df, key)
        lookup = hot_keys.copy(lookup, "_one")
        join_condition = join_condition & _salt_matches()
    return df.join(lookup, join_condition, how).drop("_one", *_SALT_COLUMNS)


def join_lookups(
    df: DataFrame, tables: Mapping[str, DataFrame], spread: str | None = None
) -> DataFrame:
    """Left-join ``df`` to several lookup tables, sampling once to detect hot keys.

    ``tables`` maps each join key to a table that is unique on it. Rows with a null key are
    partitioned by their ``spread`` column, even if there are too few to count as a hot key.
    """
    hot_keys_by_col = _find_hot_keys(
        df, {key: (table, key) for key, table in tables.items()}
    )
    for key, table in tables.items():
        salt_condition = True
        if hot_keys := hot_keys_by_col.get(key):
            df, table, salt_condition = (
                hot_keys.deal(df, key),
                hot_keys.copy(table, key),
                _salt_matches(),
            )
        df = left_join_nullable_key(df, table, key, spread or key, salt_condition).drop(
            *_SALT_COLUMNS
        )
    return df


def semi_join_by_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys``, handling key skew on either side."""
    return join_lookup(df, aggregate_by_key(keys, key), key, "left_semi")


class _HotKeys(NamedTuple):
    """Salt bucket counts for the hot keys of one join.

    ``shares`` maps the hash of each key, cast to ``kind``, to its count, in ascending hash order.
    """

    kind: DataType
    shares: dict[int, int]

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        return df.withColumn(
            "_share", pmod(xxhash64(struct("*")), self._shares_of(key))
        )

    def copy(self, table: DataFrame, key: str) -> DataFrame:
        return table.withColumn(
            "_copy", explode(sequence(lit(0), self._shares_of(key) - 1))
        )

    def _shares_of(self, key: str) -> Column:
        """Return the number of salt buckets for ``key``, or 1 if it is not a hot key."""
        key_hash = _hash_key(key, self.kind)
        hot_hashes = [*self.shares]
        salt_counts = [*self.shares.values()]
        index = bucket_index(key_hash, hot_hashes, LongType()) - 1
        candidate_hash, salt_count = (
            get(array_literal(x, LongType()), index) for x in (hot_hashes, salt_counts)
        )
        return when(candidate_hash == key_hash, salt_count).otherwise(1)


def _hash_key(key: str, key_type: DataType) -> Column:
    return xxhash64(col(key).cast(key_type))


def _salt_matches() -> Column:
    return col("_share") == col("_copy")


def _find_hot_keys(
    df: DataFrame, joins: Mapping[str, tuple[DataFrame, str]]
) -> dict[str, _HotKeys]:
    """Estimate which keys exceed ``max_rows_per_task`` rows, for each shuffle join that has any.

    ``joins`` maps a join key of ``df`` to a lookup table and its key. The number of keys collected
    is capped at the number of shuffle tasks, as no further key can exceed the average task size.
    """
    shuffle_joins = [
        (key, df.select(key).union(table.select(table_key)).schema[0].dataType)
        for key, (table, table_key) in joins.items()
        if not fits_broadcast(table)
    ]
    if not shuffle_joins:
        return {}

    max_rows = max_rows_per_task(df.sparkSession)
    num_tasks = len(shuffle_joins) * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, SAMPLES_PER_TASK / max_rows)
    key_hashes = array(*[_hash_key(key, key_type) for key, key_type in shuffle_joins])
    sample = df.select(key_hashes.alias("keys")).sample(fraction, seed=0)
    key_counts = sample.select(posexplode("keys")).groupBy("pos", "col").count()
    top_keys = (
        key_counts.filter(col("count") > max_rows * fraction)
        .orderBy(desc("count"))
        .limit(num_tasks)
    )
    hot_keys_by_col: dict[str, _HotKeys] = {}
    for join_index, key_hash, count in sorted(top_keys.collect()):
        key, key_type = shuffle_joins[join_index]
        hot_keys = hot_keys_by_col.setdefault(key, _HotKeys(key_type, {}))
        hot_keys.shares[key_hash] = math.ceil(count / fraction / max_rows)
    return hot_keys_by_col
