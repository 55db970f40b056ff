"""Find where two table snapshots differ without shuffling their rows.

Each key range is summarized by a digest: the XOR of its rows' 128-bit hashes. Digests are partially
aggregated before the shuffle, so comparing two tables costs two scans regardless of row order.
The probability of missing a changed range is about 2 ** -128.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from rollbook.operators.key_cover import has_integer_key

RANGE_BITS = 8
# Ranges are assigned to digests modulo this value, which bounds the broadcast size.
MAX_DIGESTS = 1 << 20

_SEEDS = (1, 2)


def find_mismatched_partitions(
    before: DataFrame, after: DataFrame, part: Column
) -> DataFrame:
    """Return ``(part, rows_before, rows_after)`` for each value of ``part`` whose rows differ.

    Neither table may contain duplicate rows; a unique key guarantees this.
    """
    snapshots = [
        df.select(struct(*before.columns).alias("row"), part.alias("part"), lit(is_old))
        for df, is_old in ((before, True), (after, False))
    ]
    combined = snapshots[0].union(snapshots[1]).toDF("row", "part", "is_old")
    fields = _hashed_fields(combined.schema["row"].dataType)
    digest_halves = [bit_xor(xxhash64(lit(seed), *fields)) for seed in _SEEDS]
    digests = combined.groupBy("part").agg(
        count_if("is_old").alias("rows_before"),
        count_if(~col("is_old")).alias("rows_after"),
        ((digest_halves[0] != 0) | (digest_halves[1] != 0)).alias("differs"),
    )
    return digests.filter("differs").drop("differs")


def find_mismatched_ranges(
    before: DataFrame, after: DataFrame, key: str, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Return ``(first, last, rows_before, rows_after)`` for each integer key range that differs."""
    range_start = shiftleft(shiftright(col(key).cast("bigint"), range_bits), range_bits)
    return find_mismatched_partitions(before, after, range_start).select(
        col("part").alias("first"),
        (col("part") + ((1 << range_bits) - 1)).alias("last"),
        "rows_before",
        "rows_after",
    )


def filter_to_mismatched_ranges(
    before: DataFrame, after: DataFrame, key: str, range_bits: int = RANGE_BITS
) -> list[DataFrame]:
    """Filter both tables to key ranges with mismatched digests. Non-integer keys are hashed."""
    integer_key = col(key) if has_integer_key(before, key) else xxhash64(key)
    bucket = pmod(shiftright(integer_key.cast("bigint"), range_bits), lit(MAX_DIGESTS))
    mismatched_buckets = find_mismatched_partitions(before, after, bucket).select(
        col("part").alias("_unequal")
    )
    return [
        df.join(broadcast(mismatched_buckets), bucket == col("_unequal"), "left_semi")
        for df in (before, after)
    ]


def _hashed_fields(schema: StructType) -> list[Column]:
    """Return each field along with a null marker, because Spark's hash functions skip nulls."""
    fields = []
    for field in schema:
        value = col("row")[field.name]
        null_marker = (
            value.isNull()
            if isinstance(field.dataType, AtomicType)
            else value.cast("string")
        )
        fields += [null_marker, value]
    return fields
