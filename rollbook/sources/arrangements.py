"""Parquet file layouts that minimize I/O for queries on a few keys or a short time range.

Bloom filters
    Skip row groups that do not contain a key, regardless of sort order.
Bucketing
    Spark's ``bucketBy`` and ``sortBy``. A join on the key does not shuffle the table.
Key ranges
    Sorted files with non-overlapping keys. Each key maps to one file, which can be rewritten
    independently.
Epoch seconds
    Spark cannot skip data on a TIMESTAMP_NTZ filter, but can on the same time as a sorted integer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from os.path import commonprefix
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, xxhash64
from pyspark.sql.types import LongType

from rollbook.functions.search import bucket_index
from rollbook.functions.text import quote_string
from rollbook.sources import files
from rollbook.spec import TableSpec

# Storage-only columns: a row's timestamp in epoch seconds, and the hash of its unique name.
SECOND_COLUMN = "log_second"
NAME_HASH_COLUMN = "name_hash"

# A filter of at most 2 MB keeps the false positive rate near 0.1% for a row group of this size.
# Parquet picks the smallest candidate size that meets that rate; each is half the previous one.
_BLOOM_OPTIONS = {
    "parquet.block.row.count.limit": "1000000",
    "parquet.bloom.filter.max.bytes": str(2 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
}
_BLOOM_COLUMN_OPTIONS = {"enabled": "true", "fpp": "0.001", "candidates.number": "11"}


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return writer options that add a Bloom filter on each of ``columns`` to every row group."""
    return _BLOOM_OPTIONS | {
        f"parquet.bloom.filter.{option}#{column}": value
        for column in columns
        for option, value in _BLOOM_COLUMN_OPTIONS.items()
    }


def name_hash(spec: TableSpec) -> Column:
    """Return a case-insensitive hash of the unique name column, used as an integer lookup key."""
    return xxhash64(lower(spec.unique_name)).alias(NAME_HASH_COLUMN)


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one sorted file per bucket of ``key``, to a folder that must not exist yet."""
    if files.exists(df.sparkSession, path):
        raise FileExistsError(f"{path} already exists.")
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    with _temp_external_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            "parquet",
            "errorifexists",
            path=path,
            **bloom_filter_options(key),
        )


def scan_buckets(
    spark: SparkSession, spec: TableSpec, paths: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read folders written by ``write_buckets`` as a single bucketed table.

    A table has only one location, so the paths are combined into a glob. A glob cannot span file
    systems, so folders on different ones are read without bucketing metadata.
    """
    unbucketed = spark.read.schema(spec.schema).parquet(*paths)
    if len({urlsplit(path)[:2] for path in paths}) > 1:
        return unbucketed
    base_path = commonprefix(paths).rpartition("/")[0]
    relative_paths = [path[len(base_path) + 1 :].replace(",", "\\,") for path in paths]
    location = quote_string(f"{base_path}/{{{','.join(relative_paths)}}}")
    with _temp_external_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({spec.schema}) USING parquet
                CLUSTERED BY (`{spec.key}`) SORTED BY (`{spec.key}`) INTO {num_buckets} BUCKETS
                LOCATION {location}""")
        return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, which Spark needs for bucketing.

    The table is dropped on exit, but its data files are kept.
    """
    table_name = f"rollbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_ranges(
    df: DataFrame, path: str, spec: TableSpec, between: Sequence[int] = ()
) -> dict[str, int]:
    """Write sorted, range-partitioned files and return the minimum key of each.

    ``between`` lists ascending boundary keys that no file may span, so the new files fit between
    existing ones that start at those keys. ``spark.sql.files.maxRecordsPerFile`` limits file size.
    """
    columns = [*spec.columns]
    bloom_columns = [spec.key]
    if spec.unique_name:
        columns.append(name_hash(spec))
        bloom_columns.append(NAME_HASH_COLUMN)
    range_index = bucket_index(col(spec.key), between, LongType()).alias("gap")
    partitioned = df.repartitionByRange(spec.key).select(*columns, range_index)
    writer = partitioned.sortWithinPartitions("gap", spec.key).write
    writer.options(**bloom_filter_options(*bloom_columns)).parquet(
        path, partitionBy="gap"
    )

    written = df.sparkSession.read.schema(f"`{spec.key}` bigint, gap int").parquet(path)
    min_keys = (
        written.groupBy("gap", "_metadata.file_name").agg(F.min(spec.key)).collect()
    )
    return {
        f"{path}/gap={range_index}/{file_name}": min_key
        for range_index, file_name, min_key in min_keys
    }
