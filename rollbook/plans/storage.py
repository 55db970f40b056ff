"""Jobs that optimize the storage layout of the keyed tables without changing their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.catalog import Source
from rollbook.sources.runs import Run, commit_once
from rollbook.steps.bookkeeping import union_keyed_tables, get_keyed_tables

DEFAULT_BUCKETS = 16


def store_in_buckets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Store students, groups and values bucketed and sorted by id, for large batches.

    Subsequent updates, deletes and lookups by id shuffle only the requests, and writes preserve
    the bucketing. Choose ``buckets`` so that each bucket is a few hundred megabytes. Returns the
    rows read back from storage.
    """

    def run_job(run: Run) -> None:
        for spec in get_keyed_tables(run.base):
            run.replace(spec, run.read(spec), buckets)

    return union_keyed_tables(
        commit_once(spark, source, target, "store_in_buckets", run_job, buckets=buckets)
    )


def store_in_key_ranges(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store students, groups and values in files range-partitioned by id, for small batches.

    Ordered requests and streams then read and rewrite only the files covering their ids. A rerun
    merges newly added rows into the ranges and leaves the other files unchanged. Returns the rows
    read back from storage.
    """

    def run_job(run: Run) -> None:
        for spec in get_keyed_tables(run.base):
            run.merge_into_ranges(spec)

    return union_keyed_tables(
        commit_once(spark, source, target, "store_in_key_ranges", run_job)
    )
