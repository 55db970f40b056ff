"""Commit all outputs of a job as one new version, exactly once.

Jobs never modify or delete existing files. Each attempt writes to its own directories under the
target, and the manifest, written last, commits them atomically. An interrupted job therefore has
no visible effect and is safe to retry, and rerunning a committed job is a no-op.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rollbook.functions.times import epoch_second
from rollbook.operators.changes import apply_patch, table_to_patch, combine_patches
from rollbook.operators.key_cover import build_key_cover, has_integer_key
from rollbook.scratch import new_scratch_path, materialize, scratch_space
from rollbook.session import max_rows_per_task
from rollbook.sources import files
from rollbook.sources.arrangements import (
    SECOND_COLUMN,
    bloom_filter_options,
    write_buckets,
    write_ranges,
)
from rollbook.sources.catalog import (
    DAY_COLUMN,
    MANIFEST,
    Catalog,
    Layout,
    Source,
    scan_patch,
    scan_table,
)
from rollbook.spec import TableSpec
from rollbook.tables import STORED_TABLES

CONCURRENT_WRITES = 6
MAX_PATCHED_BATCHES = 16
# Streaming jobs compact reports in tiers, merging this many parts into one at each tier.
REPORT_FAN_IN = 16
# Even a small dataset can span hundreds of days, and opening that many files sequentially is slow.
DAY_WRITERS = 8

logger = logging.getLogger(__name__)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    key: str | None = None,
    buckets: int | None = None,
) -> None:
    """Write Parquet to a directory that must not exist yet.

    Bloom filters are enabled on ``key``. The output can be partitioned by ``partition_by`` or
    bucketed by ``key`` into ``buckets`` sorted buckets, but not both.
    """
    if not buckets:
        writer = rows.write.options(**bloom_filter_options(key)) if key else rows.write
        writer.parquet(path, mode="errorifexists", partitionBy=partition_by)
    elif key and not partition_by:
        write_buckets(rows, path, key, buckets)
    else:
        raise ValueError("Buckets need a key, and cannot be combined with subfolders.")


def repartition_by_day(rows: DataFrame, spec: TableSpec, size: int) -> DataFrame:
    """Repartition by day so that tasks do not each write a file to every day partition.

    ``size`` is an upper bound on the row count. Large inputs are range-partitioned by timestamp,
    which also spreads a skewed day across many tasks.
    """
    if size <= max_rows_per_task(rows.sparkSession):
        return rows.repartition(DAY_WRITERS, col(spec.dated_by).cast("date"))
    return rows.repartitionByRange(spec.dated_by, spec.key)


class Run:
    """A single job attempt. It reads from the ``base`` snapshot and never sees its own changes.

    Writes start immediately and run concurrently. An ``incremental`` run is one micro-batch of a
    stream and patches tables instead of rewriting them. After the first batch, ``continues`` is
    set and the run inherits the previous batch's reports and ``notes``.
    """

    def __init__(
        self, base: Catalog, target: str, incremental: bool, continues: bool
    ) -> None:
        self.spark = base.spark
        self.incremental = incremental
        self._target = target
        self._attempt = uuid.uuid4().hex[:12]
        self._pool = ThreadPoolExecutor(CONCURRENT_WRITES)
        self._writes: dict[str, Future] = {}
        self._tables: dict[str, Layout] = {}
        self._reports: dict[str, Any] = {}
        self._folders: dict[str, str] = {}
        self._looked_up: set[str] = set()
        self.build_on(base, continues)

    def build_on(self, base: Catalog, continues: bool) -> None:
        """Rebase the run onto ``base``, retaining only the reports it has already written to."""
        self.base = base
        self.continues = continues
        previous = base.manifest if continues else {}
        self.notes: dict[str, Any] = dict(previous.get("notes", {}))
        self._inherited = [
            *(spec.name for spec in STORED_TABLES),
            *previous.get("tables", {}),
        ]
        started = {
            name: report
            for name, report in self._reports.items()
            if name in self._writes
        }
        self._reports = previous.get("reports", {}) | started

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table as it was before this run."""
        return self.base.read(spec)

    def look_up(self, spec: TableSpec, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys``. Incremental runs prune most other rows.

        A stream that looks up a table range-partitions it by key the first time it modifies it.
        """
        if not self.incremental:
            return self.read(spec)
        self._looked_up.add(spec.name)
        return self.base.read_keys(spec, keys)

    def replace(
        self, spec: TableSpec, rows: DataFrame, buckets: int | None = None
    ) -> None:
        """Replace the table with ``rows``, keeping its bucket count unless ``buckets`` is given.

        Columns outside the table's schema are written too. Table reads ignore them, while a report
        of the same name exposes them, which avoids writing large tables twice.
        """
        if missing := set(spec.columns) - set(rows.columns):
            raise ValueError(f"The rows for {spec.name} lack {sorted(missing)}.")
        buckets = buckets or self._layout(spec).buckets
        self._tables[spec.name] = Layout({self._path(spec.name): None}, buckets=buckets)
        self._reports.pop(spec.name, None)
        self.report(spec.name, rows, key=spec.key, buckets=buckets)

    def append(self, spec: TableSpec, rows: DataFrame, **maxima: object) -> None:
        """Append rows with new keys without rewriting the table.

        Dated rows are partitioned by day, so they should be sorted by time or repartitioned by day.
        ``maxima`` records maximum column values, saving later runs a full table scan.
        """
        layout = self._layout(spec)
        rows = rows.select(*spec.columns)
        if layout.patch or spec.name in self._looked_up:
            self.merge(spec, table_to_patch(rows, spec.key))
        else:
            new_layout = layout.but(
                maxima={name: str(value) for name, value in maxima.items()}
            )
            self._add_parts(spec, new_layout, rows, by_day=spec.dated_by is not None)

    def merge(self, spec: TableSpec, patch: DataFrame) -> None:
        """Merge the upserts and deletes in ``patch`` into the table.

        Incremental runs accumulate changes in the table's patch and compact it periodically, into
        key ranges unless the table is bucketed.
        """
        layout = self._layout(spec)
        supports_ranges = has_integer_key(patch, "id") and not layout.buckets
        needs_ranges = (
            supports_ranges and spec.name in self._looked_up and layout.unranged
        )
        if (
            self.incremental
            and layout.patched_batches < MAX_PATCHED_BATCHES
            and not needs_ranges
        ):
            path = self._path(spec.name)
            batch_count = layout.patched_batches + 1
            self._tables[spec.name] = layout.but(
                patch=path, patched_batches=batch_count, maxima={}
            )
            self._reports.pop(spec.name, None)
            self._start(spec.name, partial(write_table, self._pending(spec, patch)))
        elif supports_ranges and (self.incremental or layout.first_keys):
            self.merge_into_ranges(spec, patch)
        else:
            self.replace(
                spec, apply_patch(self.base.read_or_empty(spec), patch, key=spec.key)
            )

    def merge_into_ranges(
        self, spec: TableSpec, patch: DataFrame | None = None
    ) -> None:
        """Compact the whole table into key ranges, rewriting only the affected ranges."""
        layout = self._layout(spec)
        if patch is None:
            patch = table_to_patch(scan_table(self.spark, spec), spec.key)
        patch, affected = materialize(self._pending(spec, patch)), []
        if layout.first_keys:
            unranged_df = scan_table(self.spark, spec, *layout.unranged).select(
                spec.key
            )
            affected = layout.ranges_of(
                build_key_cover(patch.select("id").union(unranged_df), "id")
            )
        retained = {
            path: layout.first_keys[path]
            for path in layout.first_keys.keys() - affected
        }
        existing_df = scan_table(self.spark, spec, *affected, *layout.unranged)
        rows = apply_patch(existing_df, patch, key=spec.key)

        def write(path: str) -> None:
            first_keys = retained | write_ranges(
                rows, path, spec, between=sorted(retained.values())
            )
            self._tables[spec.name] = Layout(
                dict.fromkeys(first_keys), first_keys=first_keys
            )

        self._reports.pop(spec.name, None)
        self._start(spec.name, write)

    def rewrite_days(
        self,
        spec: TableSpec,
        change: Callable[[DataFrame], DataFrame],
        first: date | None = None,
        last: date | None = None,
        by_day: bool = False,
    ) -> None:
        """Apply ``change`` to the parts that may overlap the date range, leaving the rest as is.

        The output is partitioned by day if ``by_day`` is set or the affected parts already were.
        """
        layout = self.base.layout(spec)
        affected = set(layout.paths(first, last))
        retained = {
            path: day for path, day in layout.parts.items() if path not in affected
        }
        by_day = by_day or all(layout.parts[path] for path in affected)
        rows = self.base.read(spec, first, last)
        result_df = (
            repartition_by_day(change(rows), spec, rows.count())
            if by_day
            else change(rows)
        )
        self._add_parts(spec, Layout(retained), result_df, by_day)

    def report(self, name: str, rows: DataFrame, **write_options: Any) -> None:
        """Write a report, an output that describes this run and is not inherited by later jobs.

        ``write_options`` are forwarded to ``write_table``.
        """
        previous = self._reports.get(name, {})
        batches = previous.get("batches", 0)
        paths = self._merge_parts(name, rows.schema, previous.get("paths", []), batches)
        self._reports[name] = {
            "schema": rows.schema.jsonValue(),
            "paths": [*paths, self._path(name)],
            "batches": batches + 1,
        }
        self._start(name, partial(write_table, rows, **write_options))

    def written(self, name: str) -> DataFrame:
        """Wait for a report or replaced table to be written, then read it back."""
        schema = StructType.fromJson(self._reports[name]["schema"])
        return self.spark.read.schema(schema).parquet(self.completed(name))

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report and read it back from storage."""
        self.report(name, rows)
        return self.written(name)

    def export(self, name: str, lines: DataFrame) -> None:
        """Write the only column of ``lines`` as UTF-8 text files."""
        self.folder(name)
        self._start(name, lines.write.text)

    def folder(self, name: str) -> str:
        """Register a directory for a non-table output of this run and return its path."""
        return self._folders.setdefault(name, self._path(name))

    def completed(self, name: str) -> str:
        """Wait until an output is written, and return its path."""
        self._writes[name].result()
        return self._path(name)

    def finish(self) -> dict[str, Any]:
        """Wait for all writes and return the manifest contents for the new version."""
        for future in self._writes.values():
            future.result()
        layouts = {
            name: self.base.find(name) for name in self._inherited
        } | self._tables
        return {
            "tables": {
                name: asdict(layout) for name, layout in layouts.items() if layout
            },
            "reports": self._reports,
            "folders": self._folders,
            "notes": self.notes,
        }

    def close(self) -> None:
        """Cancel any in-flight writes, for example after another step has failed."""
        self._pool.shutdown(wait=False, cancel_futures=True)
        self.spark.sparkContext.cancelJobsWithTag(self._attempt)
        self._pool.shutdown()

    def _layout(self, spec: TableSpec) -> Layout:
        return self.base.find(spec.name) or Layout()

    def _pending(self, spec: TableSpec, patch: DataFrame) -> DataFrame:
        """Return all uncompacted changes: the table's existing patch, if any, plus ``patch``."""
        if patch_path := self._layout(spec).patch:
            return combine_patches(scan_patch(self.spark, spec, patch_path), patch)
        return patch.select("id", "row")

    def _path(self, name: str) -> str:
        return f"{self._target}/{name}/{self._attempt}"

    def _start(self, name: str, write: Callable[[str], None]) -> None:
        if name in self._writes:
            raise ValueError(f"A run can write {name} only once.")

        @inheritable_thread_target(self.spark)
        def write_with_job_tag() -> None:
            self.spark.sparkContext.addJobTag(self._attempt)
            write(self._path(name))
            logger.info("Wrote %s", self._path(name))

        self._writes[name] = self._pool.submit(write_with_job_tag)

    def _merge_parts(
        self, name: str, schema: StructType, paths: list[str], batches: int
    ) -> list[str]:
        """Compact a report's parts so that the path count is logarithmic in the batch count."""
        num_parts = 1
        while batches and batches % REPORT_FAN_IN == 0:
            num_parts = num_parts + REPORT_FAN_IN - 1
            batches = batches // REPORT_FAN_IN
        if num_parts == 1:
            return paths
        rows = self.spark.read.schema(schema).parquet(*paths[-num_parts:])
        self._start(f"earlier_{name}", partial(write_table, rows))
        return [*paths[:-num_parts], self._path(f"earlier_{name}")]

    def _add_parts(
        self, spec: TableSpec, kept: Layout, rows: DataFrame, by_day: bool
    ) -> None:
        def write(path: str) -> None:
            if by_day:
                ts = col(spec.dated_by)
                dated_df = rows.withColumns(
                    {DAY_COLUMN: ts.cast("date"), SECOND_COLUMN: epoch_second(ts)}
                )
                write_table(
                    dated_df.sortWithinPartitions(DAY_COLUMN, SECOND_COLUMN),
                    path,
                    DAY_COLUMN,
                )
                names = files.list_names(self.spark, path, f"{DAY_COLUMN}=")
                new_parts = {
                    f"{path}/{name}": _iso_day(name.partition("=")[2]) for name in names
                }
            else:
                lookup_key = None if spec.dated_by else spec.key
                write_table(rows, path, key=lookup_key, buckets=kept.buckets)
                new_parts = {path: None}
            self._tables[spec.name] = kept.but(parts=kept.parts | new_parts)

        self._start(spec.name, write)


def _iso_day(text: str) -> str | None:
    """Return the ISO date, or None if it would not sort as a string (e.g. after the year 9999)."""
    try:
        return date.fromisoformat(text).isoformat()
    except ValueError:
        return None


def commit_once(
    spark: SparkSession,
    source: Source,
    target: str | None,
    job: str,
    work: Callable[[Run], object],
    incremental: bool = False,
    **parameters: object,
) -> Catalog:
    """Run ``work`` on ``source`` unless ``target`` is already committed, and return the version.

    If no target is given, the version is written to a new directory in shared scratch storage.
    A target committed with a different job, source or ``parameters`` raises ``FileExistsError``.
    """
    base = Catalog(spark, source)
    version = Catalog(spark, target or new_scratch_path(spark, job))
    (target,) = version.folders
    if target in base.folders:
        raise ValueError(f"{job} cannot write into its own source {target}.")
    identity = {
        "job": job,
        "parameters": json.loads(json.dumps(parameters, default=str)),
        "source": base.folders,
    }
    if version.manifest:
        committed = {name: version.manifest[name] for name in identity}
        if committed != identity:
            raise FileExistsError(
                f"{target} holds the result of {committed}, not of {identity}."
            )
        logger.info("%s has already committed %s", job, target)
        return version

    is_same_job = all(
        base.manifest.get(name) == identity[name] for name in ("job", "parameters")
    )
    run = Run(base, target, incremental, continues=incremental and is_same_job)
    with scratch_space(spark), closing(run):
        work(run)
        contents = run.finish()
    files.publish_json(spark, f"{target}/{MANIFEST}", identity | contents)
    logger.info("%s committed %s", job, target)
    return Catalog(spark, target)
