"""Locate and read tables.

A folder provides tables in one of two ways. A plain folder contains ``<table>.parquet``, as a file
or as a folder of files. A *version* is the output of a job: its manifest lists the job's reports
and the paths that make up each table, which may point to earlier versions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from rollbook.functions.times import (
    TimestampLike,
    epoch_second,
    time_literal,
    to_datetime,
)
from rollbook.operators.changes import apply_patch
from rollbook.operators.key_cover import KeyCover, build_key_cover, prune_by_keys
from rollbook.sources import files
from rollbook.sources.arrangements import (
    NAME_HASH_COLUMN,
    SECOND_COLUMN,
    name_hash,
    scan_buckets,
)
from rollbook.spec import TableSpec

MANIFEST = "_manifest.json"
DAY_COLUMN = "log_day"

Source = str | Sequence[str]


@dataclass(frozen=True)
class Layout:
    """The physical storage layout of a table.

    Attributes:
        parts: Maps each data path to its ISO partition date, or None if it has none.
        patch: Path to the streaming upserts and deletes made since the parts were written.
        patched_batches: Number of batches merged into the patch.
        maxima: Maximum column values as strings, where the last writer recorded them.
        buckets: Number of buckets in each part, if the table is bucketed by key.
        first_keys: Maps each range-partitioned part to its minimum key.
    """

    parts: dict[str, str | None] = field(default_factory=dict)
    patch: str | None = None
    patched_batches: int = 0
    maxima: dict[str, str] = field(default_factory=dict)
    buckets: int | None = None
    first_keys: dict[str, int] = field(default_factory=dict)

    def but(self, **overrides: Any) -> Layout:
        """Return a copy of the layout with the given attributes replaced."""
        return replace(self, **overrides)

    @property
    def unranged(self) -> list[str]:
        """The parts that are not range-partitioned and so may contain any key."""
        return [path for path in self.parts if path not in self.first_keys]

    def ranges_of(self, cover: KeyCover) -> list[str]:
        """Return the parts whose key ranges overlap ``cover``, whether or not its keys exist."""
        paths = sorted(self.first_keys, key=self.first_keys.get)
        boundaries = [self.first_keys[path] for path in paths[1:]]
        matched = set()
        for low, high in cover.spans:
            matched.update(
                paths[
                    bisect_right(boundaries, low) : bisect_right(boundaries, high) + 1
                ]
            )
        return sorted(matched)

    def paths(self, first: date | None = None, last: date | None = None) -> list[str]:
        """Return the parts that may contain rows dated from ``first`` to ``last``, inclusive."""
        low = (first or date.min).isoformat()
        high = (last or date.max).isoformat()
        return [
            path
            for path, day in self.parts.items()
            if day is None or low <= day <= high
        ]


def scan_table(spark: SparkSession, spec: TableSpec, *paths: str) -> DataFrame:
    """Read Parquet files with the table's declared schema, ignoring any extra columns."""
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in spec.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    return spark.read.schema(spec.schema).parquet(*paths)


def scan_patch(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a table patch: each key as ``id``, with its new ``row`` or null for a delete."""
    fields = ", ".join(f"`{name}`: {spec.columns[name]}" for name in spec.payload)
    return spark.read.schema(
        f"id {spec.columns[spec.key]}, row struct<{fields}>"
    ).parquet(path)


class Catalog:
    """Resolves tables across one or more folders, using the first folder that has each table."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        sources = source if isinstance(source, (list, tuple)) else [source]
        self.folders = [files.qualify_path(spark, str(folder)) for folder in sources]
        self._manifests = [
            files.read_json(spark, f"{folder}/{MANIFEST}") or {}
            for folder in self.folders
        ]
        self._maxima: dict[str, dict[str, str | None]] = {}

    @property
    def manifest(self) -> dict[str, Any]:
        """The first folder's manifest; empty unless that folder is a committed version."""
        return self._manifests[0]

    def find(self, name: str) -> Layout | None:
        """Return the layout of table ``name``, or None if no folder contains it."""
        for folder, manifest in zip(self.folders, self._manifests, strict=True):
            if name in manifest.get("tables", {}):
                return Layout(**manifest["tables"][name])
            if files.exists(self.spark, path := f"{folder}/{name}.parquet"):
                return Layout({path: None})
        return None

    def layout(self, spec: TableSpec) -> Layout:
        """Return a table's layout, raising ``FileNotFoundError`` if the table does not exist."""
        layout = self.find(spec.name)
        if layout is None:
            raise FileNotFoundError(
                f"No table {spec.name} in {', '.join(self.folders)}."
            )
        return layout

    def check_columns(self, spec: TableSpec) -> None:
        """Raise if a table lacks a declared column, which a read would silently fill with nulls."""
        paths = (self.find(spec.name) or Layout()).paths()
        if scan_table(self.spark, spec, *paths[:1]).inputFiles():
            actual_columns = {
                name.lower() for name in self.spark.read.parquet(paths[0]).columns
            }
            if missing := [name for name in spec.columns if name not in actual_columns]:
                raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}.")

    def read(
        self, spec: TableSpec, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read a table, pruning day partitions before ``first`` or after ``last``."""
        layout = self.layout(spec)
        return self._patched(spec, self._scan(spec, layout.paths(first, last)))

    def read_keys(self, spec: TableSpec, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows whose key is in ``keys``, pruning other key ranges."""
        layout = self.layout(spec)
        cover = build_key_cover(keys, spec.key)
        df = self._scan(spec, layout.unranged + layout.ranges_of(cover))
        return self._patched(spec, df).filter(cover.condition(spec.key))

    def read_names(self, spec: TableSpec, names: DataFrame) -> DataFrame:
        """Read a superset of the rows whose unique name is in ``names``, ignoring case."""
        layout = self.layout(spec)
        df = self._scan(spec, layout.unranged)
        if layout.first_keys:
            hashed = scan_table(
                self.spark, spec.extended(NAME_HASH_COLUMN), *layout.first_keys
            )
            candidates = prune_by_keys(
                hashed, names.select(name_hash(spec)), NAME_HASH_COLUMN
            )
            df = df.unionByName(candidates.drop(NAME_HASH_COLUMN))
        return self._patched(spec, df)

    def read_period(
        self,
        spec: TableSpec,
        after: TimestampLike | None = None,
        until: TimestampLike | None = None,
    ) -> DataFrame:
        """Read the rows timestamped between ``after`` (exclusive) and ``until`` (inclusive).

        Day partitions and Parquet pages outside that range are skipped.
        """
        paths = self.layout(spec).paths(
            *[ts and to_datetime(ts).date() for ts in (after, until)]
        )
        df = scan_table(self.spark, spec.extended(SECOND_COLUMN), *paths)
        timestamp = col(spec.dated_by)
        second = col(SECOND_COLUMN)
        in_range = lit(True)
        if after:
            df = df.filter(
                second.isNull() | (second >= epoch_second(time_literal(after)))
            )
            in_range &= timestamp > time_literal(after)
        if until:
            df = df.filter(
                second.isNull() | (second <= epoch_second(time_literal(until)))
            )
            in_range &= timestamp <= time_literal(until)
        return self._patched(spec, df.drop(SECOND_COLUMN)).filter(in_range)

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return self.read(spec) if self.find(spec.name) else scan_table(self.spark, spec)

    def read_with_day(self, spec: TableSpec) -> DataFrame:
        """Read a table with each row's partition date, or null for rows outside a day partition.

        Filtering on that column lets Spark prune the files of other days.
        """
        partition_value = regexp_extract(
            "_metadata.file_path", rf"/{DAY_COLUMN}=([0-9-]{{10}})/[^/]*$", 1
        )
        day = (
            lit(None)
            if self.layout(spec).patch or not self.layout(spec).parts
            else partition_value
        )
        return self.read(spec).withColumn(DAY_COLUMN, day.try_cast("date"))

    def maxima(self, spec: TableSpec) -> dict[str, str | None]:
        """Return a table's maximum key and timestamp as strings, scanning once if not recorded."""
        columns = (spec.key, spec.dated_by)
        max_values = (
            self._maxima.get(spec.name) or (self.find(spec.name) or Layout()).maxima
        )
        if not max_values.keys() >= set(columns):
            max_exprs = [F.max(name).cast("string").alias(name) for name in columns]
            max_values = self._maxima[spec.name] = (
                self.read_or_empty(spec).agg(*max_exprs).first().asDict()
            )
        return max_values

    def report(self, name: str) -> DataFrame:
        """Read one of this version's job reports, such as its outcomes or quarantined rows."""
        entry = self._output("reports", name)
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *entry["paths"]
        )

    def folder(self, name: str) -> str:
        """Return the path of a non-table output of this version, such as a script or a model."""
        return self._output("folders", name)

    def _scan(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        if paths and (num_buckets := self.layout(spec).buckets):
            return scan_buckets(self.spark, spec, paths, num_buckets)
        return scan_table(self.spark, spec, *paths)

    def _patched(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if patch_path := self.layout(spec).patch:
            return apply_patch(
                df, scan_patch(self.spark, spec, patch_path), key=spec.key
            )
        return df

    def _output(self, kind: str, name: str) -> Any:
        outputs = self.manifest.get(kind, {})
        if name not in outputs:
            raise KeyError(
                f"{self.folders[0]} has the {kind} {sorted(outputs)}, but not {name}."
            )
        return outputs[name]
