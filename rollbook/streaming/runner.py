"""Run a file stream with exactly-once semantics for each micro-batch.

Spark's checkpoint ensures that a batch replayed after a restart has the same rows. Each batch reads
the previous batch's version and commits its own, unless it has already been committed.

No stream sets a watermark, because dropping a late change would corrupt the result. State
therefore grows with the number of keys, and is kept in RocksDB rather than on the heap.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rollbook.operators.grouping import anti_join, union_by_name
from rollbook.scratch import new_scratch_path
from rollbook.session import is_local
from rollbook.sources import files
from rollbook.sources.catalog import Catalog, Source, scan_table
from rollbook.sources.lines import (
    POSITION_COLUMN,
    decode_lines,
    encode_lines,
    with_line_position,
)
from rollbook.sources.runs import Run, commit_once, write_table
from rollbook.spec import TableSpec
from rollbook.streaming.arrivals import (
    BATCH,
    RECEIVED,
    release_in_order,
    deduplicate_batch,
    has_overdue_rows,
)

Step = Callable[[Run, DataFrame], None]

DEFAULT_NUM_BATCHES = 3

_VERSION_PREFIX = "batch-"
_TRIGGER_PREFIX = "nudge-"
# By default, Spark would skip a late file whose modification time is more than a week old.
_FILE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def get_latest_version(spark: SparkSession, target: str) -> Catalog | None:
    """Return the latest version that a stream has committed under ``target``, if any."""
    for name in reversed(files.list_names(spark, target, _VERSION_PREFIX)):
        version = Catalog(spark, f"{target}/{name}")
        if version.manifest:
            return version
    return None


class Stream:
    """A streaming job with its initial tables and its own target folder."""

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None, job: str
    ) -> None:
        self.spark = spark
        self.start = Catalog(spark, source)
        self._job = job
        self._target = files.qualify_path(
            spark, str(target or new_scratch_path(spark, job))
        )
        first_manifest = Catalog(spark, self._folder(0)).manifest
        if first_manifest and (first_manifest["job"], first_manifest["source"]) != (
            job,
            self.start.folders,
        ):
            raise FileExistsError(
                f"{self._target} belongs to {first_manifest['job']} on {first_manifest['source']}."
            )

    @property
    def latest(self) -> Catalog:
        """The tables as of the last committed batch."""
        return get_latest_version(self.spark, self._target) or self.start

    def report(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a report's ``columns`` across all batches; empty if nothing has arrived yet."""
        latest = self.latest
        if latest is self.start:
            return scan_table(self.spark, TableSpec(name, columns))
        return latest.report(name).select(*columns)

    def watch(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a stream. Files added to its folder become new input."""
        layout = self.start.layout(spec)
        names_by_dir = defaultdict(list)
        for path in layout.parts or [f"{self._target}/{spec.name}"]:
            parent, _, name = path.rpartition("/")
            names_by_dir[parent].append(name)
        reader = self.spark.readStream.options(**_FILE_OPTIONS).schema(spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream takes one folder or one glob, and only a glob can select a single file.
        return union_by_name(
            *[
                reader.parquet(f"{folder}/{{{','.join(names_by_dir[folder])}}}")
                for folder in sorted(names_by_dir)
            ]
        )

    def drain(
        self, stream_df: DataFrame, step: Step, output_mode: str = "append"
    ) -> Catalog:
        """Process all available input with ``step``, committing one version per micro-batch."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            def run_step(run: Run) -> None:
                run.notes[BATCH] = batch_id
                step(run, batch)

            folder = self._folder(batch_id)
            base = self._folder(batch_id - 1) if batch_id else self.start.folders
            if Catalog(self.spark, folder).manifest:
                # Spark saves a batch's state only if the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                commit_once(
                    self.spark,
                    base,
                    folder,
                    self._job,
                    run_step,
                    incremental=True,
                    stream=self._target,
                )

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(availableNow=True)
        )
        with _state_store_defaults(self.spark):
            query = writer.option(
                "checkpointLocation", f"{self._target}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.latest

    def drain_in_order(
        self,
        spec: TableSpec,
        step: Step,
        inbox: str | None = None,
        num_batches: int = DEFAULT_NUM_BATCHES,
        window: int = 0,
        as_text: bool = False,
    ) -> Catalog:
        """Process input with ``step`` once per sequence number, for jobs that depend on order.

        New files in ``inbox`` form the next batch. It goes through the reorder buffer in
        ``release_in_order``, so arrival order does not affect the result. A later call with a
        narrower ``window`` releases buffered rows outside that window. Text lines are processed in
        arrival order, because each export may restart its line numbering.

        Without an inbox, the source table is treated as an unordered backlog. Each call stages the
        rows not yet received in up to ``num_batches`` ascending sequence ranges.
        """
        if window < 0 or window and inbox is None:
            raise ValueError(
                "A window cannot be negative, and only an inbox needs one."
            )
        input_dir = inbox or f"{self._target}/inbox"

        def process_batch(run: Run, batch: DataFrame) -> None:
            if as_text:
                step(
                    run,
                    deduplicate_batch(
                        run,
                        with_line_position(batch),
                        spec.key,
                        identity=POSITION_COLUMN,
                    ),
                )
            else:
                step(run, release_in_order(run, batch, spec.key, window, self.start))

        def drain_inbox() -> None:
            reader = self.spark.readStream.options(**_FILE_OPTIONS)
            if as_text:
                self.drain(decode_lines(reader.text(input_dir)), process_batch)
            else:
                input_paths = (
                    [input_dir, f"{self._target}/{_TRIGGER_PREFIX}*"]
                    if inbox
                    else [input_dir]
                )
                self.drain(
                    union_by_name(
                        *map(reader.schema(spec.schema).parquet, input_paths)
                    ),
                    process_batch,
                )

        if inbox is not None:
            drain_inbox()
            if self.latest is not self.start and has_overdue_rows(self.latest, window):
                # Spark starts a batch only for a new file, so write an empty one to trigger it.
                trigger_path = f"{self._target}/{_TRIGGER_PREFIX}{uuid.uuid4().hex}"
                write_table(scan_table(self.spark, spec), trigger_path)
                drain_inbox()
            return self.latest
        dedup_columns = list(spec.columns) if as_text else [spec.key]
        for name, rows in self._pending_installments(spec, dedup_columns, num_batches):
            path = f"{input_dir}/{name}"
            # Retry an interrupted write. Any duplicates it leaves are removed like any others.
            if not files.exists(self.spark, f"{path}/_SUCCESS"):
                writer = (encode_lines(rows) if as_text else rows).write.mode("append")
                writer.format("text" if as_text else "parquet").save(path)
            drain_inbox()
        return self.latest

    def _folder(self, batch_id: int) -> str:
        return f"{self._target}/{_VERSION_PREFIX}{batch_id:09d}"

    def _pending_installments(
        self, spec: TableSpec, dedup_columns: list[str], num_batches: int
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the last batch an earlier call started, then the remaining backlog in equal ranges.

        Each key range is recorded before it is staged, so an interruption cannot leave a gap in it.
        """
        ranges_dir = f"{self._target}/installments"
        started = [
            name for name in files.list_names(self.spark, ranges_dir) if name.isdigit()
        ]
        if started:
            low, high = files.read_json(self.spark, f"{ranges_dir}/{started[-1]}")
            yield started[-1], self._backlog(spec, dedup_columns).filter(
                col(spec.key).between(low, high)
            )

        backlog = self._backlog(spec, dedup_columns)
        min_seq, max_seq = backlog.agg(F.min(spec.key), F.max(spec.key)).first()
        if min_seq is None:
            return
        range_size = (max_seq - min_seq) // num_batches + 1
        for index, low in enumerate(
            range(min_seq, max_seq + 1, range_size), len(started)
        ):
            name, high = f"{index:09d}", min(low + range_size - 1, max_seq)
            files.publish_json(self.spark, f"{ranges_dir}/{name}", [low, high])
            yield name, backlog.filter(col(spec.key).between(low, high))

    def _backlog(self, spec: TableSpec, dedup_columns: list[str]) -> DataFrame:
        """Return the source table rows that no committed batch has received."""
        rows, latest = self.start.read(spec), self.latest
        if latest is self.start:
            return rows
        source_rows, received_rows = (
            df.withColumn("_identity", struct(*dedup_columns))
            for df in (rows, latest.report(RECEIVED))
        )
        return anti_join(source_rows, received_rows, "_identity").drop("_identity")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a query starts and copies them.

    The number of state partitions is fixed for the life of a checkpoint and is not adapted at
    run time. It defaults to the core count, with a minimum on clusters, which may still scale up.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        ),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
