"""Helpers for comparing results."""

import io
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.scratch import materialize, scratch_space
from rollbook.sources import files
from rollbook.sources.catalog import MANIFEST
from rollbook.tables import GROUPS, STUDENTS
from tests.datasets import SPECS


def make_df(spark, schema, data):
    """Create a DataFrame from literal rows, spread over several partitions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows(df, *columns):
    """Collect a DataFrame, or the selected columns, as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows(result, expected):
    """Assert that a DataFrame or row multiset has exactly the expected rows, in any order."""
    actual = result if isinstance(result, Counter) else rows(result)
    expected = Counter(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"


def explain_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def connect_duckdb(folder=None):
    """Open an in-process DuckDB connection with views over the folder's plain Parquet tables."""
    connection = duckdb.connect()
    for name in SPECS if folder else ():
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def local_path(uri):
    return Path(urlparse(uri).path)


def read_text_files(folder):
    """Concatenate a folder's text part files in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(local_path(folder).glob("part-*"))
    )


def get_counter_drift(tables):
    """Return each group's stored counter minus its actual student count."""
    sizes = rows(tables.read(STUDENTS), "group_id")
    return {
        key: counter - sizes[(key,)] for key, _, counter in rows(tables.read(GROUPS))
    }


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


def stop_at_commit(monkeypatch, folder, committed=False):
    """Inject one crash just before or just after the job commits the version in ``folder``."""
    original_publish = files.publish_json

    def crash_once(spark, path, content):
        if not path.endswith(f"{folder}/{MANIFEST}"):
            return original_publish(spark, path, content)
        monkeypatch.setattr(files, "publish_json", original_publish)
        if committed:
            original_publish(spark, path, content)
        raise Stopped

    monkeypatch.setattr(files, "publish_json", crash_once)


@contextmanager
def losing_shuffles(spark):
    """Simulate the loss of the only worker and all its shuffle files, at most once per job."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_jobs = set()
    stop_event = threading.Event()

    def inject_worker_loss():
        while not stop_event.wait(0.01):
            if new_jobs := set(tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                context.dagScheduler().workerRemoved("only", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert affected_jobs


@contextmanager
def scratch_sizes(spark):
    """Yield a list that is filled on exit with the row count of each scratch table written."""
    row_counts = []
    with scratch_space(spark):
        probe_dir = local_path(materialize(spark.range(0)).inputFiles()[0]).parent
        yield row_counts
        for table_dir in set(probe_dir.parent.iterdir()) - {probe_dir}:
            row_counts.append(
                sum(
                    pq.read_metadata(part).num_rows for part in table_dir.glob("part-*")
                )
            )


@contextmanager
def work_done(spark):
    """Yield a Counter that is filled on exit with the block's Spark metrics.

    ``jobs`` is the job count, ``read`` and ``shuffled`` are row counts, and ``largest_task`` is the
    maximum number of shuffle rows read by one task. Nothing else may run concurrently in the process.
    """
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield totals
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    totals["jobs"] = len(job_ids)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark quickly evicts skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        metrics = context.statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )
        if metrics.shuffleReadRecords() > totals["largest_task"]:
            tasks = context.statusStore().taskList(
                stage_id, metrics.attemptId(), metrics.numTasks()
            )
            for task in map(tasks.apply, range(tasks.size())):
                records_read = (
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                )
                totals["largest_task"] = max(totals["largest_task"], records_read)


def session_with(spark, overrides):
    """Create a new session from ``spark`` with the given config overrides."""
    session = spark.newSession()
    for name, value in overrides.items():
        session.conf.set(name, str(value))
    return session
