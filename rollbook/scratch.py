"""Intermediate tables stored in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from rollbook.session import is_local
from rollbook.sources.files import hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Scratch tables are short-lived, so write speed matters more than file size or a _SUCCESS marker.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` if given.

    Writing to Parquet truncates the lineage like ``checkpoint()``, but also gives downstream plans
    accurate size statistics, column pruning and a cheap count.
    """
    spark = spark or rows.sparkSession
    active_folder = _scratch_folder.get()
    path = (
        f"{active_folder}/{uuid.uuid4().hex}"
        if active_folder
        else new_scratch_path(spark, "scratch")
    )
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them (or those matching ``condition``) with no extra job."""
    observation = Observation()
    count = F.count("*") if condition is None else count_if(condition)
    materialized = materialize(rows.observe(observation, count.alias("rows")))
    return materialized, observation.get.get("rows", 0)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for tables materialized in this context, and delete it on exit."""
    folder = new_scratch_path(spark, "scratch")
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem.delete(path, True)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(materialize, compute())
