"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    jvm_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or [] if it is missing."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jvm_path))
    return sorted(name for name in names if name.startswith(prefix))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    fs, final_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(final_path) or not fs.rename(temp_path, final_path):
        raise FileExistsError(f"Another run published {path} first.")


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file."""
    publish_text(spark, path, json.dumps(content, indent=1))
