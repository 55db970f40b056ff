"""Column expressions and join helpers shared by all corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    pmod,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    unhex,
    xxhash64,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a directory on any Spark-supported file system."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    The executor and the Python worker each hold several copies of a batch. Plans are evaluated
    lazily, so the setting must stay in place; it does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "3m")


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query finishes, without waiting for garbage collection.

    Use this for steps that write out their results and so never reuse shuffle output.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def null_to_empty(text: Column | str) -> Column:
    """Replace a null ``text`` with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters in ``text``. Unlike ``lower``, this ignores the locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array if ``text`` is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def document_key(*extra_cols: str) -> Column:
    """Return a non-null 128-bit digest of ``doc_id``, ``text`` and ``extra_cols``.

    Results are joined back to documents on this key, so null and duplicate ids are safe.
    """
    id_json = to_json(struct("doc_id", *extra_cols))
    return unhex(md5(concat_ws(":", id_json, "text")))


def bounded_sample(df: DataFrame, size: int, population: float, seed: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by row hash from roughly ``population`` rows.

    The input is filtered to about twice the sample size before any shuffle.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    candidates_df = df.filter((row_hash / 2.0**64 + 0.5) * population <= 2 * size)
    return (
        candidates_df.distinct()
        .withColumn("_lot", row_hash)
        .orderBy("_lot")
        .limit(size)
        .drop("_lot")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it collides with no column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_by_document_key(
    docs: DataFrame, attributes_df: DataFrame, how: str, key: Column | None = None
) -> tuple[DataFrame, str]:
    """Join the ``key`` column of ``attributes_df`` to the document key, avoiding name collisions.

    Returns the documents with the attributes in an extra struct column, and that column's name.
    """
    key_col = unique_column_name(docs, "key")
    attributes_col = unique_column_name(docs, "facts")
    keyed_df = docs.withColumn(key_col, document_key() if key is None else key)
    lookup_df = attributes_df.select(
        col("key").alias(key_col), struct("*").alias(attributes_col)
    )
    return keyed_df.join(lookup_df, key_col, how).drop(key_col), attributes_col


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_source: Column, how: str
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to ``lookup_df``, which has one row per join key ``on``.

    ``salt_source`` is hashed to distribute each key's rows across tasks. Only the (key, salt) pairs
    that occur are looked up, so ``lookup_df`` is not replicated per salt. ``df`` is read twice.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(salt_source), lit(get_shuffle_partitions(df)))
    )
    salted_lookup_df = salted_df.select(on, "_salt").distinct().join(lookup_df, on)
    return salted_df.join(salted_lookup_df, [on, "_salt"], how).drop("_salt")
