"""Group conversations into arrays of turns, splitting very long ones into bounded parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.llm.corpus import (
    discarding_shuffles,
    limit_arrow_batches,
    null_to_empty,
    salted_join,
    get_shuffle_partitions,
)
from rollbook.operators.numbering import number_rows
from rollbook.scratch import materialize, materialize_counted

USER = "user"
ASSISTANT = "assistant"
SYSTEM = "system"

# Conversations with more turns than this are processed and returned in multiple parts.
PART_TURNS = 1024

PART_COLUMNS = ("conv_id", "part", "parts")

_ROWS_PER_BATCH = 4096


class ConversationParts(NamedTuple):
    """Rows of ``conv_id``, a 0-based ``part``, the number of ``parts``, and the part's ``turns``.

    ``whole`` holds single-part conversations. ``split`` holds the rest, or is None if there are none.
    """

    whole: DataFrame
    split: DataFrame | None

    @property
    def all(self) -> DataFrame:
        """The parts of all conversations."""
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def collect_turns(
    conversations: DataFrame, part_turns: int = PART_TURNS
) -> ConversationParts:
    """Group ``conv_id``, ``turn``, ``role``, ``text`` rows into parts of up to ``part_turns`` turns.

    A null role or text becomes an empty string. Rows are ordered by turn (nulls first), then role
    and text. Rows with a null ``conv_id`` form one conversation. Long conversations are numbered
    with a distributed sort, so no task collects more than a part of one.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be at least 1.")
    message_cols = [
        make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    ]
    rows = conversations.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
        struct(col("turn").cast("long").alias("turn"), *message_cols).alias("row"),
    )
    oversized = rows.groupBy("key.conv_id").count().where(col("count") > part_turns)
    with discarding_shuffles(rows.sparkSession):
        oversized_keys, n_oversized = materialize_counted(
            oversized.select(struct("conv_id").alias("key"))
        )
    if not n_oversized:
        return ConversationParts(_collect_unsplit(rows), None)

    # Duplicate rows are interchangeable, so any unique id works as the salt and tiebreaker.
    rows = materialize(rows.withColumn("copy", monotonically_increasing_id()))
    single_part_df = salted_join(rows, oversized_keys, "key", col("copy"), "left_anti")
    multi_part_df = salted_join(rows, oversized_keys, "key", col("copy"), "left_semi")
    numbered = number_rows(multi_part_df, "place", ["key", "row", "copy"]).rows
    extents = numbered.groupBy("key").agg(
        F.min("place").alias("first"), ceil(count("*") / part_turns).alias("parts")
    )
    joined = salted_join(numbered, extents, "key", col("place"), "inner")
    with_part = joined.withColumn(
        "part", floor((col("place") - col("first")) / part_turns)
    )
    return ConversationParts(
        _collect_unsplit(single_part_df),
        materialize(_collect_parts(with_part, "part", "parts")),
    )


def _collect_parts(df: DataFrame, *part_cols: str) -> DataFrame:
    """Collect each part's turns into a sorted array, shuffling first as flat rows are smaller."""
    keys = ("conv_id", *part_cols)
    flat_df = df.select("key.conv_id", *part_cols, "row.*")
    turns = sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    return (
        flat_df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys).agg(turns)
    )


def _collect_unsplit(df: DataFrame) -> DataFrame:
    """Collect single-part conversations. A literal ``parts`` lets Spark prune them on ``parts > 1``."""
    part_literals = {"part": lit(0).cast("long"), "parts": lit(1).cast("long")}
    return _collect_parts(df).withColumns(part_literals).select(*PART_COLUMNS, "turns")


def summarize_parts(parts: DataFrame, hashed: Mapping[str, str]) -> DataFrame:
    """Aggregate to one row per conversation, summing numbers and concatenating strings in order.

    Columns in ``hashed`` are returned as lowercase hex SHA-256 digests, computed with the given
    separator between non-empty parts. Single-part conversations are hashed without a shuffle, and
    longer ones are hashed incrementally, one part at a time.
    """
    digests = {name: sha2(name, 256) for name in hashed}
    single_part_df = (
        parts.where(col("parts") == 1).withColumns(digests).drop("part", "parts")
    )
    multi_part_df = (
        parts.where(col("parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions(*PART_COLUMNS)
    )
    schema = single_part_df.schema.toNullable()
    fold = partial(_fold_parts, hashed=hashed, layout=to_arrow_schema(schema))
    limit_arrow_batches(parts.sparkSession)
    return single_part_df.unionByName(multi_part_df.mapInArrow(fold, schema))


def _fold_parts(
    batches: Iterator[pa.RecordBatch], hashed: Mapping[str, str], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    value_cols = [name for name in layout.names if name not in (*PART_COLUMNS, *hashed)]

    def summarize(parts: Iterator[dict]) -> dict:
        first = next(parts)
        digests = {name: hashlib.sha256() for name in hashed}
        separators = dict.fromkeys(hashed, "")
        values_by_col = {name: [] for name in value_cols}
        for part in chain([first], parts):
            for name in filter(part.get, hashed):
                digests[name].update((separators[name] + part[name]).encode())
                separators[name] = hashed[name]
            for name, values in values_by_col.items():
                values.append(part[name])
        for name, values in values_by_col.items():
            first[name] = "".join(values) if isinstance(values[0], str) else sum(values)
        return first | {name: digest.hexdigest() for name, digest in digests.items()}

    rows = (row for batch in batches for row in batch.to_pylist())
    summaries = (summarize(parts) for _, parts in groupby(rows, itemgetter("conv_id")))
    while chunk := list(islice(summaries, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, layout)
