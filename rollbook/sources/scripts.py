"""Read SQL scripts into a DataFrame of statements, in parallel regardless of file size.

String literals may contain semicolons and line breaks, so a task that starts mid-file cannot know
whether it is inside one. A first pass therefore summarizes each split for every possible lexer
start state. Chaining those summaries, one row per split, resolves the actual states, and a second
pass extracts the statements. Only the fragments at split boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from rollbook.operators.grouping import union_by_name
from rollbook.scratch import materialize
from rollbook.sources.script_splits import Split, cut_splits, summarize

# An unclosed quote can turn the rest of a file into a single statement.
MAX_STATEMENT_BYTES = 64 << 20


def read_statements(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``paths`` recursively and return ``(file, text, too_long)`` for each statement.

    ``text`` holds the bytes from the end of the previous statement through the semicolon or end
    of file, including comments and blank lines. A statement larger than ``MAX_STATEMENT_BYTES``
    is returned as one row per split instead of being reassembled.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").cast("binary").alias("line"),
    )
    fragments = lines.mapInArrow(
        partial(cut_splits, _resolve_split_start_states(lines)),
        "file string, joint bigint, offset bigint, text binary",
    )
    return _assemble_statements(
        materialize(fragments.withColumn("size", length("text").cast("bigint")))
    )


def _resolve_split_start_states(lines: DataFrame) -> dict[Split, tuple[int, int]]:
    """Map each split to its start state and the offset of the last prior split ending a statement.

    This collects one row per split to the driver, which already holds a list of all splits.
    """
    schema = "file string, offset bigint, states array<bigint>, ends array<boolean>"
    summaries = sorted(lines.mapInArrow(summarize, schema).collect())
    start_states = {}
    for _, splits in groupby(summaries, lambda split: split.file):
        state, group_key = 0, -1
        for file, offset, end_states, has_terminator in splits:
            start_states[file, offset] = state, group_key
            state, group_key = end_states[state], (
                offset if has_terminator[state] else group_key
            )
    return start_states


def _assemble_statements(fragments: DataFrame) -> DataFrame:
    key_columns = ["file", "joint"]
    too_long = col("size") > MAX_STATEMENT_BYTES
    boundary_df = fragments.filter(isnotnull("joint"))
    sizes_df = boundary_df.groupBy(*key_columns).agg(F.sum("size").alias("size"))
    boundary_df = boundary_df.drop("size").join(sizes_df, key_columns)
    sorted_texts = array_sort(collect_list(struct("offset", "text")))["text"]
    text = aggregate(sorted_texts, lit(b""), lambda acc, x: concat(acc, x))
    merged_df = (
        boundary_df.filter(~too_long)
        .groupBy(*key_columns, "size")
        .agg(text.alias("text"))
    )
    statements = union_by_name(
        fragments.filter(isnull("joint")), merged_df, boundary_df.filter(too_long)
    )
    return statements.select("file", "text", too_long.alias("too_long"))
