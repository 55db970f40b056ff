"""Deduplicate long substrings across documents using longest-previous-factor (LPF) arrays."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.arrays import changes, extract_byte_slices, flatten_bytes, ranges
from rollbook.llm.corpus import (
    join_by_document_key,
    discarding_shuffles,
    document_key,
    null_to_empty,
    get_shuffle_partitions,
)
from rollbook.llm.passages import (
    anchor_lengths,
    split_passages_by_anchor,
    find_candidate_passages,
)
from rollbook.llm.suffix_arrays import longest_previous_factors
from rollbook.operators.grouping import union_by_name
from rollbook.scratch import materialize, materialize_counted, materialize_and_clean_up

# Each row is either a repeated span (``stop`` is set) or an unresolved passage (``stop`` is null).
_SHARD_RESULT_SCHEMA = (
    "home long, key binary, doc_id long, start long, bytes binary, stop long"
)

# Shuffle overhead per passage row, which exceeds the text size for short passages.
_ROW_BYTES = 72
# Target number of shards per task. Shards shrink by up to this factor to reach it.
_SHARDS_PER_TASK = 6


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. The first
    document containing a substring keeps all its occurrences. Matching uses the original input,
    not the text remaining after removal.

    Returns all input rows and columns, adding or overwriting three columns: ``n_bytes``, the
    maximal removed ``spans`` as byte offsets ``[start, stop)``, and the remaining bytes as
    ``kept``. A span may split a character, so ``text`` holds those bytes with invalid UTF-8
    sequences replaced. Null text is treated as empty. Rows with the same id, including duplicate
    rows, are not deduplicated against each other. Rows with a null id are excluded from matching
    and left intact. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    with discarding_shuffles(spark):
        spans = materialize_and_clean_up(
            spark, lambda: find_repeated_spans(docs, min_length, shard_bytes)
        )
    joined, struct_col = join_by_document_key(docs, spans, "left")
    return (
        joined.withColumn("text", null_to_empty("text").cast("binary"))
        .withColumn("n_bytes", F.length("text").cast("long"))
        .withColumn("spans", coalesce(col(struct_col)["spans"], array()))
        .withColumn("kept", _remove_spans(col("text"), col("spans")))
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
        .drop(struct_col)
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return the ``key`` and sorted ``spans`` of each document that has bytes to remove.

    Suffixes with a common ``min_length``-byte prefix share a bucket (``home``), so the suffix array
    is built in independent shards of up to about ``shard_bytes``, over candidate passages only.
    An oversized bucket is split across shards, each of which keeps its local first occurrences.
    These are rebucketed more finely each round until all matching suffixes have been compared.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8.")
    texts = docs.filter(
        isnotnull("doc_id") & (octet_length("text") >= min_length)
    ).select(
        document_key().alias("key"),
        col("doc_id").cast("long"),
        col("text").cast("binary").alias("bytes"),
    )
    passages = materialize(
        find_candidate_passages(texts, min_length, chunk_bytes=8 * shard_bytes)
    )
    spans = []
    for gram in (*anchor_lengths(min_length), None):
        round_df = _judge(passages, min_length, gram, shard_bytes)
        results, n_unresolved = materialize_counted(round_df, isnull("stop"))
        spans.append(results.filter(isnotnull("stop")).select("key", "start", "stop"))
        if not n_unresolved:
            break
        passages = results.filter(isnull("stop")).drop("stop")
    return _merge_spans(union_by_name(*spans))


def _judge(
    passages: DataFrame, length: int, gram: int | None, shard_bytes: int
) -> DataFrame:
    """Run one deduplication round, combining small buckets and salting large ones across shards.

    When ``gram`` is None, buckets correspond to individual substrings and cannot be refined. The
    earliest occurrence is then replicated to each of the bucket's shards, resolving all passages.
    """
    bucket_bytes = F.sum(F.length("bytes") + _ROW_BYTES)
    n_partitions = get_shuffle_partitions(passages)
    bucket_sizes = materialize(passages.groupBy("home").agg(bucket_bytes.alias("size")))
    total_bytes = bucket_sizes.agg(F.sum("size")).first()[0] or 1
    max_bytes = min(
        max(total_bytes / n_partitions, shard_bytes) / _SHARDS_PER_TASK, shard_bytes
    )
    oversized = bucket_sizes.filter(col("size") > max_bytes)
    salt_counts = materialize(
        oversized.select("home", ceil(col("size") / max_bytes).alias("parts"))
    )

    salt = pmod(xxhash64("key", "start"), col("parts"))
    salted = passages.join(salt_counts, "home", "left").withColumn("part", salt)
    is_split = isnotnull("part")
    if gram is None:
        by_substring = salted.filter(is_split).groupBy("home", "parts", "bytes")
        first_occurrences = by_substring.agg(
            F.min("doc_id").alias("doc_id"), lit(0).alias("start")
        )
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        salted = union_by_name(salted, first_occurrences.withColumn("part", all_salts))
    shared_shard_id = pmod(
        xxhash64("home"), lit(math.ceil(4 * total_bytes / max_bytes))
    )
    shard_id = (
        when(is_split, xxhash64("home", "part"))
        .otherwise(shared_shard_id)
        .alias("shard")
    )

    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_repeats(shard, length, gram)

    shards = salted.select(
        shard_id, is_split.alias("split"), "key", "doc_id", "start", "bytes"
    )
    return (
        shards.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, _SHARD_RESULT_SCHEMA)
    )


def _find_shard_repeats(shard: pa.Table, length: int, gram: int | None) -> pa.Table:
    """Return the shard's repeated spans and unresolved first occurrences from split buckets."""
    data, bounds = flatten_bytes(shard["bytes"])
    n_windows = np.diff(bounds) - length + 1
    positions = ranges(bounds[:-1], n_windows)
    rows = np.repeat(np.arange(len(n_windows)), n_windows)
    lpf = longest_previous_factors(
        data, positions, shard["doc_id"].to_numpy()[rows], length
    )

    run_starts = np.flatnonzero(changes(rows, lpf >= length))
    sizes = np.diff(run_starts, append=len(positions)) + length - 1
    rows = rows[run_starts]
    positions = positions[run_starts]
    is_repeated = lpf[run_starts] >= length
    doc_offsets = shard["start"].to_numpy()[rows] + positions - bounds[rows]
    runs = (
        shard.select(["key", "doc_id"]).take(rows).append_column("start", [doc_offsets])
    )
    spans = (
        runs.add_column(0, "home", pa.nulls(len(rows), pa.int64()))
        .append_column("bytes", pa.nulls(len(rows), pa.binary()))
        .append_column("stop", [doc_offsets + sizes])
        .filter(is_repeated & runs["key"].is_valid().to_numpy())
    )
    is_unresolved = ~is_repeated & shard["split"].to_numpy()[rows]
    if gram is None or not is_unresolved.any():
        return spans
    unresolved_bytes = extract_byte_slices(
        data, positions[is_unresolved], sizes[is_unresolved]
    )
    passages = split_passages_by_anchor(
        runs.filter(is_unresolved).append_column("bytes", unresolved_bytes),
        length,
        gram,
    )
    return pa.concat_tables([spans, passages], promote_options="default")


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col("start") > prev_max_stop)
        .withColumn("run", count_if("apart").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def slice_bytes(start: Column, stop: Column) -> Column:
        # Casting to string preserves the bytes and lets array_join concatenate them in one pass.
        return substring(data, start.cast("int") + 1, (stop - start).cast("int")).cast(
            "string"
        )

    starts = array_prepend(spans["stop"], lit(0).cast("long"))
    stops = array_append(spans["start"], F.length(data).cast("long"))
    return array_join(zip_with(starts, stops, slice_bytes), "").cast("binary")
