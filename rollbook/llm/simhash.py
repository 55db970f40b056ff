"""Near-duplicate detection using SimHash and bit-sliced fingerprint comparison."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.arrays import changes, lengths_to_offsets, chunk_ranges
from rollbook.llm.bit_slices import find_pairs_within_radius
from rollbook.llm.corpus import (
    ascii_lower,
    document_key,
    limit_arrow_batches,
    salted_join,
    get_shuffle_partitions,
    unique_column_name,
    extract_words,
)
from rollbook.operators.components import connected_components
from rollbook.operators.grouping import union_by_name
from rollbook.operators.kernels import label_components
from rollbook.scratch import materialize, materialize_counted

# Number of shingle hashes and of fingerprint pairs that a task processes per batch.
_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 22


def simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``key`` and 64-bit ``fingerprint``.

    Shingles are all n-grams of ``shingle_words`` words, including duplicates, ASCII-lowercased and
    joined by spaces. A shorter text forms a single shingle. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes (seed 42). Null or blank text has fingerprint 0.
    """
    words = col("words")
    start_words = F.slice(words, 1, greatest(size(words) - shingle_words + 1, lit(1)))

    def hash_shingle(word: Column, index: Column) -> Column:
        next_words = (get(words, index + offset) for offset in range(1, shingle_words))
        return xxhash64(concat_ws(" ", word, *next_words))

    tokenized = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("key"),
        extract_words(ascii_lower("text")).alias("words"),
    )
    hashed = tokenized.select(
        "doc_id", "key", transform(start_words, hash_shingle).alias("hashes")
    )
    limit_arrow_batches(docs.sparkSession)
    return hashed.mapInArrow(
        _majority_bits, "doc_id long, key binary, fingerprint long"
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within Hamming ``radius``.

    Fingerprints are compared within each tile from ``assign_tiles``. Tiles emit a spanning forest
    instead of every matching pair, so dense clusters produce few edges.
    """
    return (
        assign_tiles(fingerprints, radius, tile_rows)
        .repartition(get_shuffle_partitions(fingerprints), "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, radius=radius), "a long, b long")
    )


def assign_tiles(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = 2048
) -> DataFrame:
    """Return ``(tile, fingerprint)`` rows, at most ``tile_rows`` per tile, connecting all matches.

    Bits are split round-robin into ``radius + 2`` bands. Fingerprints within ``radius`` agree on at
    least two bands, so they share a bucket for some band pair. Oversized buckets are split the same
    way: the varying bits are divided into ``radius + 1`` bands, and matches agree on at least one.
    Each split fixes a fraction of the bits, so a fingerprint's replication factor is bounded by
    the fingerprint width rather than by the bucket size.
    """
    if not 0 <= radius <= 62 or tile_rows < 2:
        raise ValueError("radius must be from 0 to 62, and tile_rows at least 2.")
    n_bands = radius + 2
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    masks = lit(_to_signed_int64([a | b for a, b in combinations(bands, 2)]))
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    entries = _bucket_by_masks(distinct.withColumn("tile", lit(0)), masks)

    fingerprint = col("fingerprint")
    varying_bits = col("varying")
    is_oversized = col("count") > tile_rows
    tiles = []
    while True:
        buckets = entries.groupBy("tile").agg(
            count("*").alias("count"),
            bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying"),
        )
        buckets = buckets.withColumn(
            "parts",
            when(is_oversized, _split_bits_into_masks(varying_bits, radius + 1)),
        )
        candidate_buckets, n_oversized = materialize_counted(
            buckets.filter(col("count") > 1), is_oversized
        )
        assigned = salted_join(entries, candidate_buckets, "tile", fingerprint, "inner")
        if not n_oversized:
            return union_by_name(assigned, *tiles).select("tile", "fingerprint")
        assigned = materialize(assigned)
        oversized = assigned.filter(is_oversized)
        all_within_radius = bit_count(varying_bits) <= radius
        tiles += [
            assigned.filter(~is_oversized),
            _pair_with_first(oversized.filter(all_within_radius)),
        ]
        entries = _bucket_by_masks(oversized.filter(~all_within_radius), col("parts"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose fingerprints match within ``radius``, directly or transitively.

    Returns one row per input row: ``doc_id``, ``key``, ``fingerprint``, ``component_id`` (the
    smallest id in the group) and ``keeper`` (the key of the group's canonical document).
    Null, empty and blank texts are matched like any others. Duplicate rows share a group, while
    different texts with the same id are evaluated independently. ``component_id`` is null only if
    every id in the group is null. Other columns are ignored. Empty input gives an empty result.
    """
    fingerprints = materialize(simhash(docs, shingle_words))
    clusters = _cluster_fingerprints(fingerprints, radius)
    canonical_docs = _first_per_component(clusters)
    labeled = salted_join(
        clusters.drop("first"), canonical_docs, "component", col("fingerprint"), "inner"
    )
    groups = labeled.select(
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("first.key").alias("keeper"),
    )
    grouped = salted_join(fingerprints, groups, "fingerprint", col("key"), "inner")
    return grouped.select("doc_id", "key", "fingerprint", "component_id", "keeper")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    clusters = _cluster_fingerprints(materialize(simhash(docs, shingle_words)), radius)
    canonical_keys = _first_per_component(clusters).select(
        col("first.key").alias(key_col)
    )
    numbered = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(_tiebreaker(docs))),
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _to_signed_int64(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


def _bucket_by_masks(entries: DataFrame, masks: Column) -> DataFrame:
    """Replicate each entry per mask and bucket it by tile, mask and masked fingerprint."""
    masked = entries.select("tile", "fingerprint", explode(masks).alias("mask"))
    bucket = xxhash64("tile", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return masked.select(bucket.alias("tile"), "fingerprint")


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` masks."""
    bit_masks = lit(_to_signed_int64([1 << position for position in range(64)]))
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, rank: rank % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_masks))), build_mask)


def _pair_with_first(entries: DataFrame) -> DataFrame:
    """Pair each fingerprint with its bucket's minimum in a two-row tile.

    Used for buckets with too few varying bits to split, where every pair is within the radius.
    """
    bucket_mins = entries.groupBy("tile").agg(F.min("fingerprint").alias("first"))
    pairs = entries.join(bucket_mins, "tile").withColumn(
        "tile", xxhash64("tile", "fingerprint")
    )
    return pairs.select(
        "tile", explode(array("fingerprint", "first")).alias("fingerprint")
    )


def _cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and ``first`` document."""
    components = connected_components(link_fingerprints(fingerprints, radius))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "key")
    return materialize(
        fingerprints.groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"))
        .join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .withColumn("component", coalesce("component", "fingerprint"))
    )


def _first_per_component(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("component").agg(F.min("first").alias("first"))


def _tiebreaker(docs: DataFrame) -> Column:
    """Build a sort key for rows with the same id and text, regardless of column types."""
    names = [name.replace("`", "``") for name in docs.columns if name.lower() != "text"]
    return to_json(struct(*(f"`{name}`" for name in names)))


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["hashes"].value_lengths().to_numpy()
        hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
        offsets = lengths_to_offsets(lengths)
        nonempty_rows = np.flatnonzero(lengths)
        counts = np.zeros((len(lengths), 64), np.int64)
        for start, end in chunk_ranges(lengths[nonempty_rows], _HASHES_PER_BATCH):
            rows = nonempty_rows[start:end]
            chunk = hashes[offsets[rows[0]] : offsets[rows[-1] + 1]]
            row_starts = offsets[rows] - offsets[rows[0]]
            # Count two bit positions per sum, one in each 32-bit half of a uint64.
            sums_by_bit = [
                np.add.reduceat(chunk >> bit & (1 << 32 | 1), row_starts)
                for bit in range(32)
            ]
            packed_counts = np.transpose(sums_by_bit)
            counts[rows] = np.hstack([packed_counts & 0xFFFFFFFF, packed_counts >> 32])
        bits = np.packbits(2 * counts > lengths[:, None], axis=1, bitorder="little")
        fingerprints = pa.array(bits.view("<i8").ravel())
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprints)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _iter_complete_tiles(batches):
        bounds = np.append(np.flatnonzero(changes(tiles)), len(tiles))
        sizes = np.diff(bounds)
        for start, end in chunk_ranges(sizes**2, _PAIRS_PER_BATCH):
            chunk = fingerprints[bounds[start] : bounds[end]]
            tile_ends = np.repeat(np.cumsum(sizes[start:end]), sizes[start:end])
            left, right = find_pairs_within_radius(
                chunk.view(np.uint64), tile_ends, radius
            )
            pairs = pa.record_batch({"a": chunk[left], "b": chunk[right]})
            for forest in label_components(iter([pairs])):
                yield forest.rename_columns(["a", "b"])


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk batches sorted by tile so that each chunk ends on a tile boundary."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer
