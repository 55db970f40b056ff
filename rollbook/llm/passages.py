"""Find candidate duplicate passages across documents and assign them to buckets for comparison.

A *window* is a substring of the minimum match length, and its *anchor* is its minimizer: the
smallest hash of its n-grams of about half that length. Equal windows have equal anchors, so a
window whose anchor appears in no other document cannot be a duplicate. Every other anchor is
assigned a bucket (the ``home`` column), derived from one of the pages of text that contain it.
Adjacent anchors usually share a bucket, so a duplicated passage is shuffled as one row instead of
as overlapping windows. Hashes only determine bucketing; collisions cost time but do not affect results.

Any bucket assignment is correct as long as equal windows share a bucket. Oversized buckets can
therefore be split: first by anchor, then by anchors of longer n-grams, and finally by whole windows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from rollbook.llm.arrays import changes, extract_byte_slices, flatten_bytes, ranges
from rollbook.llm.corpus import get_shuffle_partitions
from rollbook.llm.routing import (
    MESSAGE_SCHEMA,
    ButterflyRouter,
    RoutedItems,
    unpack_messages,
)
from rollbook.llm.suffix_arrays import uint64_prefix_keys

# Documents are split into pages of this many windows. Passages never cross a page boundary.
PAGE_SIZE = 4096
# Maximum number of messages that a chunk of text uses to send its anchors.
FAN_OUT = 256

_BATCH_BYTES = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive ``windows`` sharing an anchor, at offset ``start`` in the text of ``row``."""

    anchor: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def find_candidate_passages(
    texts: DataFrame, length: int, chunk_bytes: int
) -> DataFrame:
    """Return ``home``, ``key``, ``doc_id``, ``start`` and ``bytes`` for each candidate passage.

    ``texts`` has ``key``, ``doc_id`` and ``bytes``, with at least ``length`` bytes per row. A window
    shared by two texts lies in exactly one passage of each, and those passages have the same bucket.

    The texts are hash-partitioned into chunks of about ``chunk_bytes``. A chunk emits each anchor
    once, or twice if it occurs in several of its texts, so a passage found in every document does not
    create a hot key. Anchors are routed in packed arrays to their shard of the hash space and back.
    """
    n_shards = math.ceil(
        (texts.agg(F.sum(F.length("bytes"))).first()[0] or 1) / chunk_bytes
    )
    n_partitions = get_shuffle_partitions(texts)
    chunk_id = pmod(xxhash64("key"), lit(max(n_shards, n_partitions)))
    chunks = (
        texts.withColumn("node", chunk_id).repartition(n_partitions, "node").distinct()
    )
    router = ButterflyRouter(max(n_shards, n_partitions), FAN_OUT)
    ngram_size = anchor_lengths(length)[0]

    def find_sharded_runs(rows: pa.Table) -> _AnchorRuns:
        """Find anchor runs, storing the shard in each anchor's high 32 bits; the low 32 are its tag."""
        runs = _find_anchor_runs(rows, length, ngram_size)
        return runs._replace(
            anchor=(runs.anchor >> 32) % n_shards << 32 | runs.anchor & 0xFFFFFFFF
        )

    def send_candidates(rows: pa.Table) -> pa.Table:
        return router.send(
            rows["node"][0].as_py(),
            _build_anchor_candidates(rows, find_sharded_runs(rows)),
        )

    def send_shared_anchors(candidates: pa.Table) -> pa.Table:
        return router.send(
            candidates["node"][0].as_py(),
            _reduce_shared_anchors(unpack_messages(candidates)),
        )

    def extract_passages(rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        runs = find_sharded_runs(rows)
        return _merge_runs_into_passages(
            rows,
            runs,
            _lookup_buckets(runs.anchor, unpack_messages(shared_anchors)),
            length,
        )

    candidates = router.deliver(
        chunks.groupBy("node").applyInArrow(send_candidates, MESSAGE_SCHEMA)
    )
    shared_anchors = router.deliver(
        candidates.groupBy("node").applyInArrow(send_shared_anchors, MESSAGE_SCHEMA)
    )
    cogrouped = chunks.groupBy("node").cogroup(shared_anchors.groupBy("node"))
    return cogrouped.applyInArrow(
        extract_passages, "home long, key binary, doc_id long, start long, bytes binary"
    )


def anchor_lengths(length: int) -> list[int]:
    """Return the n-gram sizes used to split oversized buckets, up to the window length."""
    base_size = max(length // 16, 1) * 8
    return sorted(
        {base_size, (base_size + length) // 2, (base_size + 3 * length) // 4, length}
    )


def split_passages_by_anchor(
    passages: pa.Table, length: int, ngram_size: int
) -> pa.Table:
    """Re-split passages, bucketing each window by the anchor of its ``ngram_size``-byte n-grams."""
    runs = _find_anchor_runs(passages, length, ngram_size)
    return _merge_runs_into_passages(
        passages, runs, runs.anchor & (1 << 63) - 1, length
    )


def _find_anchor_runs(rows: pa.Table, length: int, ngram_size: int) -> _AnchorRuns:
    """Group the windows of every row into runs that share an anchor."""
    data, offsets = flatten_bytes(rows["bytes"])
    n_windows = np.diff(offsets) - length + 1
    n_pages = -(-n_windows // PAGE_SIZE)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[np.repeat(offsets[:-1], n_pages) + ranges(0, n_pages) * PAGE_SIZE] = (
        True
    )
    is_boundary[offsets[:-1] + n_windows] = True

    positions, minima = [], []
    for batch_start in range(0, len(data), _BATCH_BYTES):
        batch_end = batch_start + _BATCH_BYTES
        min_hashes = _window_min_hashes(
            data[batch_start : batch_end + length], length, ngram_size
        )[:_BATCH_BYTES]
        run_starts = np.flatnonzero(
            changes(min_hashes) | is_boundary[batch_start:batch_end]
        )
        positions.append(run_starts + batch_start)
        minima.append(min_hashes[run_starts])

    position = np.concatenate(positions)
    anchor = _mix_bits(np.concatenate(minima)).view(np.int64)
    row = np.searchsorted(offsets, position, "right") - 1
    start = position - offsets[row]
    run_length = np.diff(position, append=len(data))
    in_bounds = start < n_windows[row]
    return _AnchorRuns(
        anchor[in_bounds], row[in_bounds], start[in_bounds], run_length[in_bounds]
    )


def _window_min_hashes(data: np.ndarray, length: int, ngram_size: int) -> np.ndarray:
    """Return the minimum hash of the ``ngram_size``-byte n-grams in the window at each position."""
    words = uint64_prefix_keys(np.concatenate([data, np.zeros(length, np.uint8)]))
    hashes = np.zeros(len(data) + length - ngram_size, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    covered = 1
    ngrams_per_window = length - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _build_anchor_candidates(rows: pa.Table, runs: _AnchorRuns) -> RoutedItems:
    order = np.argsort(runs.anchor)
    anchor, row, start, _ = (column[order] for column in runs)
    key_prefixes = (
        flatten_bytes(rows["key"])[0]
        .reshape(rows.num_rows, -1)[:, :8]
        .copy()
        .view("<u8")
        .ravel()
    )
    page_hash = _mix_bits(
        key_prefixes[row] + (start // PAGE_SIZE).astype(np.uint64)
    ).astype("<u4")

    group_starts = np.flatnonzero(changes(anchor))
    repeats = 1 + (
        np.minimum.reduceat(row, group_starts) != np.maximum.reduceat(row, group_starts)
    )
    anchor = anchor[group_starts].repeat(repeats)
    buckets = np.minimum.reduceat(page_hash, group_starts).repeat(repeats)
    return RoutedItems(anchor >> 32, anchor.astype("<u4"), buckets)


def _reduce_shared_anchors(candidates: RoutedItems) -> RoutedItems:
    """Keep a shard's candidates whose anchor occurs more than once, each with its minimum bucket id."""
    _, anchor_index, counts = np.unique(
        candidates.tags, return_inverse=True, return_counts=True
    )
    buckets = np.full(len(counts), 0xFFFFFFFF, "<u4")
    np.minimum.at(buckets, anchor_index, candidates.values)
    shared = np.flatnonzero(counts[anchor_index] > 1)
    return RoutedItems(
        candidates.peers[shared], candidates.tags[shared], buckets[anchor_index[shared]]
    )


def _lookup_buckets(wanted: np.ndarray, shared_anchors: RoutedItems) -> np.ndarray:
    """Return the bucket of each anchor in ``wanted``, or -1 if no other text contains it."""
    anchors = shared_anchors.peers.astype(np.int64) << 32 | shared_anchors.tags
    order = np.argsort(anchors)
    index = np.searchsorted(anchors[order], wanted)
    is_match = np.append(anchors[order], -1)[index] == wanted
    return np.where(
        is_match,
        np.append(shared_anchors.values[order].astype(np.int64), -1)[index],
        -1,
    )


def _merge_runs_into_passages(
    rows: pa.Table, found: _AnchorRuns, home: np.ndarray, length: int
) -> pa.Table:
    """Merge adjacent runs with the same bucket into passages, dropping runs without a bucket."""
    group_starts = np.flatnonzero(changes(found.row, found.start // PAGE_SIZE, home))
    sizes = (np.add.reduceat(found.windows, group_starts) + length - 1)[
        home[group_starts] >= 0
    ]
    group_starts = group_starts[home[group_starts] >= 0]
    row = found.row[group_starts]
    start = found.start[group_starts]
    data, offsets = flatten_bytes(rows["bytes"])
    base_offset = rows["start"].to_numpy()[row] if "start" in rows.column_names else 0
    return pa.table(
        {
            "home": home[group_starts],
            "key": rows["key"].take(row),
            "doc_id": rows["doc_id"].take(row),
            "start": base_offset + start,
            "bytes": extract_byte_slices(data, offsets[row] + start, sizes),
        }
    )
