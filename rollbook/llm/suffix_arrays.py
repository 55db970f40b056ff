"""Suffix sorting and longest previous factors (LPF) for a single bounded-size text shard."""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import changes


def uint64_prefix_keys(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes at each position, zero-padded, as an order-preserving uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, ordinals: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest prefix length each suffix at ``starts`` shares with an earlier suffix.

    A suffix is earlier if its ordinal is smaller. Lengths are capped at ``max_length``, and every
    suffix must be at least that long. The best match is always the nearest earlier suffix on either
    side in suffix order, so only the previous and next smaller ordinals are compared (Crochemore
    and Ilie, "Computing longest previous factor in linear time and applications", 2008).
    """
    ranks_by_length, keys = _rank_prefixes(
        np.concatenate([data, np.zeros(2 * max_length + 8, np.uint8)]), max_length
    )
    order = np.argsort(keys[starts])
    suffixes = starts[order]
    ordinals = ordinals[order]
    last = len(order) - 1

    sorted_lpf = np.zeros(len(order), np.int64)
    for neighbors in (
        previous_smaller_indices(ordinals),
        last - previous_smaller_indices(ordinals[::-1])[::-1],
    ):
        valid_indices = np.flatnonzero((neighbors >= 0) & (neighbors <= last))
        current = suffixes[valid_indices]
        earlier = suffixes[neighbors[valid_indices]]
        lcp = _common_prefix_lengths(
            ranks_by_length, keys, current, earlier, max_length
        )
        sorted_lpf[valid_indices] = np.maximum(sorted_lpf[valid_indices], lcp)
    lpf = np.empty_like(sorted_lpf)
    lpf[order] = sorted_lpf
    return lpf


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using pointer jumping."""
    pointers = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(values[:-1] >= values[1:]) + 1
    while len(active):
        targets = pointers[active] = pointers[pointers[active]]
        active = active[(targets >= 0) & (values[targets] >= values[active])]
    return pointers


def _rank_prefixes(
    data: np.ndarray, depth: int
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Rank each position's 1, 2, 4, ...-byte prefixes, with keys for at least ``depth`` bytes."""
    length, keys = 8, uint64_prefix_keys(data)
    ranks_by_length = {
        1: data,
        2: (keys >> 48).astype(np.uint16),
        4: (keys >> 32).astype(np.uint32),
    }
    while length < depth:
        order = np.argsort(keys)
        ranks = ranks_by_length[length] = np.empty(len(keys), np.uint32)
        ranks[order] = np.cumsum(changes(keys[order]), dtype=np.uint32)
        step = min(length, depth - length)
        keys = ranks.astype(np.uint64) << 32
        keys[:-step] |= ranks[step:]
        length += step
    return ranks_by_length, keys


def _common_prefix_lengths(
    ranks_by_length: dict[int, np.ndarray],
    keys: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_length: int,
) -> np.ndarray:
    lcp = np.full(len(left), max_length)
    mismatches = np.flatnonzero(keys[left] != keys[right])
    positions = left[mismatches]
    distance = right[mismatches] - left[mismatches]
    for length in sorted(ranks_by_length, reverse=True):
        positions += length * (
            ranks_by_length[length][positions]
            == ranks_by_length[length][positions + distance]
        )
    lcp[mismatches] = np.minimum(positions - left[mismatches], max_length)
    return lcp
