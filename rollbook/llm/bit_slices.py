"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time."""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import ranges

LANES = 64

# Number of bit planes to accumulate before checking for blocks to prune.
_PLANES_PER_STEP = 8

_ALL_ONES = np.uint64(2**64 - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``lane`` of ``planes[b, block]`` is bit ``b`` of fingerprint ``64 * block + lane``.
    """
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs ``i < j < ends[i]`` of unsigned fingerprints within Hamming distance ``radius``.

    Each fingerprint probes the blocks that follow it. A block's 64 distances are stored in
    bit-sliced counters, one word per counter bit, initialized to overflow as soon as a distance
    exceeds the radius. A carry-save adder accumulates two planes at a time. A block is pruned once
    all of its lanes have overflowed.
    """
    planes = to_bit_planes(fingerprints)
    index = np.arange(len(fingerprints))
    first_block = (index + 1) // LANES
    n_blocks = np.where(index + 1 < ends, (ends - 1) // LANES - first_block + 1, 0)
    probe, block = np.repeat(index, n_blocks), ranges(first_block, n_blocks)
    active = _lane_mask_from(probe + 1 - block * LANES) & ~_lane_mask_from(
        ends[probe] - block * LANES
    )

    n_bits = max(radius.bit_length(), 1)
    bias = (1 << n_bits) - 1 - radius
    counter = [
        np.full(len(probe), _ALL_ONES * np.uint64(bias >> k & 1)) for k in range(n_bits)
    ]
    for first_bit in range(0, 64, _PLANES_PER_STEP):
        probe_hash = fingerprints[probe]
        for bit in range(first_bit, first_bit + _PLANES_PER_STEP, 2):
            diff_lo, diff_hi = (
                planes[b][block] ^ -(probe_hash >> np.uint64(b) & 1)
                for b in (bit, bit + 1)
            )
            half_sum = diff_lo ^ diff_hi
            counter[0], carry = counter[0] ^ half_sum, (diff_lo & diff_hi) | (
                counter[0] & half_sum
            )
            for k in range(1, n_bits):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            active &= ~carry
        active_idx = np.flatnonzero(active)
        probe, block, active, *counter = (
            arr[active_idx] for arr in (probe, block, active, *counter)
        )

    match_idx, lane = np.nonzero(_unpack_bits(active))
    return probe[match_idx], block[match_idx] * LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_from(lane: np.ndarray) -> np.ndarray:
    return np.where(
        lane < LANES, _ALL_ONES << np.clip(lane, 0, 63).astype(np.uint64), np.uint64(0)
    )
