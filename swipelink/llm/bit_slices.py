"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed in blocks of 64: bit plane ``p`` of a block is one word that holds bit ``p`` of every
fingerprint, one per lane. Distances from a probe to a block are accumulated in bit-sliced counters, with one word per
counter bit, so each bitwise operation updates 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from swipelink.llm.texts import iter_weighted_slices
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Masks with the lowest n bits set, for n from 0 to 64.
_LOW_LANE_MASKS = np.array([(1 << num_lanes) - 1 for num_lanes in range(65)], np.uint64)
_COMPARISON_BATCH_SIZE = 1 << 14
_PRUNE_INTERVAL_PLANES = 8


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``, in bounded batches."""
    planes = _to_bit_planes(fingerprints)
    positions = np.arange(len(fingerprints))
    first_block = (positions + 1) // 64
    block_counts = np.where(ends > positions + 1, (ends - 1) // 64 - first_block + 1, 0)
    for batch_slice in iter_weighted_slices(block_counts, _COMPARISON_BATCH_SIZE):
        counts = block_counts[batch_slice]
        probes = np.repeat(positions[batch_slice], counts)
        blocks = (
            first_block[probes]
            + np.arange(len(probes))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        start_masks, end_masks = (
            _LOW_LANE_MASKS[np.clip(bound - 64 * blocks, 0, 64)]
            for bound in (probes + 1, ends[probes])
        )
        match_indices, lane_masks = _filter_within_radius(
            planes, fingerprints[probes], blocks, end_masks & ~start_masks, radius
        )
        mask_indices, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[match_indices[mask_indices]], 64 * blocks[
            match_indices[mask_indices]
        ] + lanes


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probe-block comparisons with an active lane within ``radius``, and masks of those lanes."""
    # Bias the counters so they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), _LOW_LANE_MASKS[64 * (bias >> bit & 1)])
        for bit in range(counter_bits)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ -(probes >> p & 1) for p in (plane, plane + 1)
        )
        # A carry-save adder sums two planes at once, so only one carry propagates to the higher bits.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PRUNE_INTERVAL_PLANES == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
    return indices, lane_masks


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into an array of 64-bit words indexed by ``[plane, block]``."""
    by_plane = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T
    return np.ascontiguousarray(np.packbits(by_plane, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
