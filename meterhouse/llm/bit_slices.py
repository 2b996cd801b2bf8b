"""Bit-sliced Hamming distance, comparing one fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes in blocks of 64: word ``b`` of a block holds bit ``b`` of
each fingerprint. XOR with the query's bit flags the lanes that differ at that position, and the
mismatches are accumulated in bit-sliced counters.
"""

from __future__ import annotations

import numpy as np

from meterhouse.llm.batches import concat_ranges

BITS = 64
_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_QUERY_BATCH_SIZE = 2048


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Invert :func:`unpack_bits` along the last axis."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )[..., 0]


def cluster_by_hamming_distance(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component, linking pairs within ``radius`` bits.

    Fingerprint ``i`` is compared with ``fingerprints[i + 1:stops[i]]``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = pack_bits(unpack_bits(padded).T.reshape(BITS, -1, _LANES))
    roots = np.arange(len(fingerprints))
    query_indices = np.flatnonzero(stops > roots + 1)
    for batch_start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        queries = query_indices[batch_start : batch_start + _QUERY_BATCH_SIZE]
        first_block = (queries + 1) // _LANES
        block_counts = (stops[queries] - 1) // _LANES - first_block + 1
        query = np.repeat(queries, block_counts)
        block = concat_ranges(first_block, block_counts)
        lane_masks = _lane_mask_from(query + 1 - block * _LANES) & ~_lane_mask_from(
            stops[query] - block * _LANES
        )
        pair, lane = _find_within_radius(
            planes, fingerprints[query], block, lane_masks, radius
        )
        _union_groups(roots, query[pair], block[pair] * _LANES + lane)
    return roots


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << np.clip(first_lane, 0, _LANES).astype(np.uint64)


def _find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block, and return (query, lane) indices within ``radius``."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = (1 << width) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK if bias >> bit & 1 else 0, np.uint64)
        for bit in range(width)
    ]
    exceeded = ~lane_masks
    active = np.arange(len(queries))

    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        query, block = queries[active], blocks[active]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][block] ^ (query >> bit & 1) * _ALL_LANES_MASK
                for bit in (plane, plane + 1)
            )
            # A carry-save adder sums two planes at once, so only its carry propagates to the higher bits.
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for bit in range(1, width):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            exceeded |= carry
        has_candidates = exceeded != _ALL_LANES_MASK
        active, exceeded, counters = (
            active[has_candidates],
            exceeded[has_candidates],
            [counter[has_candidates] for counter in counters],
        )

    row, lane = np.nonzero(unpack_bits(~exceeded))
    return active[row], lane


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the groups of each (left, right) pair in place, using the lowest index as the root."""
    while (roots[left] != roots[right]).any():
        pair_roots = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
