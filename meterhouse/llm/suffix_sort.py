"""Suffix sorting that compares polynomial hashes instead of bytes.

Precomputed prefix hashes allow any two substrings to be compared in constant time. A binary search
then finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
The sorted order is verified against the bytes, and the sort is retried with another base after a hash
collision. Some long strings, such as Thue-Morse words, collide modulo 2**64 under every base, so the
final fallback is direct byte comparison. The result is always exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from meterhouse.llm.batches import concat_ranges

_MAX_HASH_ATTEMPTS = 2
_COMPARE_BATCH_BYTES = 1 << 20


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and their LCP array (``common``), which is -1 at the start of each group."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per suffix, shared by suffixes in the same group whose first ``length`` bytes match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def compute_powers(base: int, size: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** size``, modulo 2**64."""
    return np.cumprod(np.full(size, base, np.uint64))


def generate_odd_bases() -> Iterator[int]:
    return (xxh3_64_intdigest(b"base", attempt) | 1 for attempt in count())


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_bounds: tuple[np.ndarray, np.ndarray],
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort the suffixes defined by ``starts`` and ``lengths`` within each contiguous group.

    ``group_bounds`` holds the start and stop index of each suffix's group. If ``bases`` is given,
    only those hash bases are tried, with no fallback to byte comparison.
    """
    for base in bases or islice(generate_odd_bases(), _MAX_HASH_ATTEMPTS):
        if suffix_array := _sort_and_verify(
            _HashedSuffixComparator(data, starts, lengths, base), group_bounds
        ):
            return suffix_array
    if bases:
        raise ValueError("hashes collided under every base")
    return _sort_and_verify(_SuffixComparator(data, starts, lengths), group_bounds)


def _sort_and_verify(
    comparator: _SuffixComparator, group_bounds: tuple[np.ndarray, np.ndarray]
) -> SuffixArray | None:
    """Build the suffix array, or return None if it fails verification."""
    order = _merge_sort(comparator, *group_bounds)
    non_first_idx = np.flatnonzero(np.arange(len(order)) > group_bounds[0])
    previous = order[non_first_idx - 1]
    current = order[non_first_idx]
    lcp = np.full(len(order), -1)
    lcp[non_first_idx] = comparator.common_extension(previous, current)
    return (
        SuffixArray(order, lcp)
        if comparator.verify(previous, current, lcp[non_first_idx])
        else None
    )


class _SuffixComparator:
    """Vectorized bytewise comparison of suffix pairs. Suffixes are identified by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._data = data
        self._starts = starts
        self._lengths = lengths

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp, active_idx = np.zeros(len(left), np.int64), np.arange(len(left))
        while len(active_idx):
            width = (
                min(
                    _COMPARE_BATCH_BYTES // len(active_idx),
                    self._lengths[left[active_idx]].max(),
                )
                + 1
            )
            offsets = lcp[active_idx, None] + np.arange(width)
            left_bytes, right_bytes = (
                self._byte(side[active_idx, None], offsets) for side in (left, right)
            )
            match_lengths = np.logical_and.accumulate(
                (left_bytes == right_bytes) & (left_bytes >= 0), axis=1
            ).sum(axis=1)
            lcp[active_idx] += match_lengths
            active_idx = active_idx[match_lengths == width]
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative value where ``left`` sorts first, 0 where both are equal, and a positive value otherwise."""
        lcp = self.common_extension(left, right)
        return self._byte(left, lcp) - self._byte(right, lcp)

    def verify(
        self, previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check that adjacent suffixes share ``lcp`` bytes and then either differ in sorted order or both end."""
        previous_prefixes, current_prefixes = (
            self._data[concat_ranges(self._starts[side], lcp)]
            for side in (previous, current)
        )
        previous_byte = self._byte(previous, lcp)
        current_byte = self._byte(current, lcp)
        return np.array_equal(previous_prefixes, current_prefixes) and bool(
            np.all((previous_byte < current_byte) | (previous_byte < 0))
        )

    def _byte(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self._data.take(self._starts[suffixes] + offsets, mode="clip").astype(
            np.int16
        )
        return np.where(offsets < self._lengths[suffixes], values, -1)


class _HashedSuffixComparator(_SuffixComparator):
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        super().__init__(data, starts, lengths)
        self._powers = compute_powers(base, len(data) + 1)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[:-1], out=self._prefixes[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        left_prefix = self._prefixes[left_starts]
        right_prefix = self._prefixes[right_starts]
        # A substring's hash includes the power for its start position, so scale each side by the other's power.
        left_scale = self._powers[right_starts]
        right_scale = self._powers[left_starts]
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high + 1) >> 1
            left_hash = (
                self._prefixes[left_starts + middle] - left_prefix
            ) * left_scale
            is_match = (
                left_hash
                == (self._prefixes[right_starts + middle] - right_prefix) * right_scale
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low


def _merge_sort(
    comparator: _SuffixComparator, group_starts: np.ndarray, group_stops: np.ndarray
) -> np.ndarray:
    """Run a stable bottom-up merge sort, using binary search to rank each suffix in the run it is merged with."""
    order, width = np.arange(len(group_starts)), 1
    while len(positions := np.flatnonzero(group_stops - group_starts > width)):
        start = group_starts[positions]
        stop = group_stops[positions]
        run_idx, rank = np.divmod(positions - start, width)
        other_run_start = np.minimum(start + (run_idx ^ 1) * width, stop)
        low = other_run_start.copy()
        high = np.minimum(other_run_start + width, stop)
        while len(active_idx := np.flatnonzero(low < high)):
            middle = (low[active_idx] + high[active_idx]) >> 1
            # Break ties in favor of the left run to keep the sort stable.
            precedes = comparator.compare(
                order[middle], order[positions[active_idx]]
            ) < (run_idx[active_idx] & 1)
            low[active_idx[precedes]] = middle[precedes] + 1
            high[active_idx[~precedes]] = middle[~precedes]
        order[start + (run_idx & ~1) * width + rank + low - other_run_start] = order[
            positions
        ]
        width *= 2
    return order
