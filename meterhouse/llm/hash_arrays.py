"""Read-only maps from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

The leading bits of a hash select a shard, and the next bits a small bucket of its sorted array, so
only a 32-bit remainder is stored. The false positive rate is about one in 300 million lookups,
regardless of map size; an exact map stores full hashes instead. Few rows of counts are distinct, so
they are dictionary-encoded and each entry stores only a row index.

The number of shards is determined by the counting step, after which they are merged into a few files.
All shards in a file are searched in one pass, so lookup cost does not depend on the number of shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterhouse.llm.batches import hash_rows, run_starts
from meterhouse.llm.cluster import (
    create_file,
    get_distributed_path,
    read_arrays,
    write_arrays,
)

_ENTRIES_PER_BUCKET = 16
_MAX_FILE_BITS = 4


class _Shard(NamedTuple):
    stretches: np.ndarray
    remainders: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


@dataclass
class ShardedHashMap:
    """A hash map stored under ``uri`` in ``2 ** shard_bits`` shards, with ``columns`` counts per row."""

    uri: str
    shard_bits: int
    columns: int
    exact: bool = False
    _mapped: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def file_bits(self) -> int:
        return min(self.shard_bits, _MAX_FILE_BITS)

    @property
    def _shards_per_file(self) -> int:
        return 1 << self.shard_bits - self.file_bits

    def write_shard(
        self, staging_uri: str, shard_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Write a shard's sorted hashes and their ``counts`` (one array per column) under ``staging_uri``."""
        bucket_bits = (len(hashes) // _ENTRIES_PER_BUCKET).bit_length()
        buckets, remainders = self._split(hashes, np.uint64(bucket_bits))
        encoded = pa.array(hash_rows(counts)).dictionary_encode()
        row_numbers = encoded.indices.to_numpy()
        representative_indices = np.empty(len(encoded.dictionary), np.int64)
        representative_indices[row_numbers] = np.arange(len(hashes))
        arrays = _Shard(
            _downcast(np.searchsorted(buckets, np.arange((1 << bucket_bits) + 1))),
            remainders,
            _downcast(row_numbers),
            _downcast(counts[:, representative_indices].T.ravel()),
        )
        write_arrays(f"{staging_uri}/{shard_id}.arrow", arrays._asdict())

    def join_shards(
        self, staging_uri: str, file_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge staged shards into a file, one at a time, and append a footer that indexes their arrays.

        For each shard, yields the first count of each distinct row and the number of entries with that row.
        """
        footer = []
        with create_file(f"{self.uri}/{file_id}.bin") as sink:
            for shard_id in range(
                file_id * self._shards_per_file, (file_id + 1) * self._shards_per_file
            ):
                shard = _Shard(
                    *(
                        array.to_numpy()
                        for array in read_arrays(
                            f"{staging_uri}/{shard_id}.arrow"
                        ).values()
                    )
                )
                footer.append([(len(shard.stretches) - 1).bit_length() - 1])
                for array in shard:
                    footer[-1] += [sink.tell(), array.itemsize]
                    sink.write(array.tobytes() + bytes(-array.nbytes % 8))
                yield shard.rows[:: self.columns].astype(np.int64), np.bincount(
                    shard.row_numbers
                )
            sink.write(np.array(footer, np.int64).T.tobytes())

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the counts for the given hashes, one array per column, with zeros for missing hashes."""
        counts = np.zeros((self.columns, len(hashes)), np.uint64)
        file_ids = _downcast(hashes >> 64 - self.file_bits)
        order = np.argsort(file_ids, kind="stable")
        for start, stop in pairwise([*run_starts(file_ids[order]), len(order)]):
            query_indices = order[start:stop]
            found_indices, found_counts = self._search(
                self._map(int(file_ids[query_indices[0]])), hashes[query_indices]
            )
            counts[:, query_indices[found_indices]] = found_counts
        return counts

    def _split(
        self, hashes: np.ndarray, bucket_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shifted_hashes = hashes << self.shard_bits
        remainders = (
            hashes
            if self.exact
            else (shifted_hashes >> 32 - bucket_bits).astype(np.uint32)
        )
        return (shifted_hashes >> 64 - bucket_bits).view(np.int64), remainders

    def _search(
        self, data: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the hashes found by a vectorised binary search within each hash's bucket."""
        footer = data[-(1 + 2 * len(_Shard._fields)) * self._shards_per_file :].view(
            np.int64
        )
        bucket_bits = footer[: self._shards_per_file].view(np.uint64)
        array_metadata = footer[self._shards_per_file :]
        layout = _Shard(*array_metadata.reshape(-1, 2, self._shards_per_file))
        shards = (hashes >> 64 - self.shard_bits).view(
            np.int64
        ) & self._shards_per_file - 1

        buckets, targets = self._split(hashes, bucket_bits[shards])
        start, stop = _read_shard_values(
            data, layout.stretches, shards, np.stack([buckets, buckets + 1])
        ).view(np.int64)
        remainders = data.view(targets.dtype)
        base = (layout.remainders[0] // targets.itemsize)[shards]
        positions, size = base + start, stop - start
        for _ in range(int(size.max() - 1).bit_length()):
            half = size >> 1
            positions += half * (remainders[positions + half] <= targets)
            size -= half
        found_indices = np.flatnonzero((size > 0) & (remainders[positions] == targets))
        row_numbers = _read_shard_values(
            data,
            layout.row_numbers,
            shards[found_indices],
            (positions - base)[found_indices],
        ).view(np.int64)
        cell_indices = row_numbers * self.columns + np.arange(self.columns)[:, None]
        return found_indices, _read_shard_values(
            data, layout.rows, shards[found_indices], cell_indices
        )

    def _map(self, file_id: int) -> np.ndarray:
        if file_id not in self._mapped:
            self._mapped[file_id] = np.asarray(
                np.memmap(
                    f"{get_distributed_path(self.uri)}/{file_id}.bin", "<u8", mode="r"
                )
            )
        return self._mapped[file_id]


def _read_shard_values(
    data: np.ndarray, layout: np.ndarray, shards: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Read the values at ``indices`` from one array per shard. ``layout`` holds each array's byte offset and item size."""
    starts, item_sizes = layout
    masks = ~np.uint64(0) >> (64 - 8 * item_sizes).view(np.uint64)
    byte_offsets = starts[shards] + indices * item_sizes[shards]
    return (
        data[byte_offsets >> 3] >> (8 * (byte_offsets & 7)).view(np.uint64)
        & masks[shards]
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))
