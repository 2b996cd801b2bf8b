"""Sum-by-key aggregation for high-cardinality tables, with about as many keys as a corpus has words.

As Spark rows, n-gram counts would shuffle many times the size of the source text. Instead, each task
pre-aggregates its rows and packs them into a few compressed blocks, partitioned by the leading bits of
each key's hash. A key occurs at most once per block, so there are no hot keys and shards are balanced.
A task emits at most ``2 ** FAN_OUT_BITS`` blocks to keep them large; higher shard counts take
additional shuffle rounds.

Tables are column-major uint64 arrays of shape ``(columns, rows)``, with the key columns first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.batches import hash_rows, run_starts

FAN_OUT_BITS = 8

_PACKED_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "size": pa.int64(),
        "planes": pa.binary(),
        "data": pa.binary(),
    }
)
PACKED_SCHEMA = from_arrow_schema(_PACKED_ARROW_SCHEMA)
EMPTY_PACKED_BATCH = pa.RecordBatch.from_pylist([], _PACKED_ARROW_SCHEMA)


@dataclass(frozen=True)
class ShardedAggregator:
    """Aggregates tables with ``keys`` key columns and ``sums`` value columns across ``2 ** shard_bits`` shards."""

    keys: int
    sums: int
    shard_bits: int
    fan_out_bits: int

    def parcels(self, table: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate a table by key and pack it into blocks for :meth:`sum_shards`."""
        hashes, table = self._summed(table)
        # Derive the sender id from the content so that it is evenly distributed and deterministic across retries.
        return self._address(
            hashes,
            table,
            sender=int(hashes.sum()) % (1 << self.shard_bits),
            settled_bits=0,
        )

    def sum_shards(
        self,
        blocks: DataFrame,
        finalize_fn: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    ) -> DataFrame:
        """Aggregate every shard, call ``finalize_fn(shard, sorted_hashes, table)`` on it, and return the emitted blocks."""
        for settled_bits in range(
            self.fan_out_bits, self.shard_bits, self.fan_out_bits
        ):
            blocks = self._by_shard(
                blocks,
                lambda shard, hashes, table, bits=settled_bits: self._address(
                    hashes, table, shard, bits
                ),
            )
        placeholder_blocks = blocks.sparkSession.range(1 << self.shard_bits).selectExpr(
            "id", "0L", "X''", "X''"
        )
        return self._by_shard(blocks.union(placeholder_blocks), finalize_fn)

    def _by_shard(
        self,
        blocks: DataFrame,
        shard_fn: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch],
    ) -> DataFrame:
        def aggregate_shard(shard_blocks: pa.Table) -> pa.Table:
            return pa.table(
                shard_fn(
                    shard_blocks["shard"][0].as_py(),
                    *self._summed(self._unpack(shard_blocks)),
                )
            )

        return blocks.groupBy("shard").applyInArrow(aggregate_shard, PACKED_SCHEMA)

    def _summed(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct key hashes and one summed row per key. The input may omit trailing all-zero columns."""
        hashes, order = _sort_with_indices(hash_rows(table[: self.keys]))
        group_starts = run_starts(hashes)
        aggregated = np.zeros((len(table), len(group_starts)), "<u8")
        first_row_idx = order[group_starts]
        for column_idx, column in enumerate(table):
            if column_idx < self.keys:
                column.take(first_row_idx, out=aggregated[column_idx], mode="clip")
            elif column.any():
                np.add.reduceat(
                    column.take(order), group_starts, out=aggregated[column_idx]
                )
        return hashes[group_starts], aggregated

    def _address(
        self, hashes: np.ndarray, table: np.ndarray, sender: int, settled_bits: int
    ) -> pa.RecordBatch:
        """Pack rows into blocks by target shard. Each shuffle resolves more leading shard bits; ``sender`` fills the rest.

        Blocks store their values as byte planes, omitting high-order planes that are all zero.
        """
        unresolved_bits = max(self.shard_bits - settled_bits - self.fan_out_bits, 0)
        shards = (
            hashes >> 64 - self.shard_bits + unresolved_bits << unresolved_bits
            | sender % (1 << unresolved_bits)
        )
        byte_widths = [
            (int(column.max(initial=0)).bit_length() + 7) // 8 for column in table
        ]
        plane_ids = np.array(
            [
                8 * column_idx + byte_idx
                for column_idx, width in enumerate(byte_widths)
                for byte_idx in range(width)
            ],
            np.uint8,
        )
        planes = np.ascontiguousarray(
            _to_byte_view(table)[plane_ids // 8, :, plane_ids % 8]
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        rows = [
            (
                int(shards[start]),
                stop - start,
                plane_ids.tobytes(),
                compress(planes[:, start:stop].copy()),
            )
            for start, stop in pairwise([*run_starts(shards).tolist(), len(shards)])
        ]
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PACKED_ARROW_SCHEMA))
        )

    def _unpack(self, blocks: pa.Table) -> np.ndarray:
        sizes = blocks["size"].to_pylist()
        table = np.zeros((self.keys + self.sums, sum(sizes)), "<u8")
        decompress = zstandard.ZstdDecompressor().decompress
        start = 0
        for size, plane_id_bytes, data in zip(
            sizes, blocks["planes"].to_pylist(), blocks["data"].to_pylist()
        ):
            if size:
                plane_ids = np.frombuffer(plane_id_bytes, np.uint8)
                planes = np.frombuffer(decompress(data), np.uint8).reshape(
                    len(plane_ids), size
                )
                _to_byte_view(table)[
                    plane_ids // 8, start : start + size, plane_ids % 8
                ] = planes
                start += size
        return table


def _sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    ``np.sort`` is three times faster than ``np.argsort``, so the first pass packs each index into the
    low bits of its hash. The exact argsort then runs on nearly sorted data and is cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes.take(approx_order)
    exact_order = np.argsort(hashes, kind="stable")
    return hashes.take(exact_order), approx_order.take(exact_order)


def _to_byte_view(table: np.ndarray) -> np.ndarray:
    return table.view(np.uint8).reshape(*table.shape, 8)
