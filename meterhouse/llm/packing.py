"""Hierarchical packing of documents into training sequences of several context sizes.

Each document is split into as many full sequences of the largest context size as possible, and the
remainder is routed to the smallest tier that fits it. Tiers are packed largest first using best-fit
bin packing, with gaps filled from smaller tiers. Each task packs the documents it reads, so token ids
are never shuffled. Only one small row per sequence is shuffled, to assign training steps.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import Batches, split_batches
from meterhouse.llm.cluster import map_batches
from meterhouse.llm.corpus import deduplicate_by_id, texts
from meterhouse.llm.tokens import TextEncoder
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.scratch import stage

# Bytes of text per block. Documents in the same block are packed together.
BLOCK_BYTES = 8 << 20

_INT_COLUMNS = (
    "sequence_id",
    "tier",
    "offset",
    "doc_id",
    "doc_tokens",
    "start",
    "length",
)
_PIECES_SCHEMA = pa.schema(
    {**dict.fromkeys(_INT_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_BY_LENGTH = attrgetter("length")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences, returning one row per piece.

    A piece is a slice of ``length`` tokens beginning at ``start`` in document ``doc_id``, which has
    ``doc_tokens`` tokens in total. Its ``ids`` are encoded as little-endian 32-bit integers. It is placed at
    ``offset`` in ``sequence_id``, whose context size is ``tier``. All sequences are full except each task's last.

    A null or empty text produces only ``end_id``. Rows with a null id are dropped, and for duplicate ids
    the lexicographically greatest text is used. Empty input returns an empty DataFrame. Sequence ids are
    unique but not consecutive. Texts are not truncated, and other columns are ignored.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive context sizes")
    spark = docs.sparkSession
    if not (tokenizer_definition := HadoopFileSystem(spark).read_note(tokenizer_file)):
        raise FileNotFoundError(tokenizer_file)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_definition))
    pack_kwargs = {"encoder": encoder, "end_id": end_id, "sizes": sorted(set(tiers))}
    # Packing depends on the input partitioning, so stage the result to keep the sequences stable.
    return stage(
        map_batches(
            texts(deduplicate_by_id(docs)),
            _pack_batches,
            from_arrow_schema(_PIECES_SCHEMA),
            **pack_kwargs,
        )
    )


def balance_steps(
    pieces: DataFrame, *, devices: int = 8, tokens_per_device: int = 8192
) -> DataFrame:
    """Assign each ``sequence_id`` to a training ``step`` within its ``tier`` and to a ``device`` in that step.

    All steps in a tier except the last contain the same number of tokens. The slowest device determines
    step time, so each step groups sequences with similar ``attention_cost`` (the sum of squared piece
    lengths) and assigns them to devices in snake order. Ties are broken by sequence id.

    Duplicate rows count as separate pieces, and pieces with a null length add no cost. Sequences with a null
    tier are not assigned a step. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sequences = pieces.groupBy("tier", "sequence_id").agg(
        *named_columns(attention_cost="sum(length * length)")
    )
    ranked = with_preceding_aggregates(
        sequences,
        [F.desc("attention_cost"), "sequence_id"],
        within=["tier"],
        sums={"rank": "1"},
    )
    round_expr = f"(rank_before div {devices})"
    slot_expr = f"rank_before % {devices}"
    return ranked.select(
        "sequence_id",
        "tier",
        "attention_cost",
        *named_columns(
            step=f"{round_expr} div greatest({tokens_per_device} div tier, 1)",
            device=f"int(if({round_expr} % 2 = 0, {slot_expr}, {devices - 1} - {slot_expr}))",
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``offsets`` of its attention boundaries.

    Pieces are ordered by offset, then by ids. Duplicate pieces are kept, and a piece with null ids makes the
    whole sequence's ids null. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    grouped = pieces.groupBy("sequence_id", "tier").agg(
        *named_columns(parts="sort_array(collect_list(struct(offset, ids)))")
    )
    concat_ids_expr = (
        "aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"
    )
    return grouped.select(
        "sequence_id",
        "tier",
        *named_columns(offsets="parts.offset", ids=concat_ids_expr),
    )


class _Piece(NamedTuple):
    doc_id: int
    tokens: np.ndarray
    start: int
    length: int

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        return self._replace(length=length), self._replace(
            start=self.start + length, length=self.length - length
        )


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, sizes: list[int]) -> None:
        self._waiting: dict[int, list[_Piece]] = {size: [] for size in sizes}
        self._tokens = 0

    def route(self, piece: _Piece) -> None:
        size = next(size for size in self._waiting if piece.length <= size)
        insort(self._waiting[size], piece, key=_BY_LENGTH)
        self._tokens += piece.length

    def full_sequences(self) -> Iterator[tuple[int, list[_Piece]]]:
        """Yield full sequences until too few tokens remain to fill the smallest tier.

        Pieces left over from one tier carry over to the next smaller tier.
        """
        for size in reversed(self._waiting):
            eligible_queues = [
                pieces
                for tier_size, pieces in self._waiting.items()
                if tier_size >= size
            ]
            while any(eligible_queues) and self._tokens >= size:
                sequence = [self._take(next(filter(None, eligible_queues)), -1, size)]
                gap = size - sequence[0].length
                while gap:
                    sequence.append(self._best_fit(gap))
                    gap -= sequence[-1].length
                yield size, sequence

    def rest(self) -> list[_Piece]:
        return [piece for pieces in self._waiting.values() for piece in pieces]

    def _best_fit(self, gap: int) -> _Piece:
        """Pop the longest piece that fits the gap or, if none fits, a prefix of the shortest piece."""
        for pieces in reversed(self._waiting.values()):
            if n_fitting := bisect_right(pieces, gap, key=_BY_LENGTH):
                return self._take(pieces, n_fitting - 1, gap)
        return self._take(next(filter(None, self._waiting.values())), 0, gap)

    def _take(self, pieces: list[_Piece], index: int, max_length: int) -> _Piece:
        piece = pieces.pop(index)
        self._tokens -= piece.length
        if piece.length > max_length:
            piece, remainder = piece.cut(max_length)
            self.route(remainder)
        return piece


def _pack_batches(
    batches: Batches, encoder: Broadcast[TextEncoder], end_id: int, sizes: list[int]
) -> Batches:
    queues = _TierQueues(sizes)
    max_length = sizes[-1]
    end_token = np.array([end_id], np.uint32)
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for block in split_batches(batches, BLOCK_BYTES):
        for doc_id, token_ids in zip(
            block["doc_id"].to_pylist(), encoder.value.encode(block["text"])
        ):
            ids = np.concatenate([token_ids, end_token], dtype="<u4")
            for start in range(0, len(ids), max_length):
                queues.route(
                    _Piece(doc_id, ids, start, min(max_length, len(ids) - start))
                )
        yield _sequences_to_batch(queues.full_sequences(), sequence_ids)
    yield _sequences_to_batch([(sizes[0], queues.rest())], sequence_ids)


def _sequences_to_batch(
    sequences: Iterable[tuple[int, list[_Piece]]], sequence_ids: Iterator[int]
) -> pa.RecordBatch:
    rows = []
    for (tier, pieces), sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, ids, start, length in pieces:
            id_bytes = ids[start : start + length].tobytes()
            rows.append(
                (sequence_id, tier, offset, doc_id, len(ids), start, length, id_bytes)
            )
            offset += length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES_SCHEMA)))
