"""Array helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio: an odd multiplier that spreads the bits of its input well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_batches(batches: Batches, max_bytes: int, column: str = "text") -> Batches:
    """Cut batches between rows into slices of about ``max_bytes``, which bounds a task's working memory."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise([*run_starts(ends // max_bytes), len(batch)]):
            yield batch.slice(start, stop - start)


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, size: int = 1024
) -> Batches:
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_struct_array(pa.array(some, pa.struct(schema)))


def rebatch_by_group(batches: Batches, *keys: str) -> Batches:
    """Cut batches that are sorted by ``keys`` anew, so that no group of rows spans two of them."""
    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        if last := run_starts(*(held[key].to_numpy() for key in keys))[-1]:
            yield held.slice(0, last)
            held = held.slice(last)
    if held is not None:
        yield held


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(begins)


def run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, where its run of equal rows starts and stops."""
    starts = run_starts(*columns)
    sizes = np.diff(starts, append=len(columns[0]))
    return np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """The maximal runs that half-open spans cover, in order."""
    runs: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], stop)
        else:
            runs.append((start, stop))
    return runs


def as_bytes(values: pa.Array) -> list[bytes]:
    """By way of NumPy, which is ten times faster than Arrow's own conversion."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in one array, and the offsets between which each value lies."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """The words of some texts: word ``i`` is ``distinct[index[i]]``, and ``per_text`` counts them."""

    distinct: pa.Array
    index: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    index = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty piece.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[index]
    words_before = np.concatenate([[0], np.cumsum(is_word)])
    return EncodedWords(
        encoded.dictionary,
        index[is_word],
        np.diff(words_before[pieces.offsets.to_numpy()]),
    )


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each row of some unsigned 64-bit columns."""
    hashes = np.full(len(columns[0]), GOLDEN_RATIO_64)
    for column in columns:
        hashes += column
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    hashes *= GOLDEN_RATIO_64
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Every window of ``width`` consecutive values, as that many columns."""
    count = max(len(values) - width + 1, 0)
    return [values[shift : shift + count] for shift in range(width)]
