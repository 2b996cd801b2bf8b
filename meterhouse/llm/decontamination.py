"""Detects benchmark questions and answers in a corpus using a single Aho-Corasick automaton.

The corpus and benchmark are normalised identically: A-Z is lower-cased, and non-alphanumeric ASCII
characters are word separators. The automaton contains every window of every item, so each text is
scanned once regardless of benchmark size. Workers memory-map it from the shared folder, and no text
is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.llm.automaton import UNKNOWN, Automaton, build_automaton
from meterhouse.llm.batches import (
    Batches,
    split_batches,
    unflatten_bytes,
    flatten_bytes,
    merge_spans,
    concat_ranges,
    run_starts,
)
from meterhouse.llm.cluster import (
    memory_map_arrays,
    map_batches,
    distribute_folder,
    get_distributed_path,
    ship_library,
    write_arrays,
)
from meterhouse.llm.corpus import (
    deduplicate_by_id,
    repartition_if_small,
    texts,
    text_or_empty,
)
from meterhouse.scratch import new_scratch_path

# The automaton uses about 25 bytes of memory per benchmark byte, and twice that while it is being built.
MAX_BENCHMARK_BYTES = 256 << 20

_SPACE = ord(" ")
_NORMALISATION_TABLE = np.array(
    [_SPACE if code < 128 and not chr(code).isalnum() else code for code in range(256)],
    np.uint8,
)
_NORMALISATION_TABLE[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
_CHUNK_BYTES = 2 << 20
_AUTOMATON_FILE = "automaton.arrow"

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "stop_word", "start", "stop"), pa.int64())
)
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """For each ``doc_id``, find the spans that match a window of a benchmark row (item_id, text).

    A window is ``window_words`` consecutive words, or the entire item if it is shorter. ``n_words`` is
    the document's word count, and ``n_hit`` the number of words covered by a match. ``spans`` lists the
    maximal runs of matched words, as word indices and as code point offsets ``start`` to ``stop`` in the
    original text. ``item_ids`` lists the matched items as sorted strings.

    An item may have several rows, such as its question and its answer. A row with a null id still matches
    but is omitted from ``item_ids``. Null and empty texts have no words, and an empty benchmark matches
    nothing. Documents with a null id are dropped, and duplicate ids keep the greatest text.
    Empty input gives empty output. Text is never truncated, and other columns are ignored.

    The automaton is built on the driver, so a benchmark over ``MAX_BENCHMARK_BYTES`` raises ``ValueError``.
    """
    matcher = _build_matcher(benchmark, window_words)
    matches_df = map_batches(
        texts(deduplicate_by_id(docs)),
        _scan,
        from_arrow_schema(_CONTAMINATION_SCHEMA),
        matcher=matcher,
    )
    hit_count_expr = "aggregate(spans, 0L, (words, span) -> words + span.stop_word - span.first_word)"
    return matches_df.select(
        "doc_id", "n_words", *named_columns(n_hit=hit_count_expr), "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Return the documents in which :func:`find_contamination` finds no match, preserving all columns.

    This runs as a filter on the scan, regardless of how many documents are dropped.
    """
    matcher = _build_matcher(benchmark, window_words)

    @F.arrow_udf("boolean")
    def is_clean(text_array: pa.Array) -> pa.Array:
        chunks = split_batches([pa.record_batch({"text": text_array})], _CHUNK_BYTES)
        match_counts = [
            np.bincount(matcher.search(chunk["text"]).owners, minlength=len(chunk))
            for chunk in chunks
        ]
        return pa.array(np.concatenate(match_counts) == 0)

    ship_library(docs.sparkSession)
    # Mark the UDF as nondeterministic so that the optimiser does not copy it into other filters and evaluate it twice.
    return repartition_if_small(deduplicate_by_id(docs)).where(
        is_clean.asNondeterministic()(text_or_empty())
    )


class _NormalisedWords(NamedTuple):
    """The flattened, normalised words of a batch of texts, with ``offsets`` delimiting each text's words."""

    spellings: pa.Array
    offsets: np.ndarray


class _WindowMatches(NamedTuple):
    """The word count of each text, and the text index, word range and automaton state of each window match."""

    n_words: np.ndarray
    owners: np.ndarray
    first_words: np.ndarray
    stop_words: np.ndarray
    states: np.ndarray


@dataclass
class _Matcher:
    """Matches benchmark windows. Only the folder URI is serialised; workers load the automaton lazily."""

    uri: str

    def search(self, text_array: pa.Array) -> _WindowMatches:
        """Return the matches ordered by text. An ``UNKNOWN`` separator prevents matches from spanning two texts."""
        automaton = Automaton(
            *(self._arrays[name].to_numpy() for name in Automaton._fields)
        )
        words = _split(text_array)
        word_ids = (
            pc.index_in(words.spellings, value_set=self._arrays["vocabulary"])
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        ends, states = automaton.find(np.insert(word_ids, words.offsets[:-1], UNKNOWN))
        order = np.argsort(ends)
        text_starts = words.offsets + np.arange(len(words.offsets))
        text_indices = np.searchsorted(text_starts, ends[order]) - 1
        stops = ends[order] - text_starts[text_indices]
        return _WindowMatches(
            np.diff(words.offsets),
            text_indices,
            stops - automaton.depths(states[order]),
            stops,
            states[order],
        )

    def items(self, states: np.ndarray) -> list[str]:
        """Return the sorted ids of the items with a window ending in one of the given states."""
        window_states, window_items = (
            self._arrays[name].to_numpy() for name in ("window_states", "window_items")
        )
        starts, stops = (
            np.searchsorted(window_states, np.unique(states), side)
            for side in ("left", "right")
        )
        return sorted(
            self._arrays["item_ids"]
            .take(np.unique(window_items[concat_ranges(starts, stops - starts)]))
            .tolist()
        )

    @cached_property
    def _arrays(self) -> dict[str, pa.Array]:
        return memory_map_arrays(f"{get_distributed_path(self.uri)}/{_AUTOMATON_FILE}")


def _build_matcher(benchmark: DataFrame, window_words: int) -> _Matcher:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        *named_columns(item_id="string(item_id)"), text_or_empty()
    ).distinct()
    size_bytes = items_df.selectExpr(
        "nvl(sum(1L + octet_length(text) + nvl(octet_length(item_id), 0)), 0)"
    ).first()[0]
    if size_bytes > MAX_BENCHMARK_BYTES:
        raise ValueError(
            f"the benchmark has {size_bytes} bytes, more than MAX_BENCHMARK_BYTES = {MAX_BENCHMARK_BYTES}"
        )
    item_ids, item_texts = (
        column.combine_chunks() for column in items_df.toArrow().columns
    )
    words = _split(item_texts)
    encoded_ids = item_ids.dictionary_encode()
    vocabulary = words.spellings.dictionary_encode()
    word_counts = np.diff(words.offsets)

    window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    lengths = np.repeat(np.minimum(word_counts, window_words), window_counts)
    automaton, states = build_automaton(
        vocabulary.indices.to_numpy() + 1, starts, lengths
    )
    item_indices = np.repeat(
        encoded_ids.indices.fill_null(-1).to_numpy(), window_counts
    )
    windows_with_id = np.flatnonzero(item_indices >= 0)
    order = windows_with_id[np.argsort(states[windows_with_id])]

    uri = HadoopFileSystem(spark).uri(new_scratch_path(spark, "benchmark"))
    dictionaries = {
        "vocabulary": vocabulary.dictionary,
        "item_ids": encoded_ids.dictionary,
    }
    state_index = {
        "window_states": states[order].astype(np.int32),
        "window_items": item_indices[order],
    }
    write_arrays(
        f"{uri}/{_AUTOMATON_FILE}",
        {**automaton._asdict(), **dictionaries, **state_index},
    )
    distribute_folder(spark, uri)
    return _Matcher(uri)


def _split(text_array: pa.Array) -> _NormalisedWords:
    data, offsets = flatten_bytes(text_array)
    data = _NORMALISATION_TABLE.take(data)
    in_word = data != _SPACE
    after_separator = np.append(True, ~in_word)
    after_separator[offsets] = True
    is_word_start = in_word & after_separator[:-1]
    word_bytes = data[in_word]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return _NormalisedWords(
        words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def _scan(batches: Batches, matcher: _Matcher) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        matches = matcher.search(chunk["text"])
        spans = [[]] * len(chunk)
        item_ids = [[]] * len(chunk)
        for doc_slice in (
            slice(*bounds)
            for bounds in pairwise([*run_starts(matches.owners), len(matches.owners)])
        ):
            row_index = matches.owners[doc_slice.start]
            starts, stops = _word_offsets(
                flatten_bytes(chunk["text"].slice(row_index, 1))[0]
            )
            word_spans = merge_spans(
                zip(
                    matches.first_words[doc_slice].tolist(),
                    matches.stop_words[doc_slice].tolist(),
                )
            )
            spans[row_index] = [
                (first, stop, starts[first], stops[stop - 1])
                for first, stop in word_spans
            ]
            item_ids[row_index] = matcher.items(matches.states[doc_slice])
        yield pa.record_batch(
            [chunk["doc_id"], matches.n_words, spans, item_ids],
            schema=_CONTAMINATION_SCHEMA,
        )


def _word_offsets(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop code point offsets of each normalised word in the original text."""
    boundaries = np.flatnonzero(
        np.diff(_NORMALISATION_TABLE.take(text) != _SPACE, prepend=False, append=False)
    )
    boundaries = np.append(0, np.cumsum(text & 0xC0 != 0x80))[boundaries]
    return boundaries[0::2], boundaries[1::2]
