"""Exact substring deduplication using a distributed sparse suffix array.

A window is a substring of ``min_bytes`` bytes. Its anchor is its minimizer: the start of the
fixed-size shorter substring with the smallest hash. Identical windows therefore have the same anchor
at the same offset. Consecutive windows usually share an anchor and are grouped into a segment.

1. Discard segments whose anchor is unique in the corpus, since they cannot contain duplicates.
2. Extract the remaining candidate segments and deduplicate them, keeping the first occurrence.
3. Partition the segments by anchor. Sort the suffixes at the anchors, forwards and backwards, and use
   the longest common prefixes of adjacent suffixes to find the first occurrence of each window.
4. Treat all other candidate windows as duplicates and remove the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    as_bytes,
    split_batches,
    flatten_bytes,
    hash_rows,
    merge_spans,
    concat_ranges,
    run_bounds,
    run_starts,
    rebatch_by_group,
)
from meterhouse.llm.cluster import map_batches, releasing_shuffles
from meterhouse.llm.corpus import deduplicate_by_id, texts, join_annotations
from meterhouse.llm.suffix_sort import compute_powers, sort_suffixes
from meterhouse.operators.skew import find_skewed_keys
from meterhouse.scratch import stage, workspace

# Anchors with more distinct segments than this are considered skewed and re-keyed by window content.
BUCKET_SIZE = 16_384

_CHUNK_BYTES = 8 << 20
_WINDOW_BATCH_SIZE = 1 << 14
_SEGMENT_BATCH_SIZE = 1 << 13

# Runs of consecutive windows. Each window is identified by its starting byte offset.
_RUN_SCHEMA = "doc_id long, start int, stop int"
_SPAN_SCHEMA = "doc_id long, start int, bytes binary"
# ``lead`` is the byte offset of the anchor within its segment.
_SEGMENT_SCHEMA = "anchor long, doc_id long, start int, lead int, bytes binary"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_strings(docs: DataFrame, *, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset, and may overlap. Substrings are matched
    against the original input and never cross document boundaries. The result has one row per
    ``doc_id`` with ``n_bytes`` (the size of its UTF-8 text), ``spans`` (the maximal removed byte ranges),
    ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD where a character was split).

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null
    id are dropped, and for duplicate ids the greatest text is used. Empty input returns no rows.
    Texts are never truncated, and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    corpus = texts(deduplicate_by_id(docs))
    with workspace(spark) as materialize, releasing_shuffles(spark):
        anchors = map_batches(
            corpus,
            _emit_segment_anchors,
            f"{_RUN_SCHEMA}, anchor long, is_shared boolean",
            length=min_bytes,
        )
        shared_runs = anchors.selectExpr(
            "*", "count(*) OVER (PARTITION BY anchor) AS n"
        ).where("is_shared OR n > 1")
        candidates = materialize(_deltas_to_edges(_runs_to_deltas(shared_runs, 1)))

        spans = map_batches(
            join_annotations(corpus, candidates, "inner"),
            _extract_spans,
            _SPAN_SCHEMA,
            length=min_bytes,
        )
        segments = map_batches(
            materialize(_keep_first_occurrences(spans)),
            _extract_segments,
            _SEGMENT_SCHEMA,
            length=min_bytes,
        )
        buckets = _split_skewed_buckets(
            materialize(_keep_first_occurrences(segments)), min_bytes
        ).repartition("anchor")
        sorted_buckets = buckets.sortWithinPartitions("anchor", "doc_id", "start")
        first_seen_runs = map_batches(
            sorted_buckets, _find_first_seen_windows, _RUN_SCHEMA, length=min_bytes
        )

        candidate_deltas = candidates.selectExpr(
            "doc_id", "inline(transform(edges, (edge, no) -> (edge, 1 - no % 2 * 2)))"
        )
        duplicates = stage(
            _deltas_to_edges(
                _runs_to_deltas(first_seen_runs, -1).union(candidate_deltas)
            )
        )

    deduplicated = map_batches(
        join_annotations(corpus, duplicates, "left"),
        _remove_duplicate_spans,
        from_arrow_schema(_RESULT_SCHEMA),
        length=min_bytes,
    )
    return deduplicated.select(
        "*", *named_columns(text="make_valid_utf8(string(kept))")
    )


def _keep_first_occurrences(df: DataFrame) -> DataFrame:
    """Deduplicate rows by content, keeping the one with the smallest ``(doc_id, start)``."""
    content_cols = df.drop("doc_id", "start").columns
    return (
        df.groupBy(*content_cols)
        .agg(*named_columns(first="min(struct(doc_id, start))"))
        .select("first.*", *content_cols)
    )


def _split_skewed_buckets(segments: DataFrame, length: int) -> DataFrame:
    """Explode the segments of skewed anchors into single windows, each keyed by its own hash.

    A common phrase can be the anchor of an unbounded number of distinct segments.
    """
    skewed_keys = find_skewed_keys(segments, "anchor", limit=BUCKET_SIZE)
    if skewed_keys is None:
        return segments
    windows = (
        segments.join(skewed_keys, "anchor", "left_semi")
        .selectExpr("*", f"explode(sequence(0, length(bytes) - {length})) AS shift")
        .select(
            "doc_id",
            *named_columns(
                start="start + shift",
                lead="0",
                bytes=f"substring(bytes, shift + 1, {length})",
            ),
        )
        .selectExpr("*", "xxhash64(bytes) AS anchor")
    )
    return segments.join(skewed_keys, "anchor", "left_anti").unionByName(
        _keep_first_occurrences(windows)
    )


def _runs_to_deltas(runs: DataFrame, sign: int) -> DataFrame:
    return runs.selectExpr(
        "doc_id", f"stack(2, start, {sign}, stop, {-sign}) AS (edge, step)"
    )


def _deltas_to_edges(steps: DataFrame) -> DataFrame:
    """Sum signed run deltas into a sorted ``edges`` array of alternating start and stop offsets per document."""
    net_deltas = (
        steps.groupBy("doc_id", "edge")
        .agg(*named_columns(step="sum(step)"))
        .where("step <> 0")
    )
    return net_deltas.groupBy("doc_id").agg(
        *named_columns(edges="sort_array(collect_list(edge))")
    )


class _Segments(NamedTuple):
    """Segments of a batch of texts: each one's text index, window range, anchor offset and anchor hash."""

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def _compute_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> _Segments:
    change_points, anchor_positions, hashes = _find_anchors(
        np.pad(data, (0, max(length - len(data), 0))), length
    )
    # The texts are concatenated, so split segments at the start of each text and trim them at its end.
    starts = np.sort(np.concatenate([change_points, offsets[:-1]]))
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - length + 1
    )
    text_idx, starts, stops = (
        values[stops > starts] for values in (text_idx, starts, stops)
    )
    run_idx = np.searchsorted(change_points, starts, "right") - 1
    bounds = (
        starts - offsets[text_idx],
        stops - offsets[text_idx],
        anchor_positions[run_idx] - starts,
    )
    return _Segments(
        text_idx,
        *(values.astype(np.int32) for values in bounds),
        hashes[run_idx].view(np.int64),
    )


def _find_anchors(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, with the position and hash of each new anchor."""
    ngram_size = max(length // 3, 1)
    tile_bytes = _WINDOW_BATCH_SIZE + length - 1
    ngrams_per_window = length - ngram_size + 1
    powers = compute_powers(int(GOLDEN_RATIO_64), tile_bytes + 1)[1:]
    inverse_powers = compute_powers(pow(int(GOLDEN_RATIO_64), -1, 1 << 64), tile_bytes)
    positions = np.arange(tile_bytes, dtype=np.uint64)
    position_mask = np.uint64(0xFFFFFFFF)
    tile_results = []
    for tile_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        tile = data[tile_start : tile_start + tile_bytes]
        prefix_hashes = np.zeros(len(tile) + 1, np.uint64)
        np.cumsum(tile * powers[: len(tile)], out=prefix_hashes[1:])
        hashes = (
            prefix_hashes[ngram_size:] - prefix_hashes[:-ngram_size]
        ) * inverse_powers[: len(prefix_hashes) - ngram_size]
        # Pack the position into the low 32 bits so that each window's minimum identifies its leftmost smallest hash.
        window_min = hashes & ~position_mask | positions[: len(hashes)]
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        change_points = run_starts(window_min)
        anchors = (window_min[change_points] & position_mask).view(np.int64)
        tile_results.append(
            (tile_start + change_points, tile_start + anchors, hashes[anchors])
        )
    change_points, anchors, hashes = map(np.concatenate, zip(*tile_results))
    new_anchor_idx = run_starts(anchors)
    return (
        change_points[new_anchor_idx],
        anchors[new_anchor_idx],
        hashes[new_anchor_idx],
    )


def _emit_segment_anchors(batches: Batches, length: int) -> Batches:
    """Emit every segment, keying only the first per anchor in each chunk by that anchor to avoid hot keys.

    Later segments are already known to be shared, so they are merged into runs and keyed by a hash of their position.
    """
    for chunk in split_batches(batches, _CHUNK_BYTES):
        text_idx, start, stop, _, anchor = _compute_segments(
            *flatten_bytes(chunk["text"]), length
        )
        doc_ids = chunk["doc_id"].to_numpy()[text_idx]
        column_names = ["doc_id", "start", "stop", "anchor", "is_shared"]
        distinct_anchors, first_idx, counts = np.unique(
            anchor, return_index=True, return_counts=True
        )
        first_segments = pa.record_batch(
            [
                doc_ids[first_idx],
                start[first_idx],
                stop[first_idx],
                distinct_anchors,
                counts > 1,
            ],
            column_names,
        )
        yield first_segments.take(first_idx.argsort())

        repeat_idx = np.delete(np.arange(len(anchor)), first_idx)
        run_offsets = run_starts(
            repeat_idx - np.arange(len(repeat_idx)), text_idx[repeat_idx]
        )
        run_first = repeat_idx[run_offsets]
        run_last = repeat_idx[np.roll(run_offsets, -1) - 1]
        position_hash = hash_rows(
            [doc_ids[run_first].view(np.uint64), start[run_first].astype(np.uint64)]
        ).view(np.int64)
        yield pa.record_batch(
            [
                doc_ids[run_first],
                start[run_first],
                stop[run_last],
                position_hash,
                np.ones(len(run_first), bool),
            ],
            column_names,
        )


def _extract_spans(batches: Batches, length: int) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        rows = [
            (doc_id, start, text[start : stop + length - 1])
            for doc_id, text, edges in _iter_documents(chunk)
            for start, stop in zip(edges[::2], edges[1::2])
        ]
        doc_ids, starts, span_bytes = zip(*rows)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": np.array(starts, np.int32),
                "bytes": span_bytes,
            }
        )


def _extract_segments(batches: Batches, length: int) -> Batches:
    """Split spans into segments. An anchor depends only on its window, so these match the source text's segments."""
    for chunk in split_batches(batches, _CHUNK_BYTES, "bytes"):
        data, offsets = flatten_bytes(chunk["bytes"])
        segments = _compute_segments(data, offsets, length)
        for batch_start in range(0, len(segments.owner), _SEGMENT_BATCH_SIZE):
            span_idx, start, stop, lead, anchor = (
                values[batch_start : batch_start + _SEGMENT_BATCH_SIZE]
                for values in segments
            )
            sizes = stop - start + (length - 1)
            buffers = (
                np.append(0, np.cumsum(sizes)).astype(np.int32),
                data[concat_ranges(offsets[span_idx] + start, sizes)],
            )
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "doc_id": chunk["doc_id"].take(span_idx),
                    "start": chunk["start"].to_numpy()[span_idx] + start,
                    "lead": lead,
                    "bytes": pa.Array.from_buffers(
                        pa.binary(), len(span_idx), [None, *map(pa.py_buffer, buffers)]
                    ),
                }
            )


def _find_first_seen_windows(batches: Batches, length: int) -> Batches:
    """Yield the runs of windows that do not occur in any earlier segment with the same anchor."""
    for segments in rebatch_by_group(batches, "anchor"):
        data, offsets = flatten_bytes(segments["bytes"])
        lead = segments["lead"].to_numpy().astype(np.int64)
        anchor_positions = offsets[:-1] + lead
        bucket_bounds = run_bounds(segments["anchor"].to_numpy())
        suffix_lengths = offsets[1:] - anchor_positions
        forward = sort_suffixes(data, anchor_positions, suffix_lengths, bucket_bounds)
        backward = sort_suffixes(
            data[::-1].copy(), len(data) - anchor_positions, lead, bucket_bounds
        )

        # Windows with the same anchor offset are equal if they match from the anchor to both ends.
        is_first = np.zeros((len(segments), lead.max() + 1), bool)
        for anchor_offset in range(lead.max() + 1):
            eligible_idx = np.flatnonzero(
                (lead >= anchor_offset) & (suffix_lengths >= length - anchor_offset)
            )
            window_keys = (
                forward.classes(length - anchor_offset)[eligible_idx]
                * (len(segments) + 1)
                + backward.classes(anchor_offset)[eligible_idx]
            )
            first_idx = eligible_idx[np.unique(window_keys, return_index=True)[1]]
            is_first[first_idx, lead[first_idx] - anchor_offset] = True

        segment_idx, edges = np.nonzero(
            np.diff(is_first, axis=1, prepend=False, append=False)
        )
        doc_ids = segments["doc_id"].take(segment_idx[::2])
        edges = segments["start"].to_numpy()[segment_idx] + edges.astype(np.int32)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": edges[::2], "stop": edges[1::2]}
        )


def _iter_documents(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, list[int] | None]]:
    return zip(
        chunk["doc_id"].to_pylist(), as_bytes(chunk["text"]), chunk["edges"].to_pylist()
    )


def _remove_duplicate_spans(batches: Batches, length: int) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        rows = []
        for doc_id, text, edges in _iter_documents(chunk):
            spans = (
                merge_spans(
                    zip(edges[::2], (stop + length - 1 for stop in edges[1::2]))
                )
                if edges
                else []
            )
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            retained_bytes = b"".join(
                text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
            rows.append((doc_id, len(text), spans, retained_bytes))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RESULT_SCHEMA))
        )
