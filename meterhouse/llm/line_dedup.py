"""Deletes runs of lines that occurred earlier in the corpus, by winnowing (Schleimer et al., 2003).

A window is a run of lines that is just long enough to count. Its line with the least hash is its
fingerprint, so two equal windows are certain to share one. Each position of a fingerprint is joined
with the earliest, and the match is extended both ways over the hashes of the lines around it.

A common line's earliest position may have other neighbours than two later ones have in common.
Windows that the first match did not cover are therefore matched once more, among their equals. So
nothing is missed, and no position ever has more than one partner.

A run too short for a window may recur by chance, so it takes many documents to mark it as boilerplate.
Such runs are counted exactly over the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_64_intdigest

from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import Batches, as_bytes, split_batches, merge_spans
from meterhouse.llm.cluster import map_batches
from meterhouse.llm.corpus import deduplicate_by_id, texts, join_annotations
from meterhouse.operators.skew import find_skewed_keys, look_up, salted_join
from meterhouse.scratch import Stager, stage, workspace

_CHUNK_BYTES = 1 << 20

# A fingerprint's line, the hashes around it, nearest first, and how far each window that chose it reaches.
_POSITIONS_SCHEMA = pa.schema(
    {
        "fingerprint": pa.int64(),
        "doc_id": pa.int64(),
        "line": pa.int32(),
        "before": pa.list_(pa.int64()),
        "after": pa.list_(pa.int64()),
        "windows": pa.list_(pa.struct({"back": pa.int32(), "ahead": pa.int32()})),
    }
)
# A run of lines too short for a window, and whether its document has it here for the first time.
_SHORT_RUNS_SCHEMA = pa.schema(
    {
        "fingerprint": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "is_new": pa.bool_(),
    }
)
_EDIT_RESULT_TYPE = pa.struct(
    {
        "n_lines": pa.int64(),
        "n_removed": pa.int64(),
        "runs": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int = 50,
    boilerplate_docs: int | None = 20,
    boilerplate_words: int = 5,
) -> DataFrame:
    """Delete each run of at least ``min_lines`` lines or ``min_words`` words that also starts earlier.

    A shorter run goes likewise if it is boilerplate: it has at least ``boilerplate_words`` words and
    occurs in at least ``boilerplate_docs`` documents. With None for the latter, all shorter runs stay.

    Earlier means in a document with a smaller id, or sooner in the same one, judged on the input.
    Lines end at \\n and are compared by 64-bit hashes, without the white space at their ends. Blank
    lines neither count nor interrupt a run, and go only from within one. Each ``doc_id`` gets its
    ``n_lines``, the ``n_removed`` of them, the deleted ``runs`` as line numbers, and the ``text`` left.

    Null and empty texts stay as they are. Rows without an id are left out, and of rows sharing one
    the greatest text counts. No documents give no rows.
    Texts of any length are read whole, and other columns are ignored.
    """
    edited = _deduplicate_lines(
        deduplicate_by_id(docs),
        min_lines,
        min_words,
        boilerplate_docs,
        boilerplate_words,
    )
    return edited.select("doc_id", "edited.*")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int = 50,
    boilerplate_docs: int | None = 20,
    boilerplate_words: int = 5,
    min_words_left: int = 1,
    min_share_left: float = 0.0,
) -> DataFrame:
    """The documents with all their columns and the text that :func:`remove_repeated_lines` leaves.

    A document that loses lines goes if fewer than ``min_words_left`` of its words are left, or less than
    ``min_share_left`` of them. Such a scrap is all that remains of a near copy, and no later comparison of
    whole texts could tell where it came from.
    """
    edited = _deduplicate_lines(
        deduplicate_by_id(docs),
        min_lines,
        min_words,
        boilerplate_docs,
        boilerplate_words,
    )
    before, after = (
        F.regexp_count(f"{version}.text", F.lit(r"\S+"))
        for version in ("original", "edited")
    )
    is_enough = after >= F.greatest(F.lit(min_words_left), before * min_share_left)
    left = edited.where((F.col("edited.n_removed") == 0) | is_enough)
    return left.select(
        F.col("original").withField("text", F.col("edited.text")).alias("row")
    ).select("row.*")


def _deduplicate_lines(
    docs: DataFrame,
    min_lines: int,
    min_words: int,
    boilerplate_docs: int | None,
    boilerplate_words: int,
) -> DataFrame:
    if min(min_lines, min_words, boilerplate_words) < 1:
        raise ValueError("min_lines, min_words and boilerplate_words must be positive")
    limits = {"min_lines": min_lines, "min_words": min_words}
    positions = map_batches(
        texts(docs), _winnow, from_arrow_schema(_POSITIONS_SCHEMA), **limits
    )
    with workspace(docs.sparkSession) as keep:
        matches = keep(_match_first_occurrences(positions, keep))
        repeats = matches.union(
            _match_first_occurrences(_find_uncovered_windows(matches), keep)
        ).where("size(uncovered) < size(windows)")
        spans = repeats.select(
            "doc_id", *named_columns(start="line - back", stop="line + ahead + 1")
        )
        if boilerplate_docs is not None:
            schema = from_arrow_schema(_SHORT_RUNS_SCHEMA)
            short_runs = keep(
                map_batches(
                    texts(docs),
                    _extract_short_runs,
                    schema,
                    least=boilerplate_words,
                    **limits,
                )
            )
            spans = spans.union(
                _find_repeated_boilerplate(short_runs, boilerplate_docs, keep)
            )
        runs = stage(
            spans.groupBy("doc_id").agg(
                *named_columns(runs="collect_list(array(start, stop))")
            )
        )
    # Marked so, the function is not evaluated a second time for a filter on its result.
    delete = F.arrow_udf(
        _delete_runs, from_arrow_type(_EDIT_RESULT_TYPE)
    ).asNondeterministic()
    joined = join_annotations(
        docs.select("doc_id", F.struct("*").alias("original")), runs, "left"
    )
    return joined.select(
        "doc_id",
        "original",
        delete(F.col("original.text").cast("string"), "runs").alias("edited"),
    )


def _match_first_occurrences(positions: DataFrame, keep: Stager) -> DataFrame:
    """Join each later position with its fingerprint's earliest, and see how far ``back`` and ``ahead`` they agree."""
    positions = keep(positions)
    summary = named_columns(
        first="min(struct(doc_id, line, before, after))", n="count(*)"
    )
    earliest = keep(positions.groupBy("fingerprint").agg(*summary).where("n > 1"))
    heavy = find_skewed_keys(earliest, "fingerprint", weight="n")
    paired = salted_join(
        positions,
        earliest,
        ["fingerprint"],
        "inner",
        heavy=heavy,
        spread_by="doc_id, line",
    )

    def extension(side: str) -> str:
        agreeing = f"zip_with({side}, first.{side}, (one, other) -> one <=> other)"
        return f"int(array_position(array_append({agreeing}, false), false) - 1)"

    return (
        paired.where("doc_id <> first.doc_id OR line <> first.line")
        .select(
            *positions.columns,
            *named_columns(back=extension("before"), ahead=extension("after")),
        )
        .select(
            "*",
            *named_columns(
                uncovered="filter(windows, reach -> reach.back > back OR reach.ahead > ahead)"
            ),
        )
    )


def _find_uncovered_windows(matches: DataFrame) -> DataFrame:
    """Each window that its match did not cover, as a position whose fingerprint stands for all its lines."""
    before = "slice(before, 1, reach.back)"
    after = "slice(after, 1, reach.ahead)"
    return matches.selectExpr("*", "explode(uncovered) AS reach").select(
        *named_columns(fingerprint=f"xxhash64(fingerprint, reach, {before}, {after})"),
        "doc_id",
        "line",
        *named_columns(before=before, after=after, windows="array(reach)"),
    )


def _find_repeated_boilerplate(
    short_runs: DataFrame, min_docs: int, keep: Stager
) -> DataFrame:
    """All but the earliest occurrence of each run that at least ``min_docs`` documents have."""
    summary = named_columns(
        n_docs="count_if(is_new)", first_doc="min(doc_id)", n="count(*)"
    )
    common = keep(
        short_runs.groupBy("fingerprint")
        .agg(*summary)
        .where(F.col("n_docs") >= min_docs)
    )
    found = look_up(
        short_runs, common, "fingerprint", "inner", uses="n", spread_by="doc_id, start"
    )
    return found.where("doc_id <> first_doc OR NOT is_new").select(
        "doc_id", "start", "stop"
    )


def _extract_short_runs(batches: Batches, **limits: int) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        documents = zip(chunk["doc_id"].to_pylist(), as_bytes(chunk["text"]))
        rows = [
            row
            for doc_id, text in documents
            for row in _iter_short_runs(doc_id, text, **limits)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SHORT_RUNS_SCHEMA))
        )


def _iter_short_runs(
    doc_id: int, text: bytes, least: int, min_lines: int, min_words: int
) -> Iterator[tuple]:
    """Runs of ``least`` words or more that are no window. One that splits into two such runs goes when they do."""
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    sizes = [len(line.split(maxsplit=min_words)) for line in lines]
    seen = set()
    for start in range(len(lines)):
        head = tail = 0
        for stop, size in enumerate(sizes[start : start + min_lines - 1], start + 1):
            head, tail = (head + size, 0) if head < least else (head, tail + size)
            if tail >= least or head + tail >= min_words:
                break
            if head >= least:
                fingerprint = xxh3_64_intdigest(b"\n".join(lines[start:stop])) - (
                    1 << 63
                )
                yield fingerprint, doc_id, start, stop, fingerprint not in seen
                seen.add(fingerprint)


def _winnow(batches: Batches, min_lines: int, min_words: int) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        documents = zip(chunk["doc_id"].to_pylist(), as_bytes(chunk["text"]))
        rows = [
            row
            for doc_id, text in documents
            for row in _iter_window_positions(doc_id, text, min_lines, min_words)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_POSITIONS_SCHEMA))
        )


def _iter_window_positions(
    doc_id: int, text: bytes, min_lines: int, min_words: int
) -> Iterator[tuple]:
    """Windows have ``min_lines`` lines, or fewer with ``min_words``; any longer run is made up of such."""
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    hashes = [xxh3_64_intdigest(line) - (1 << 63) for line in lines]
    sizes = [len(line.split(maxsplit=min_words)) for line in lines]
    chosen = defaultdict(list)
    for first in range(len(lines)):
        least, words = first, 0
        for last in range(first, min(first + min_lines, len(lines))):
            words += sizes[last]
            if hashes[last] <= hashes[least]:
                least = last
            if words >= min_words or last - first + 1 == min_lines:
                chosen[least].append((least - first, last - least))
    for line, windows in chosen.items():
        back, ahead = map(max, zip(*windows))
        yield hashes[line], doc_id, line, hashes[line - back : line][::-1], hashes[
            line + 1 : line + 1 + ahead
        ], windows


def _delete_runs(some_texts: pa.Array, runs: pa.Array) -> pa.Array:
    parts = [pa.array([], _EDIT_RESULT_TYPE)]
    for chunk in split_batches(
        [pa.record_batch({"text": some_texts, "runs": runs})], _CHUNK_BYTES
    ):
        parts.append(
            pa.array(
                map(
                    _delete_runs_from_text,
                    as_bytes(chunk["text"]),
                    chunk["runs"].to_pylist(),
                ),
                _EDIT_RESULT_TYPE,
            )
        )
    return pa.concat_arrays(parts)


def _delete_runs_from_text(text: bytes | None, runs: list[list[int]] | None) -> tuple:
    if text is None:
        return 0, 0, [], None
    lines = text.split(b"\n")
    counted = [number for number, line in enumerate(lines) if line.strip()]
    runs = merge_spans(runs or ())
    spans = [(counted[start], counted[stop - 1] + 1) for start, stop in runs]
    bounds = [0, *(bound for span in spans for bound in span), len(lines)]
    left = b"\n".join(
        line
        for start, stop in zip(bounds[::2], bounds[1::2])
        for line in lines[start:stop]
    )
    return (
        len(counted),
        sum(stop - start for start, stop in runs),
        spans,
        left.decode(errors="replace"),
    )
