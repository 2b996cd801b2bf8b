"""Token alignment between two tokenizers over a corpus, for cross-vocabulary distillation.

A *link* is a pair of tokens, one from each tokenizer, that end at the same byte. Each link ends a
*group*: a byte span that both tokenizers cover with whole tokens. Documents are deduplicated by full
text, so each distinct text is tokenized and aligned once. Its links are weighted by its number of copies.

In any link, one token is a suffix of the other. The number of distinct id pairs is therefore bounded
by roughly the vocabularies' size in bytes, so the pairs can be broadcast regardless of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import ColumnOrName, named_columns
from meterhouse.llm.batches import (
    Batches,
    as_bytes,
    split_batches,
    unflatten_bytes,
    flatten_bytes,
)
from meterhouse.llm.byte_tokens import ByteTokenizer, Tokens, load_byte_tokenizer
from meterhouse.llm.cluster import map_batches, releasing_shuffles
from meterhouse.llm.corpus import text_or_empty
from meterhouse.operators.skew import find_skewed_keys, salted_join
from meterhouse.scratch import stage

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_TEXT_HASH_EXPR = "unhex(sha2(text, 256))"
_CHUNK_BYTES = 2 << 20

# An aligned token is stored as ``2 * id``, with the low bit set if it ends a group.
_MARKED_TOKEN_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class TokenAlignment:
    """Result of :func:`align_tokenizers`.

    ``pairs`` maps between the vocabularies. It has the corpus-wide link ``count`` for each ``a_id`` and
    ``b_id``, and ``is_best`` flags the highest count per ``b_id``, including ties.
    """

    pairs: DataFrame
    _texts: DataFrame
    _members: DataFrame

    def documents(self, *columns: ColumnOrName) -> DataFrame:
        """Return each input row's ``doc_id`` with the given columns or expressions, by default all of the following.

        ``n_a`` and ``n_b`` are the token counts. ``n_groups`` and ``n_links`` count the groups and the links
        that end them. ``n_best`` counts the ``is_best`` links, and ``count_sum`` sums ``count`` over all links.
        ``groups`` lists the token ids, as in ``a1,a2|b1;a3|b2,b3``. Expressions are evaluated once per
        distinct text, and only their results are joined back to the documents.
        """
        metrics = stage(
            self._texts.select(
                "text_key", "copies", *(columns or (*MEASURES, "groups"))
            )
        )
        skewed_keys = find_skewed_keys(metrics, "text_key", weight="copies")
        lookup = metrics.drop("copies").hint("merge")
        joined = salted_join(
            self._members,
            lookup,
            ["text_key"],
            "inner",
            heavy=skewed_keys,
            spread_by="doc_id",
        )
        return joined.drop("text_key")


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> TokenAlignment:
    """Encode each text, prefixed with a space, with tokenizers A and B, and align the tokens by byte offset.

    Each file is a byte-level ``tokenizers`` JSON file or a SentencePiece model. No special tokens are added,
    and special token strings are treated as plain text. A text that is null, empty, or does not round-trip
    byte for byte through both tokenizers has no tokens: its counts are 0 and its ``groups`` value is ''.

    Every row is counted and gets its own result, even if its id is null or duplicated. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    distinct_texts = corpus.groupBy("text").agg(
        *named_columns(copies="count(*)", text_key=_TEXT_HASH_EXPR)
    )
    broadcast_tokenizers = spark.sparkContext.broadcast(
        [
            load_byte_tokenizer(HadoopFileSystem(spark).read_bytes(path))
            for path in (a_file, b_file)
        ]
    )
    schema = "text_key binary, copies long, a binary, b binary"
    with releasing_shuffles(spark):
        aligned = stage(
            map_batches(
                distinct_texts, _align, schema, tokenizers=broadcast_tokenizers
            ),
            compression="zstd",
        )

    partial_counts = map_batches(
        aligned.drop("text_key"), _count_pairs, "pair long, count long"
    )
    pair_counts = partial_counts.groupBy("pair").agg(
        *named_columns(
            a_id="int(shiftright(pair, 32))",
            b_id=f"int(pair % {2**32})",
            count="sum(count)",
        )
    )
    pairs = stage(
        pair_counts.select(
            "*", *named_columns(is_best="count = max(count) OVER (PARTITION BY b_id)")
        )
    )
    broadcast_pairs = spark.sparkContext.broadcast(
        pairs.select("pair", "count", "is_best").toArrow().sort_by("pair")
    )

    schema = f"text_key binary, copies long, {', '.join(f'{name} long' for name in MEASURES)}, groups string"
    text_metrics = map_batches(
        aligned, _compute_alignment_metrics, schema, pairs=broadcast_pairs
    )
    return TokenAlignment(
        pairs.drop("pair"),
        text_metrics,
        corpus.select("doc_id", *named_columns(text_key=_TEXT_HASH_EXPR)),
    )


def _align(batches: Batches, tokenizers: Broadcast[list[ByteTokenizer]]) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        texts = pa.array(
            [text and b" " + text for text in as_bytes(chunk["text"])],
            pa.large_binary(),
        )
        encoded = [
            (tokenizer, tokenizer.encode(texts)) for tokenizer in tokenizers.value
        ]
        is_lossless = np.logical_and.reduce(
            [tokenizer.spells(tokens, texts) for tokenizer, tokens in encoded]
        )
        valid_tokens = [_mask_tokens(tokens, is_lossless) for _, tokens in encoded]
        end_offsets = [
            np.cumsum(tokenizer.lengths[tokens.ids])
            for tokenizer, tokens in zip(tokenizers.value, valid_tokens)
        ]
        marked = {
            name: (2 * tokens.ids + np.isin(ends, other_ends, kind="table")).astype(
                _MARKED_TOKEN_DTYPE
            )
            for name, tokens, ends, other_ends in zip(
                "ab", valid_tokens, end_offsets, end_offsets[::-1]
            )
        }
        serialized = {
            name: unflatten_bytes(
                marked[name].view(np.uint8),
                tokens.offsets * _MARKED_TOKEN_DTYPE.itemsize,
            )
            for name, tokens in zip("ab", valid_tokens)
        }
        yield pa.record_batch(
            {"text_key": chunk["text_key"], "copies": chunk["copies"], **serialized}
        )


def _mask_tokens(tokens: Tokens, mask: np.ndarray) -> Tokens:
    """Drop the tokens of texts where ``mask`` is false, keeping those texts as empty entries."""
    sizes = np.diff(tokens.offsets)
    return Tokens(
        tokens.ids[np.repeat(mask, sizes)], np.append(0, np.cumsum(sizes * mask))
    )


class _AlignedTokens(NamedTuple):
    """One tokenizer's aligned tokens for a batch of texts. ``linked`` holds the indices of tokens that end a group."""

    marked: np.ndarray
    offsets: np.ndarray
    linked: np.ndarray

    @classmethod
    def read(cls, serialized: pa.Array) -> _AlignedTokens:
        data, offsets = flatten_bytes(serialized)
        marked = data.view(_MARKED_TOKEN_DTYPE)
        return cls(
            marked,
            offsets // _MARKED_TOKEN_DTYPE.itemsize,
            np.flatnonzero((marked & 1).astype(bool)),
        )


def _compute_links(
    a: _AlignedTokens, b: _AlignedTokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct id pairs, each link's index into them, and the offsets that delimit each text's links."""
    a_ids, b_ids = (
        tokens.marked[tokens.linked].astype(np.int64) >> 1 for tokens in (a, b)
    )
    pairs = pa.array(a_ids << 32 | b_ids).dictionary_encode()
    return (
        pairs.dictionary.to_numpy(),
        pairs.indices.to_numpy(),
        np.searchsorted(a.linked, a.offsets),
    )


def _count_pairs(batches: Batches) -> Batches:
    totals = pa.schema({"pair": pa.int64(), "count": pa.int64()}).empty_table()
    for chunk in split_batches(batches, _CHUNK_BYTES, "a"):
        pairs, pair_idx, offsets = _compute_links(
            _AlignedTokens.read(chunk["a"]), _AlignedTokens.read(chunk["b"])
        )
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(
            counts, pair_idx, np.repeat(chunk["copies"].to_numpy(), np.diff(offsets))
        )
        combined = pa.concat_tables(
            [totals, pa.table([pairs, counts], totals.column_names)]
        )
        aggregated = combined.group_by("pair", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = pa.table(
            [aggregated["pair"], aggregated["count_sum"]], totals.column_names
        )
    yield from totals.to_batches()


def _compute_alignment_metrics(batches: Batches, pairs: Broadcast[pa.Table]) -> Batches:
    pair_keys, counts, is_best = (column.to_numpy() for column in pairs.value.columns)
    for chunk in split_batches(batches, _CHUNK_BYTES, "a"):
        a = _AlignedTokens.read(chunk["a"])
        b = _AlignedTokens.read(chunk["b"])
        distinct_pairs, pair_idx, offsets = _compute_links(a, b)
        lookup_idx = np.searchsorted(pair_keys, distinct_pairs)
        running_totals = [
            np.append(0, np.cumsum(values[lookup_idx][pair_idx]))[offsets]
            for values in (is_best, counts)
        ]
        metrics = dict(
            zip(
                MEASURES,
                map(np.diff, (a.offsets, b.offsets, offsets, offsets, *running_totals)),
            )
        )
        passthrough_cols = {name: chunk[name] for name in ("text_key", "copies")}
        yield pa.record_batch(
            {**passthrough_cols, **metrics, "groups": _format_groups(a, b)}
        )


def _format_groups(a: _AlignedTokens, b: _AlignedTokens) -> pa.Array:
    """Format each text's groups as ``a1,a2|b1;a3|b2,b3``. Each distinct (id, delimiter) pair is formatted only once."""
    delimiters, (comma, pipe, semicolon, no_delimiter) = pa.array(
        [",", "|", ";", ""]
    ), range(4)
    sizes = np.stack(
        [np.diff(tokens.linked, prepend=-1) for tokens in (a, b)], axis=1
    ).ravel()
    is_b_token = np.repeat(np.tile([False, True], len(a.linked)), sizes)
    ids = np.empty(len(is_b_token), np.int32)
    delimiter_idx = np.full(len(is_b_token), comma, np.int32)
    ids[~is_b_token], ids[is_b_token] = a.marked >> 1, b.marked >> 1
    last_idx = np.cumsum(sizes) - 1
    offsets = a.offsets + b.offsets
    (
        delimiter_idx[last_idx[0::2]],
        delimiter_idx[last_idx[1::2]],
        delimiter_idx[offsets[offsets > 0] - 1],
    ) = (pipe, semicolon, no_delimiter)

    dict_encoded = pa.array(ids * len(delimiters) + delimiter_idx).dictionary_encode()
    distinct_ids, distinct_delimiter_idx = np.divmod(
        dict_encoded.dictionary.to_numpy(), len(delimiters)
    )
    formatted = pc.binary_join_element_wise(
        pa.array(distinct_ids).cast(pa.string()),
        delimiters.take(distinct_delimiter_idx),
        "",
    )
    data, starts = flatten_bytes(formatted.take(dict_encoded.indices))
    return unflatten_bytes(data, starts[offsets]).cast(pa.string())
