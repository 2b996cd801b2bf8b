"""Selects documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a distribution over hashed n-grams: unigrams, bigrams
and word prefixes. A document's importance weight is the ratio of its probabilities under the two
models. Adding Gumbel noise to the log weights and taking the top k is equivalent to sampling
without replacement in proportion to the weights (Xie et al., 2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import (
    Batches,
    as_bytes,
    split_batches,
    hash_values,
    hash_rows,
    sliding_windows,
    split_words,
)
from meterhouse.llm.cluster import map_batches
from meterhouse.llm.corpus import deduplicate_by_id, texts
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.scratch import stage

# Prefix lengths used as stems. In inflected languages each word form may be too rare to score, but forms share a prefix.
STEM_CHARS = (4, 6)

_CHUNK_BYTES = 2 << 20
_BUCKETS_PER_BLOCK = 4096
_BLOCK_SCHEMA = "block long, counts array<long>"


class NgramModels(NamedTuple):
    """Add-one smoothed bucket counts: observed in the ``target``, and ``expected`` in the same amount of raw text."""

    target: np.ndarray
    expected: np.ndarray

    @property
    def log_ratios(self) -> np.ndarray:
        """The log ratio of each bucket's target probability to its raw corpus probability."""
        return np.log(self.target / self.expected)

    def shortfalls(self, margin: float = 2.0) -> np.ndarray:
        """Return how far each log ratio falls below 0, after allowing ``margin`` standard errors for sampling noise.

        A few abusive words barely affect the ratio of a long, otherwise clean text. Given a target with
        no abusive content, this isolates such words, so it can be used to screen a sample for them.
        """
        return np.maximum(-self.log_ratios - margin / np.sqrt(self.expected), 0)


def fit_models(
    raw: DataFrame, target: DataFrame, *, bucket_bits: int = 20
) -> NgramModels:
    """Fit both models by counting each corpus's hashed features in ``2 ** bucket_bits`` buckets.

    The full text of every row is counted, including duplicate rows. Null text has no features, and other
    columns are ignored. If the target has no text, all log ratios are 0.
    """
    raw_counts, target_counts = (
        _count_features_by_bucket(docs, bucket_bits) for docs in (raw, target)
    )
    return NgramModels(
        target_counts + 1,
        raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1)) + 1,
    )


def importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    example_features: int = 512,
    **extra_scores: np.ndarray,
) -> DataFrame:
    """Compute the ``log_weight`` of each ``doc_id`` from all ``n_features`` features of its text.

    Probability ratios scale with text length, so weights are normalised to a length of ``example_features``
    features. Each per-bucket array in ``extra_scores`` adds a column computed in the same way.

    A text with no words has a null weight. Rows with a null id are dropped, and duplicate ids keep the
    greatest text. Empty input gives empty output. Text is never truncated, and other columns are
    ignored.
    """
    bucket_scores = {"log_weight": log_ratios, **extra_scores}
    schema = ", ".join(
        [
            "doc_id long",
            "n_features long",
            *(f"{name} double" for name in bucket_scores),
        ]
    )
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(bucket_scores)
    sums = map_batches(
        _sanitize_utf8(deduplicate_by_id(docs)),
        _compute_weights,
        schema,
        values=broadcast_scores,
    )
    weight_exprs = {
        name: f"{example_features} * try_divide({name}, n_features)"
        for name in bucket_scores
    }
    return stage(sums.select("doc_id", "n_features", *named_columns(**weight_exprs)))


def resample(weights: DataFrame, size: int, *, seed: int = 0) -> DataFrame:
    """Add a 1-based ``sample_rank`` by ``log_weight`` plus Gumbel noise, and flag the top ``size`` rows as ``kept``.

    The noise is a hash of ``doc_id`` and the seed, so the sample is deterministic across reruns and task retries.
    Null weights rank last, ties go to the smaller id, and duplicate rows get consecutive ranks. Existing
    ``sample_rank`` and ``kept`` columns are replaced; all others pass through. Empty input gives empty output.
    Ranking uses range partitioning, so ``size`` may be most of the corpus.
    """
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(doc_id, {seed}L), 12) + 0.5D) / {2**52}"
    )
    sampling_columns = named_columns(
        sample_key=f"log_weight - ln(-ln({uniform_expr}))", original="struct(*)"
    )
    perturbed = weights.drop("sample_rank", "kept").select("doc_id", *sampling_columns)
    ranked = with_preceding_aggregates(
        perturbed, [F.desc("sample_key"), "doc_id"], sums={"docs": "1"}
    )
    return ranked.select(
        "original.*",
        *named_columns(sample_rank="docs_before + 1", kept=f"docs_before < {size}"),
    )


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes with U+FFFD, since stems are sliced by code point."""
    return texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _count_features_by_bucket(docs: DataFrame, bits: int) -> np.ndarray:
    """Count features into one vector per partition, then sum the vectors block by block."""
    partial_counts = map_batches(_sanitize_utf8(docs), _count, _BLOCK_SCHEMA, bits=bits)
    totals = (
        map_batches(partial_counts.repartition("block"), _sum_blocks, _BLOCK_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    return (
        pc.list_flatten(totals["counts"]).to_numpy()
        if len(totals)
        else np.zeros(1 << bits)
    )


def _extract_hashed_features(
    text_array: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of every lower-cased unigram, stem and bigram."""
    words = split_words(pc.ascii_lower(text_array))
    unigram_hashes = hash_values(as_bytes(words.distinct))[words.index]
    text_indices = np.repeat(np.arange(len(text_array)), words.per_text)
    is_same_text = text_indices[1:] == text_indices[:-1]
    word_features = [
        unigram_hashes,
        *(_stem_hashes(words.distinct, length)[words.index] for length in STEM_CHARS),
    ]
    hashes = np.concatenate(
        [*word_features, hash_rows(sliding_windows(unigram_hashes, 2))[is_same_text]]
    )
    hashes >>= 64 - bits
    return hashes.view(np.int64), np.concatenate(
        [text_indices] * len(word_features) + [text_indices[1:][is_same_text]]
    )


def _stem_hashes(words: pa.Array, length: int) -> np.ndarray:
    """Hash the first ``length`` characters of each word, salted so that a stem hashes differently from an identical word."""
    stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
    return hash_rows([hash_values(as_bytes(stems.dictionary)) + length])[
        stems.indices.to_numpy()
    ]


def _count(batches: Batches, bits: int) -> Batches:
    counts = np.zeros(1 << bits, np.int64)
    for chunk in split_batches(batches, _CHUNK_BYTES):
        counts += np.bincount(
            _extract_hashed_features(chunk["text"], bits)[0], minlength=len(counts)
        )
    yield _blocks_to_batch(
        dict(enumerate(counts.reshape(-1, min(_BUCKETS_PER_BLOCK, len(counts)))))
    )


def _sum_blocks(batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            totals[block] = totals.get(block, 0) + counts.values.to_numpy()
    if totals:
        yield _blocks_to_batch(totals)


def _blocks_to_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"block": list(blocks), "counts": list(blocks.values())})


def _compute_weights(
    batches: Batches, values: Broadcast[dict[str, np.ndarray]]
) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        buckets, text_indices = _extract_hashed_features(
            chunk["text"], len(values.value["log_weight"]).bit_length() - 1
        )
        totals = {
            name: np.bincount(text_indices, scores[buckets], len(chunk)) * 1.0
            for name, scores in values.value.items()
        }
        feature_counts = np.bincount(text_indices, minlength=len(chunk))
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_features": feature_counts, **totals}
        )
