"""Identify the language of each document with a byte-level convolutional network.

Spark draws a bounded sample of labelled windows, stratified by language, and the network is trained
on it in NumPy. For inference, tasks split each text into windows, classify them in batches, and
average their probabilities. Full texts are never shuffled.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import Batches, split_batches, flatten_bytes, concat_ranges
from meterhouse.llm.byte_network import (
    PADDING,
    ByteNetwork,
    TrainingConfig,
    train_network,
)
from meterhouse.llm.cluster import map_batches
from meterhouse.llm.corpus import texts
from meterhouse.scratch import staged

UNDETERMINED = "und"

_HAS_LETTER = r"text RLIKE '\\p{L}'"
_WINDOWS_PER_TEXT = 8
_CHUNK_BYTES = 2 << 20

# Small enough for a batch's activations to fit in one core's CPU cache.
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class LanguageModel:
    """A ``network`` that classifies windows of ``window_bytes`` bytes into ``languages``. About 400 KB in size."""

    languages: list[str]
    window_bytes: int
    network: ByteNetwork

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        if HadoopFileSystem(spark).exists(path):
            raise FileExistsError(path)
        buffer = io.BytesIO()
        np.savez(
            buffer,
            np.array(self.languages, str),
            self.window_bytes,
            *self.network.parameters,
        )
        HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        languages, window_bytes, *kernels, weights, biases = np.load(
            io.BytesIO(HadoopFileSystem(spark).read_bytes(path))
        ).values()
        return cls(
            languages.tolist(), int(window_bytes), ByteNetwork(kernels, weights, biases)
        )


def train_language_identifier(
    labelled_docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    max_windows: int = 16_384,
) -> LanguageModel:
    """Train a classifier on at most ``max_windows`` windows sampled from rows with ``text`` and ``lang``.

    The limit is split equally between languages. Texts and window offsets are sampled by hash, so row
    order and duplicates do not affect the result, and a window can come from any part of a text of any
    length. Rows with a null ``lang`` or no letters are skipped, other columns are ignored, and empty
    input produces a model with no languages.
    """
    sample = _sample_windows(labelled_docs, config, max_windows).sort_by(
        [("lang", "ascending"), ("rank", "ascending")]
    )
    languages = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = flatten_bytes(sample["window"].combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:], config.window_bytes)
    network = train_network(
        windows, languages.indices.to_numpy(), len(languages.dictionary), config
    )
    return LanguageModel(languages.dictionary.to_pylist(), config.window_bytes, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, and confidence ``score`` from 0 to 1.

    Windows cover the full text and overlap so that the widest kernel sees every position. The score is
    the mean window probability weighted by byte length, so for a mixed-language text it approximates
    the fraction written in the dominant language. Ties are broken by language sort order.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Each input row produces one output row, even with a null or duplicate id. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    cleaned_texts = texts(docs).select(
        "doc_id", *named_columns(text=f"if({_HAS_LETTER}, text, '')")
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        cleaned_texts,
        _predict_batches,
        "doc_id long, lang_pred string, score double",
        model=broadcast_model,
    )


def _sample_windows(
    labelled_docs: DataFrame, config: TrainingConfig, max_windows: int
) -> pa.Table:
    """Sample one window per selected text, or several if the language has too few texts to fill its quota."""
    rows = labelled_docs.select(
        *named_columns(lang="string(lang)", text="string(text)")
    )
    rows = rows.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    rows = rows.withColumn("draw", F.xxhash64("text", F.lit(config.seed)))
    with staged(
        rows.groupBy("lang").agg(*named_columns(n_texts="approx_count_distinct(draw)"))
    ) as lang_counts:
        quota = max_windows // max(lang_counts.count(), 1)
        if quota < 1:
            raise ValueError(
                f"max_windows={max_windows} does not allow one window for each language"
            )
        # Downsample during the scan so that the ranking sees at most a few times each language's quota.
        sampled = rows.join(F.broadcast(lang_counts), "lang").filter(
            f"abs(draw / {2**63}D) * n_texts < {quota}"
        )
        window_bytes = config.window_bytes
        window_index_expr = f"explode(sequence(0, least(octet_length(text) div {window_bytes}, {_WINDOWS_PER_TEXT - 1}))) AS turn"
        start_expr = f"pmod(xxhash64(draw, turn), greatest(octet_length(text) - {window_bytes}, 0) + 1)"
        windows = sampled.selectExpr("*", window_index_expr).select(
            "lang",
            "turn",
            "draw",
            *named_columns(
                window=f"substring(binary(text), int({start_expr}) + 1, {window_bytes})"
            ),
        )
        rank = named_columns(
            rank="row_number() OVER (PARTITION BY lang ORDER BY turn, draw, window)"
        )
        return (
            windows.distinct()
            .select("lang", "window", *rank)
            .filter(F.col("rank") <= quota)
            .toArrow()
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, window_bytes: int
) -> np.ndarray:
    indices = starts[:, None] + np.arange(window_bytes)
    return np.where(
        indices < stops[:, None],
        data.take(indices, mode="clip").astype(np.int16),
        PADDING,
    )


def _predict_batches(batches: Batches, model: Broadcast[LanguageModel]) -> Batches:
    labels = pa.array([UNDETERMINED, *model.value.languages])
    for chunk in split_batches(batches, _CHUNK_BYTES):
        scores = np.zeros((len(chunk), len(labels)))
        if model.value.languages:
            scores[:, 1:] = _mean_probabilities(chunk["text"], model.value)
        predictions = {
            "lang_pred": labels.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **predictions})


def _mean_probabilities(text_array: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return one row of byte-weighted mean language probabilities per text, or all zeros for an empty text."""
    data, offsets = flatten_bytes(text_array)
    text_lengths = np.diff(offsets)
    stride = model.window_bytes - max(map(len, model.network.kernels)) + 1
    window_counts = (text_lengths > 0) + (
        np.maximum(text_lengths - model.window_bytes, 0) + stride - 1
    ) // stride
    text_indices = np.repeat(np.arange(len(text_lengths)), window_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    )
    stops = np.minimum(starts + model.window_bytes, offsets[text_indices + 1])

    totals = np.zeros((len(text_lengths), len(model.languages)))
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        probabilities = model.network.probabilities(
            _extract_windows(data, starts[batch], stops[batch], model.window_bytes)
        )
        np.add.at(
            totals,
            text_indices[batch],
            probabilities * (stops[batch] - starts[batch])[:, None],
        )
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), np.finfo(float).tiny)
