"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The model
is unpruned and contains every n-gram in the training data. Workers memory-map it, so workers on the
same machine share a single copy, and scoring requires no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import Batches, split_batches, hash_rows, sliding_windows
from meterhouse.llm.cluster import map_batches, distribute_folder
from meterhouse.llm.corpus import texts
from meterhouse.llm.hash_arrays import ShardedHashMap
from meterhouse.llm.ngram_counts import (
    CHUNK_BYTES,
    CountSummary,
    count_ngrams,
    tokenize,
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """Stored count tables and their summaries. Index 0 is the vocabulary, and index n holds the n-grams."""

    tables: list[ShardedHashMap]
    summaries: list[CountSummary]

    @property
    def order(self) -> int:
        return len(self.tables) - 1

    @property
    def training_tokens(self) -> int:
        return self.summaries[0].total

    @property
    def distinct_tokens(self) -> int:
        return self.summaries[0].entries

    def discounts(self, n: int) -> tuple[float, ...]:
        """Return the discounts for n-grams with a count of 1, 2 and 3+."""
        count_of_counts = dict(enumerate(self.summaries[n][2:], start=1))
        if not all(count_of_counts.values()):
            return FALLBACK_DISCOUNTS
        base = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = tuple(
            count
            - (count + 1) * base * count_of_counts[count + 1] / count_of_counts[count]
            for count in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def train_model(docs: DataFrame, folder: str, *, order: int = 3) -> LanguageModel:
    """Train a model on the full text of every row, including duplicates, and save it to a new ``folder``.

    A null or empty text contributes only the EOS token. A model trained on empty input contains only
    the unknown token and assigns probability 1 to every text. Texts are not truncated, and ids and
    other columns are ignored.
    """
    fs = HadoopFileSystem(docs.sparkSession)
    if order < 1:
        raise ValueError("order must be positive")
    if fs.exists(f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} holds a model already")
    manifest = [
        {
            "name": table.uri.rpartition("/")[2],
            "layout": {
                "shard_bits": table.shard_bits,
                "columns": table.columns,
                "exact": table.exact,
            },
            "summary": summary._asdict(),
        }
        for table, summary in count_ngrams(texts(docs), fs.uri(folder), order)
    ]
    fs.write_note(f"{folder}/{_MANIFEST}", json.dumps(manifest, indent=2))
    return load_model(docs.sparkSession, folder)


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    fs = HadoopFileSystem(spark)
    if not fs.exists(f"{folder}/{_MANIFEST}"):
        raise FileNotFoundError(f"{folder} holds no finished model")
    manifest = json.loads(fs.read_note(f"{folder}/{_MANIFEST}"))
    return LanguageModel(
        [
            ShardedHashMap(fs.uri(f"{folder}/{table['name']}"), **table["layout"])
            for table in manifest
        ],
        [CountSummary(**table["summary"]) for table in manifest],
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``score`` (the log10 probability of its full text) and per-token ``perplexity``.

    ``n_known`` is how many of the ``n_tokens`` were seen in training. ``unigram_score`` is a baseline
    score from a unigram model with add-one smoothing. A null or empty text is scored as just the EOS
    token. Rows are scored independently, even with null or duplicate ids, and empty input returns an
    empty DataFrame. Texts are not truncated, and other columns are ignored.
    """
    for table in model.tables:
        distribute_folder(docs.sparkSession, table.uri)
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    # Only table metadata is broadcast. Workers cache the broadcast, so its memory maps are reused across tasks.
    scores = map_batches(
        texts(docs),
        _score_batches,
        schema,
        shared=docs.sparkSession.sparkContext.broadcast(model),
    )
    return scores.select("*", *named_columns(perplexity="pow(10, -score / n_tokens)"))


def _score_batches(batches: Batches, shared: Broadcast[LanguageModel]) -> Batches:
    model = shared.value
    padding = model.order - 1
    for chunk in split_batches(batches, CHUNK_BYTES):
        tokens = tokenize(chunk["text"], padding)
        occurrences, ids = model.tables[0].look_up(hash_rows([tokens.hashes]))
        unigram_scores = np.log10(
            (occurrences + 1.0) / (model.training_tokens + model.distinct_tokens + 1)
        )
        is_token = tokens.index != tokens.begin
        token_indices, n_tokens = tokens.index[is_token], tokens.per_text - padding
        scores = np.log10(
            _compute_token_probabilities(model, ids.astype(np.uint64), tokens.index)[
                is_token[padding:]
            ]
        )
        token_metrics = {
            "n_known": (occurrences > 0)[token_indices],
            "unigram_score": unigram_scores[token_indices],
            "score": scores,
        }
        doc_metrics = {
            name: np.add.reduceat(values, np.cumsum(n_tokens) - n_tokens)
            for name, values in token_metrics.items()
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": n_tokens, **doc_metrics}
        )


def _compute_token_probabilities(
    model: LanguageModel, ids: np.ndarray, index: np.ndarray
) -> np.ndarray:
    """Return the probability of each token in ``ids[index]`` that is preceded by a full context."""
    total, entries, ones, twos, *_ = model.summaries[1]
    empty_context_stats = np.array([[total], [ones], [twos], [entries - ones - twos]])
    uniform = np.full(len(ids), 1 / (model.distinct_tokens + 1))
    ngram_stats = model.tables[1].look_up(hash_rows([ids]))
    probabilities = _interpolate(
        ngram_stats[0], empty_context_stats, model.discounts(1), uniform
    )[index]
    ngram_stats = ngram_stats.T.take(index, axis=0).T
    sequence = ids[index]
    for n in range(2, model.order + 1):
        context_stats = ngram_stats[1:, :-1]
        ngram_stats = model.tables[n].look_up(hash_rows(sliding_windows(sequence, n)))
        probabilities = _interpolate(
            ngram_stats[0], context_stats, model.discounts(n), probabilities[1:]
        )
    return probabilities


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    discounts: tuple[float, ...],
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Redistribute the discounted mass according to ``lower_order_probs``, backing off fully for unseen contexts."""
    total, *continuations = context_stats
    backoff_mass = sum(
        discount * n_continuations
        for discount, n_continuations in zip(discounts, continuations)
    )
    discounted_counts = (
        counts - np.array([0, *discounts])[np.minimum(counts, len(discounts))]
    )
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )
