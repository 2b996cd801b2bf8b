"""Count a corpus's n-grams in Spark and store the statistics needed for Kneser-Ney smoothing.

The vocabulary is built first and assigns low ids to frequent words so that they compress well.
Each order is then counted, from highest to lowest. Below the highest order, an n-gram's ``count`` is
its continuation count: the number of distinct tokens that precede it. As a context, it also stores the
``total`` count of the n-grams that extend it, and how many of those have a count of 1, 2 and 3+.

If every higher-order n-gram were unique, ``count``, ``total`` and ``ones`` would all equal the number of
occurrences. Only the few that repeat therefore need to emit corrections to the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.llm import tallies
from meterhouse.llm.batches import (
    Batches,
    as_bytes,
    split_batches,
    hash_values,
    hash_rows,
    concat_ranges,
    sliding_windows,
    split_words,
)
from meterhouse.llm.cluster import map_batches, distribute_folder, releasing_shuffles
from meterhouse.llm.hash_arrays import ShardedHashMap
from meterhouse.llm.tallies import EMPTY_PACKED_BATCH, PACKED_SCHEMA, ShardedAggregator
from meterhouse.scratch import get_scratch_dir, workspace

CHUNK_BYTES = 3 << 20
TOKENS_PER_SHARD = 1_000_000
TEXT_BYTES_PER_VOCABULARY_SHARD = 16 << 20

# Id 0 is reserved for unknown words. The BOS and EOS tokens are whitespace, so they cannot collide with a word.
BEGIN_ID, _FIRST_WORD_ID = 1, 2
_BEGIN, _END = b"\t", b"\n"

# Occurrences, the corrections to subtract for count, total and ones, and the number of extensions with count 2 and 3+.
_NUM_SUMMARY_STATS = 6


class Tokens(NamedTuple):
    """Concatenated tokenized texts, each left-padded with BOS tokens and terminated by an EOS token.

    The token at position ``i`` has the hash ``hashes[index[i]]``, and is BOS if ``index[i]`` equals ``begin``.
    """

    hashes: np.ndarray
    index: np.ndarray
    per_text: np.ndarray
    begin: int


class CountSummary(NamedTuple):
    """A table's total count, number of nonzero entries, and number of entries with a count of 1, 2, 3 and 4."""

    total: int
    entries: int
    ones: int
    twos: int
    threes: int
    fours: int


def tokenize(texts: pa.Array, padding: int) -> Tokens:
    words = split_words(pc.ascii_lower(texts))
    bos_index = len(words.distinct)
    eos_index = len(words.distinct) + 1
    lengths = padding + words.per_text + 1
    stops = np.cumsum(lengths)
    index = np.full(lengths.sum(), bos_index)
    index[concat_ranges(stops - lengths + padding, words.per_text)] = words.index
    index[stops - 1] = eos_index
    return Tokens(
        hash_values([*as_bytes(words.distinct), _BEGIN, _END]),
        index,
        lengths,
        bos_index,
    )


def count_ngrams(
    texts: DataFrame, uri: str, order: int
) -> list[tuple[ShardedHashMap, CountSummary]]:
    """Write the (occurrences, id) vocabulary and one table per n-gram order.

    Returns (table, summary) pairs, with the vocabulary first and then orders 1 through ``order``.
    """
    spark, model_id = texts.sparkSession, uuid4().hex
    text_bytes = texts.selectExpr("sum(octet_length(text) + 1L)").first()[0] or 0
    vocabulary_shard_bits = _shard_bits(text_bytes, TEXT_BYTES_PER_VOCABULARY_SHARD)
    vocabulary = ShardedHashMap(
        f"{uri}/vocabulary-{model_id}", vocabulary_shard_bits, columns=2, exact=True
    )
    word_aggregator, unigram_aggregator = (
        ShardedAggregator(1, n_sums, vocabulary_shard_bits, tallies.FAN_OUT_BITS)
        for n_sums in (1, _NUM_SUMMARY_STATS)
    )

    with workspace(spark) as materialize, releasing_shuffles(spark):
        partial_counts = map_batches(
            texts, _count_word_batches, PACKED_SCHEMA, layout=word_aggregator
        )
        with _staging_folder(spark) as staging:
            word_counts = materialize(
                word_aggregator.sum_shards(
                    partial_counts,
                    partial(
                        _write_vocabulary_shard, vocabulary, staging, unigram_aggregator
                    ),
                )
            )
            tables_by_order = {
                0: (vocabulary, _publish_table(spark, vocabulary, staging))
            }

        ngram_shard_bits = _shard_bits(tables_by_order[0][1].total, TOKENS_PER_SHARD)
        aggregators = {
            n: ShardedAggregator(
                n,
                1 if n == order else _NUM_SUMMARY_STATS,
                ngram_shard_bits,
                tallies.FAN_OUT_BITS,
            )
            for n in range(2, order + 1)
        }
        aggregators[1] = unigram_aggregator
        corrections = word_counts.limit(0)
        for n in range(order, 0, -1):
            aggregator = aggregators[n]
            partial_counts = map_batches(
                texts,
                _count_ngram_batches,
                PACKED_SCHEMA,
                layout=aggregator,
                vocabulary=vocabulary,
            )
            table = ShardedHashMap(
                f"{uri}/{n}-grams-{model_id}",
                aggregator.shard_bits,
                columns=1 if n == order else 5,
            )
            with _staging_folder(spark) as staging:
                write_shard = partial(
                    _write_ngram_shard, table, staging, n, aggregators.get(n - 1)
                )
                corrections = materialize(
                    aggregator.sum_shards(
                        (partial_counts if n > 1 else word_counts).union(corrections),
                        write_shard,
                    )
                )
                tables_by_order[n] = table, _publish_table(spark, table, staging)
    return [tables_by_order[n] for n in range(order + 1)]


@contextmanager
def _staging_folder(spark: SparkSession) -> Iterator[str]:
    with HadoopFileSystem(spark).temporary_folder(get_scratch_dir(spark)) as folder:
        yield HadoopFileSystem(spark).uri(folder)


def _shard_bits(total_size: int, shard_size: int) -> int:
    return (max(total_size - 1, 0) // shard_size).bit_length()


def _count_word_batches(batches: Batches, layout: ShardedAggregator) -> Batches:
    for chunk in split_batches(batches, CHUNK_BYTES):
        tokens = tokenize(chunk["text"], padding=1)
        counts = np.bincount(tokens.index).astype(np.uint64)
        yield layout.parcels(np.stack([tokens.hashes, counts])[:, counts > 0])


def _write_vocabulary_shard(
    vocabulary: ShardedHashMap,
    staging: str,
    unigrams: ShardedAggregator,
    shard: int,
    hashes: np.ndarray,
    tally: np.ndarray,
) -> pa.RecordBatch:
    word_hashes, occurrences = tally
    ranks = np.empty(len(word_hashes), np.uint64)
    ranks[np.argsort(~occurrences, kind="stable")] = np.arange(len(word_hashes))
    is_token = word_hashes != hash_values([_BEGIN])
    ids = np.where(
        is_token, (ranks << vocabulary.shard_bits) + (shard + _FIRST_WORD_ID), BEGIN_ID
    )
    vocabulary.write_shard(
        staging, shard, hashes, np.stack([occurrences * is_token, ids])
    )
    return unigrams.parcels(np.stack([ids, occurrences]))


def _count_ngram_batches(
    batches: Batches, layout: ShardedAggregator, vocabulary: ShardedHashMap
) -> Batches:
    """Count the n-gram ending at each token, plus the all-BOS n-gram, which is only used as a context."""
    for chunk in split_batches(batches, CHUNK_BYTES):
        tokens = tokenize(chunk["text"], padding=layout.keys)
        _, ids = vocabulary.look_up(hash_rows([tokens.hashes]))
        columns = sliding_windows(ids.astype(np.uint64)[tokens.index], layout.keys)
        valid_starts = concat_ranges(
            np.cumsum(tokens.per_text) - tokens.per_text,
            tokens.per_text - layout.keys + 1,
        )
        yield layout.parcels(
            np.stack(
                [
                    *(column[valid_starts] for column in columns),
                    np.ones(len(valid_starts), np.uint64),
                ]
            )
        )


def _write_ngram_shard(
    table: ShardedHashMap,
    staging: str,
    n: int,
    shorter: ShardedAggregator | None,
    shard: int,
    hashes: np.ndarray,
    tally: np.ndarray,
) -> pa.RecordBatch:
    """Write one shard of n-grams and return its count corrections for the next lower order."""
    ids = tally[:n]
    occurrences = tally[n]
    corrections = tally[n + 1 :]
    if table.columns == 1:
        counts = occurrences[None].copy()
    else:
        counts = np.concatenate([occurrences - corrections[:3], corrections[3:]])
    is_predicted = ids[-1] != BEGIN_ID
    counts[0] *= is_predicted
    table.write_shard(staging, shard, hashes, counts)
    if shorter is None:
        return EMPTY_PACKED_BATCH

    is_repeated = is_predicted & (occurrences > 1)
    ids = ids[:, is_repeated]
    raw_count = occurrences[is_repeated]
    count = counts[0, is_repeated]
    zeros = np.zeros_like(raw_count)
    suffix_corrections = [*ids[1:], zeros, raw_count - 1, zeros, zeros, zeros, zeros]
    context_corrections = [
        *ids[:-1],
        zeros,
        zeros,
        raw_count - count,
        raw_count - (count == 1),
        count == 2,
        count > 2,
    ]
    return shorter.parcels(
        np.concatenate(
            [np.stack(suffix_corrections), np.stack(context_corrections)], axis=1
        )
    )


def _publish_table(
    spark: SparkSession, table: ShardedHashMap, staging: str
) -> CountSummary:
    """Merge a table's staged shards, compute its summary in the same pass, and distribute it to the workers."""
    file_ids = spark.range(0, 1 << table.file_bits, numPartitions=1 << table.file_bits)
    count_of_counts = map_batches(
        file_ids, _merge_shards, "count long, n long", table=table, staging=staging
    )
    sum_exprs = {"total": "count * n", "entries": "if(count > 0, n, 0)"}
    sum_exprs |= {
        name: f"if(count = {count}, n, 0)"
        for count, name in enumerate(CountSummary._fields[2:], start=1)
    }
    summary = CountSummary(
        *count_of_counts.agg(
            *named_columns(
                **{name: f"nvl(sum({expr}), 0)" for name, expr in sum_exprs.items()}
            )
        ).first()
    )
    distribute_folder(spark, table.uri)
    return summary


def _merge_shards(batches: Batches, table: ShardedHashMap, staging: str) -> Batches:
    for file_id in (
        file_id for batch in batches for file_id in batch["id"].to_pylist()
    ):
        for frequencies in table.join_shards(staging, file_id):
            yield pa.record_batch(list(frequencies), ["count", "n"])
