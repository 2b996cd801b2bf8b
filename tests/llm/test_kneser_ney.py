import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterhouse.llm import kneser_ney, ngram_counts, tallies
from meterhouse.llm.hash_arrays import ShardedHashMap
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("small_batches")

BEGIN, END = " begin", " end"


def zipf_text(seed, words):
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(words))


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(zipf_text, range(120), range(120)),
    *["the same Old line"] * 40,
    "la " * 5000,
]


class ReferenceModel:
    """Dictionary-based reference implementation of the modified Kneser-Ney recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            self.discounts[n] = [
                0,
                *(
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.grams(text)]
        denominator = self.words.total() + len(self.words) + 1
        return {
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "unigram_score": sum(
                math.log10((count + 1) / denominator) for count in counts
            ),
            "score": sum(
                math.log10(self.probability(ngram)) for ngram in self.grams(text)
            ),
        }


@pytest.mark.parametrize(
    ("order", "many_shards"), [(1, False), (2, False), (3, True), (4, False)]
)
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, many_shards):
    if many_shards:
        monkeypatch.setattr(ngram_counts, "TOKENS_PER_SHARD", 500)
        monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_VOCABULARY_SHARD", 6000)
        monkeypatch.setattr(tallies, "FAN_OUT_BITS", 2)
    training_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in TRAINING_TEXTS]), "shard", "score"
    )
    model = kneser_ney.train_model(training_df, str(tmp_path / "a model"), order=order)
    reference = ReferenceModel(TRAINING_TEXTS, order)
    assert (model.training_tokens, model.distinct_tokens) == (
        reference.words.total(),
        len(reference.words),
    )

    texts = dict(
        enumerate(
            [
                *TRAINING_TEXTS[:60],
                zipf_text(999, 60_000),
                prose(1, 30),
                "the same new line",
            ]
        )
    )
    for doc_id, row in collect_by_id(
        kneser_ney.score_documents(documents(spark, texts), model)
    ).items():
        expected = reference.scores(texts.pop(doc_id))
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )
    assert not texts


@pytest.mark.parametrize(
    "context",
    [(BEGIN, BEGIN), (BEGIN, "w1"), ("w1", "w1"), ("same", "old"), ("not", "seen")],
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ) == pytest.approx(1)


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("shard_bits", [0, 2, 10])
def test_sharded_hash_map_finds_only_stored_keys_and_limits_file_count(
    tmp_path, exact, shard_bits
):
    rng = np.random.default_rng(1)
    stored_keys, absent_keys = (
        np.sort(rng.integers(0, 3 << 62, 5000, np.uint64)) for _ in range(2)
    )
    counts = np.stack(
        [rng.integers(1, 4, 5000, np.uint64), 1 << rng.integers(0, 40, 5000, np.uint64)]
    )
    hash_map = ShardedHashMap((tmp_path / "map").as_uri(), shard_bits, 2, exact)
    staging_uri = (tmp_path / "shards").as_uri()
    for shard in range(1 << shard_bits):
        shard_mask = stored_keys >> 64 - shard_bits == shard
        hash_map.write_shard(
            staging_uri, shard, stored_keys[shard_mask], counts[:, shard_mask]
        )
    sizes = [
        n.sum()
        for file_index in range(1 << hash_map.file_bits)
        for _, n in hash_map.join_shards(staging_uri, file_index)
    ]
    assert sum(sizes) == 5000 and len(list((tmp_path / "map").iterdir())) <= 16
    assert (hash_map.look_up(stored_keys[::-1]) == counts[:, ::-1]).all()
    assert not hash_map.look_up(np.concatenate([absent_keys, ~absent_keys])).any()


def test_executors_fetch_model_from_remote_filesystem(spark, tmp_path):
    docs = documents(spark, [(1, "a b c"), (1, "a b c"), (None, "a b d")])
    local_model = kneser_ney.train_model(docs, str(tmp_path / "model"), order=2)
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    remote_model = kneser_ney.load_model(spark, "viewfs://models/all/model")
    scores = kneser_ney.score_documents(docs, remote_model).collect()
    assert (
        scores == kneser_ney.score_documents(docs, local_model).collect()
        and len(scores) == 3
    )
    assert local_model.discounts(2) == kneser_ney.FALLBACK_DISCOUNTS
    with pytest.raises(FileExistsError):
        kneser_ney.train_model(docs, str(tmp_path / "model"))


def test_training_and_scoring_handle_empty_input(spark, tmp_path):
    model = kneser_ney.train_model(documents(spark, {}), str(tmp_path))
    assert kneser_ney.score_documents(
        documents(spark, {1: "any text"}), model
    ).collect() == [(1, 3, 0, 0, 0, 1)]
    assert kneser_ney.score_documents(documents(spark, {}), model).isEmpty()
