import math
import random
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from meterhouse.llm import importance, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    prose,
    make_dirty_rows,
    with_conflicting_columns,
    split_words,
)


def features(text):
    words = split_words(ascii_lower(text))
    return [
        *words,
        *zip(words, words[1:]),
        *((size, word[:size]) for word in words for size in (4, 6)),
    ]


@pytest.mark.parametrize("margin", [0, 2])
def test_weights_match_reference_log_ratios(spark, margin):
    raw = dict(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 40), prose(2, 40), "Buy NOW " * 100_000])
    )
    target = {0: prose(1, 40), 1: prose(3, 20), 2: None}
    raw_counts, target_counts = (
        Counter(feature for text in texts.values() for feature in features(text))
        for texts in (raw, target)
    )
    scale = target_counts.total() / raw_counts.total()

    def log_ratio(feature):
        return math.log(
            (target_counts[feature] + 1) / (raw_counts[feature] * scale + 1)
        )

    def shortfall(feature):
        return max(
            -log_ratio(feature) - margin / math.sqrt(raw_counts[feature] * scale + 1), 0
        )

    def compute_weight(text, score_fn):
        return (
            512 * np.mean([score_fn(feature) for feature in features(text)])
            if features(text)
            else None
        )

    models = importance.fit_models(documents(spark, raw), documents(spark, target))
    docs = with_conflicting_columns(
        documents(spark, make_dirty_rows(raw)), "log_weight", "block", "total"
    )
    actual = collect_by_id(
        importance.importance_weights(
            docs, models.log_ratios, shortfall=models.shortfalls(margin)
        )
    )
    assert {doc_id: row["n_features"] for doc_id, row in actual.items()} == {
        doc_id: len(features(text)) for doc_id, text in raw.items()
    }
    for name, score_fn in {"log_weight": log_ratio, "shortfall": shortfall}.items():
        expected = {
            doc_id: compute_weight(text, score_fn) for doc_id, text in raw.items()
        }
        assert {doc_id: row[name] for doc_id, row in actual.items()} == pytest.approx(
            expected
        )


def test_ranks_match_reference_gumbel_top_k_with_ties_nulls_and_conflicting_columns(
    spark,
):
    def sort_key(row):
        doc_id, log_weight = row
        hashed = xxh64_intdigest(
            (7).to_bytes(8, "little"), xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        noise = -math.log(-math.log(((hashed >> 12) + 0.5) / 2**52))
        return (
            log_weight is None,
            0 if log_weight is None else -(log_weight + noise),
            doc_id,
        )

    # At a log weight of 1e300 the Gumbel noise is lost to floating-point rounding, which produces ties.
    rows = [
        (doc_id, [None, 1e300, 0.0, doc_id / 50][doc_id % 4]) for doc_id in range(200)
    ] + [(2, 0.0)]
    weights = spark.createDataFrame(rows, "doc_id long, log_weight double")
    weights = with_conflicting_columns(
        weights, "sample_key", "original", "range_no", "docs_before", "sample_rank"
    )
    actual = importance.resample(weights, 70, seed=7).orderBy("sample_rank").collect()
    expected = [
        (*row, rank, rank <= 70)
        for rank, row in enumerate(sorted(rows, key=sort_key), 1)
    ]
    assert [
        (row.doc_id, row.log_weight, row.sample_rank, row.kept) for row in actual
    ] == expected
    assert {row.sample_key for row in actual} == {"extra"}


def test_sample_follows_weights_and_depends_on_seed_not_partitioning(spark):
    def sample_ids(partitions, seed):
        weights = spark.range(0, 60_000, 1, partitions).selectExpr(
            "id AS doc_id", "ln(1 + id % 2 * 2) AS log_weight"
        )
        sampled_rows = (
            importance.resample(weights, 2000, seed=seed).filter("kept").collect()
        )
        assert sorted(row.sample_rank for row in sampled_rows) == list(range(1, 2001))
        return {row.doc_id for row in sampled_rows}

    sampled_ids = sample_ids(2, seed=1)
    assert np.mean([doc_id % 2 for doc_id in sampled_ids]) == pytest.approx(
        0.75, abs=0.03
    )
    assert sampled_ids == sample_ids(5, seed=1) != sample_ids(5, seed=2)


@pytest.mark.parametrize(("scale", "most_toxic"), [("sf0.01", 0.25), ("sf0.1", 0.05)])
def test_keeps_held_out_good_text_and_drops_junk_and_toxic_text(
    spark, data_dir, tmp_path, scale, most_toxic
):
    data_dir = str(Path(data_dir).with_name(scale))
    labels = queries.read_table(spark, data_dir, "labels")
    labels.filter("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    # Synthetic documents of random letters, out of vocabulary for both models.
    noise = {
        -i: "".join(random.Random(i).choices(string.ascii_lowercase + " " * 5, k=1500))
        for i in range(1, 101)
    }
    docs = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs.union(documents(spark, noise).limit(docs.count() // 100)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.resampled_documents(spark, str(tmp_path)).drop("toxic")
    held_out = result.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    categorized = held_out.selectExpr(
        "if(quality = 0, 'junk', if(toxic = 1, 'toxic', 'good')) AS kind",
        "int(kept) AS kept",
    )
    keep_rates = dict(categorized.groupBy("kind").avg("kept").collect())
    assert (
        keep_rates["junk"] < 0.05
        and keep_rates["toxic"] < most_toxic
        and keep_rates["good"] > 0.93
    )
    assert (
        result.filter("doc_id < 0").selectExpr("avg(int(sampled))").first()[0] <= 0.05
    )


def test_prefix_features_penalize_unique_words_with_a_shared_stem(spark):
    # Synthetic toxic words that share one stem and each occur only once.
    suffixes = iter(sorted(set(prose(99, 2000).split())))
    clean_texts = {doc_id: prose(doc_id, 400) for doc_id in range(40)}
    toxic_texts = {
        doc_id: " ".join(
            [prose(doc_id, 400), *(f"grumbl{next(suffixes)}" for _ in range(8))]
        )
        for doc_id in range(40, 50)
    }
    docs = documents(spark, clean_texts | toxic_texts)
    shortfalls = importance.fit_models(docs, docs.filter("doc_id < 20")).shortfalls()
    sampled = importance.resample(
        importance.importance_weights(docs, -shortfalls), len(clean_texts)
    ).filter("kept")
    assert set(collect_by_id(sampled)) == set(clean_texts)


def test_invalid_utf8_bytes_count_as_characters(spark):
    # Deliberately malformed UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61ff8020e4b8') AS text")
    log_ratios = importance.fit_models(docs, docs, bucket_bits=4).log_ratios
    assert importance.importance_weights(docs, log_ratios).collect() == [(1, 7, 0)]


def test_empty_input_returns_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, {})
    log_ratios = importance.fit_models(
        documents(spark, {1: "some text"}), empty_df, bucket_bits=4
    ).log_ratios
    assert (
        log_ratios.tolist()
        == [0] * 16
        == importance.fit_models(empty_df, empty_df, bucket_bits=4).log_ratios.tolist()
    )
    assert importance.resample(
        importance.importance_weights(empty_df, log_ratios), 5
    ).isEmpty()
