import base64
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from meterhouse.llm import quality, queries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)

# Synthetic junk: base64-encoded random bytes, and a log whose lines differ only by a number.
NOISE_TEXT = base64.encodebytes(random.Random(1).randbytes(3000)).decode()
LOG_TEXT = "\n".join(f"request {i} finished with status ok" for i in range(200))
LETTER_TEXT = (
    "The ferry left an hour late, and by the time we reached the island the shops had closed. A fisherman "
    "showed us where to find water, then sold us three mackerel, which we grilled on the beach. Tomorrow we "
    "hope to walk to the lighthouse, provided that the wind drops and nobody has caught a cold."
)


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    }


def test_base_counts_match_reference(spark):
    rng = random.Random(2)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "#<", "\n"], [9, 3, 1, 2], k=size))
        for size in range(0, 200, 5)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                "x\n \n \nx\nx \nx\r\n",
                "a " * 8,
                "a " * 9,
                prose(1, 200_000),
            ]
        )
    )
    for doc_id, row in collect_by_id(
        quality.assess_quality(documents(spark, texts))
    ).items():
        expected = reference_base_counts(texts.pop(doc_id))
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])
    assert not texts


def test_assigns_rejection_reason_for_each_junk_type(spark):
    repeated_phrase = prose(9, 15, per_line=99)
    text_at_threshold = f"{repeated_phrase} {prose(8, 70)} {repeated_phrase}"
    cases = [
        (LETTER_TEXT, None),
        (prose(1, 20), None),
        (text_at_threshold, None),
        (prose(1, 50_000), None),
        (None, "too_short"),
        (prose(1, 19), "too_short"),
        (f"{repeated_phrase} {prose(8, 69)} {repeated_phrase}", "repeated_words"),
        (LOG_TEXT, "repetitive"),
        (NOISE_TEXT, "incompressible"),
        (NOISE_TEXT + LOG_TEXT[:4000], "odd_chunks"),
    ]
    actual = collect_by_id(
        quality.assess_quality(
            documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
        )
    )
    verdicts = [(row["reason"], row["kept"]) for _, row in sorted(actual.items())]
    assert verdicts == [(reason, not reason) for _, reason in cases]


def test_assesses_each_row_separately_and_preserves_columns(spark):
    rows = [
        (1, LETTER_TEXT),
        (1, LETTER_TEXT),
        (1, LOG_TEXT),
        (None, LETTER_TEXT),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "assessment", "n_words")
    filtered = quality.drop_low_quality(docs)
    assert filtered.columns == docs.columns and Counter(
        row.doc_id for row in filtered.collect()
    ) == {1: 2, None: 1}
    assert quality.assess_quality(docs).count() == 5
    assert quality.assess_quality(documents(spark, {})).isEmpty()


def test_compression_bands_keep_documents_labelled_good(spark, data_dir):
    good_labels = queries.read_table(spark, data_dir, "labels").filter("quality = 1")
    verdicts = (
        queries.quality_verdicts(spark, data_dir)
        .join(good_labels, "doc_id")
        .filter("NOT base_failed")
    )
    assert verdicts.selectExpr("avg(int(kept))").first()[0] > 0.99


def test_compression_bands_reject_most_documents_labelled_junk(spark, data_dir):
    junk_labels = queries.read_table(spark, data_dir, "labels").filter("quality = 0")
    verdicts = (
        queries.quality_verdicts(spark, data_dir)
        .join(junk_labels, "doc_id")
        .filter("NOT base_failed")
    )
    assert verdicts.selectExpr("avg(int(kept))").first()[0] < 0.5


def test_bands_are_fitted_per_language_and_script_and_robust_to_near_duplicates(spark):
    def generate_small_vocab_text(seed):
        return " ".join(random.Random(seed).choices(split_words(prose(0, 60)), k=700))

    # Synthetic data: prose, a small-vocabulary language, Cyrillic script, near-duplicates, and junk padded with symbols.
    to_cyrillic = {
        code_point: code_point + 0x3CF for code_point in range(ord("a"), ord("z") + 1)
    }
    good_rows = [
        *((prose(i, 300 + 7 * i), "aa") for i in range(100)),
        *((generate_small_vocab_text(i), "bb") for i in range(25)),
        (generate_small_vocab_text(30), None),
        (prose(200, 400).translate(to_cyrillic), "aa"),
        *((f"{prose(201, 350)} {i}", "aa") for i in range(300)),
        (prose(202, 20_000), "aa"),
    ]
    junk_rows = [
        (prose(size, size).replace(" ", " ||| "), "aa") for size in (250, 500, 800)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(good_rows + junk_rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rejected = {
        doc_id: row["reason"]
        for doc_id, row in collect_by_id(quality.assess_quality(docs)).items()
        if not row["kept"]
    }
    assert rejected == dict.fromkeys(range(len(good_rows), len(rows)), "repetitive")
    assert sorted(collect_by_id(quality.drop_low_quality(docs.repartition(3)))) == list(
        range(len(good_rows))
    )


def compute_compression_ratio(data):
    return len(zstandard.compress(data, 3)) / len(data)


def reference_ratio_limits(samples, lang, size):
    """Return the min and max compression ratio for a language and size, given valid, unrelated (bytes, lang) samples in one script."""
    outer_band = quality.QualityRules().band

    def compute_robust_stats(texts):
        offsets = np.round(
            [
                math.log(
                    compute_compression_ratio(text)
                    / math.sqrt(math.prod(outer_band(len(text))))
                )
                for text in texts
            ],
            3,
        )
        median, n = np.median(offsets), len(texts)
        return (
            n / (n + 5),
            median,
            max(1.4826 * np.median(abs(offsets - median)), 0.015) * (1 + n**-0.5),
        )

    stats_by_lang = {
        sample_lang: compute_robust_stats(
            [text for text, text_lang in samples if text_lang == sample_lang]
        )
        for sample_lang in {sample_lang for _, sample_lang in samples}
    }
    weights, medians, deviations = np.array(list(stats_by_lang.values())).T
    mean = np.average(medians, weights=weights)
    pooled_deviation = math.sqrt(
        np.average(deviations**2 + (medians - mean) ** 2, weights=weights)
    )
    size_bucket_texts = [
        text
        for text, text_lang in samples
        if text_lang == lang and len(text).bit_length() == size.bit_length()
    ]
    limits = np.log(outer_band(size))
    midpoint = np.log(outer_band(size)).mean()
    levels = [
        (weights.sum() / (weights.sum() + 1), mean, pooled_deviation),
        stats_by_lang[lang],
        *([compute_robust_stats(size_bucket_texts)] if size_bucket_texts else []),
    ]
    for weight, center, deviation in levels:
        limits += weight * (midpoint + center + np.array([-3, 6]) * deviation - limits)
    return np.clip(np.exp(limits), *outer_band(size))


def test_ratio_limits_and_verdicts_match_reference(spark):
    # Synthetic prose in three languages, some of it fully or partly padded with symbols.
    texts = [prose(i, 40 + 17 * i) for i in range(50)]
    texts += [prose(i, 300).replace(" ", " | ", i * 5) for i in range(51, 57)]
    texts += [
        f"{prose(60, 200).replace(' ', ' || ')} {NOISE_TEXT[:700]} {prose(61, 100)}"
    ]
    rows = [
        (doc_id, text, "cc" if doc_id == 7 else "bb" if doc_id % 9 == 4 else "aa")
        for doc_id, text in enumerate(texts)
    ]
    actual = collect_by_id(
        quality.assess_quality(
            spark.createDataFrame(rows, "doc_id long, text string, lang string")
        )
    )
    samples = [(text.encode(), lang) for _, text, lang in rows]
    for doc_id, (text, lang) in enumerate(samples):
        (low, high), (chunk_low, chunk_high) = (
            reference_ratio_limits(samples, lang, size) for size in (len(text), 1024)
        )
        chunks = [
            text[:stop][-1024:]
            for stop in range(1024, len(text) + 1024, 1024)
            if len(text) >= 1024
        ]
        n_outlier_chunks = sum(
            not chunk_low <= compute_compression_ratio(chunk) <= chunk_high
            for chunk in chunks
        )
        is_kept = low <= compute_compression_ratio(
            text
        ) <= high and n_outlier_chunks <= 0.3 * len(chunks)
        expected = {
            "min_ratio": low,
            "max_ratio": high,
            "n_odd_chunks": n_outlier_chunks,
            "kept": bool(is_kept),
        }
        assert {name: actual[doc_id][name] for name in expected} == pytest.approx(
            expected
        )
    assert {row["kept"] for row in actual.values()} == {True, False}


def test_band_narrows_smoothly_as_sample_size_grows(spark):
    rows = [
        (size * 1000 + i, prose(i, 400), str(size))
        for size in range(1, 101)
        for i in range(size)
    ]
    actual = collect_by_id(
        quality.assess_quality(
            spark.createDataFrame(rows, "doc_id long, text string, lang string")
        )
    )
    min_ratios = np.array([actual[size * 1000]["min_ratio"] for size in range(1, 101)])
    assert (
        min_ratios[0] < min_ratios[-1]
        and min_ratios[0] > 0.9 * min_ratios[-1]
        and abs(np.diff(min_ratios)).max() < 0.005
    )
