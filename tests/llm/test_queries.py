"""Check the built-in queries on the sample tables against pure Python reference implementations."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from meterhouse.llm import queries
from tests.llm import test_line_dedup, test_suffix_dedup
from tests.llm.samples import ascii_lower, collect_by_id, split_words
from tests.llm.test_decontamination import WORD_PATTERN
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_quality import reference_base_counts
from tests.llm.test_simhash import reference_fingerprint_clusters, fingerprint
from tests.llm.test_token_alignment import reference_alignment


def columns(data_dir, table_name, *column_names):
    return list(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=list(column_names)
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(columns(data_dir, "documents", "doc_id", "text"))


def collect_columns_by_id(df, *column_names, key="doc_id"):
    return {
        row_id: tuple(row[name] for name in column_names)
        for row_id, row in collect_by_id(df, key).items()
    }


def test_archived_pages(spark, data_dir):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in sorted(columns(data_dir, "pages", "page_id", "html"))
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    revisits = {
        page_id: canonical_ids[payload]
        for page_id, payload in payloads.items()
        if canonical_ids.get(payload, page_id) != page_id
    }
    result_df = queries.archived_pages(spark, data_dir)
    assert collect_columns_by_id(
        result_df, "payload_bytes", "payload_digest", "refers_to", key="page_id"
    ) == {
        page_id: (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            revisits.get(page_id),
        )
        for page_id, payload in payloads.items()
    }


def test_near_duplicates(spark, data_dir, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    actual = collect_columns_by_id(
        queries.near_duplicates(spark, data_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_fingerprint_clusters(
            fingerprints, 2
        ).items()
    }


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, data_dir).orderBy("start").collect():
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(piece_tokens),
        )
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in token_ids.items()
    }
    assert (
        sum(
            2048 - length
            for length in sequence_lengths.values()
            if length not in (512, 1024)
        )
        < 0.005 * sequence_lengths.total()
    )


def test_quality_verdicts(spark, data_dir, texts):
    actual = collect_columns_by_id(
        queries.quality_verdicts(spark, data_dir), *reference_base_counts("")
    )
    assert actual == {
        doc_id: tuple(reference_base_counts(text).values())
        for doc_id, text in texts.items()
    }


def test_benchmark_overlap(spark, data_dir, texts):
    items_by_ngram = defaultdict(set)
    for item_id, item_text in columns(data_dir, "benchmark", "item_id", "text"):
        words = WORD_PATTERN.findall(ascii_lower(item_text))
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(str(item_id))

    def compute_overlap(text):
        words = WORD_PATTERN.findall(ascii_lower(text))
        hit_positions = set()
        item_ids = set()
        for width in {len(ngram) for ngram in items_by_ngram}:
            for start in (
                i
                for i in range(len(words) - width + 1)
                if tuple(words[i : i + width]) in items_by_ngram
            ):
                hit_positions.update(range(start, start + width))
                item_ids |= items_by_ngram[tuple(words[start : start + width])]
        return (
            len(words),
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest(),
            bool(hit_positions),
        )

    result_df = queries.benchmark_overlap(spark, data_dir)
    actual = collect_columns_by_id(
        result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    assert actual == {
        doc_id: compute_overlap(text) for doc_id, text in texts.items()
    } and any(row[-1] for row in actual.values())


def test_language_model_scores(spark, data_dir, texts):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), " end"]
        for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    train_total = train_counts.total()
    actual = collect_by_id(queries.language_model_scores(spark, data_dir))
    smoothed_total = train_total + len(train_counts) + 1
    for doc_id, doc_tokens in tokens.items():
        expected = {
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in train_counts for token in doc_tokens),
            "train_tokens": train_total,
            "base_score": pytest.approx(
                sum(
                    math.log10((train_counts[token] + 1) / smoothed_total)
                    for token in doc_tokens
                )
            ),
        }
        assert {name: actual[doc_id][name] for name in expected} == expected
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )


def test_repeated_strings(spark, data_dir, texts):
    actual = collect_columns_by_id(
        queries.repeated_strings(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (
            size,
            spans,
            kept_bytes,
        ) in test_suffix_dedup.reference_suffix_dedup(texts, 100).items()
    }


def test_repeated_lines(spark, data_dir, texts):
    actual = collect_columns_by_id(
        queries.repeated_lines(spark, data_dir), "n_lines", "n_removed", "text"
    )
    assert actual == test_line_dedup.reference_line_dedup(texts, 3, 50)


def test_aligned_tokens(spark, data_dir, texts):
    expected, _ = reference_alignment(list(texts.items()))
    expected_hashed = {
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    }
    assert (
        set(map(tuple, queries.aligned_tokens(spark, data_dir).collect()))
        == expected_hashed
    )


def test_predicted_languages(spark, data_dir):
    labels = dict(columns(data_dir, "documents", "doc_id", "lang"))
    actual = collect_by_id(queries.predicted_languages(spark, data_dir))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        actual.keys() == labels.keys()
        and {doc_id for doc_id, row in actual.items() if row["held_out"]}
        == held_out_ids
    )
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert (
        np.mean(
            [actual[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.97
    )
