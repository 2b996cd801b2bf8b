import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import suffix_dedup
from meterhouse.llm.batches import run_bounds
from meterhouse.llm.suffix_sort import generate_odd_bases, sort_suffixes
from meterhouse.operators import skew
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    spans_to_tuples,
    prose,
    find_flagged_spans,
    make_dirty_rows,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("small_batches")


def corpus(min_bytes):
    """Build synthetic texts with duplicates, near-duplicates, periodic runs, and repeats at and just under ``min_bytes``."""
    rng = random.Random(min_bytes)
    passage = prose(1, 300)
    long_text = prose(2, 9000)
    phrase = "".join(rng.choices("0123456789", k=min_bytes))
    excerpts = [
        passage[(start := rng.randrange(1500)) : start + rng.randrange(400)]
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(10 + i, 15)}{excerpt}{prose(100 + i, 15)}"
            for i, excerpt in enumerate(excerpts)
        ),
        *[passage] * 12,
        *(passage.replace(word, "é", 1) for word in passage.split()[::40]),
        *(
            f"<{phrase}>",
            f"[{phrase}]",
            f"({phrase[1:]})",
            phrase,
            phrase[: min_bytes // 2],
            phrase[min_bytes // 2 :],
        ),
        *("a" * 700, "a" * min_bytes, "ab" * 300, "é" * 200 + "è", "ũ" + "é" * 120),
        *("".join(rng.choices("ab", [30, 1], k=600)) for _ in range(8)),
        long_text + long_text[5000:40_000],
    ]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts))


def reference_suffix_dedup(texts, min_bytes):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = [False] * len(data)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = [True] * min_bytes
            seen.add(data[start : start + min_bytes])
        results[doc_id] = (
            len(data),
            find_flagged_spans(removed_mask),
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return results


def collect_dedup_results(docs_df, min_bytes):
    rows = collect_by_id(
        suffix_dedup.remove_repeated_strings(docs_df, min_bytes=min_bytes)
    )
    assert all(
        row["text"] == row["kept"].decode(errors="replace") for row in rows.values()
    )
    return {
        doc_id: (row["n_bytes"], spans_to_tuples(row["spans"]), row["kept"])
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("length", [7, 100])
def test_dedup_matches_brute_force_reference(spark, length):
    docs_df = with_conflicting_columns(
        documents(spark, make_dirty_rows(corpus(length))), "anchor", "edges", "places"
    )
    assert collect_dedup_results(docs_df, length) == reference_suffix_dedup(
        corpus(length), length
    )


def test_splitting_skewed_anchors_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_SIZE", 4)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert collect_dedup_results(
        documents(spark, corpus(100)), 100
    ) == reference_suffix_dedup(corpus(100), 100)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "", 3: "short"}])
def test_empty_corpus_and_short_texts_are_unchanged(spark, texts):
    assert collect_dedup_results(
        documents(spark, texts), 100
    ) == reference_suffix_dedup(texts, 100)


def sort_all_suffixes(text, group_size, bases=None):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    return sort_suffixes(
        data, starts, len(text) - starts, run_bounds(starts // group_size), bases
    )


@settings(max_examples=80, deadline=None)
@given(
    st.binary(min_size=1) | st.text("ab\0", min_size=1, max_size=90).map(str.encode),
    st.integers(1, 99),
)
def test_suffixes_are_sorted_within_groups(text, group_size):
    order, lcp = sort_all_suffixes(text, group_size)
    assert order.tolist() == sorted(
        range(len(text)), key=lambda start: (start // group_size, text[start:])
    )
    prefix_lengths = [
        len(commonprefix([text[previous:], text[current:]]))
        for previous, current in zip([0, *order], order)
    ]
    assert lcp.tolist() == [
        size if i % group_size else -1 for i, size in enumerate(prefix_lengths)
    ]


def test_hash_collision_is_detected_and_retried_with_next_base():
    text = b"abba baab abab baba"
    # With hash base 1, all anagrams collide.
    with pytest.raises(ValueError, match="collided"):
        sort_all_suffixes(text, 99, bases=[1])
    order, _ = sort_all_suffixes(text, 99, bases=[1, next(generate_odd_bases())])
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_distinguishes_strings_that_collide_under_every_base(spark):
    thue_morse, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    )
    text = (complement + thue_morse + thue_morse + complement).encode()
    starts = np.array([0, 4096])
    order, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, np.full(2, 4096), run_bounds(np.zeros(2))
    )
    assert (order.tolist(), lcp.tolist()) == ([1, 0], [-1, 0])
    texts = {
        1: thue_morse + complement + complement + thue_morse,
        2: text.decode(),
        3: f"{thue_morse}-{complement}",
    }
    assert collect_dedup_results(
        documents(spark, texts), 4096
    ) == reference_suffix_dedup(texts, 4096)
