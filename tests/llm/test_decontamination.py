import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import decontamination
from meterhouse.llm.automaton import build_automaton
from meterhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    spans_to_tuples,
    prose,
    find_flagged_spans,
    table,
    make_dirty_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Synthetic benchmark. Item 2 has a question and an answer, and item 10 overlaps with that question.
QUESTION = prose(1, 30, per_line=99)
ANSWER = prose(2, 12, per_line=99)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, ANSWER),
    (2, ANSWER),
    (10, QUESTION[:120]),
    (3, "Forty-two!"),
    (4, None),
    (5, "?!"),
]
BENCHMARK_ITEMS += [(None, "no id here"), (6, "àéî")]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            f"😀 ñ {QUESTION.replace('a', 'A').replace(' ', ', ')}. {prose(3, 20)} {ANSWER}",
            " ".join(QUESTION.split()[:9]),
            " ".join(QUESTION.split()[15:25]),
            f"x{' '.join(ANSWER.split()[:10])}",
            "forty two FORTY_TWO forty twos; no id here",
            f"{prose(4, 100_000)} {ANSWER}",
        ]
    )
)


def reference_contamination(text, benchmark=BENCHMARK_ITEMS):
    matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
    words = [match[0] for match in matches]
    hit_mask = [False] * len(matches)
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = WORD_PATTERN.findall(ascii_lower(item_text))
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_mask[start : start + ngram_size] = [True] * ngram_size
            item_ids.add(item_id)
    spans = [
        (matches[start].start(), matches[stop - 1].end())
        for start, stop in find_flagged_spans(hit_mask)
    ]
    return len(words), sum(hit_mask), spans, sorted(map(str, item_ids - {None}))


def collect_hits(df):
    rows = collect_by_id(df).items()
    return {
        doc_id: (
            row["n_words"],
            row["n_hit"],
            spans_to_tuples(row["spans"]),
            row["item_ids"],
        )
        for doc_id, row in rows
    }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=8),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_finds_all_matches_across_lanes(patterns, text):
    lengths, text = np.array(list(map(len, patterns)), int), text * 7
    words = np.array([word for pattern in patterns for word in pattern] + [3])
    automaton, states = build_automaton(words, np.cumsum(lengths) - lengths, lengths)
    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, states)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.find(np.array(text, int)))) == sorted(expected)


def test_hits_and_offsets_match_reference(spark):
    docs = with_conflicting_columns(
        documents(spark, make_dirty_rows(TEXTS)), "n_hit", "item_id"
    )
    benchmark = with_conflicting_columns(
        table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA), "pattern", "doc_id"
    )
    actual = collect_hits(find_contamination(docs, benchmark))
    assert actual == {
        doc_id: reference_contamination(text) for doc_id, text in TEXTS.items()
    }
    assert actual[len(EDGE_CASE_TEXTS)][3] == ["10", "2"]


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = documents(
        spark,
        {doc_id: ("forty", "two")[doc_id % 2] for doc_id in range(60)},
        partitions=1,
    )
    assert (
        find_contamination(docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_large_benchmark_uses_single_scan(spark, capsys):
    items = [(item_id, prose(item_id, 80, per_line=99)) for item_id in range(10_000)]
    leaked_items = items[::500]
    texts = {
        item_id: f"{prose(f'own {item_id}', 50)} {item[100:400]} é {item[:30]}"
        for item_id, item in leaked_items
    }
    result = find_contamination(
        documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA)
    )
    result.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert collect_hits(result) == {
        doc_id: reference_contamination(text, leaked_items)
        for doc_id, text in texts.items()
    }


def test_rejects_benchmark_too_large_for_driver(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 100)
    with pytest.raises(ValueError, match="MAX_BENCHMARK_BYTES"):
        find_contamination(
            documents(spark, TEXTS), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
        )


def test_drops_only_contaminated_documents(spark):
    docs = with_conflicting_columns(documents(spark, TEXTS), "n_hit")
    clean_df = drop_contaminated(docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert set(collect_by_id(clean_df)) == {
        doc_id for doc_id, text in TEXTS.items() if not reference_contamination(text)[1]
    }


def test_drop_contaminated_avoids_join_and_shuffle(spark, capsys):
    drop_contaminated(
        documents(spark, {1: QUESTION}), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Join|Exchange", plan)


def test_empty_inputs_produce_no_hits(spark):
    assert find_contamination(
        documents(spark, {}), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    result = find_contamination(
        documents(spark, {1: QUESTION}), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert result.collect() == [(1, 30, 0, [], [])]
