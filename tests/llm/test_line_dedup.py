import random
from collections import Counter

import pytest

from meterhouse.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from meterhouse.operators import skew
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    find_flagged_spans,
    make_dirty_rows,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.usefixtures("small_batches")


def corpus(seed):
    """Generate synthetic texts from a small pool of lines, so that each line appears in many different contexts."""
    rng = random.Random(seed)
    paragraphs = [
        prose(i, size, per_line=99) for i, size in enumerate([20, 30, 49, 50])
    ]
    lines = ["", " ", "home", " home\r", "menu", "né 😀", *paragraphs]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(70)),
        "x\n" * 9,
    ]
    return dict(zip(rng.sample(range(-20, 300), len(texts)), texts))


def find_boilerplate(texts, min_lines):
    doc_frequencies = Counter()
    for text in texts.values():
        lines = [
            line.strip(" \t\r\v\f")
            for line in (text or "").split("\n")
            if split_words(line)
        ]
        doc_frequencies.update(
            {
                "\n".join(lines[start : start + size])
                for start in range(len(lines))
                for size in range(1, min_lines)
            }
        )
    return {
        run
        for run, count in doc_frequencies.items()
        if count >= 20 and len(split_words(run)) >= 5
    }


def reference_line_dedup(texts, min_lines, min_words, with_boilerplate=True):
    seen = set()
    results = {}
    boilerplate = find_boilerplate(texts, min_lines) if with_boilerplate else ()
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        line_indices = [i for i, line in enumerate(lines) if split_words(line)]
        nonblank_lines = [lines[i].strip(" \t\r\v\f") for i in line_indices]
        is_removed = [False] * len(line_indices)
        for start in range(len(nonblank_lines)):
            for stop in range(start + 1, len(nonblank_lines) + 1):
                run = "\n".join(nonblank_lines[start:stop])
                if run in seen and (
                    stop - start >= min_lines
                    or len(split_words(run)) >= min_words
                    or run in boilerplate
                ):
                    is_removed[start:stop] = [True] * (stop - start)
                seen.add(run)
        for start, stop in reversed(find_flagged_spans(is_removed)):
            del lines[line_indices[start] : line_indices[stop - 1] + 1]
        results[doc_id] = (
            len(nonblank_lines),
            sum(is_removed),
            None if texts[doc_id] is None else "\n".join(lines),
        )
    return results


@pytest.mark.parametrize(
    ("min_lines", "min_words", "salted"),
    [(3, 50, False), (4, 1000, True), (1, 50, False)],
)
def test_removed_lines_match_brute_force_reference(
    spark, monkeypatch, min_lines, min_words, salted
):
    if salted:
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    texts = corpus(min_lines)
    docs = with_conflicting_columns(
        documents(spark, make_dirty_rows(texts)), "runs", "edited", "original", "line"
    )
    actual = collect_by_id(
        remove_repeated_lines(
            docs, min_lines=min_lines, min_words=min_words, boilerplate_docs=None
        )
    )
    actual = {
        doc_id: (row["n_lines"], row["n_removed"], row["text"])
        for doc_id, row in actual.items()
    }
    assert actual == reference_line_dedup(
        texts, min_lines, min_words, with_boilerplate=False
    )


@pytest.mark.parametrize("salted", [False, True])
def test_removes_short_runs_at_document_frequency_threshold(spark, monkeypatch, salted):
    if salted:
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    # Synthetic boilerplate: a line and a line pair exactly at the word and document thresholds, plus one line just below each.
    notice = "we use cookies on here"
    line_pair = "share this\nback to top"
    short_line = "read the next page"
    rare_line = "a b c d e"
    texts = corpus(3) | {
        doc_id: f"{notice}\nown {doc_id}\n{line_pair}\nmore {doc_id}\n{short_line}"
        for doc_id in range(1000, 1020)
    }
    texts |= {
        doc_id: f"{rare_line}\nown {doc_id}\n{rare_line}"
        for doc_id in range(2000, 2019)
    }
    first_text = texts[1000]
    texts[1000] += f"\n{notice}"
    actual = collect_by_id(remove_repeated_lines(documents(spark, texts)))
    assert [actual[doc_id]["text"] for doc_id in (1000, 1001, 2018)] == [
        first_text,
        f"own 1001\nmore 1001\n{short_line}",
        texts[2018],
    ]
    actual = {
        doc_id: (row["n_lines"], row["n_removed"], row["text"])
        for doc_id, row in actual.items()
    }
    assert actual == reference_line_dedup(texts, 3, 50)


def test_drops_later_duplicates_and_preserves_columns(spark):
    long_text = prose(1, 100_000, per_line=5)
    texts = {
        1: long_text,
        2: long_text,
        3: f"own start\n{long_text}\nown end",
        4: None,
        5: "",
        6: "\n".join(long_text.split("\n")[:2]),
    }
    docs = with_conflicting_columns(
        documents(spark, texts), "runs", "edited", "original"
    )
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    expected = {1: long_text, 3: "own start\nown end", 4: None, 5: "", 6: texts[6]}
    assert {
        doc_id: (row["text"], row["runs"])
        for doc_id, row in collect_by_id(deduplicated).items()
    } == {doc_id: (text, "extra") for doc_id, text in expected.items()}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, {})).isEmpty()
