import json
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterhouse.llm.byte_tokens import load_byte_tokenizer
from meterhouse.llm.queries import ALIGNED_TOKENIZERS
from meterhouse.llm.token_alignment import align_tokenizers
from meterhouse.operators import skew
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

# Synthetic texts covering special tokens, the SentencePiece space marker (U+2581), and assorted whitespace.
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "ends in a space ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a▁b cannot be spelt",
    "it's  two   spaces\n then\xa0 a  café au lait",
    prose(1, 300),
    prose(2, 400_000),
]
CHARACTER_STRATEGY = st.sampled_from(
    "  the's1.,\n\t\xa0\x85\u3000é中😀"
) | st.characters(codec="utf-8")


def files():
    return [str(Path(os.environ["TOKENIZER_DIR"], name)) for name in ALIGNED_TOKENIZERS]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_b = SentencePieceProcessor(model_file=files()[1])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, tokenizer_b


@cache
def own_tokenizers():
    return [load_byte_tokenizer(Path(path).read_bytes()) for path in files()]


def piece_bytes(piece):
    byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return (
        bytes.fromhex(byte_match[1]) if byte_match else piece.replace("▁", " ").encode()
    )


@cache
def plain_groups(text):
    """Return the aligned token groups of a text as (tokenizer A ids, tokenizer B ids) pairs."""
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding.tokens]
    tokenizations = a_bytes, list(map(piece_bytes, tokenizer_b.id_to_piece(b_ids)))
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in tokenizations
    ):
        return []
    a_ends, b_ends = (
        {
            end: n_tokens
            for n_tokens, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in tokenizations
    )
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    a_ids = encoding.ids
    return [
        (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
        for start, stop in spans
    ]


def reference_alignment(rows):
    """Return the expected result row for each (id, text), and the expected token pairs with their counts."""
    pairs_by_text = {
        text: [(a[-1], b[-1]) for a, b in plain_groups(text)] for _, text in rows
    }
    pair_counts = Counter(pair for _, text in rows for pair in pairs_by_text[text])
    max_count_by_b = defaultdict(int)
    for (_, b), count in pair_counts.items():
        max_count_by_b[b] = max(max_count_by_b[b], count)

    def compute_metrics(text):
        groups = plain_groups(text)
        return (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(len(groups), len(pairs_by_text[text])),
            sum(
                pair_counts[pair] == max_count_by_b[pair[1]]
                for pair in pairs_by_text[text]
            ),
            sum(pair_counts[pair] for pair in pairs_by_text[text]),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )

    pairs = {
        (a, b, count, count == max_count_by_b[b])
        for (a, b), count in pair_counts.items()
    }
    return [(doc_id, *compute_metrics(text)) for doc_id, text in rows], pairs


def assert_aligned(spark, rows):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "copies", "text_key", "groups", "a", "pair"
    )
    alignment, (expected_rows, expected_pairs) = align_tokenizers(
        docs_df, *files()
    ), reference_alignment(rows)
    assert set(map(tuple, alignment.pairs.collect())) == expected_pairs
    assert Counter(map(tuple, alignment.documents().collect())) == Counter(
        expected_rows
    )


def test_edge_case_long_and_duplicate_rows_match_reference(spark, small_batches):
    rows = [*enumerate(TEXTS), *((100 + i, prose(i % 40, 30)) for i in range(150))]
    assert_aligned(
        spark, [*rows, rows[3], (3, "another text under a taken id"), (None, "One")]
    )


def test_skewed_text_is_salted_and_counted_per_row(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    assert_aligned(
        spark, [(doc_id, prose(doc_id % 3 and doc_id, 20)) for doc_id in range(300)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "▁")]])
def test_handles_input_without_tokens(spark, rows):
    assert_aligned(spark, rows)


def test_invalid_utf8_produces_no_tokens(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61ff8020e4b8') AS text")
    assert align_tokenizers(docs_df, *files()).documents().collect() == [
        (1, 0, 0, 0, 0, 0, 0, "")
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(CHARACTER_STRATEGY, min_size=1)))
def test_per_word_encoding_matches_full_text_encoding(texts):
    tokenizer_a, tokenizer_b = libraries()
    reference_ids = [
        tokenizer_a.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ], list(map(tokenizer_b.encode, texts))
    for tokenizer, expected in zip(own_tokenizers(), reference_ids):
        ids, offsets = tokenizer.encode(
            pa.array([f" {text}".encode() for text in texts], pa.large_binary())
        )
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    # Synthetic vocabulary with a single token for "a" plus a trailing space.
    model = {"type": "BPE", "vocab": {"Ġ": 0, "a": 1, "aĠ": 2}, "merges": ["a Ġ"]}
    pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": False,
        "use_regex": False,
    }
    tokenizer = load_byte_tokenizer(
        json.dumps(
            {"version": "1.0", "pre_tokenizer": pre_tokenizer, "model": model}
        ).encode()
    )
    assert tokenizer.encode(pa.array([b" a a"], pa.large_binary())).ids.tolist() == [
        0,
        2,
        1,
    ]
