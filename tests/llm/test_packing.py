import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm import packing, tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    make_dirty_rows,
    with_conflicting_columns,
)

TIERS = (64, 128, 256)
SIZES = [random.Random(seed).randint(1, 150) for seed in range(300)]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a<|endoftext|>b",
            prose(0, 30_000),
            *map(prose, range(300), SIZES),
        ]
    )
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text()
    encoder = tokens.TextEncoder(tokenizer_json)
    assert encoder.is_word_level == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def pieces(spark):
    docs = with_conflicting_columns(
        documents(spark, make_dirty_rows(TEXTS)), "tier", "ids", "sequence_id"
    )
    return packing.pack_documents(
        docs, str(get_tokenizer_path()), end_id=1, tiers=TIERS
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \n\t\x1c\x85\xa0aJ's.,!1^̌́Σİ中"), min_size=1, max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_encoding_is_correct_after_word_cache_eviction(both_encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 3000)
    encoder, tokenizer = both_encoders
    for text in map(prose, range(10), [80] * 10):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_every_token_is_in_exactly_one_piece(pieces):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in TEXTS.items()
    }
    reconstructed = defaultdict(list)
    for piece in pieces.orderBy("doc_id", "start").collect():
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        assert 0 < 4 * piece.length == len(piece.ids)
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == expected


def test_sequences_are_contiguous_and_fill_their_tiers(pieces):
    contents = defaultdict(bytes)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert 4 * piece.offset == len(contents[piece.sequence_id])
        contents[piece.sequence_id] += piece.ids
    sequences = collect_by_id(packing.assemble_sequences(pieces), "sequence_id")
    assert {seq_id: row["ids"] for seq_id, row in sequences.items()} == contents
    assert {row["tier"] for row in sequences.values()} == set(TIERS)
    unfilled_ids = [
        seq_id
        for seq_id, row in sequences.items()
        if len(row["ids"]) != 4 * row["tier"]
    ]
    assert all(
        len(contents[seq_id]) < 4 * TIERS[0] and seq_id + 1 not in sequences
        for seq_id in unfilled_ids
    )


def test_fills_gaps_with_short_documents_and_limits_unnecessary_splits(pieces):
    rows = pieces.collect()
    assert any(
        row.tier == TIERS[-1] and row.offset and row.doc_tokens <= TIERS[0]
        for row in rows
    )
    min_pieces = sum(-(-row.doc_tokens // TIERS[-1]) for row in rows if row.start == 0)
    assert len(rows) < 1.25 * min_pieces


def test_steps_balance_tokens_and_attention_cost_across_devices(pieces):
    steps = packing.balance_steps(pieces, devices=4, tokens_per_device=512).collect()
    assert len(steps) == pieces.select("sequence_id").distinct().count()
    for tier in TIERS:
        tier_rows = [row for row in steps if row.tier == tier]
        last_step = max(row.step for row in tier_rows)
        loads = Counter(
            (row.step, row.device) for row in tier_rows if row.step < last_step
        )
        assert loads == {
            (step, device): 512 // tier
            for step in range(last_step)
            for device in range(4)
        }
        costs = [
            row.attention_cost
            for row in sorted(
                tier_rows, key=lambda row: (row.step, -row.attention_cost)
            )
        ]
        assert costs == sorted(costs, reverse=True)


def test_leftover_tokens_carry_over_to_next_block(spark, small_batches):
    docs = documents(spark, TEXTS, partitions=1)
    rows = packing.pack_documents(
        docs, str(get_tokenizer_path()), end_id=1, tiers=TIERS
    ).collect()
    total_tokens = sum(row.doc_tokens for row in rows if row.start == 0)
    assert sum(row.length for row in rows) == total_tokens
    assert (
        0 <= sum(row.tier for row in rows if row.offset == 0) - total_tokens < TIERS[0]
    )


def test_empty_input_returns_no_pieces(spark):
    empty_pieces = packing.pack_documents(
        documents(spark, {}), str(get_tokenizer_path()), end_id=1
    )
    assert empty_pieces.isEmpty() and packing.balance_steps(empty_pieces).isEmpty()


def reference_packing(lengths, tiers):
    """Return the tier and piece lengths of each sequence, packing from a single list of pending pieces."""
    pending = [
        min(tiers[-1], length - start)
        for length in lengths
        for start in range(0, length, tiers[-1])
    ]
    sequences = []

    def take_piece(length, max_length):
        pending.remove(length)
        pending.extend([length - max_length] * (length > max_length))
        return min(length, max_length)

    for lower_tier, tier in reversed(list(zip((0, *tiers), tiers))):
        while max(pending, default=0) > lower_tier and sum(pending) >= tier:
            sequence = [take_piece(max(pending), tier)]
            while gap := tier - sum(sequence):
                sequence.append(
                    take_piece(
                        max(
                            (length for length in pending if length <= gap),
                            default=min(pending),
                        ),
                        gap,
                    )
                )
            sequences.append((tier, sequence))
    return sequences + [(tiers[0], sorted(pending))] * bool(pending)


def test_tier_assignment_and_gap_filling_match_reference(spark):
    # The reference packs all documents as one block, so use a new session to avoid other tests' small batch settings.
    docs = documents(
        spark.newSession(),
        {doc_id: "a " * (size * 3 - 1) for doc_id, size in enumerate(SIZES)},
        partitions=1,
    )
    actual = defaultdict(list)
    for piece in sorted(
        packing.pack_documents(
            docs, str(get_tokenizer_path()), end_id=1, tiers=TIERS
        ).collect()
    ):
        actual[piece.sequence_id, piece.tier].append(piece.length)
    assert [
        (tier, lengths) for (_, tier), lengths in actual.items()
    ] == reference_packing([size * 3 for size in SIZES], TIERS)


def test_step_balancing_and_sequence_assembly_handle_dirty_and_empty_input(spark):
    rows = [
        (1, 64, 0, 2, b"ab"),
        (1, 64, 0, 2, b"ab"),
        (2, 64, 0, None, None),
        (3, None, 0, 1, b"c"),
    ]
    dirty_df = spark.createDataFrame(
        rows, "sequence_id long, tier long, offset long, length long, ids binary"
    )
    dirty_df = with_conflicting_columns(dirty_df, "step", "parts", "attention_cost")
    assert sorted(packing.balance_steps(dirty_df).collect()) == [
        (1, 64, 8, 0, 0),
        (2, 64, None, 0, 1),
    ]
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(dirty_df).collect()
    } == {
        1: b"abab",
        2: None,
        3: b"c",
    }
    assert (
        packing.balance_steps(dirty_df.limit(0)).isEmpty()
        and packing.assemble_sequences(dirty_df.limit(0)).isEmpty()
    )
