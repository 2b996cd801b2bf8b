import random
import re

import pyarrow as pa

from meterhouse.llm import queries
from meterhouse.llm.preferences import ChatTemplate, format_preferences
from tests.llm.samples import (
    collect_by_id,
    spans_to_tuples,
    table,
    with_conflicting_columns,
)

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int32(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def generate_conversation_pair(seed):
    """Generate two conversations with a common prefix. The turn pool is small so they can match again after diverging."""
    rng = random.Random(seed)

    def sample_turns(max_turns):
        turn_pool = [
            (role, text)
            for role in ("user", "assistant")
            for text in ("", "yes", "😀 né\n<|im_end|>")
        ]
        return rng.choices(turn_pool, k=rng.randint(0, max_turns))

    prefix = sample_turns(8)
    return prefix + sample_turns(5), prefix + sample_turns(5)


PAIRS = {no: pair for no in range(80) if any(pair := generate_conversation_pair(no))}
PAIRS[99] = [("user", "long " * 200_000), ("assistant", "a")], [
    ("user", "long " * 200_000),
    ("assistant", "b"),
]


def make_chosen_and_rejected(spark, pairs):
    """Yield the chosen and rejected DataFrames. Their turn numbers differ, since only turn order matters."""
    for side, step in enumerate((1, 10)):
        rows = [
            (conv_id, i * step, *turn)
            for conv_id, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        yield table(spark, rows[::-1], TURN_SCHEMA)


def expected(chosen, rejected):
    prefix_length = max(
        n
        for n in range(min(len(chosen), len(rejected)) + 1)
        if chosen[:n] == rejected[:n]
    )
    parts = {
        "prompt": chosen[:prefix_length],
        "chosen": chosen[prefix_length:],
        "rejected": rejected[prefix_length:],
    }
    texts = {
        name: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in turns)
        for name, turns in parts.items()
    }
    loss_mask_texts = {
        f"{name}_mask": [
            f"{text}<|im_end|>\n" for role, text in parts[name] if role == "assistant"
        ]
        for name in ("chosen", "rejected")
    }
    return {"prompt_turns": prefix_length, **texts, **loss_mask_texts}


def extract_preference_fields(row):
    loss_mask_texts = {
        f"{name}_mask": [
            row[name][start:stop]
            for start, stop in spans_to_tuples(row[f"{name}_mask"])
        ]
        for name in ("chosen", "rejected")
    }
    return {
        name: row[name] for name in ("prompt_turns", "prompt", "chosen", "rejected")
    } | loss_mask_texts


def test_pairs_match_reference_rendering_without_python_udfs(spark, capsys):
    result = format_preferences(*make_chosen_and_rejected(spark, PAIRS))
    actual = collect_by_id(result, "conv_id")
    assert {
        conv_id: extract_preference_fields(row) for conv_id, row in actual.items()
    } == {conv_id: expected(*pair) for conv_id, pair in PAIRS.items()}
    assert all(
        row["usable"] == bool(row["chosen_mask"] and row["rejected_mask"])
        for row in actual.values()
    )
    result.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_output_is_independent_of_turns_per_part(spark):
    unchunked, chunked = (
        format_preferences(*make_chosen_and_rejected(spark, PAIRS), turns_per_part=size)
        for size in (1024, 3)
    )
    assert chunked.dtypes == unchunked.dtypes and collect_by_id(
        chunked, "conv_id"
    ) == collect_by_id(unchunked, "conv_id")


def test_query_returns_one_usable_row_per_pair_with_long_prompt_or_completion(
    spark, tmp_path
):
    # Synthetic turns.
    chat = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(1100)]
    pairs = {
        1: (
            [*chat[:1025], ("assistant", "good")],
            [*chat[:1025], ("assistant", "bad")],
        ),
        2: (chat, [chat[0], ("assistant", "bad")]),
    }
    for name, turns_df in zip(
        ("chosen", "rejected"), make_chosen_and_rejected(spark, pairs)
    ):
        turns_df.write.parquet(f"{tmp_path}/{name}.parquet")
    actual = collect_by_id(queries.preference_pairs(spark, str(tmp_path)), "conv_id")
    assert {
        conv_id: extract_preference_fields(row) for conv_id, row in actual.items()
    } == {conv_id: expected(*pair) for conv_id, pair in pairs.items()}
    assert all(row["usable"] for row in actual.values())


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    # Synthetic turns.
    prompt_rows = [
        (1, None, None, "first"),
        (1, 0, "user", None),
        (1, 0, "user", None),
        (1, 0, "system", "s"),
    ]
    chosen = table(
        spark,
        [
            *prompt_rows,
            (1, 1, "bot", "good"),
            (None, 0, "user", "lost"),
            (2, 0, "bot", "alone"),
        ],
        TURN_SCHEMA,
    )
    rejected = table(spark, [*prompt_rows[::-1], (1, 1, "bot", "bad")], TURN_SCHEMA)
    rejected = with_conflicting_columns(rejected, "side", "part", "chosen")
    actual = collect_by_id(
        format_preferences(chosen, rejected, ChatTemplate("[", "] ", "'\\", ("bot",))),
        "conv_id",
    )
    assert extract_preference_fields(actual[1]) == {
        "prompt_turns": 3,
        "prompt": "[unknown] first'\\[system] s'\\[user] '\\",
        "chosen": "[bot] good'\\",
        "rejected": "[bot] bad'\\",
        "chosen_mask": ["good'\\"],
        "rejected_mask": ["bad'\\"],
    }
    assert {conv_id: row["usable"] for conv_id, row in actual.items()} == {
        1: True,
        2: False,
    }


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(*make_chosen_and_rejected(spark, {})).isEmpty()
