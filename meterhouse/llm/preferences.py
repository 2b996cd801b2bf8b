"""Format chosen and rejected conversations for preference training, using only Spark SQL functions.

The common prefix of turns is rendered once as the prompt. The remaining turns on each side form its
completion, with a loss mask that marks the characters to train on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.expressions import named_columns
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.operators.skew import find_skewed_keys, look_up
from meterhouse.scratch import stage

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``before_role``, role, ``after_role``, text, ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.after_text))

    def render(self, turns: Column) -> Column:
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn), self.body(turn))
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: the spans of the rendered text that hold the bodies of ``trained_roles`` turns."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self.header(turn))
            stop = start + F.length(self.body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
            )
            spans = F.when(
                turn["role"].isin(*self.trained_roles), extended_spans
            ).otherwise(acc["spans"])
            return F.struct(stop.alias("length"), spans.alias("spans"))

        initial_value = F.expr(
            "struct(0 AS length, CAST(array() AS array<struct<start: int, stop: int>>) AS spans)"
        )
        return F.aggregate(turns, initial_value, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of (conv_id, turn, role, text) by ``conv_id`` and render each pair.

    The first ``prompt_turns`` turns match in role and text and form the ``prompt``. ``chosen`` and
    ``rejected`` are the completions, and ``chosen_mask`` and ``rejected_mask`` list the code point spans
    (``start`` to ``stop``) that contribute to the loss. A pair is ``usable`` if both masks are
    non-empty, which excludes identical conversations and pairs with a missing side.

    Each pair produces one row regardless of length. A pair with more than ``turns_per_part`` turns is
    split into parts that are compared and rendered in parallel, then concatenated, with the same result.

    Rows with a null ``conv_id`` are dropped and duplicate rows count once. A null text is treated as empty
    and a null role as ``unknown``. Null turn numbers sort first, and ties are broken by role, then text.
    Other columns are ignored, texts are never truncated, and empty input produces empty output.
    """
    turns = _normalize_turns(chosen, "chosen").union(
        _normalize_turns(rejected, "rejected")
    )
    skewed_keys = find_skewed_keys(turns, "conv_id", limit=turns_per_part)
    if skewed_keys is None:
        pairs = _render_parts(
            _collect_turns(turns.withColumn("part", F.lit(0))), template
        ).drop("part")
    else:
        short_pairs = _collect_turns(
            turns.join(skewed_keys, "conv_id", "left_anti").withColumn("part", F.lit(0))
        )
        parts = _collect_turns_in_parts(
            turns.join(skewed_keys, "conv_id", "left_semi"), turns_per_part
        )
        pairs = (
            _render_parts(short_pairs, template)
            .drop("part")
            .unionByName(_concat_parts(_render_parts(parts, template)))
        )
    return pairs.select(
        "*", *named_columns(usable="size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    completions = {
        side: F.expr(f"slice({side}, shared + 1, size({side}))") for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        *named_columns(
            prompt_turns="shared",
            prompt=template.render(F.expr("slice(chosen, 1, shared)")),
        ),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _concat_parts(rendered_parts: DataFrame) -> DataFrame:
    """Concatenate each pair's parts into one row, shifting each mask by the length of the preceding parts."""
    offset_sql = (
        "int(sum(length({0})) OVER (PARTITION BY conv_id ORDER BY part) - length({0}))"
    )
    shifted_mask_sql = "transform({0}_mask, span -> struct(span.start + {0}_before AS start, span.stop + {0}_before AS stop))"
    with_offsets = rendered_parts.select(
        "*",
        *named_columns(
            **{f"{side}_before": offset_sql.format(side) for side in _SIDES}
        ),
    )
    with_offsets = with_offsets.withColumns(
        {f"{side}_mask": F.expr(shifted_mask_sql.format(side)) for side in _SIDES}
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(*rendered_parts.drop("conv_id").columns))
    )
    pairs = with_offsets.groupBy("conv_id").agg(
        *named_columns(prompt_turns="int(sum(prompt_turns))", parts=sorted_parts)
    )
    return pairs.select(
        *("conv_id", "prompt_turns"),
        *named_columns(
            **{
                column: f"array_join(parts.{column}, '')"
                for column in ("prompt", *_SIDES)
            }
        ),
        *named_columns(
            **{f"{side}_mask": f"flatten(parts.{side}_mask)" for side in _SIDES}
        ),
    )


def _normalize_turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        *named_columns(
            side=f"'{side}'",
            role="coalesce(role, 'unknown')",
            text="coalesce(text, '')",
        ),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's turns into one sorted array per side, with the common prefix length as ``shared``."""
    turn_arrays = {side: f"""transform(
            sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE side = '{side}')),
            said -> struct(said.role, said.text))""" for side in _SIDES}
    matches_sql = "zip_with(chosen, rejected, (one, other) -> one <=> other)"
    prefix_length_sql = (
        f"int(array_position(array_append({matches_sql}, false), false) - 1)"
    )
    return (
        turns.groupBy("conv_id", "part")
        .agg(*named_columns(**turn_arrays))
        .select("*", *named_columns(shared=prefix_length_sql))
    )


def _collect_turns_in_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Like :func:`_collect_turns`, for pairs too long for one row. ``shared`` is 0 after the first part that diverges."""
    numbered = with_preceding_aggregates(
        turns.distinct(),
        ["turn", "role", "text"],
        within=["conv_id", "side"],
        sums={"n": "1"},
    )
    parts = stage(
        _collect_turns(
            numbered.select(
                "*", *named_columns(part=f"int(n_before div {turns_per_part})")
            )
        )
    )
    divergence_sql = (
        "min(part) FILTER (WHERE shared < greatest(size(chosen), size(rejected)))"
    )
    divergences = stage(
        parts.groupBy("conv_id").agg(
            *named_columns(
                fork=divergence_sql, turns="sum(size(chosen) + size(rejected))"
            )
        )
    )
    joined = look_up(
        parts, divergences, "conv_id", "inner", uses="turns", spread_by="part"
    )
    return joined.withColumn("shared", F.expr("if(part > fork, 0, shared)")).drop(
        "fork"
    )
