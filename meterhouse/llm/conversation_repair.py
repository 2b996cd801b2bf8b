"""Repairs conversations so that user and assistant turns alternate, after an optional system turn.

Fault detection and edits run in Spark SQL; only one or two code characters per turn are passed to the
alignment in :mod:`meterhouse.llm.turn_alignment`. Most conversations are shuffled once and aligned as a
single block. Long ones are numbered using range partitioning and split into blocks, which are aligned
in parallel for every possible start and end state. Adjacent blocks are merged in a tree reduction, and
the optimal path is propagated back down. The result is identical to aligning the whole conversation,
and no task holds the costs of more than a few hundred blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import Batches, rows_to_batches, split_batches
from meterhouse.llm.cluster import map_batches, ship_library
from meterhouse.llm.turn_alignment import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    SegmentPath,
    align_stretch,
    merge_segment_paths,
)
from meterhouse.operators.ordered import with_preceding_aggregates
from meterhouse.operators.skew import look_up
from meterhouse.scratch import Stager, stage, workspace

# Fan-in of the tree reduction: segments merged per parent. Three levels cover half a billion turns.
STRETCHES_PER_JOIN = 256

_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_COUNT_COLUMNS = ("gaps", *_FAULTS, "illegal", "cost")
_ALIGNMENT_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        **dict.fromkeys(("audit", "target", "after"), pa.string()),
        "sources": pa.list_(pa.int32()),
    }
)
_PATH_TYPE = pa.struct(
    {
        "cost": pa.int64(),
        "choices": pa.list_(pa.int32()),
        "starts": pa.list_(pa.int64()),
        "after": pa.string(),
        "reached": pa.string(),
        "slots": pa.int64(),
    }
)
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations, available as individual turns or as a per-conversation report."""

    _blocks: DataFrame

    def turns(self) -> DataFrame:
        """Return each repaired ``turn``, numbered from 0, with its ``role``, ``text``, ``edit`` and ``source_turn``."""
        turns = self._blocks.selectExpr(
            "conv_id", "first_slot", "posexplode(repaired) AS (slot, said)"
        )
        return turns.selectExpr("conv_id", "first_slot + slot AS turn", "said.*")

    def report(self) -> DataFrame:
        """Return one row per conversation, regardless of length, with the faults found and the edits applied.

        ``gaps`` counts the missing turn numbers between the minimum and maximum. ``blank``, ``duplicate``
        and ``truncated`` count faulty turns, and ``illegal`` counts invalid role transitions between adjacent
        turns. ``cost`` is the total edit cost, and ``audit`` lists the one-letter edit codes. ``repaired_sha256``
        is the hash of the repaired turns as ``role:text`` lines, computed incrementally for long conversations.
        """
        lines_expr = "transform(repaired, said -> concat(said.role, ':', said.text))"
        blocks = self._blocks.select(
            "*", *named_columns(text=f"binary(array_join({lines_expr}, '\\n'))")
        ).drop("repaired")
        short_reports = blocks.where("is_whole").select(
            "conv_id",
            *_COUNT_COLUMNS,
            "audit",
            *named_columns(repaired_sha256="sha2(text, 256)"),
        )
        sorted_blocks = (
            blocks.where("NOT is_whole")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "block")
        )
        return short_reports.union(
            map_batches(
                sorted_blocks,
                _summarize_conversations,
                short_reports.schema,
                result=to_arrow_schema(short_reports.schema),
            )
        )


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), *, block_turns: int = 32
) -> RepairResult:
    """Apply minimum-cost edits to (conv_id, turn, role, text) rows so that role initials match ``(s?(ua)+)?``.

    A turn's fault is the first that applies: *blank* if it contains only ASCII whitespace, *duplicate* if
    an earlier turn has the same role and text, and *truncated* if it does not end in one of ``.!?``. Blank
    and duplicate turns are always deleted. Others are kept, deleted or relabelled as user or assistant, and
    empty turns with those roles can be inserted. Cost ties go to the first audit string in ASCII order.
    ``block_turns`` limits the number of turns collected into one block and does not affect the result.

    Turns are ordered by number (nulls first), then role, then text, so a repeated row is a duplicate.
    Null text is blank, and a turn with a null role is never kept unchanged. Rows with a null ``conv_id``
    are dropped, other columns are ignored, text is never truncated, and empty input gives empty output.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    typed_columns = named_columns(
        turn="bigint(turn)", role="string(role)", text="string(text)"
    )
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", *typed_columns)
    turn_counts = turns.groupBy("conv_id").agg(
        *named_columns(size="count(*)", is_long="true")
    )
    long_conversations = stage(turn_counts.where(F.col("size") > block_turns))
    if long_conversations.isEmpty():
        return RepairResult(_repair_single_block(turns, costs))
    flagged_turns = look_up(
        turns,
        long_conversations,
        "conv_id",
        "left",
        uses="size",
        spread_by="turn, text",
    )
    with workspace(turns.sparkSession) as stager:
        blocks = stage(
            _repair_in_blocks(
                flagged_turns.where("is_long").drop("is_long"),
                costs,
                block_turns,
                stager,
            )
        )
    return RepairResult(
        _repair_single_block(flagged_turns.where("is_long IS NULL"), costs).union(
            blocks
        )
    )


def _repair_single_block(turns: DataFrame, costs: EditCosts) -> DataFrame:
    grouped = turns.groupBy("conv_id").agg(
        *named_columns(turns="sort_array(collect_list(struct(turn, role, text)))")
    )
    duplicate_predicate = (
        "earlier -> earlier.role <=> said.role AND earlier.text <=> said.text"
    )
    seen_expr = f"transform(turns, (said, place) -> exists(slice(turns, 1, place), {duplicate_predicate}))"
    blocks = _align_blocks(
        grouped.select("*", *named_columns(seen=seen_expr, block="0L", is_last="true")),
        costs,
    )
    return _apply_edits(
        blocks.select(
            "*",
            *named_columns(chosen="alignments[0]", first_slot="0L", is_whole="true"),
        )
    )


def _repair_in_blocks(
    turns: DataFrame, costs: EditCosts, block_turns: int, keep: Stager
) -> DataFrame:
    # Add a unique tiebreaker so that range partitioning can split runs of identical rows.
    turns_with_ids = keep(turns.withColumn("copy", F.monotonically_increasing_id()))
    numbered = keep(
        with_preceding_aggregates(
            turns_with_ids,
            ["turn", "role", "text", "copy"],
            within=["conv_id"],
            sums={"n": "1"},
        )
    )
    first_occurrences = numbered.groupBy("conv_id", "role", "text").agg(
        *named_columns(n_before="min(n_before)", is_new="true")
    )
    grouped = (
        numbered.join(
            first_occurrences.drop("role", "text").hint("merge"),
            ["conv_id", "n_before"],
            "left",
        )
        .groupBy("conv_id", *named_columns(block=f"n_before div {block_turns}"))
        .agg(
            *named_columns(
                turns="sort_array(collect_list(struct(n_before, turn, role, text, is_new IS NULL AS seen)))",
                is_last="any(n_before + 1 = n_total)",
            )
        )
    )
    blocks = keep(_align_blocks(grouped.withColumn("seen", F.col("turns.seen")), costs))

    path_expr = "struct(own.cost, own.after, right(own.after || own.target, 1) AS reached, length(own.target) AS slots)"
    segments = blocks.select(
        "*", *named_columns(passages=f"transform(alignments, own -> {path_expr})")
    )
    resolved_blocks = blocks.join(
        _choose_best_paths(segments, keep).hint("merge"), ["conv_id", "block"]
    )
    return _apply_edits(
        resolved_blocks.select(
            "*", *named_columns(chosen="alignments[choice]", is_whole="false")
        )
    )


def _choose_best_paths(segments: DataFrame, keep: Stager) -> DataFrame:
    """Return each ``block``'s ``first_slot`` and ``choice``, its path's index in the conversation's optimal alignment."""

    @F.arrow_udf(from_arrow_type(pa.list_(_PATH_TYPE)))
    def merge_paths(parts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], pa.list_(_PATH_TYPE)), *map(_merge_segments, parts)]
        )

    path_summaries_expr = "transform(passages, own -> struct(own.cost, own.after, own.reached, own.slots)) AS passages"
    grouped = segments.groupBy(
        "conv_id", *named_columns(parent=f"block div {STRETCHES_PER_JOIN}")
    ).agg(
        *named_columns(
            parts=f"sort_array(collect_list(struct(block, {path_summaries_expr}))).passages",
            is_last="any(is_last)",
        )
    )
    parents = keep(
        grouped.select(
            "conv_id",
            *named_columns(block="parent", passages=merge_paths("parts")),
            "is_last",
        )
    )

    is_root = F.expr("block = 0 AND is_last")
    min_cost_index_expr = (
        "int(array_position(passages.cost, array_min(passages.cost)) - 1)"
    )
    resolved = parents.where(is_root).select(
        "*", *named_columns(choice=min_cost_index_expr, first_slot="0L")
    )
    if not (unresolved := parents.where(~is_root)).isEmpty():
        resolved = resolved.unionByName(
            unresolved.join(
                _choose_best_paths(unresolved, keep).hint("merge"), ["conv_id", "block"]
            )
        )
    steps_expr = "zip_with(passages[choice].choices, passages[choice].starts, (taken, start) -> struct(taken, start))"
    return resolved.selectExpr(
        "*", f"posexplode({steps_expr}) AS (place, step)"
    ).select(
        "conv_id",
        *named_columns(block=f"block * {STRETCHES_PER_JOIN} + place"),
        *named_columns(choice="step.taken", first_slot="first_slot + step.start"),
    )


def _merge_segments(parts: pa.ListScalar) -> pa.Array:
    segment_paths = (
        [SegmentPath(choices=(), starts=(), **path) for path in paths]
        for paths in parts.as_py()
    )
    return pa.array([merge_segment_paths(segment_paths)], pa.list_(_PATH_TYPE))


def _align_blocks(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add ``initials``, ``faults`` and ``alignments`` for each block's ``turns``, where ``seen`` flags duplicates."""

    @F.arrow_udf(from_arrow_type(pa.list_(_ALIGNMENT_TYPE)))
    def align(
        initials: pa.Array, faults: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        segments = zip(
            *(column.to_pylist() for column in (initials, faults, is_first, is_last))
        )
        return pa.array(
            [align_stretch(*segment, costs) for segment in segments],
            pa.list_(_ALIGNMENT_TYPE),
        )

    ship_library(blocks.sparkSession)
    last_chars_expr = r"transform(turns, said -> right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM nvl(said.text, '')), 1))"
    fault_expr = f"""CASE WHEN ending = '' THEN '{BLANK}' WHEN was_seen THEN '{DUPLICATE}'
        WHEN ending IN ('.', '!', '?') THEN '{SOUND}' ELSE '{TRUNCATED}' END"""
    initial_expr = "if(left(said.role, 1) IN ('s', 'u', 'a'), left(said.role, 1), '?')"
    initials_expr = f"array_join(transform(turns, said -> {initial_expr}), '')"
    faults_expr = f"array_join(zip_with({last_chars_expr}, seen, (ending, was_seen) -> {fault_expr}), '')"
    # Use a generator so that these expressions are evaluated once instead of being inlined at every use.
    encoded = blocks.selectExpr(
        "*", f"stack(1, {initials_expr}, {faults_expr}) AS (initials, faults)"
    )
    return encoded.withColumn(
        "alignments", align("initials", "faults", F.col("block") == 0, "is_last")
    )


def _apply_edits(blocks: DataFrame) -> DataFrame:
    """Apply each block's ``chosen`` alignment, returning its repaired turns and fault counts."""
    sources_expr = "transform(chosen.sources, place -> turns[place])"
    initials_expr = "regexp_extract_all(chosen.target, '.', 0)"
    is_role_unchanged = "left(said.role, 1) = initial"
    edited_turn_expr = f"""struct(
        CASE WHEN {is_role_unchanged} THEN said.role WHEN initial = 'u' THEN 'user' ELSE 'assistant' END AS role,
        nvl(said.text, '') AS text,
        CASE WHEN {is_role_unchanged} THEN 'K' WHEN said IS NULL THEN 'I' ELSE 'R' END AS edit,
        said.turn AS source_turn)"""
    turn_numbers_expr = "array_distinct(array_compact(turns.turn))"
    is_invalid_transition = f"(said, place) -> place > 0 AND substr(initials, place, 2) NOT IN {_VALID_ROLE_TRANSITIONS}"
    return blocks.select(
        *(
            "conv_id",
            "block",
            "is_whole",
            "first_slot",
            "initials",
            "chosen.cost",
            "chosen.audit",
        ),
        *named_columns(
            first_turn="array_min(turns.turn)", last_turn="array_max(turns.turn)"
        ),
        *named_columns(
            gaps=f"nvl(array_max(turns.turn) - array_min(turns.turn) - size({turn_numbers_expr}) + 1, 0L)"
        ),
        *named_columns(
            **{
                name: f"bigint(regexp_count(faults, '{code}'))"
                for name, code in _FAULTS.items()
            }
        ),
        *named_columns(illegal=f"bigint(size(filter(turns, {is_invalid_transition})))"),
        *named_columns(
            repaired=f"zip_with({sources_expr}, {initials_expr}, (said, initial) -> {edited_turn_expr})"
        ),
    )


def _summarize_conversations(batches: Batches, result: pa.Schema) -> Batches:
    blocks = (
        row
        for chunk in split_batches(batches, _CHUNK_BYTES)
        for row in chunk.to_pylist()
    )
    return rows_to_batches(
        (
            (conv_id, *_build_conversation_report(group))
            for conv_id, group in groupby(blocks, itemgetter("conv_id"))
        ),
        result,
    )


def _build_conversation_report(blocks: Iterable[dict]) -> tuple:
    """Aggregate a conversation's blocks, including gaps and invalid role transitions at block boundaries."""
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    audits = []
    digest = hashlib.sha256()
    previous, separator = None, b""
    for block in blocks:
        for name in _COUNT_COLUMNS:
            counts[name] += block[name]
        if previous:
            counts["illegal"] += (
                previous["initials"][-1] + block["initials"][0]
                not in _VALID_ROLE_TRANSITIONS
            )
        if previous and previous["last_turn"] is not None:
            counts["gaps"] += max(block["first_turn"] - previous["last_turn"] - 1, 0)
        if block["text"]:
            digest.update(separator + block["text"])
            separator = b"\n"
        audits.append(block["audit"])
        previous = block
    return *counts.values(), "".join(audits), digest.hexdigest()
