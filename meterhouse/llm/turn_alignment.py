"""Minimum-cost edits that make a segment of turns alternate roles, using Wagner-Fischer alignment.

Turns are encoded as two strings with one character per turn: the role initial and the fault code. They
are aligned to the alternating string of every length that could still beat the best alignment so far,
and only within the diagonal band that its cost allows (Ukkonen, 1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import inf
from operator import attrgetter
from typing import NamedTuple

SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# A grammar state is the role initial of the last turn, or START_STATE before the first turn.
START_STATE = "^"
_STATES = START_STATE + "sua"
_ACCEPTING_STATES = START_STATE + "a"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, and ``truncated`` is a penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )


class Alignment(NamedTuple):
    """An edit script (``audit``) that converts a segment to the role initials ``target``, starting in state ``after``.

    The script has one letter per edit: Delete, Insert, Keep or Rerole. ``sources`` holds the index of the turn
    that fills each target slot, or None for an inserted turn. Alignments sort by cost, then by edit script.
    """

    cost: float
    audit: str
    target: str
    after: str
    sources: list[int | None]


class SegmentPath(NamedTuple):
    """The minimum-cost path through a segment from state ``after`` to state ``reached``, producing ``slots`` turns.

    For a merged segment, ``choices`` holds the index of the path chosen in each sub-segment, and ``starts``
    the slot offset of that sub-segment. Paths sort by cost, then by choices.
    """

    cost: int
    choices: tuple[int, ...]
    starts: tuple[int, ...]
    after: str
    reached: str
    slots: int


_INFEASIBLE_ALIGNMENT = Alignment(inf, "", "", START_STATE, [])


@lru_cache(maxsize=1 << 14)
def align_stretch(
    initials: str, faults: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[Alignment]:
    """Return the best alignment for each feasible pair of start and end states of a segment, sorted by edit script.

    A whole conversation, which is both the first and the last segment, has exactly one.
    """
    aligner = _SegmentAligner(initials, faults, costs)
    end_state_sets = [_ACCEPTING_STATES] if is_last else _STATES
    best = (
        aligner.best(start, ends)
        for start in (START_STATE if is_first else _STATES)
        for ends in end_state_sets
    )
    return sorted(
        (alignment for alignment in best if alignment.cost < inf),
        key=attrgetter("audit"),
    )


def merge_segment_paths(segments: Iterable[Sequence[SegmentPath]]) -> list[SegmentPath]:
    """Merge the paths of consecutive segments into the best paths through all of them.

    Inputs and output are ordered by edit script, so indices can replace scripts when breaking cost ties. The
    result can therefore be merged again, and the same edits are chosen however the segments are grouped.
    """
    best = [SegmentPath(0, (), (), state, state, 0) for state in _STATES]
    for paths in segments:
        extended = (
            _extend_path(path, step, i)
            for path in best
            for i, step in enumerate(paths)
            if step.after == path.reached
        )
        best = {
            (path.after, path.reached): path for path in sorted(extended, reverse=True)
        }.values()
    return sorted(best, key=attrgetter("choices"))


def _extend_path(path: SegmentPath, step: SegmentPath, choice: int) -> SegmentPath:
    choices = (*path.choices, choice)
    starts = (*path.starts, path.slots)
    return SegmentPath(
        path.cost + step.cost,
        choices,
        starts,
        path.after,
        step.reached,
        path.slots + step.slots,
    )


class _SegmentAligner:
    def __init__(self, initials: str, faults: str, costs: EditCosts) -> None:
        self._initials = initials
        self._faults = faults
        self._costs = costs
        self._usable_before = [
            0,
            *accumulate(int(fault in (SOUND, TRUNCATED)) for fault in faults),
        ]
        self._usable = self._usable_before[-1]

    def best(self, start_state: str, end_states: str) -> Alignment:
        incumbent = _INFEASIBLE_ALIGNMENT
        for target in sorted(
            self._targets(start_state, end_states), key=self._least_cost
        ):
            if self._least_cost(target) > incumbent.cost:
                break
            if incumbent.cost == inf:
                incumbent = self._align(target, start_state, slack=0)
            # Each diagonal beyond those required by the length difference costs one more insertion and deletion.
            max_slack = (incumbent.cost - self._least_cost(target)) / (
                self._costs.insert + self._costs.delete
            )
            incumbent = min(
                incumbent,
                self._align(
                    target, start_state, slack=int(min(max_slack, len(target)))
                ),
            )
        return incumbent

    def _targets(self, start_state: str, end_states: str) -> Iterator[str]:
        """Generate candidate targets. An optimal alignment inserts at most one turn per usable turn, plus one pair."""
        max_pairs = self._usable + 2
        patterns = ["au" * max_pairs if start_state == "u" else "ua" * max_pairs]
        if start_state == START_STATE and "s" in self._initials:
            patterns.append("s" + patterns[0])
        prefixes = dict.fromkeys(
            pattern[:length]
            for pattern in patterns
            for length in range(len(pattern) + 1)
        )
        return (
            target for target in prefixes if (start_state + target)[-1] in end_states
        )

    def _least_cost(self, target: str) -> int:
        max_matches = min(self._usable, len(target))
        return (len(self._faults) - max_matches) * self._costs.delete + (
            len(target) - max_matches
        ) * self._costs.insert

    def _align(self, target: str, start_state: str, slack: int) -> Alignment:
        """Fill the DP table backwards, so the forward traceback picks the lexicographically smallest script on ties."""
        length_diff = len(target) - self._usable
        end = (len(self._faults), len(target))
        table = {end: (0, "", end)}
        for turn, usable in reversed(list(enumerate(self._usable_before))):
            band_start = usable + min(length_diff, 0) - slack
            band_end = usable + max(length_diff, 0) + slack
            for slot in range(min(band_end, len(target)), max(band_start, 0) - 1, -1):
                edits = self._edits(turn, slot, target[slot : slot + 1])
                if candidates := [
                    (cost + table[cell][0], edit, cell)
                    for edit, cost, cell in edits
                    if cell in table
                ]:
                    table[turn, slot] = min(candidates)
        if (0, 0) not in table:
            return _INFEASIBLE_ALIGNMENT
        edit_script, sources, cell = "", [], (0, 0)
        while cell != end:
            _, edit, next_cell = table[cell]
            if edit != "D":
                sources.append(None if edit == "I" else cell[0])
            edit_script, cell = edit_script + edit, next_cell
        return Alignment(table[0, 0][0], edit_script, target, start_state, sources)

    def _edits(
        self, turn: int, slot: int, target_role: str
    ) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Yield each valid edit with its cost and next cell. Only a system turn can fill a system slot."""
        fault = self._faults[turn : turn + 1]
        if fault:
            yield "D", self._costs.delete, (turn + 1, slot)
        if target_role in ("u", "a"):
            yield "I", self._costs.insert, (turn, slot + 1)
        if target_role and fault in (SOUND, TRUNCATED):
            penalty = self._costs.truncated if fault == TRUNCATED else 0
            if target_role == self._initials[turn]:
                yield "K", penalty, (turn + 1, slot + 1)
            elif target_role != "s":
                yield "R", penalty + self._costs.rerole, (turn + 1, slot + 1)
