"""An Aho-Corasick automaton over word IDs, stored in flat arrays that workers can memory-map.

States are the distinct pattern prefixes, numbered by length and then in sorted order. Their
incoming edges therefore form one sorted array, and a transition is a binary search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The ID of out-of-vocabulary words (those in no pattern), and the ID of the start state.
UNKNOWN = ROOT = 0

_WORDS_PER_LANE = 64


class Automaton(NamedTuple):
    """Automaton tables. ``edges[s - 1]`` packs the parent of state ``s`` and its last word into one integer.

    ``fallback`` is a state's failure link (its longest proper suffix that is a state), and ``match`` is its
    longest suffix that is a complete pattern, or the root. ``from_root`` maps each word to its transition from the root.
    """

    edges: np.ndarray
    from_root: np.ndarray
    fallback: np.ndarray
    match: np.ndarray
    first_of_depth: np.ndarray

    def depths(self, states: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_of_depth, states, side="right")

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word) pair, following failure links until an edge matches."""
        next_states = self.from_root[words]
        pending = np.flatnonzero((states != ROOT) & (words != UNKNOWN))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * len(self.from_root) + words[pending]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            states = np.where(has_edge, ROOT, self.fallback[states])
            pending = pending[states != ROOT]
            states = states[states != ROOT]
        return next_states

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last-word position and terminal state of every pattern match.

        The input is split into lanes that are scanned in lockstep. A state depends on at most as many
        words as the longest pattern, so overlapping the lanes by that length gives exact results.
        """
        overlap = len(self.first_of_depth)
        num_lanes = len(words) // _WORDS_PER_LANE + 1
        padded = np.full(overlap + num_lanes * _WORDS_PER_LANE, UNKNOWN, np.int32)
        padded[overlap : overlap + len(words)] = words
        states = np.full(num_lanes, ROOT, np.int32)
        state_by_position = np.empty_like(padded)
        for shift in range(overlap + _WORDS_PER_LANE):
            positions = slice(
                shift, shift + num_lanes * _WORDS_PER_LANE, _WORDS_PER_LANE
            )
            states = state_by_position[positions] = self.step(states, padded[positions])

        ends = np.arange(len(words))
        states = state_by_position[overlap : overlap + len(words)]
        matches = []
        while not matches or len(ends):
            states = self.match[states]
            ends = ends[states != ROOT]
            states = states[states != ROOT]
            matches.append((ends, states))
            states = self.fallback[states]
        return tuple(map(np.concatenate, zip(*matches)))


def build_automaton(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Return the automaton for the patterns ``words[start:start + length]``, and each pattern's terminal state."""
    alphabet_size = int(words.max(initial=UNKNOWN)) + 1
    end_states = np.full(len(starts), ROOT, np.int64)
    levels, level_starts = [], [1]
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        level, edge_indices = np.unique(
            end_states[active] * alphabet_size + words[starts[active] + depth],
            return_inverse=True,
        )
        end_states[active] = level_starts[-1] + edge_indices
        levels.append(level)
        level_starts.append(level_starts[-1] + len(level))

    edges = np.concatenate([np.empty(0, np.int64), *levels])
    from_root, fallback, match = (
        np.full(size, ROOT, np.int32)
        for size in (alphabet_size, level_starts[-1], level_starts[-1])
    )
    automaton = Automaton(
        edges, from_root, fallback, match, np.array(level_starts[:-1], np.int64)
    )
    match[end_states] = end_states
    for level_start, level in zip(level_starts, levels):
        states, (parents, last_words) = np.arange(
            level_start, level_start + len(level)
        ), np.divmod(level, alphabet_size)
        if level_start == 1:
            from_root[last_words] = states
        else:
            fallback[states] = automaton.step(fallback[parents], last_words)
        match[states] = np.where(match[states] != ROOT, states, match[fallback[states]])
    return automaton, end_states
