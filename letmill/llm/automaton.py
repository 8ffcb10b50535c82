"""An Aho-Corasick automaton (1975) over word IDs that matches all word n-grams (windows) of a set of texts.

The automaton is stored in flat arrays. Windows overlap, so they are not stored individually. A state is
identified by the position where its words first occur and by its depth. The transition that continues that
occurrence is read directly from the texts, so only branching transitions (forks), at most one per word, need
a lookup table. Every suffix of a state is also a state, so a failure link drops exactly the first word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from letmill.llm.words import group_ids_from_bounds

UNKNOWN_WORD_ID = -1
LANE_WORDS = 128
_ROOT = 0


def bytes_per_word(window: int) -> int:
    """Return an upper bound on the automaton's memory usage per indexed word."""
    return 5 * (window + 1) + 24


class Automaton(NamedTuple):
    """An array-backed Aho-Corasick automaton.

    State `position * (window + 1) + depth` represents the `depth` words starting at `position`.
    `reports` flags the states where a window ends, either in the state itself or in one of its suffixes.
    `forks` holds the sorted transition keys `state << 32 | word_id`, and `targets` their destination states.
    `holders` maps windows to the texts that contain them, as sorted `state << 32 | text_id` values.
    """

    window: int
    words: np.ndarray
    failures: np.ndarray
    reports: np.ndarray
    forks: np.ndarray
    targets: np.ndarray
    holders: np.ndarray

    @classmethod
    def of_windows(
        cls, words: np.ndarray, bounds: np.ndarray, window: int
    ) -> Automaton:
        """Build an automaton from dense, zero-based word IDs. A text shorter than `window` words is one window."""
        window_sizes = np.minimum(np.diff(bounds), window)
        stride = window + 1
        words = np.insert(words.astype(np.int32), bounds[1:], UNKNOWN_WORD_ID)
        bounds = bounds + np.arange(len(bounds))
        if len(words) * stride >= 2**31:
            raise ValueError("The texts have more states than an automaton can number.")
        text_ids = group_ids_from_bounds(bounds)
        remaining = bounds[text_ids + 1] - 1 - np.arange(len(words))
        current_states = np.full(len(words), _ROOT, np.int64)
        failures = np.zeros(len(words) * stride + 1, np.int32)
        reports = np.zeros(len(words) * stride + 1, bool)
        forks = [[2**63 - 1]]
        targets = [[_ROOT]]
        holders = [[2**63 - 1]]
        for depth in range(1, stride):
            positions = np.flatnonzero(remaining >= depth)
            edges, first_idx, edge_idx, _ = np.unique_all(
                current_states[positions] << 32 | words[positions + depth - 1]
            )
            states = positions[first_idx] * stride + depth
            failures[states] = current_states[positions[first_idx] + 1]
            current_states[positions], window_starts = (
                states[edge_idx],
                positions[window_sizes[text_ids[positions]] == depth],
            )
            reports[states] = reports[failures[states]]
            reports[current_states[window_starts]] = True
            is_fork = (states != (edges >> 32) + 1) | (depth == 1)
            forks.append(edges[is_fork])
            targets.append(states[is_fork])
            holders.append(
                current_states[window_starts] << 32 | text_ids[window_starts]
            )
        forks, targets, holders = map(np.concatenate, (forks, targets, holders))
        order = np.argsort(forks)
        return cls(
            window,
            words,
            failures,
            reports,
            forks[order],
            targets[order].astype(np.int32),
            np.sort(holders),
        )

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the number of words each state represents."""
        return states % (self.window + 1)

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word. `forks` starts with the root's transitions, one per known word."""
        next_states = self.targets[words].astype(np.int64)
        lanes = np.flatnonzero((words != UNKNOWN_WORD_ID) & (states != _ROOT))
        states = states[lanes]
        while len(lanes):
            (positions, depths), edges = (
                np.divmod(states, self.window + 1),
                states << 32 | words[lanes],
            )
            fork_idx = np.searchsorted(self.forks, edges)
            is_continuation = (depths < self.window) & (
                self.words[positions + depths] == words[lanes]
            )
            has_edge = is_continuation | (self.forks[fork_idx] == edges)
            next_states[lanes[has_edge]] = np.where(
                is_continuation, states + 1, self.targets[fork_idx]
            )[has_edge]
            needs_fallback = ~has_edge & (depths > 1)
            lanes = lanes[needs_fallback]
            states = self.failures[states[needs_fallback]].astype(np.int64)
        return next_states

    def _states_after(self, words: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state depends only on the last `window` words, so the scan is vectorised across overlapping chunks (lanes).
        """
        overlap = self.window - 1
        padded = np.pad(
            words,
            (overlap, LANE_WORDS - len(words) % LANE_WORDS),
            constant_values=UNKNOWN_WORD_ID,
        )
        lanes = sliding_window_view(padded, overlap + LANE_WORDS)[::LANE_WORDS]
        states_by_step = [np.full(len(lanes), _ROOT, np.int64)]
        for next_words in np.ascontiguousarray(lanes.T):
            states_by_step.append(self._advance(states_by_step[-1], next_words))
        return np.stack(states_by_step[overlap + 1 :], axis=1).ravel()[: len(words)]

    def matches(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word position and the state of every match. Pass unknown words as `UNKNOWN_WORD_ID`."""
        separator_positions = bounds[1:] + np.arange(len(bounds) - 1)
        word_states = np.delete(
            self._states_after(np.insert(words, bounds[1:], UNKNOWN_WORD_ID)),
            separator_positions,
        )
        positions = np.flatnonzero(self.reports[word_states])
        states = word_states[positions]
        hits = [np.zeros((2, 0), np.int64)]
        while len(positions):
            is_window = (
                self.holders[np.searchsorted(self.holders, states << 32)] >> 32
                == states
            )
            hits.append(np.stack([positions[is_window], states[is_window]]))
            states = self.failures[states].astype(np.int64)
            positions = positions[self.reports[states]]
            states = states[self.reports[states]]
        return tuple(np.concatenate(hits, axis=1))

    def texts_with(self, states: np.ndarray) -> np.ndarray:
        """Return the IDs of the texts that contain any of the windows in `states`."""
        states = np.unique(states)
        starts, ends = (
            np.searchsorted(self.holders, bound << 32).tolist()
            for bound in (states, states + 1)
        )
        return np.unique(
            np.concatenate(
                [self.holders[start:end] for start, end in zip(starts, ends)]
            )
            % 2**32
        )
