"""An Aho-Corasick automaton (Aho and Corasick 1975) over an alphabet of word ids, stored in flat arrays.

Each state takes 13 bytes and represents a whole word, so millions of overlapping word n-grams fit in one automaton.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tunemill.llm.batches import lengths_to_offsets, get_segment_positions

ROOT = 0

# The id of out-of-vocabulary words, which appear in no pattern. It always transitions to the root.
NO_WORD = 0

LANE_WORDS = 64


class WordAutomaton:
    """States are numbered breadth-first, and ``edges[state]`` packs the parent state and word id into one sorted key.

    ``fallbacks`` holds the failure links, and ``widths`` the length of the longest pattern ending at each state.
    """

    def __init__(
        self, patterns: Sequence[np.ndarray], labels: np.ndarray, n_words: int
    ):
        """``patterns[k]`` holds each pattern's k-th word id, from 1 to ``n_words``, padded with ``NO_WORD``."""
        self.depth = len(patterns)
        self.stride = n_words + 1
        # The root has one child per word, whose state id equals the word id.
        levels = [np.arange(self.stride)]
        end_states = patterns[0].astype(np.int64)
        for words in patterns[1:]:
            active = np.flatnonzero(words)
            edges, inverse = np.unique(
                end_states[active] * self.stride + words[active], return_inverse=True
            )
            end_states[active] = sum(map(len, levels)) + inverse
            levels.append(edges)
        level_starts = lengths_to_offsets([len(level) for level in levels])
        self.edges = np.empty(level_starts[-1], np.int64)
        for start, stop in pairwise(level_starts):
            self.edges[start:stop] = levels.pop(0)

        order = np.argsort(end_states)
        self.ends = end_states[order].astype(np.int32)
        self.labels = labels[order].astype(np.int32)
        self.fallbacks = np.full(len(self.edges), ROOT, np.int32)
        self.widths = np.zeros(len(self.edges), np.min_scalar_type(self.depth))
        self.widths[end_states] = np.searchsorted(level_starts, end_states, "right")
        for start, stop in pairwise(level_starts[1:]):
            parents, words = np.divmod(self.edges[start:stop], self.stride)
            self.fallbacks[start:stop] = self._step(self.fallbacks[parents], words)
            self.widths[start:stop] = np.maximum(
                self.widths[start:stop], self.widths[self.fallbacks[start:stop]]
            )

    def scan(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each word of the concatenated texts delimited by ``offsets``.

        A state depends only on the last ``depth`` words, so the input is split into lanes that overlap enough to
        provide that context, and all lanes advance together in vectorized steps.
        """
        overlap = self.depth - 1
        delimited = np.insert(words, offsets, NO_WORD)
        padded = np.pad(
            delimited, (overlap, -len(delimited) % LANE_WORDS), constant_values=NO_WORD
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + LANE_WORDS)[
            ::LANE_WORDS
        ]
        states = [np.full(len(lanes), ROOT, np.int32)]
        for next_words in lanes.T:
            states.append(self._step(states[-1], next_words))
        flat_states = np.stack(states[-LANE_WORDS:], axis=1).ravel()[: len(delimited)]
        return np.delete(flat_states, offsets + np.arange(len(offsets)))

    def labels_at(self, states: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct labels of all patterns ending at any of ``states``, including suffix matches."""
        suffixes = [np.unique(states)]
        for _ in range(self.depth - 1):
            suffixes.append(self.fallbacks[suffixes[-1]])
        states = np.unique(suffixes)
        starts = np.searchsorted(self.ends, states)
        state_indices, positions = get_segment_positions(
            np.searchsorted(self.ends, states, "right") - starts
        )
        return np.unique(self.labels[starts[state_indices] + positions])

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each of ``states`` by one word, following failure links until a transition is found."""
        next_states = words.astype(np.int32)
        pending = np.flatnonzero((states != ROOT) & (next_states != NO_WORD))
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * self.stride + next_states[pending]
            children = np.searchsorted(self.edges, edge_keys)
            has_child = self.edges.take(children, mode="clip") == edge_keys
            next_states[pending[has_child]] = children[has_child]
            states = self.fallbacks[states]
            is_unresolved = ~has_child & (states != ROOT)
            pending = pending[is_unresolved]
            states = states[is_unresolved]
        return next_states
