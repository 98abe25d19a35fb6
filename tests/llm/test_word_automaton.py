"""Test the word ID automaton against brute-force matching of every pattern at every position."""

from itertools import chain, pairwise, zip_longest

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tunemill.llm.batches import lengths_to_offsets
from tunemill.llm.word_automaton import LANE_WORDS, NO_WORD, WordAutomaton

N_WORDS = 3


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.integers(1, N_WORDS), min_size=1, max_size=6),
        min_size=1,
        max_size=12,
    ),
    st.lists(
        st.lists(st.integers(NO_WORD, N_WORDS), max_size=2 * LANE_WORDS), max_size=12
    ),
)
def test_finds_all_matches_without_crossing_text_boundaries(patterns, texts):
    columns = [np.array(words) for words in zip_longest(*patterns, fillvalue=NO_WORD)]
    automaton = WordAutomaton(columns, np.arange(len(patterns)), N_WORDS)
    offsets = lengths_to_offsets([len(text) for text in texts])
    states = automaton.scan(np.fromiter(chain(*texts), np.int32), offsets)
    for text, (start, stop) in zip(texts, pairwise(offsets)):
        for end, state in enumerate(states[start:stop], start=1):
            expected_labels = [
                i
                for i, pattern in enumerate(patterns)
                if text[:end][-len(pattern) :] == pattern
            ]
            assert automaton.labels_at(np.array([state])).tolist() == expected_labels
            assert automaton.widths[state] == max(
                (len(patterns[i]) for i in expected_labels), default=0
            )


def test_matches_sliding_windows_across_lanes_with_bounded_memory():
    words = np.random.default_rng(0).integers(1, 50_000, 100_000, np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(words, 13)
    automaton = WordAutomaton(windows.T, np.arange(len(windows)), 50_000)
    states = automaton.scan(words, np.array([0, len(words)]))
    assert automaton.widths[states].tolist() == [0] * 12 + [13] * len(windows)
    assert automaton.labels_at(states[12::7]).tolist() == list(
        range(0, len(windows), 7)
    )
    assert sum(
        np.asarray(value).nbytes for value in vars(automaton).values()
    ) < 180 * len(windows)
