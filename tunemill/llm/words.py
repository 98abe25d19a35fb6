"""Split a batch of texts into words and sliding word windows (n-grams), stored as arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tunemill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    get_segment_positions,
)

SPACE = ord(" ")


def _spelling(separators: bytes, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


# ``bytes.translate`` tables that define word boundaries by mapping every separator to a space. Only ASCII
# characters are treated as separators or lowercased, so translation preserves the original offsets.
WHITESPACE_TABLE = _spelling(b"\t\n\v\f\r", lower_case=False)
WHITESPACE_LOWER_TABLE = _spelling(b"\t\n\v\f\r", lower_case=True)
ALPHANUMERIC_LOWER_TABLE = _spelling(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


@dataclass(frozen=True)
class Windows:
    """Windows of consecutive words. ``columns[k]`` holds the id of each window's k-th word, or 0 for padding."""

    texts: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    columns: list[np.ndarray]


@dataclass(frozen=True)
class Words:
    """The concatenated words of all texts. A word's id is its one-based index in ``vocabulary``."""

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        data, offsets = flatten_bytes(texts)
        normalized = (
            np.insert(data, offsets, SPACE).tobytes().translate(translation_table)
        )
        starts, ends = _word_bounds(np.frombuffer(normalized, np.uint8))
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        words = unflatten_bytes(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(words.indices.to_numpy() + 1, words.dictionary, word_offsets)

    def windows(self, width: int, keep_short: bool = False) -> Windows:
        """Return all windows of ``width`` words. With ``keep_short``, a shorter non-empty text yields one window."""
        n_words = np.diff(self.offsets)
        counts = np.maximum(n_words - width + 1, keep_short & (n_words > 0))
        text_indices, positions = get_segment_positions(counts)
        padded = np.insert(self.ids, np.repeat(self.offsets[1:], width - 1), 0)
        starts = self.offsets[text_indices] + (width - 1) * text_indices + positions
        return Windows(
            text_indices,
            positions,
            lengths_to_offsets(counts),
            [padded[starts + k] for k in range(width)],
        )

    def hashes(self, windows: Windows) -> np.ndarray:
        """Return a 64-bit hash of each window. Unlike word ids, the hashes are stable across batches."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.insert(
            np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab)), 0, 0
        )
        hashes = np.zeros(len(windows.texts), np.uint64)
        for column in windows.columns:
            hashes += word_hashes[column]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return hashes


def factorize_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode the rows of integer columns as dense codes. Two rows share a code if and only if they are equal."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes, _ = pd.factorize(codes * (int(column.max(initial=0)) + 1) + column)
    return codes


def split_words(text: str, translation_table: bytes) -> list[bytes]:
    return text.encode().translate(translation_table).split()


def word_spans(text: str, translation_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in the original text, in code points."""
    normalized = np.frombuffer(
        f" {text} ".encode().translate(translation_table), np.uint8
    )
    return _word_bounds(normalized[normalized & 0xC0 != 0x80])


def _word_bounds(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets for text padded with a space on each side, not counting the leading space."""
    in_word = padded != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]
