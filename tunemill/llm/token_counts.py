"""Count the tokens of a unigram tokenizer without building the token sequence.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi recursion over those
matches tracks only the best score and its token count, so it needs no lattice or backward pass.
No shuffle is required.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tunemill.llm.batches import (
    BATCH_BYTES,
    split_distinct_fragments,
    map_texts,
    sum_segments,
)
from tunemill.llm.vocabulary_files import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Count tokens by unigram segmentation, using the pieces, scores and normalizer of a SentencePiece model."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(len(model))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self.normalize = model.normalize
        self.has_byte_fallback = any(map(model.is_byte, range(len(model))))
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.characters = {piece for piece in scores if len(piece) == 1}

        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score, 1))
        self.pieces.make_automaton()

        # Two bytes that are never adjacent in any piece always form a token boundary. Requiring a known ASCII
        # character on one side avoids splitting multi-byte characters or runs of unknown characters.
        is_known = np.array(
            [byte < 128 and chr(byte) in self.characters for byte in range(256)]
        )
        self.always_breaks = is_known[:, None] | is_known
        for piece in scores:
            for pair in pairwise(piece.encode()):
                self.always_breaks[pair] = False

    def count(self, texts: pa.StringArray) -> np.ndarray:
        normalized = pa.array(
            [self.normalize(text.as_py()).replace(SPACE_MARK, " ") for text in texts],
            pa.string(),
        )
        fragments, indices, offsets = split_distinct_fragments(
            normalized, self.always_breaks
        )
        counts = np.fromiter(
            map(self._count_fragment, fragments), np.int64, len(fragments)
        )
        return sum_segments(counts[indices], offsets)

    def _count_fragment(self, text: str) -> int:
        """Return the token count of the best-scoring segmentation.

        Matches are ordered by end position, longest first. Only a higher score replaces one, so longer pieces win ties.
        """
        scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        matches = (
            self.pieces.iter(text)
            if self.characters.issuperset(text)
            else self._with_unknowns(text, scores)
        )
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            score += scores[end - length]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[end - length] + n_tokens
        return counts[-1]

    def _with_unknowns(self, text: str, scores: list[float]):
        """Yield piece matches plus a match for each unknown character, checking ``scores`` to see if it was selected.

        With byte fallback, an unknown character counts as one token per byte. Otherwise a run of them is one token.
        """
        unknowns = [
            (index, None)
            for index, character in enumerate(text)
            if character not in self.characters
        ]
        run_end = None
        for last_index, piece in sorted(
            [*self.pieces.iter(text), *unknowns], key=lambda match: match[0]
        ):
            if piece:
                yield last_index, piece
                continue
            previous_score = scores[last_index + 1]
            n_tokens = (
                len(text[last_index].encode())
                if self.has_byte_fallback
                else int(run_end != last_index)
            )
            yield last_index, (1, self.unknown_score, n_tokens)
            if scores[last_index + 1] > previous_score:
                run_end = last_index + 1


@cache
def _get_counter(model_file: bytes) -> UnigramCounter:
    return UnigramCounter(model_file)


def count_tokens(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best-scoring segmentation of each text, without truncation.

    ``model_path`` points to a SentencePiece model. Its scores are always summed as unigram scores, in double
    precision, regardless of the algorithm it was trained with. Ties are broken in favor of the longer final piece.

    Null and empty texts have zero tokens. All rows are preserved, including duplicates, and empty input gives empty
    output. Other columns pass through, including nulls; an existing ``n_tokens`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(model_path, DEFAULT_MODEL)
    )
    counts = map_texts(
        lambda texts: _get_counter(broadcast_model.value).count(texts),
        "bigint",
        text_col,
        BATCH_BYTES,
    )
    return docs.withColumn("n_tokens", counts)
