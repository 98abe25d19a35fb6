"""Test token counts against the SentencePiece and Hugging Face unigram encoders, using the same pieces and scores."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.helpers import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tunemill.llm.queries import unigram_token_counts
from tunemill.llm.token_counts import DEFAULT_MODEL, UnigramCounter, count_tokens

# Serialized model proto fields that set the trainer's model type to "unigram" and the normalizer to "identity".
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
IDENTITY_NORMALIZER_SPEC = b"\x1a\x0a\x0a\x08identity"


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library_count(model_file):
    model = SentencePieceProcessor(model_proto=model_file)
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, model.unk_id(), byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")))


def make_unigram_model_proto(scores: dict[str, float]) -> bytes:
    """Build a protobuf-serialized unigram model with no byte fallback pieces."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        fields = (
            bytes([0x0A, len(text_bytes)])
            + text_bytes
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )
        return bytes([0x0A, len(fields)]) + fields

    pieces = [
        encode_piece("<unk>", 0, piece_type=2),
        *(encode_piece(text, score, piece_type=1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + UNIGRAM_TRAINER_SPEC + IDENTITY_NORMALIZER_SPEC


def test_counts_match_reference_on_edge_case_and_long_texts(spark, library_count):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000),
        "a" * 100_000,
        " " * 1_000,
        "𐍈" * 100 + "a𐍈",
    ]
    assert column(count_tokens(documents(spark, texts)), "n_tokens") == list(
        map(library_count, texts)
    )


def test_counts_match_sentencepiece_in_unigram_mode(model_file, small_dir):
    # SentencePiece sums scores in single precision, so it misses the best path in long texts and when the sum
    # includes the -1e9 score that this model assigns to spaces.
    model_file = model_file.replace(struct.pack("<f", -1e9), struct.pack("<f", -32_000))
    model = SentencePieceProcessor(model_proto=model_file + UNIGRAM_TRAINER_SPEC)
    texts = [
        line
        for row in read_rows(small_dir, "documents")
        for line in row["text"].split(". ")
        if len(line) < 900
    ]
    assert UnigramCounter(model_file).count(pa.array(texts)).tolist() == list(
        map(len, model.encode(texts))
    )


@settings(max_examples=300)
@given(
    scores=st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
        max_size=14,
    ),
    texts=st.lists(st.text("abé x", max_size=30), min_size=1),
)
def test_counts_match_sentencepiece_with_tied_scores_and_unknown_tokens(scores, texts):
    model_proto = make_unigram_model_proto(scores)
    expected = list(
        map(
            len,
            SentencePieceProcessor(model_proto=model_proto).encode(
                texts, num_threads=1
            ),
        )
    )
    assert UnigramCounter(model_proto).count(pa.array(texts)).tolist() == expected


def test_unigram_token_counts_match_reference_on_sample_documents(
    spark, small_dir, library_count
):
    expected = [library_count(row["text"]) for row in read_rows(small_dir, "documents")]
    assert column(unigram_token_counts(spark, small_dir), "n_tokens") == expected
