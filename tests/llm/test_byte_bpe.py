"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text, sha256
from tunemill.llm import byte_bpe
from tunemill.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from tunemill.llm.pair_trees import PairForest, PairTree
from tunemill.llm.queries import token_round_trips

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def read_ranks(name: str = "byte_bpe_50k") -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken").read_bytes().splitlines()
    )
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300_000),
        "a" * 100_001,
        "ab" * 5_000 + " " * 5_000,
        generate_text(3_000).replace(" ", ""),
    ]
    codec = BytePairCodec.load(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken")
    result = (
        decode_ids(encode_texts(documents(spark, texts), codec), codec)
        .toArrow()
        .sort_by("doc_id")
    )
    assert result["token_ids"].to_pylist() == list(
        map(make_reference_encoder(read_ranks(name)), texts)
    )
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_old_new_and_unassigned_code_points():
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0xE000, 0x34000, 13)]
    ]
    texts = [f"{char}'s  {char} \n\n{char}1" for char in characters]
    assert BytePairCodec.load().encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(read_ranks()), texts)
    )


@pytest.mark.parametrize("min_forest_trees", [1, 10**9])
@settings(max_examples=150)
@given(
    tokens=st.lists(st.text("ab ", min_size=2, max_size=5), unique=True, max_size=25),
    texts=st.lists(st.text("aab \n", max_size=70), min_size=1),
)
def test_random_vocabularies_with_ties_and_unreachable_tokens_match_tiktoken(
    monkeypatch, min_forest_trees, tokens, texts
):
    monkeypatch.setattr(byte_bpe, "MIN_FOREST_TREES", min_forest_trees)
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, start=256)
    }
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_tree_root_is_leftmost_minimum_rank():
    rng = np.random.default_rng(0)
    ranks = rng.integers(5, size=(7, 16))
    tree_indices = np.arange(7)
    forest = PairForest(ranks)
    tree = PairTree(ranks[0].tolist())
    for _ in range(50):
        positions = rng.integers(16, size=7)
        new_ranks = rng.integers(9, size=7)
        forest.update(tree_indices, positions, new_ranks)
        tree.update(positions[0], new_ranks[0])
        ranks[tree_indices, positions] = new_ranks
        assert tree.best() == (ranks[0].min(), ranks[0].argmin())
        _, best_ranks, best_positions = forest.best(tree_indices)
        assert (best_ranks == ranks.min(axis=1)).all() and (
            best_positions == ranks.argmin(axis=1)
        ).all()


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [None, -1, 104, 10**9, 105]), (3, [0xC3])]
    ids_df = spark.createDataFrame(rows, "doc_id int, token_ids array<bigint>")
    assert column(decode_ids(ids_df, BytePairCodec(SINGLE_BYTES)), "decoded") == [
        b"",
        b"",
        b"hi",
        b"\xc3",
    ]


def test_missing_or_incomplete_vocabulary_raises(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        BytePairCodec.load()
    with pytest.raises(ValueError, match="256 single bytes"):
        BytePairCodec({b"a": 0})


def test_token_round_trips_match_reference_on_sample_data(spark, sample_dir):
    encode = make_reference_encoder(read_ranks())
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = encode(row["text"])
        digests = {
            "ids_sha256": sha256(" ".join(map(str, ids))),
            "decoded_sha256": sha256(row["text"]),
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids)} | digests)
    assert_same_rows(token_round_trips(spark, sample_dir), expected)
