"""Tests comparing tokenizers and tokenization jobs with a reference implementation. Inline texts are synthetic."""

from collections import defaultdict
from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import brute_force as brute
from tests.helpers import assert_same_rows, collect_rows, session_settings, read_rows
from tunemill.models.tokenizers import (
    SubwordTokenizer,
    VocabularyTokenizer,
    resolve_vocabulary_path,
)
from tunemill.operators.tokens import decode, tokenize
from tunemill.plans import tokenizing
from tunemill.sources.tables import read_table

FRAGMENTS = [
    "a",
    "ab",
    "b",
    " ",
    "  ",
    "\n",
    "　",
    "'s",
    "7",
    "<|endoftext|>",
    "<|unk",
    "é",
    "😀",
    " sili",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    min_size=30,
)


def round_trip(spark, texts, tokenizer):
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        rows = collect_rows(
            decode(tokenize(df, "text", tokenizer), "input_ids", tokenizer, "decoded")
        )
    assert [row["text"] for row in rows] == texts
    assert all(set(row.values()) == {None} for row in rows if row["text"] is None)
    return [row for row in rows if row["text"] is not None]


@given(texts=TEXTS)
def test_subword_tokenizer_matches_full_text_encoding(spark, texts):
    for row in round_trip(spark, texts, SubwordTokenizer.load(spark)):
        assert row["input_ids"] == brute.subword_ids(row["text"])
        assert row["decoded"] == row["text"].replace("<|endoftext|>", "").strip()


@given(texts=TEXTS)
def test_vocabulary_tokenizer_uses_longest_match(spark, data_dir, texts):
    vocabulary = brute.Vocabulary(data_dir)
    for row in round_trip(spark, texts, VocabularyTokenizer.load(spark, data_dir)):
        assert row["input_ids"] == vocabulary.encode(row["text"])
        assert row["decoded"] == vocabulary.decode(row["input_ids"])


def test_tokenizes_long_texts_without_truncation(spark):
    texts = ["word " * 200_000, " " * 300_000 + "end"]
    for row in round_trip(spark, texts, SubwordTokenizer.load(spark)):
        assert row["input_ids"] == brute.subword_ids(row["text"])


def test_tokenizer_loaded_from_file_skips_unknown_ids(spark):
    tokenizer = SubwordTokenizer.load(
        spark, str(resolve_vocabulary_path("byte_bpe_50k.json"))
    )
    ids = lit([None, -1, 10**6, 2**40, 50256, *brute.subword_ids(" two words")])
    assert spark.range(1).select(tokenizer.decode(ids)).first()[0] == "two words"


def test_tokenizers_require_special_tokens(spark, awkward_dir):
    with pytest.raises(ValueError, match="lacks"):
        VocabularyTokenizer(
            read_table(spark, awkward_dir, "tokenizer_vocab").filter("NOT is_special")
        )
    with pytest.raises(ValueError, match="no token"):
        SubwordTokenizer.load(spark, eos_token="<|stop|>")


def iter_messages(data_dir):
    for chat in read_rows(data_dir, "chat_examples"):
        for index, msg in enumerate(chat["messages"] or []):
            key = {"example_id": chat["example_id"], "message_idx": index}
            yield key, msg and msg["role"], msg and msg["content"]


def expected_train_sequences(data_dir):
    chats = read_rows(data_dir, "chat_examples", split="train")
    return {
        chat["example_id"]: brute.subword_ids(brute.render(chat["messages"]))
        for chat in chats
    }


def test_tokenize_messages(spark, data_dir):
    expected = []
    for key, role, content in iter_messages(data_dir):
        ids = None if content is None else brute.subword_ids(content)
        expected.append(
            key
            | {
                "role": role,
                "input_ids": ids,
                "n_tokens": None if ids is None else len(ids),
            }
        )
    assert_same_rows(tokenizing.tokenize_messages(spark, data_dir), expected)


def test_decode_round_trip(spark, data_dir):
    vocabulary = brute.Vocabulary(data_dir)
    expected = []
    for key, _, content in iter_messages(data_dir):
        if content is not None:
            ids = vocabulary.encode(content)
            text = vocabulary.decode(ids)
            counts = {"n_tokens": len(ids), "n_unknown": ids.count(vocabulary.unknown)}
            expected.append(key | counts | {"decoded": text, "intact": text == content})
    assert_same_rows(tokenizing.decode_round_trip(spark, data_dir), expected)


@pytest.mark.parametrize(
    "options", [{}, {"batch_size": 3, "pad_id": 0, "side": "left"}]
)
def test_pad_batches(spark, data_dir, options):
    def pad_sequence(sequence, pad_value, length):
        padding = [pad_value] * (length - len(sequence))
        return padding + sequence if options else sequence + padding

    expected = []
    for index, batch in enumerate(
        batched(
            expected_train_sequences(data_dir).items(), options.get("batch_size", 8)
        )
    ):
        max_length = max(len(ids) for _, ids in batch)
        expected += [
            {
                "example_id": example_id,
                "batch": index,
                "input_ids": pad_sequence(
                    ids, options.get("pad_id", 50256), max_length
                ),
                "attention_mask": pad_sequence([1] * len(ids), 0, max_length),
            }
            for example_id, ids in batch
        ]
    assert_same_rows(tokenizing.pad_batches(spark, data_dir, **options), expected)


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_padding_overhead(spark, data_dir):
    lengths = list(map(len, expected_train_sequences(data_dir).values()))
    expected = []
    for batch_size in (1, 8, 32, 128):
        padded_sizes = [
            max(batch) * len(batch) for batch in batched(lengths, batch_size)
        ]
        expected.append(
            {
                "batch_size": batch_size,
                "n_batches": len(padded_sizes),
                "real_tokens": sum(lengths),
                "pad_tokens": sum(padded_sizes) - sum(lengths),
                "pad_share": (
                    1 - sum(lengths) / sum(padded_sizes) if sum(padded_sizes) else None
                ),
            }
        )
    assert_same_rows(tokenizing.padding_overhead(spark, data_dir), expected)


def test_token_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    sources = [("chats", "chat_examples", "messages")]
    sources += [(side, "preference_pairs", side) for side in ("chosen", "rejected")]
    for source, table, column in sources:
        for row in read_rows(data_dir, table):
            lengths[source, row["split"]].append(
                len(brute.subword_ids(brute.render(row[column])))
            )

    rows = tokenizing.token_length_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in lengths for pct in (50, 90, 99)
    )
    for row in rows:
        group_lengths = lengths[row.source, row.split]
        assert (row.n_sequences, row.max_tokens) == (
            len(group_lengths),
            max(group_lengths),
        )
        assert brute.is_percentile(row.n_tokens, group_lengths, row.percentile)
