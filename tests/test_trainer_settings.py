"""Tests for training with custom settings, reward functions, templates and EOS tokens, and for the resulting logs."""

import json
import math
import statistics
from dataclasses import replace

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests import brute_force as brute
from tests.helpers import collect_rows, make_message, write_table
from tunemill.functions.templates import ChatTemplate
from tunemill.models.ngram import NgramModel
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.plans import scoring, tokenizing, training_sets


def collect_in_step_order(df) -> list[dict]:
    return collect_rows(df.orderBy("first_step"))


def values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows]


def gain(series: list[float]) -> float:
    """Return the mean of the last quarter of ``series`` minus the mean of the first quarter."""
    window_size = len(series) // 4
    return statistics.fmean(series[-window_size:]) - statistics.fmean(
        series[:window_size]
    )


def test_saved_model_restores_and_uses_template_and_eos_token(
    spark, small_dir, tmp_path
):
    template = ChatTemplate(
        {"user": ("", "<|sep|>"), "assistant": ("Answer: ", "<|sep|>")}, cue="Answer:"
    )
    tokenizer = VocabularyTokenizer.load(spark, small_dir, "<|sep|>")
    replace(
        NgramModel.load(spark, small_dir, "base"),
        template=template,
        tokenizer=tokenizer,
    ).save(str(tmp_path))
    loaded_model = NgramModel.load(spark, str(tmp_path), "base")
    vocabulary = brute.Vocabulary(small_dir)
    assert (loaded_model.template, loaded_model.tokenizer.eos_id) == (
        template,
        vocabulary.ids["<|sep|>"],
    )

    # Synthetic chat example.
    write_table(
        tmp_path,
        "chat_examples",
        [(1, "train", [make_message("user", "Hi"), make_message("assistant", "Yes")])],
    )
    tokens = (
        scoring.token_logprobs(spark, str(tmp_path), "base").orderBy("pos").collect()
    )
    assert [row.token_id for row in tokens] == vocabulary.encode(
        "Hi<|sep|>Answer: Yes<|sep|>"
    )[1:]


def test_shards_use_custom_schedule_and_eos_token(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "</s>": 1, "Assistant:": 2, "yes": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    # Synthetic chat examples.
    write_table(
        tmp_path,
        "chat_examples",
        [(n, "train", [make_message("assistant", "yes" * (n % 2))]) for n in range(7)],
    )
    tokenizer_options = {
        "tokenizer_file": f"{tmp_path}/tokenizer.json",
        "eos_token": "</s>",
    }
    schedule = {"batch_size": 2, "accumulation": 3, "epochs": 4}

    shards_df = training_sets.sft_training_set(
        spark, str(tmp_path), f"{tmp_path}/out", **tokenizer_options, **schedule
    )
    assert sorted(shards_df.select("position", "step", "input_ids").collect())[-2:] == [
        (5, 0, [2, 3, 1]),
        (6, 1, [2, 1]),
    ]
    assert json.loads(
        (tmp_path / "out/v000001/schedule.json").read_text()
    ) == schedule | {"steps_per_epoch": 2}
    padded_row = (
        tokenizing.pad_batches(spark, str(tmp_path), **tokenizer_options)
        .orderBy("example_id")
        .first()
    )
    assert (padded_row.input_ids, padded_row.attention_mask) == ([2, 1, 1], [1, 1, 0])
