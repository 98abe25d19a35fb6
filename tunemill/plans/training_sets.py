"""Export training sets as ordered shards for an external trainer.

Rows are sorted before tokenization, so the only shuffle is on raw text and each text is
tokenized once. Every job writes ``shards`` to a new version of its output directory and returns the rows
read back from it.

Shards contain each example once, with its ``step`` in the first epoch. ``schedule.json`` gives the trainer the
number of epochs and steps per epoch. ``eos_token`` is the end-of-sequence token of a custom tokenizer.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tunemill.defaults import GRADIENT_ACCUMULATION_STEPS, END_OF_TEXT, GROUP_SIZE
from tunemill.functions.numbers import integer_divide
from tunemill.functions.templates import (
    ChatTemplate,
    fallback_template,
    render_chat,
    renders_empty,
)
from tunemill.models.base import Tokenizer
from tunemill.models.ngram import NgramModel
from tunemill.models.tokenizers import SubwordTokenizer
from tunemill.operators.batching import Schedule
from tunemill.operators.chats import assemble_messages
from tunemill.operators.inference import sample_scored_rollouts
from tunemill.operators.ordering import number_rows
from tunemill.operators.pairs import SIDES, pair_defect, split_preference_prompt
from tunemill.operators.prompts import prepare_math_prompts
from tunemill.operators.rewards import RewardFunction
from tunemill.operators.tables import split_counts
from tunemill.operators.tokens import tokenize
from tunemill.sources.shards import (
    ROWS_PER_SHARD,
    export_training_set,
    choose_shard_partition_count,
    write_shards,
)
from tunemill.sources.storage import materialize, write_json
from tunemill.sources.tables import read_split, read_table
from tunemill.sources.versions import publish

log = logging.getLogger(__name__)

_STEP_ASSIGNMENT_COLUMNS = ["example_id", "position", "step"]


def write_sft_shards(
    chats: DataFrame,
    output_dir: str | None,
    tokenizer: Tokenizer,
    template: ChatTemplate | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Render, tokenize and write chats as shards. Chats that render to empty text are quarantined."""
    template = template or fallback_template(tokenizer.eos_token)
    text = render_chat("messages", template).alias("text")

    def encode(numbered: DataFrame) -> DataFrame:
        return tokenize(
            numbered.select(*_STEP_ASSIGNMENT_COLUMNS, text), "text", tokenizer
        )

    quarantine_reason = when(renders_empty(col("messages"), template), "empty_text")
    return _write_training_set(
        chats, quarantine_reason, encode, output_dir, rows_per_shard, schedule
    )


def write_dpo_shards(
    pairs: DataFrame,
    output_dir: str | None,
    tokenizer: Tokenizer,
    template: ChatTemplate | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Tokenize and shard prompts and continuations. Pairs with an empty chosen or rejected chat are quarantined."""
    template = template or fallback_template(tokenizer.eos_token)
    token_cols = {
        f"{part}_ids": tokenizer.encode(render_chat(part, template))
        for part in ("prompt", *SIDES)
    }

    def encode(numbered: DataFrame) -> DataFrame:
        return (
            split_preference_prompt(numbered)
            .withColumns(token_cols)
            .select(*_STEP_ASSIGNMENT_COLUMNS, *token_cols)
        )

    return _write_training_set(
        pairs, pair_defect(), encode, output_dir, rows_per_shard, schedule
    )


def sft_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    template: ChatTemplate | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    eos_token: str = END_OF_TEXT,
    batch_size: int = 1,
    accumulation: int = GRADIENT_ACCUMULATION_STEPS,
    epochs: int = 1,
) -> DataFrame:
    """Export the training chats as tokenized, ordered shards with optimizer step assignments."""
    chats = read_split(spark, data_dir, "chat_examples", "train")
    schedule = Schedule(batch_size, accumulation, epochs)
    tokenizer = SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    return write_sft_shards(
        chats, output_dir, tokenizer, template, rows_per_shard, schedule
    )


def dpo_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    template: ChatTemplate | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    eos_token: str = END_OF_TEXT,
    batch_size: int = 1,
    accumulation: int = GRADIENT_ACCUMULATION_STEPS,
    epochs: int = 1,
) -> DataFrame:
    """Export the training pairs as tokenized, ordered shards with optimizer step assignments."""
    pairs = read_split(spark, data_dir, "preference_pairs", "train")
    schedule = Schedule(batch_size, accumulation, epochs)
    tokenizer = SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    return write_dpo_shards(
        pairs, output_dir, tokenizer, template, rows_per_shard, schedule
    )


def build_grpo_prompt_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Export the math problems as shards of prompts and ground truths, partitioned by split.

    The row count of each split is logged and written to ``split_sizes``.
    """
    prompts = prepare_math_prompts(read_table(spark, data_dir, "math_problems"))
    with publish(spark, output_dir) as version_dir:
        shards = export_training_set(
            prompts, f"{version_dir}/shards", rows_per_file=rows_per_shard
        )
        for row in materialize(
            split_counts(shards), f"{version_dir}/split_sizes"
        ).toLocalIterator():
            log.info("split %s has %d prompts", row.split, row.n_examples)
    return shards


def grpo_rollout_round(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "instruct",
    model_dir: str | None = None,
    seed: int = 0,
    groups_per_shard: int = ROWS_PER_SHARD // GROUP_SIZE,
    group_size: int = GROUP_SIZE,
    reward_fn: RewardFunction | None = None,
) -> DataFrame:
    """Sample, score and write a group of completions per training problem. Groups never span shards."""
    policy = NgramModel.load(spark, model_dir or data_dir, model)
    problems = read_split(spark, data_dir, "math_problems", "train").drop("split")
    numbered = number_rows(
        problems,
        ranges=choose_shard_partition_count(spark, problems.count(), groups_per_shard),
    )
    rollouts = sample_scored_rollouts(
        prepare_math_prompts(numbered), policy, group_size, seed, reward_fn=reward_fn
    )
    with policy, publish(spark, output_dir) as version_dir:
        shards = write_shards(
            rollouts,
            f"{version_dir}/shards",
            rows_per_file=groups_per_shard * group_size,
        )
    return shards.select(
        "example_id", "gen_idx", "ground_truth", "response", "reward", "advantage"
    )


def turns_to_training_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    template: ChatTemplate | None = None,
    eos_token: str = END_OF_TEXT,
    batch_size: int = 1,
    accumulation: int = GRADIENT_ACCUMULATION_STEPS,
) -> DataFrame:
    """Convert raw conversation turns into tokenized shards and return token counts per optimizer step."""
    numbered = number_rows(
        assemble_messages(read_table(spark, data_dir, "conversations"))
    )
    chats = _with_steps(numbered, Schedule(batch_size, accumulation))
    text = render_chat("messages", template or fallback_template(eos_token))
    encoded = tokenize(
        chats, text, SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    )
    with publish(spark, output_dir) as version_dir:
        shards = write_shards(encoded.drop("messages"), f"{version_dir}/shards")
    return shards.groupBy("step").agg(
        F.min("example_id").alias("first_conv_id"),
        count("*").alias("n_chats"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("max_tokens"),
    )


def _with_steps(numbered: DataFrame, schedule: Schedule) -> DataFrame:
    return numbered.withColumn(
        "step", integer_divide("position", schedule.examples_per_step)
    )


def _write_training_set(
    examples: DataFrame,
    quarantine_reason: Column,
    encode: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
    rows_per_shard: int,
    schedule: Schedule,
) -> DataFrame:
    """Write valid examples as shards and quarantine those with a non-null ``quarantine_reason``.

    The output is published only if the shard and quarantine row counts sum to the input row count.
    """
    spark = examples.sparkSession
    n_input = examples.count()
    valid = number_rows(
        examples.filter(quarantine_reason.isNull()),
        ranges=choose_shard_partition_count(spark, n_input, rows_per_shard),
    )
    invalid = examples.filter(quarantine_reason.isNotNull()).withColumn(
        "reason", quarantine_reason
    )
    with publish(spark, output_dir) as version_dir:
        shards = write_shards(
            encode(_with_steps(valid, schedule)),
            f"{version_dir}/shards",
            rows_per_file=rows_per_shard,
        )
        counts = {
            "kept": shards.count(),
            "set_aside": materialize(invalid, f"{version_dir}/quarantine").count(),
        }
        if sum(counts.values()) != n_input:
            raise RuntimeError(
                f"stored rows {counts} do not add up to the {n_input} that were read"
            )
        write_json(spark, f"{version_dir}/counts.json", {"input": n_input} | counts)
        steps = {"steps_per_epoch": schedule.steps_per_epoch(counts["kept"])}
        write_json(spark, f"{version_dir}/schedule.json", asdict(schedule) | steps)
    return shards
