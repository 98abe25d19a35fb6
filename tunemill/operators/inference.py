"""Batch inference on DataFrames: generation, sampling, scoring, probing and evaluation.

Models passed to the same operator must be of the same type. Text is rendered and tokenized once for models that
share a tokenizer and template. Models used together for scoring must share both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    concat,
    inline,
    inline_outer,
    lit,
    struct,
    transform,
    xxhash64,
)

from tunemill.defaults import DPO_BETA, GROUP_SIZE, MAX_NEW_TOKENS
from tunemill.functions.answers import (
    box_reward,
    exact_match_reward,
    extract_boxed_or_null,
)
from tunemill.functions.messages import build_prompt, message_content_at
from tunemill.functions.numbers import scaled_advantages
from tunemill.functions.templates import fallback_template, render_chat
from tunemill.functions.text import strip
from tunemill.models.base import LanguageModel, has_same_tokenization
from tunemill.operators.losses import dpo_loss, pair_log_ratios
from tunemill.operators.ordering import number_rows
from tunemill.operators.pairs import (
    SIDES,
    explode_sides,
    split_preference_prompt,
    usable_pairs,
)
from tunemill.operators.rewards import RewardFunction, group_rewards


def chat_ids(
    messages: Column | str, model: LanguageModel, add_generation_prompt: bool = False
) -> Column:
    """Render ``messages`` with the model's chat template and return the token ids."""
    template = model.template or fallback_template(model.tokenizer.eos_token)
    return model.tokenizer.encode(
        render_chat(messages, template, add_generation_prompt)
    )


def encode_prompts(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``input_ids``: the token ids of each ``prompt`` followed by the model's generation prompt."""
    return prompts.withColumn(
        "input_ids", chat_ids("prompt", model, add_generation_prompt=True)
    )


def generate(
    prompts: DataFrame, model: LanguageModel, max_new_tokens: int
) -> DataFrame:
    """Add ``new_ids`` and ``response`` for each ``prompt`` using greedy decoding."""
    reply_cols = {name: col("replies")[0][name] for name in ("new_ids", "response")}
    return (
        generate_per_model(prompts, [model], max_new_tokens)
        .withColumns(reply_cols)
        .drop("replies")
    )


def generate_per_model(
    prompts: DataFrame, models: Sequence[LanguageModel], max_new_tokens: int
) -> DataFrame:
    """Add ``replies``: one greedily decoded ``(model, new_ids, response)`` per model, in the order given."""
    df, replies = prompts, []
    for index, model in enumerate(models):
        if index == 0 or not has_same_tokenization(model, models[index - 1]):
            df = encode_prompts(df, model)
        temp_col = f"_continuations{index}"
        df = model.continue_tokens(df, max_new_tokens, seeds=None)
        df = df.withColumnRenamed("continuations", temp_col)
        replies.append(_build_reply(lit(model.name).alias("model"), col(temp_col)[0]))
    return df.select(*prompts.columns, array(*replies).alias("replies"))


def explode_replies() -> Column:
    """Explode ``replies`` into one row per element.

    With plain ``inline``, Spark would infer a non-empty array filter and run generation twice to evaluate it.
    """
    return inline_outer("replies")


def sample_groups(
    prompts: DataFrame,
    model: LanguageModel,
    n: int,
    seed: int | str,
    max_new_tokens: int,
    key: str = "example_id",
) -> DataFrame:
    """Add ``replies``: ``n`` sampled ``(gen_idx, new_ids, response)`` structs. Also add ``input_ids`` if missing.

    Sampling depends only on ``seed``, the ``key`` column and ``gen_idx``, so reruns and task retries are deterministic.
    """
    encoded = (
        prompts if "input_ids" in prompts.columns else encode_prompts(prompts, model)
    )
    seeds = array(*(xxhash64(lit(f"{seed}/{gen_idx}"), key) for gen_idx in range(n)))
    replies = transform(
        "continuations",
        lambda sample, gen_idx: _build_reply(gen_idx.alias("gen_idx"), sample),
    )
    return model.continue_tokens(encoded, max_new_tokens, seeds).select(
        *encoded.columns, replies.alias("replies")
    )


def sample_rollouts(
    prompts: DataFrame,
    model: LanguageModel,
    n: int = GROUP_SIZE,
    seed: int | str = 0,
    max_new_tokens: int = MAX_NEW_TOKENS["grpo"],
) -> DataFrame:
    """Return the output of ``sample_groups`` as one row per completion."""
    return (
        sample_groups(prompts, model, n, seed, max_new_tokens)
        .select("*", explode_replies())
        .drop("replies")
    )


def sample_scored_rollouts(
    prompts: DataFrame,
    model: LanguageModel,
    n: int = GROUP_SIZE,
    seed: int | str = 0,
    max_new_tokens: int = MAX_NEW_TOKENS["grpo"],
    reward_fn: RewardFunction | None = None,
    key: str = "example_id",
) -> DataFrame:
    """Return the output of ``sample_rollouts`` with each completion's ``reward`` and scaled ``advantage``.

    ``reward_fn`` receives the completion and the prompt's columns; the default is exact match with ``ground_truth``.
    Each group is scored before it is exploded, which avoids a shuffle and preserves row order.
    """
    if reward_fn is None:
        rewards = transform(
            "replies",
            lambda reply: exact_match_reward(reply["response"], col("ground_truth")),
        )
    else:
        rewards = group_rewards(
            reward_fn, col("replies.response"), prompts.drop("input_ids").columns
        )
    groups = sample_groups(prompts, model, n, seed, max_new_tokens, key)
    passthrough_cols = groups.drop("replies").columns
    return (
        groups.withColumn("reward", rewards)
        .withColumn("advantage", scaled_advantages(col("reward")))
        .select(*passthrough_cols, inline(arrays_zip("replies", "reward", "advantage")))
        .select(*passthrough_cols, "replies.*", "reward", "advantage")
    )


def probe_model(
    questions: DataFrame,
    models: Mapping[str, LanguageModel],
    system_prompt: str | None,
    max_new_tokens: int,
) -> DataFrame:
    """Add a 1-based row ``number`` ordered by ``question_id``, and one answer column per key of ``models``."""
    numbered = number_rows(questions, "question_id", start=1, name="number")
    prompts = numbered.withColumn(
        "prompt", build_prompt(col("question"), system_prompt)
    )
    answers = (
        col("replies")[index]["response"].alias(name)
        for index, name in enumerate(models)
    )
    return generate_per_model(prompts, list(models.values()), max_new_tokens).select(
        *numbered.columns, *answers
    )


def evaluate(
    prompts: DataFrame,
    models: Sequence[LanguageModel],
    max_new_tokens: int = MAX_NEW_TOKENS["grpo"],
) -> DataFrame:
    """Return one row per prompt and ``model``, with ``question``, ``response``, ``box`` and ``reward``."""
    passthrough_cols = [name for name in prompts.columns if name != "prompt"]
    return (
        generate_per_model(prompts, models, max_new_tokens)
        .select(
            *passthrough_cols,
            message_content_at("prompt", -1).alias("question"),
            explode_replies(),
        )
        .withColumn("box", extract_boxed_or_null("response"))
        .withColumn("reward", box_reward(col("box"), col("ground_truth")))
        .drop("new_ids")
    )


def token_logprobs(
    sequences: DataFrame,
    models: Mapping[str, LanguageModel],
    first_pos: Column | int = 1,
) -> DataFrame:
    """Return one row per token of ``input_ids``, starting at ``first_pos``.

    Each row has ``pos``, ``token_id``, and one log-probability column per key of ``models``. A sequence
    with no tokens to score produces a single row of nulls.
    """
    first_model = next(iter(models.values()))
    return first_model.score_tokens(sequences, models, lit(first_pos))


def chat_logprobs(chats: DataFrame, models: Mapping[str, LanguageModel]) -> DataFrame:
    """Return ``token_logprobs`` for the rendered ``messages``. The first token of each chat is not scored."""
    input_ids = chat_ids("messages", next(iter(models.values())))
    return token_logprobs(
        chats.withColumn("input_ids", input_ids).drop("messages"), models
    )


def encode_preference_pairs(
    pairs: DataFrame, model: LanguageModel, whole_sides: bool = False
) -> DataFrame:
    """Return two rows per usable pair, with ``is_chosen``, ``input_ids`` and ``first_pos``, where scoring starts.

    By default the shared prompt and the continuation are tokenized separately and only the latter is scored. With
    ``whole_sides``, each side is tokenized as a single sequence and every token is scored.
    """
    if whole_sides:
        full_sequence_cols = {
            "input_ids": chat_ids("messages", model),
            "first_pos": lit(0),
        }
        return (
            explode_sides(usable_pairs(pairs))
            .withColumns(full_sequence_cols)
            .drop("messages")
        )
    split_pairs = split_preference_prompt(pairs)
    encoded = split_pairs.withColumns(
        {name: chat_ids(name, model) for name in ("prompt", *SIDES)}
    )
    sequence_cols = {
        "input_ids": concat("prompt", "messages"),
        "first_pos": array_size("prompt"),
    }
    return explode_sides(encoded).withColumns(sequence_cols).drop("prompt", "messages")


def pair_margins(
    pairs: DataFrame,
    model: LanguageModel,
    ref_model: LanguageModel,
    beta: float = DPO_BETA,
    whole_sides: bool = False,
) -> DataFrame:
    """Return each usable pair's implicit rewards, ``margin`` and ``loss`` against the frozen reference model."""
    sides = encode_preference_pairs(pairs, model, whole_sides)
    scores = model.partial_scores(
        sides, {"logp": model, "ref_logp": ref_model}, col("first_pos")
    )
    return dpo_loss(pair_log_ratios(scores, ["example_id"]), beta)


def _build_reply(label: Column, continuation: Column) -> Column:
    return struct(
        label,
        continuation["new_ids"].alias("new_ids"),
        strip(continuation["text"]).alias("response"),
    )
