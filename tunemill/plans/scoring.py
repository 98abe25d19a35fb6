"""Score chats and preference pairs with saved models. Models load from ``model_dir`` (default: ``data_dir``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    inline,
    lit,
    log,
    row_number,
    struct,
)

from tunemill.defaults import DPO_BETA
from tunemill.models.ngram import NgramModel, iter_model_groups, load_models
from tunemill.models.ngram_divergence import sequence_divergences
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.models.windows import NO_TOKEN
from tunemill.operators.inference import chat_ids, chat_logprobs, pair_margins
from tunemill.operators.tables import choose_stages, union_all
from tunemill.sources.storage import materialize
from tunemill.sources.tables import read_split, read_table
from tunemill.sources.versions import publish
from tunemill.training.supervised import fit_bigrams

# Maps each training stage to its (final, initial) checkpoint names.
CHECKPOINTS = {
    "sft": ("instruct", "base"),
    "dpo": ("dpo", "instruct"),
    "grpo": ("grpo", "instruct"),
}


def token_logprobs(
    spark: SparkSession,
    data_dir: str,
    model: str = "instruct",
    model_dir: str | None = None,
) -> DataFrame:
    """Return per-token log-probabilities for each chat, excluding its first token."""
    chats = read_table(spark, data_dir, "chat_examples", spread=True)
    tokens = chat_logprobs(
        chats, {"logp": NgramModel.load(spark, model_dir or data_dir, model)}
    )
    return tokens.filter(col("pos").isNotNull()).select(
        "example_id", "pos", "token_id", "logp"
    )


def model_perplexity(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Compute token loss and perplexity for every saved model on each chat split.

    The chats are scanned once for each group of models that fits in ``broadcast_bytes``.
    """
    chats = read_table(spark, data_dir, "chat_examples", spread=True)
    model_groups = iter_model_groups(spark, model_dir or data_dir, broadcast_bytes)
    return union_all(
        materialize(compute_perplexity_by_split(chats, group)) for group in model_groups
    )


def compute_perplexity_by_split(
    chats: DataFrame, model_group: Sequence[NgramModel]
) -> DataFrame:
    """Compute ``model_perplexity`` rows in a single scan for models that encode text identically."""
    models = {f"logp{i}": model for i, model in enumerate(model_group)}
    tokens = chat_logprobs(chats, models)
    losses = [
        struct(lit(model.name).alias("model"), (-avg(column)).alias("loss"))
        for column, model in models.items()
    ]
    split_metrics = tokens.groupBy("split").agg(
        count_if(coalesce("pos", lit(1)) == 1).alias("n_chats"),
        count("pos").alias("n_tokens"),
        array(*losses).alias("losses"),
    )
    return split_metrics.select("*", inline("losses")).select(
        "model", "split", "n_chats", "n_tokens", "loss", exp("loss").alias("perplexity")
    )


def model_pair_margins(
    spark: SparkSession,
    data_dir: str,
    model: str = "dpo",
    reference_model: str = "instruct",
    model_dir: str | None = None,
    beta: float = DPO_BETA,
) -> DataFrame:
    """Compute each pair's DPO reward margin for a fine-tuned model relative to its reference model."""
    policy, reference = load_models(
        spark, model_dir or data_dir, [model, reference_model]
    )
    return pair_margins(
        read_table(spark, data_dir, "preference_pairs", spread=True),
        policy,
        reference,
        beta,
    )


def checkpoint_divergence(
    spark: SparkSession, data_dir: str, stage: str = "all", model_dir: str | None = None
) -> DataFrame:
    """Compare the full next-token distributions of each stage's initial and final checkpoints on every chat.

    Each row holds the mean and maximum KL divergence over a chat's tokens, and how often the top-1 token changed.
    """
    stages = {name: CHECKPOINTS[name] for name in choose_stages(CHECKPOINTS, stage)}
    model_names = sorted({name for pair in stages.values() for name in pair})
    models = dict(
        zip(model_names, load_models(spark, model_dir or data_dir, model_names))
    )
    chats = read_table(spark, data_dir, "chat_examples", spread=True)
    sequences = chats.select(
        "example_id", chat_ids("messages", models[model_names[0]]).alias("input_ids")
    )
    comparisons = {
        name: (models[final], models[initial])
        for name, (final, initial) in stages.items()
    }
    return sequence_divergences(sequences, comparisons).select(
        col("comparison").alias("stage"),
        "example_id",
        "n_positions",
        "n_changed",
        "mean_kl",
        "max_kl",
    )


def fit_next_token_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the ``bigram`` model on the training chats and save it as a baseline for fine-tuned models."""
    tokenizer = VocabularyTokenizer.load(spark, data_dir)
    chats = read_split(spark, data_dir, "chat_examples", "train", spread=True)
    with publish(spark, output_dir) as version_dir:
        saved_model = fit_bigrams(chats, tokenizer, "bigram").save(version_dir)
    context_window = Window.partitionBy("prev_id")
    logp = log(
        (col("weight") + 1) / (F.sum("weight").over(context_window) + tokenizer.size)
    )
    is_greedy = (
        row_number().over(context_window.orderBy(desc("weight"), "next_id")) == 1
    )
    return (
        saved_model.weights.select(
            col("context.prev1_id").alias("prev_id"), "next_id", "weight"
        )
        .filter(col("prev_id") != NO_TOKEN)
        .withColumns({"logp": logp, "is_greedy": is_greedy})
    )
