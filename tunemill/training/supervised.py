"""Supervised training of n-gram models by counting tokens in a single pass over the chats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    rint,
    when,
)

from tunemill.functions.arrays import drop_first
from tunemill.functions.templates import render_chat
from tunemill.models.ngram import NgramModel, outer_join_entries
from tunemill.models.ngram_layout import ENTRY_KEYS, build_context
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.models.windows import NO_TOKEN
from tunemill.operators.inference import chat_ids

# Weight of one observed token relative to its context's prior distribution, which has a total weight of 1.
SFT_LEARNING_RATE = 1 / 3

# Minimum number of next-token observations required to add a token as a new context.
MIN_SUPPORT = 10


def fit_bigrams(
    chats: DataFrame, tokenizer: VocabularyTokenizer, name: str
) -> NgramModel:
    """Fit a model whose weights are the bigram counts within chats.

    The empty context is the fallback for tokens with no observed successor, and predicts EOS.
    """
    counts = (
        chats.select(tokenizer.encode(render_chat("messages")).alias("prev_id"))
        .select(
            inline(
                arrays_zip("prev_id", drop_first("prev_id", lit(1)).alias("next_id"))
            )
        )
        .filter(isnotnull("next_id"))
        .groupBy("prev_id", "next_id")
        .agg(count("*").alias("weight"))
    )
    fallback = tokenizer.table.filter(col("token_id") == tokenizer.eos_id)
    weights = counts.select(
        build_context(col("prev_id")).alias("context"), "next_id", "weight"
    )
    return NgramModel(
        name,
        weights.union(fallback.select(build_context(), "token_id", lit(1))),
        tokenizer,
    )


def fine_tune(
    model: NgramModel,
    chats: DataFrame,
    name: str,
    learning_rate: float = SFT_LEARNING_RATE,
) -> NgramModel:
    """Return ``model`` fine-tuned on all tokens of the rendered chats."""
    sequences = chats.select(chat_ids("messages", model).alias("input_ids"))
    return blend_token_counts(
        model,
        with_candidate_contexts(model).uses(sequences, first_pos=0),
        name,
        learning_rate,
    )


def with_candidate_contexts(model: NgramModel) -> NgramModel:
    """Return ``model`` with every vocabulary token added as a candidate context for counting.

    No other contexts are ever added, so model size is bounded regardless of corpus size.
    """
    candidates = model.tokenizer.table.select(
        build_context(col("token_id")), lit(NO_TOKEN), lit(1)
    )
    return model.with_weights(model.name, model.weights.union(candidates))


def attribute_usage_counts(model: NgramModel, usage_counts: DataFrame) -> DataFrame:
    """Return each entry's prior ``weight`` and ``n_uses``, given counts computed using ``with_candidate_contexts``.

    Candidates below ``MIN_SUPPORT`` are dropped and their counts reassigned to the empty context they back off to.
    This adds fewer than ``MIN_SUPPORT`` observations per vocabulary token, so partitioning by context has bounded skew.
    """
    context_window = Window.partitionBy("context")
    keep_context = (F.sum("weight").over(context_window) > 0) | (
        F.sum("n_uses").over(context_window) >= MIN_SUPPORT
    )
    joined_df = outer_join_entries(
        model.weights, usage_counts.select(*ENTRY_KEYS, "n_uses")
    )
    reassigned_df = joined_df.withColumn(
        "context", when(keep_context, col("context")).otherwise(build_context())
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("weight", "n_uses"))
    return reassigned_df.repartition("context").groupBy(ENTRY_KEYS).agg(*sum_exprs)


def blend_token_counts(
    model: NgramModel,
    usage_counts: DataFrame,
    name: str,
    learning_rate: float = SFT_LEARNING_RATE,
) -> NgramModel:
    """Return ``model`` with ``usage_counts`` blended into its weights. Every observed token gets an entry.

    In each context, the prior distribution counts as ``1 / learning_rate`` observations. The smoothing mass is
    the number of distinct tokens new to that context, plus one (Witten and Bell 1991), so a weight is at most
    roughly its count times the vocabulary size. Unobserved contexts keep their weights.
    """
    if learning_rate <= 0:
        raise ValueError("the learning rate must be positive")
    context_window = Window.partitionBy("context")
    vocab_size = model.tokenizer.size
    prior_scale = (
        1 / learning_rate / (F.sum("weight").over(context_window) + vocab_size)
    )
    smoothing = (
        prior_scale
        + (count_if(col("weight") == 0).over(context_window) + 1) / vocab_size
    )
    new_weight = greatest(
        rint((col("n_uses") + prior_scale * col("weight")) / smoothing), lit(1)
    ).cast("bigint")
    weight = when(F.sum("n_uses").over(context_window) > 0, new_weight).otherwise(
        col("weight")
    )
    return model.with_weights(
        name, attribute_usage_counts(model, usage_counts).withColumn("weight", weight)
    )
