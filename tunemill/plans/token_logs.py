"""Recompute losses and training curves from the per-token log-probabilities logged by trainers.

``token_scores`` is the largest table. Each job reads only the stage, segments and columns it needs, and
deduplicates tokens first. After that, only per-sequence or per-interval aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    when,
)

from tunemill.defaults import CLIP_RANGE, DPO_BETA, KL_WEIGHT, LOGGING_STEPS
from tunemill.functions.numbers import kl_estimate
from tunemill.operators.losses import (
    dpo_loss,
    grpo_loss,
    interval_start,
    pair_log_ratios,
    sft_loss,
    step_metrics,
)
from tunemill.operators.ordering import running_total
from tunemill.operators.rewards import group_advantage
from tunemill.operators.tables import percentiles
from tunemill.sources.logs import (
    read_loss_tokens,
    deduplicate_tokens,
    read_scored_rollouts,
)
from tunemill.sources.storage import materialize
from tunemill.sources.tables import read_table


def sft_sequence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-chat loss and perplexity for each SFT run, to identify high-loss examples."""
    tokens = read_loss_tokens(spark, data_dir, "sft", "run_id", "example_id", "segment")
    reply_loss = -avg(when(col("segment") == "reply", col("logp")))
    return sft_loss(tokens, ["run_id", "group_id", "example_id"], reply_loss=reply_loss)


def sft_step_log(
    spark: SparkSession, data_dir: str, every: int = LOGGING_STEPS
) -> DataFrame:
    """Compute token loss and cumulative token count per logging interval for each SFT run."""
    tokens = read_loss_tokens(spark, data_dir, "sft", "run_id", "step").select(
        "*", interval_start(every)
    )
    intervals = materialize(
        sft_loss(
            tokens, ["run_id", "first_step"], n_sequences=count_distinct("group_id")
        )
    )
    curve = running_total(
        intervals, col("n_tokens"), "first_step", by=["run_id"], name="tokens_so_far"
    )
    return curve.select(
        "run_id",
        "first_step",
        "n_sequences",
        "n_tokens",
        "loss",
        "perplexity",
        "tokens_so_far",
    )


def dpo_pair_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-pair implicit rewards, margin and loss for each DPO run, using that run's beta."""
    tokens = read_loss_tokens(spark, data_dir, "dpo", "run_id", "step").filter(
        col("gen_idx").isin(0, 1)
    )
    labeled_tokens = tokens.withColumn("is_chosen", col("gen_idx") == 0)
    pairs = pair_log_ratios(labeled_tokens, ["run_id", "step", "group_id"]).dropna()
    betas = read_table(spark, data_dir, "training_runs").select("run_id", "dpo_beta")
    return dpo_loss(
        pairs.join(betas, "run_id", "left"), coalesce("dpo_beta", lit(DPO_BETA))
    ).drop("dpo_beta")


def dpo_step_log(
    spark: SparkSession, data_dir: str, every: int = LOGGING_STEPS
) -> DataFrame:
    """Compute mean margin, mean loss and win rate per logging interval for each DPO run."""
    return step_metrics(
        dpo_pair_loss(spark, data_dir),
        every,
        n_pairs=count("*"),
        mean_margin=avg("margin"),
        mean_loss=avg("loss"),
        win_rate=count_if(col("margin") > 0) / count("*"),
    )


def grpo_group_loss(
    spark: SparkSession,
    data_dir: str,
    kl_weight: float = KL_WEIGHT,
    clip: float = CLIP_RANGE,
) -> DataFrame:
    """Compute the clipped, advantage-weighted loss and the KL penalty for each rollout group."""
    advantages = group_advantage(read_scored_rollouts(spark, data_dir))
    return grpo_loss(
        read_loss_tokens(spark, data_dir, "grpo"), advantages, kl_weight, clip
    )


def policy_drift(
    spark: SparkSession,
    data_dir: str,
    every: int = LOGGING_STEPS,
    clip: float = CLIP_RANGE,
) -> DataFrame:
    """Compute KL divergence from the reference model and clip fraction per logging interval for each GRPO run."""
    kl = kl_estimate(col("logp"), col("ref_logp"))
    is_clipped = ~exp(col("logp") - col("old_logp")).between(1 - clip, 1 + clip)
    return step_metrics(
        read_loss_tokens(spark, data_dir, "grpo", "run_id", "step"),
        every,
        n_tokens=count("*"),
        mean_kl=avg(kl),
        max_kl=F.max(kl),
        clip_share=avg(is_clipped.cast("int")),
    )


def log_ratio_quantiles(
    spark: SparkSession, data_dir: str, levels: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the policy-to-reference log ratio over each run's response tokens."""
    token_scores = read_table(spark, data_dir, "token_scores")
    tokens = deduplicate_tokens(
        token_scores, ["reply"], ["logp", "ref_logp"], None, "run_id"
    )
    ratios = tokens.withColumn("log_ratio", col("logp") - col("ref_logp"))
    quantiles = percentiles(ratios, "log_ratio", ["run_id"], levels)
    return quantiles.select(
        "run_id", "percentile", col("n_values").alias("n_tokens"), "log_ratio"
    )
