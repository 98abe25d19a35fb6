"""SFT, DPO and GRPO losses and training curves, aggregated from one-row-per-token log-probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tunemill.defaults import CLIP_RANGE, DPO_BETA, KL_WEIGHT, LOGGING_STEPS
from tunemill.functions.numbers import kl_estimate, preference_loss


def sft_loss(
    tokens: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return ``n_tokens``, ``sum_logp``, ``loss`` and ``perplexity``, plus any aggregates in ``extra_aggs``."""
    loss = -avg("logp")
    return tokens.groupBy(*group_cols).agg(
        count("logp").alias("n_tokens"),
        F.sum("logp").alias("sum_logp"),
        loss.alias("loss"),
        exp(loss).alias("perplexity"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )


def pair_log_ratios(tokens: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``logp - ref_logp`` for each side of a pair, split by ``is_chosen``. A side with no tokens is null."""
    log_ratio = col("logp") - col("ref_logp")
    is_chosen = col("is_chosen")
    return tokens.groupBy(*group_cols).agg(
        F.sum(when(is_chosen, log_ratio)).alias("chosen_log_ratio"),
        F.sum(when(~is_chosen, log_ratio)).alias("rejected_log_ratio"),
    )


def dpo_loss(pairs: DataFrame, beta: Column | float = DPO_BETA) -> DataFrame:
    """Compute implicit rewards, ``margin`` and ``loss`` from ``pair_log_ratios`` (Rafailov et al. 2023)."""
    return (
        pairs.withColumn("chosen_reward", zeroifnull("chosen_log_ratio") * beta)
        .withColumn("rejected_reward", zeroifnull("rejected_log_ratio") * beta)
        .withColumn("margin", col("chosen_reward") - col("rejected_reward"))
        .withColumn("loss", preference_loss(col("margin")))
        .drop("chosen_log_ratio", "rejected_log_ratio")
    )


def grpo_loss(
    tokens: DataFrame,
    advantages: DataFrame,
    beta: float = KL_WEIGHT,
    clip_range: float = CLIP_RANGE,
) -> DataFrame:
    """Return each group's clipped, advantage-weighted ``loss`` and KL divergence ``kl`` (Shao et al. 2024).

    Both are averaged over a completion's tokens, then over the group. Clipping caps the probability ratio
    when the advantage is positive and floors it otherwise, so tokens are pre-aggregated into those two means
    and only one row per completion is joined.
    """
    ratio = exp(col("logp") - col("old_logp"))
    completions = tokens.groupBy("group_id", "gen_idx").agg(
        avg(kl_estimate(col("logp"), col("ref_logp"))).alias("kl"),
        avg(least(ratio, lit(1 + clip_range))).alias("capped"),
        avg(greatest(ratio, lit(1 - clip_range))).alias("floored"),
    )
    advantage = col("scaled_advantage")
    objective = advantage * when(advantage >= 0, col("capped")).otherwise(
        col("floored")
    )
    return (
        completions.join(
            advantages.select("group_id", "gen_idx", advantage), ["group_id", "gen_idx"]
        )
        .groupBy("group_id")
        .agg(
            count("*").alias("n_completions"),
            avg("kl").alias("kl"),
            avg(beta * col("kl") - objective).alias("loss"),
        )
    )


def interval_start(logging_steps: int = LOGGING_STEPS) -> Column:
    """Return ``first_step``, the first optimizer step of the logging interval containing the row's ``step``."""
    return (col("step") - pmod("step", lit(logging_steps))).alias("first_step")


def step_metrics(
    df: DataFrame, logging_steps: int = LOGGING_STEPS, **metrics: Column
) -> DataFrame:
    """Aggregate the named ``metrics`` per ``run_id`` and interval of ``logging_steps`` steps."""
    agg_exprs = (expr.alias(name) for name, expr in metrics.items())
    return df.groupBy("run_id", interval_start(logging_steps)).agg(*agg_exprs)
