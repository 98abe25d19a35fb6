"""Analyses of RL runs' responses to test problems before and after training.

If a problem was retried, only the attempt with the highest ``response_id`` is used.
Responses to problems that no longer exist are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tunemill.defaults import RESPONSE_PREVIEW_WIDTH
from tunemill.functions.answers import classify_failure, solution_lines
from tunemill.functions.text import ellipsize
from tunemill.operators.evaluation import (
    accuracy,
    compare_runs,
    paired_outcomes,
    with_gain_interval,
)
from tunemill.sources.commits import KeyedTable
from tunemill.sources.logs import RESPONSE_KEY, read_scored_responses
from tunemill.sources.tables import read_table


def merge_eval_responses(batch_df: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a batch of attempts into the table of latest responses at ``table_dir``, and return that table.

    Batches may arrive out of order and more than once.
    """
    updates = batch_df.select(*RESPONSE_KEY, "response_id", "response", "generated_at")
    table = KeyedTable(
        batch_df.sparkSession, table_dir, updates.schema.toDDL(), RESPONSE_KEY
    )
    table.merge(updates, revision="response_id")
    return table.read()


def eval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's test accuracy and use of the boxed answer format, before and after training."""
    return accuracy(read_scored_responses(spark, data_dir), ["run_id", "phase"])


def eval_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a truncated preview of each evaluated response with its question, ground truth and reward."""
    scored_df = read_scored_responses(
        spark, data_dir, ellipsize("question").alias("question_preview")
    )
    response_preview = ellipsize("response", RESPONSE_PREVIEW_WIDTH).alias(
        "response_preview"
    )
    return scored_df.select(
        *RESPONSE_KEY, "question_preview", response_preview, "ground_truth", "reward"
    )


def accuracy_by_solution_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy by reference solution line count, to show whether training helps on long problems."""
    scored_df = read_scored_responses(
        spark, data_dir, solution_lines("answer").alias("solution_lines")
    )
    return accuracy(scored_df, ["run_id", "phase", "solution_lines"]).drop(
        "n_boxed", "n_no_truth"
    )


def answer_failure_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's responses by success or failure category, before and after training."""
    kind = classify_failure(col("clues"), col("ground_truth")).alias("kind")
    phase_total = F.sum("n_responses").over(Window.partitionBy("run_id", "phase"))
    return (
        read_scored_responses(spark, data_dir)
        .groupBy("run_id", "phase", kind)
        .agg(count("*").alias("n_responses"))
        .withColumn("share", col("n_responses") / phase_total)
    )


def compare_eval_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each problem's responses before and after training, and compute the reward delta."""
    comparison = compare_runs(
        read_scored_responses(spark, data_dir),
        ["run_id", "example_id"],
        ["response", "reward"],
    )
    return comparison.select(
        "run_id",
        "example_id",
        "response_before",
        "response_after",
        "reward_before",
        "reward_after",
        (col("reward_after") - col("reward_before")).alias("reward_delta"),
        (~col("response_before").eqNullSafe(col("response_after"))).alias("changed"),
    )


def eval_gain_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by accuracy gain on problems answered in both phases.

    Responses are aggregated first, so the unpartitioned ranking window processes only one row per run.
    """
    outcomes = _outcomes_by_run(spark, data_dir)
    models = read_table(spark, data_dir, "training_runs").select("run_id", "model")
    rank = F.rank().over(Window.orderBy(desc("gain"))).alias("gain_rank")
    return outcomes.join(models, "run_id", "left").select(
        "run_id", "model", *outcomes.columns[1:], rank
    )


def accuracy_gain_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Bootstrap a confidence interval for each run's accuracy gain, to separate improvement from test-set noise."""
    intervals = with_gain_interval(_outcomes_by_run(spark, data_dir), confidence)
    return intervals.select("run_id", "n_paired", "gain", "gain_low", "gain_high")


def _outcomes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    comparison = compare_runs(
        read_scored_responses(spark, data_dir), ["run_id", "example_id"], ["reward"]
    )
    return paired_outcomes(comparison, ["run_id"])
