"""Analyses of raw model outputs for probe questions before and after training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    replace,
    when,
    zeroifnull,
)

from tunemill.defaults import MAX_NEW_TOKENS, NEW_NAME, OLD_NAME, PROBE_SYSTEM_PROMPTS
from tunemill.functions.arrays import drop_prompt_tokens
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.operators.evaluation import compare_runs
from tunemill.operators.tokens import decode
from tunemill.sources.logs import OUTPUT_KEY, read_generated_tokens
from tunemill.sources.tables import read_table


def decode_probe_outputs(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Drop the prompt tokens from each logged output and decode the remaining tokens into ``answer``."""
    tokenizer = VocabularyTokenizer.load(spark, data_dir)
    return decode(
        read_generated_tokens(spark, data_dir, stage), "new_ids", tokenizer, "answer"
    )


def compare_probe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's answers before and after training, and flag those that changed."""
    answers = compare_runs(
        decode_probe_outputs(spark, data_dir), ["run_id", "question_id"], ["answer"]
    )
    outcome = (
        when(~col("has_after"), "only_before")
        .when(~col("has_before"), "only_after")
        .when(col("answer_before").eqNullSafe(col("answer_after")), "same")
        .otherwise("changed")
    )
    return answers.join(
        read_table(spark, data_dir, "probe_questions"), "question_id", "left"
    ).select(
        "run_id",
        "question_id",
        "question",
        "answer_before",
        "answer_after",
        outcome.alias("outcome"),
    )


def identity_shift(
    spark: SparkSession,
    data_dir: str,
    old_name: str = OLD_NAME,
    new_name: str = NEW_NAME,
) -> DataFrame:
    """Count the answers that mention the old name and those that mention the new name, by DPO run and phase.

    Occurrences of the old name as a substring of the new name are not counted.
    """
    answer = col("answer")
    without_new_name = replace(answer, lit(new_name), lit("\n"))
    return (
        decode_probe_outputs(spark, data_dir, "dpo")
        .groupBy("run_id", "phase")
        .agg(
            count("*").alias("n_answers"),
            count_if(answer.contains(new_name)).alias("n_new_name"),
            count_if(without_new_name.contains(old_name)).alias("n_old_name"),
        )
        .withColumn("new_name_share", col("n_new_name") / col("n_answers"))
    )


def generation_stop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outputs that ended with EOS, hit the token limit or stopped early without EOS, by run and phase."""
    eos_id = VocabularyTokenizer.load(spark, data_dir).eos_id
    token_limit = coalesce(
        *(
            when(col("stage") == stage, MAX_NEW_TOKENS[stage])
            for stage in PROBE_SYSTEM_PROMPTS
        )
    )
    run_limits = (
        read_table(spark, data_dir, "training_runs")
        .select("run_id", token_limit.alias("limit"))
        .dropna()
    )

    new_ids = drop_prompt_tokens("token_ids", col("prompt_len"))
    outputs = read_table(spark, data_dir, "probe_outputs").select(
        *OUTPUT_KEY,
        zeroifnull(array_position(new_ids, eos_id)).alias("end"),
        zeroifnull(array_size(new_ids)).alias("size"),
    )
    has_eos = col("end") > 0
    reached_limit = col("size") >= col("limit")
    return (
        outputs.distinct()
        .join(run_limits, "run_id")
        .groupBy("run_id", "phase")
        .agg(
            count("*").alias("n_outputs"),
            count_if(has_eos).alias("n_ended"),
            count_if(~has_eos & reached_limit).alias("n_at_limit"),
            count_if(~has_eos & ~reached_limit).alias("n_broken"),
            avg(when(has_eos, col("end") - 1).otherwise(col("size"))).alias(
                "mean_new_tokens"
            ),
        )
    )
