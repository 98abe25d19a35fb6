"""Build JSON reports from the logs of external training runs.

Each job writes a ``reports`` directory with one subdirectory per run and returns the entries read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, when

from tunemill.defaults import DPO_BETA, PHASES
from tunemill.functions.text import iso_timestamp
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.operators.ordering import number_rows
from tunemill.operators.tokens import decode
from tunemill.sources.logs import read_generated_tokens, read_scored_responses
from tunemill.sources.reports import read_run_report, write_run_report
from tunemill.sources.storage import materialize, scratch_tables
from tunemill.sources.tables import read_table
from tunemill.sources.versions import publish


def sft_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each SFT run's probe answers before and after training."""
    return _build_report(
        _probe_entries(spark, data_dir, "sft"),
        _read_runs(spark, data_dir, "sft"),
        "sft",
        output_dir,
    )


def dpo_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each DPO run's beta and its probe answers before and after training."""
    runs = _read_runs(spark, data_dir, "dpo").withColumn(
        "dpo_beta", coalesce("dpo_beta", lit(DPO_BETA))
    )
    return _build_report(
        _probe_entries(spark, data_dir, "dpo"), runs, "dpo", output_dir
    )


def grpo_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each GRPO run's evaluation responses and accuracy before and after training."""
    runs = _read_runs(spark, data_dir, "grpo")
    phase = col("phase")
    responses = (
        read_scored_responses(spark, data_dir, "question")
        .filter(phase.isin(*PHASES))
        .drop("clues")
    )
    with scratch_tables(spark):
        scored = materialize(responses.join(runs, "run_id", "left_semi"))
        entries = number_rows(scored, by=["run_id", "phase"], start=1)
        accuracies = scored.groupBy("run_id").agg(
            *(
                avg(when(phase == name, col("reward"))).alias(f"accuracy_{name}_grpo")
                for name in PHASES
            )
        )
        report = _build_report(
            entries, runs.join(accuracies, "run_id", "left"), "grpo", output_dir
        )
    accuracy = coalesce(
        *(when(phase == name, col(f"accuracy_{name}_grpo")) for name in PHASES)
    )
    return report.select(
        *("run_id", "phase", "position", "question", "response", "ground_truth"),
        accuracy.alias("accuracy"),
        *("model", "timestamp_text", "num_training_samples", "num_eval_samples"),
    )


def _read_runs(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    runs = read_table(spark, data_dir, "training_runs").filter(col("stage") == stage)
    return runs.withColumn("timestamp", iso_timestamp(col("finished_at")))


def _probe_entries(spark: SparkSession, data_dir: str, stage: str) -> DataFrame:
    outputs = read_generated_tokens(spark, data_dir, stage).filter(
        col("phase").isin(*PHASES)
    )
    questions = read_table(spark, data_dir, "probe_questions").select(
        "question_id", "question"
    )
    entries = number_rows(
        outputs.join(questions, "question_id"),
        "question_id",
        ["run_id", "phase"],
        start=1,
    )
    return decode(
        entries, "new_ids", VocabularyTokenizer.load(spark, data_dir), "answer"
    )


def _build_report(
    entries: DataFrame, runs: DataFrame, stage: str, output_dir: str | None
) -> DataFrame:
    spark = entries.sparkSession
    with publish(spark, output_dir) as version_dir:
        write_run_report(entries, runs, stage, f"{version_dir}/reports")
    return read_run_report(spark, f"{version_dir}/reports", stage).withColumnRenamed(
        "timestamp", "timestamp_text"
    )
