"""Streaming jobs that update evaluation accuracy and generate answers to probe questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, zeroifnull

from tunemill.defaults import MAX_NEW_TOKENS
from tunemill.functions.answers import extract_boxed_or_null
from tunemill.functions.messages import build_prompt
from tunemill.models.ngram import NgramModel, model_paths
from tunemill.operators.inference import generate
from tunemill.operators.rewards import score_completions
from tunemill.operators.tables import keep_latest
from tunemill.sources.commits import AppendTable
from tunemill.sources.logs import RESPONSE_KEY
from tunemill.sources.storage import cached
from tunemill.sources.versions import get_input_id
from tunemill.streaming.runner import StreamJob

ATTEMPT_SCHEMA = (
    "run_id bigint, phase string, example_id bigint, response_id bigint, reward double"
)
SUMMARY_SCHEMA = "run_id bigint, phase string, n_total bigint, n_correct bigint"
ANSWER_SCHEMA = "question_id bigint, answer string, n_new_tokens int"


def stream_eval_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update accuracy per run and phase. A retry replaces the previous attempt in the counts."""
    job = StreamJob(
        spark, data_dir, output_dir, files_per_batch, poll_seconds, job="eval_accuracy"
    )
    attempts = job.keyed_table("attempts", ATTEMPT_SCHEMA, RESPONSE_KEY)
    summary = job.keyed_table("summary", SUMMARY_SCHEMA, ["run_id", "phase"])

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        latest = keep_latest(responses, RESPONSE_KEY, "response_id")
        scored = score_completions(
            latest, ground_truths.read(matching=responses)
        ).select(attempts.columns)
        with cached(
            attempts.newer_rows(scored, "response_id", before=batch_id)
        ) as updates:
            attempts.upsert(updates, batch_id)
            deltas = {
                "n_total": col("replaced").isNull().cast("int"),
                "n_correct": (col("reward") - zeroifnull("replaced.reward")).cast(
                    "int"
                ),
            }
            summary.add(updates.withColumns(deltas), batch_id)

    response_stream = job.read("eval_responses").select(
        *RESPONSE_KEY, "response_id", extract_boxed_or_null("response").alias("box")
    )
    with job.truths() as ground_truths:
        job.for_each_batch(response_stream, write_batch)
    return summary.read().withColumn("accuracy", col("n_correct") / col("n_total"))


def stream_generate_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    model: str = "instruct",
    model_dir: str | None = None,
    max_new_tokens: int = MAX_NEW_TOKENS["dpo"],
) -> DataFrame:
    """Generate answers to incoming probe questions and write each answer exactly once."""
    model_dir = get_input_id(spark, model_dir or data_dir)
    settings = {
        "job": "generate_answers",
        "model": model,
        "model_dir": model_dir,
        "max_new_tokens": max_new_tokens,
    }
    paths = model_paths(spark, model_dir)
    job = StreamJob(
        spark, data_dir, output_dir, files_per_batch, poll_seconds, paths, **settings
    )
    answers = AppendTable(spark, f"{job.folder}/answers", ANSWER_SCHEMA)
    ngram_model = NgramModel.load(spark, model_dir, model)

    def write_batch(prompts: DataFrame, batch_id: int) -> None:
        responses = generate(prompts, ngram_model, max_new_tokens).select(
            "question_id",
            col("response").alias("answer"),
            array_size("new_ids").alias("n_new_tokens"),
        )
        answers.append(responses, batch_id)

    prompt = build_prompt(col("question"), col("system_prompt")).alias("prompt")
    prompt_stream = job.read("probe_questions").select("question_id", prompt)
    with ngram_model:
        job.for_each_batch(
            prompt_stream.repartition(
                spark.sparkContext.defaultParallelism, "question_id"
            ),
            write_batch,
        )
    return answers.read()
