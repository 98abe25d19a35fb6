"""Batch inference with saved models. Models are loaded from ``model_dir``, which defaults to ``data_dir``."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, create_map, lit

from tunemill.defaults import GROUP_SIZE, MAX_NEW_TOKENS, PROBE_SYSTEM_PROMPTS
from tunemill.functions.messages import first_role_index, messages_before
from tunemill.models.ngram import (
    NgramModel,
    iter_model_groups,
    load_models,
    model_paths,
)
from tunemill.operators import inference
from tunemill.operators.evaluation import accuracy
from tunemill.operators.prompts import prepare_math_prompts
from tunemill.operators.tables import union_all
from tunemill.slicing import short_batches
from tunemill.sources.commits import AppendTable
from tunemill.sources.storage import split_evenly, materialize, scratch_tables
from tunemill.sources.tables import find_table, read_split, read_table
from tunemill.sources.versions import get_input_id, publish, prepare_resumable_folder

REPLY_SCHEMA = "example_id bigint, model string, new_ids array<bigint>, response string, ended boolean"
RESULT_SCHEMA = "model string, ground_truth string, box string, reward double"

# Defaults for writing replies: the minimum number of commits and the maximum prompts per core in each commit.
MIN_COMMITS = 4
PROMPTS_PER_CORE_AND_COMMIT = 200_000

# Names of the saved models from before and after each training stage.
STAGE_MODELS = {"sft": ("base", "instruct"), "dpo": ("instruct", "dpo")}


def generate_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = ("base", "instruct"),
    model_dir: str | None = None,
    max_new_tokens: int = MAX_NEW_TOKENS["sft"],
    prompts_per_commit: int | None = None,
) -> DataFrame:
    """Generate each model's reply to every chat prompt with greedy decoding, committing replies incrementally.

    Rerunning with the same ``output_dir`` processes only the chats with no committed replies. An output directory
    created with different chat files, model files or ``max_new_tokens`` is rejected.
    """
    model_dir = get_input_id(spark, model_dir or data_dir)
    loaded_models = load_models(spark, model_dir, models)
    inputs = {
        "data_dir": get_input_id(spark, data_dir),
        "model_dir": model_dir,
        "models": list(models),
    }
    input_paths = [
        find_table(spark, data_dir, "chat_examples"),
        *model_paths(spark, model_dir),
    ]
    run_dir = prepare_resumable_folder(
        spark, output_dir, input_paths, **inputs, max_new_tokens=max_new_tokens
    )
    replies = AppendTable(spark, f"{run_dir}/replies", REPLY_SCHEMA)

    messages = col("messages")
    prompt = messages_before(messages, first_role_index(messages, "assistant")).alias(
        "prompt"
    )
    chats = read_table(spark, data_dir, "chat_examples", spread=True)
    pending_df = chats.select("example_id", prompt).join(
        replies.read(), "example_id", "left_anti"
    )
    eos_ids = create_map(
        *(
            lit(item)
            for model in loaded_models
            for item in (model.name, model.tokenizer.eos_id)
        )
    )
    has_eos = array_contains("new_ids", eos_ids[col("model")])
    n_batches = _n_commits(spark, pending_df.count(), prompts_per_commit)
    with scratch_tables(spark), short_batches(
        spark, len(loaded_models) * max_new_tokens
    ), ExitStack() as stack:
        for model in loaded_models:
            stack.enter_context(model)
        for batch_df in (
            split_evenly(pending_df, ["example_id"], n_batches) if n_batches else []
        ):
            batch_replies = inference.generate_per_model(
                batch_df, loaded_models, max_new_tokens
            ).select("example_id", inference.explode_replies())
            replies.append(
                batch_replies.withColumn("ended", has_eos), replies.next_commit()
            )
    return replies.read()


def _n_commits(
    spark: SparkSession, n_prompts: int, prompts_per_commit: int | None
) -> int:
    if prompts_per_commit:
        return math.ceil(n_prompts / prompts_per_commit)
    max_prompts_per_commit = (
        PROMPTS_PER_CORE_AND_COMMIT * spark.sparkContext.defaultParallelism
    )
    return max(
        math.ceil(n_prompts / max_prompts_per_commit), min(n_prompts, MIN_COMMITS)
    )


def probe_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate answers to each stage's probe questions using the models from before and after that stage.

    If ``output_dir`` is set, the rows are written there as ``results``.
    """
    model_names = sorted({name for pair in STAGE_MODELS.values() for name in pair})
    models = dict(
        zip(model_names, load_models(spark, model_dir or data_dir, model_names))
    )
    questions = read_table(spark, data_dir, "probe_questions")
    answers = union_all(
        inference.probe_model(
            questions.filter(col("stage") == stage),
            {"answer_before": models[before], "answer_after": models[after]},
            PROBE_SYSTEM_PROMPTS[stage],
            MAX_NEW_TOKENS[stage],
        )
        for stage, (before, after) in STAGE_MODELS.items()
    )
    changed = (col("answer_before") != col("answer_after")).alias("changed")
    results = answers.select(
        "question_id",
        "stage",
        "number",
        "question",
        "answer_before",
        "answer_after",
        changed,
    )
    return _finalize_results(results, models.values(), output_dir)


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Measure every saved model's accuracy on the test problems, and write the scored responses.

    The problems are read once for each group of models that fits in ``broadcast_bytes``.
    """
    prompts = prepare_math_prompts(
        read_split(spark, data_dir, "math_problems", "test", spread=True)
    )
    with publish(spark, output_dir) as version_dir:
        for models in iter_model_groups(spark, model_dir or data_dir, broadcast_bytes):
            inference.evaluate(prompts.drop("split"), models).write.parquet(
                f"{version_dir}/results", mode="append"
            )
    results = spark.read.schema(RESULT_SCHEMA).parquet(f"{version_dir}/results")
    model_names = (
        read_table(spark, model_dir or data_dir, "model_weights")
        .select("model")
        .distinct()
    )
    summary = model_names.join(accuracy(results, ["model"]), "model", "left")
    return summary.fillna(0, ["n_total", "n_correct", "n_boxed", "n_no_truth"])


def sample_rollouts(
    spark: SparkSession,
    data_dir: str,
    model: str = "instruct",
    model_dir: str | None = None,
    group_size: int = GROUP_SIZE,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample a group of completions for every training problem. Results are deterministic for a given seed.

    If ``output_dir`` is set, the rows are written there as ``results``.
    """
    policy = NgramModel.load(spark, model_dir or data_dir, model)
    prompts = prepare_math_prompts(
        read_split(spark, data_dir, "math_problems", "train", spread=True)
    )
    rollouts = inference.sample_rollouts(prompts, policy, group_size, seed)
    return _finalize_results(
        rollouts.select("example_id", "gen_idx", "new_ids", "response"),
        [policy],
        output_dir,
    )


def _finalize_results(
    results: DataFrame, models: Collection[NgramModel], output_dir: str | None
) -> DataFrame:
    """Materialize the results and release their models.

    Skipped if ``output_dir`` is unset and all models are broadcast, as there are no shards to clean up.
    """
    if output_dir is None and all(model.is_broadcast for model in models):
        return results
    with ExitStack() as stack, publish(results.sparkSession, output_dir) as version_dir:
        for model in models:
            stack.enter_context(model)
        return materialize(results, f"{version_dir}/results")
