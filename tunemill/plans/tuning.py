"""Hyperparameter tuning for each training stage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tunemill.models.ngram import NgramModel, model_paths
from tunemill.operators.rewards import RewardFunction
from tunemill.operators.tables import choose_stages, union_all
from tunemill.sources.storage import scratch_tables, new_work_path, write_json
from tunemill.sources.tables import link_tables
from tunemill.sources.versions import get_input_id, publish
from tunemill.training.reporting import report_probes, report_responses
from tunemill.training.stages import STAGES, StageRun
from tunemill.training.trials import TRIAL_FILE, StageTrials, Trial

_SUMMARY_SCHEMA = "stage string, name string, n_examples bigint, n_steps bigint, score_before double, score_after double"


def tune_trainer_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: Sequence[str] = ("default", "long:batch_size=4,epochs=3,updates=3"),
    reward_fn: RewardFunction | None = None,
    stage: str = "all",
    sft_model: str = "base",
    model: str = "instruct",
    model_dir: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run hyperparameter trials for each stage, compare them on a validation set, and report on the best model.

    A trial has the format ``name:setting=value,...``, with any of ``learning_rate``, ``beta``, ``epochs``,
    ``batch_size``, ``accumulation``, ``logging_steps`` and ``updates``. Every fifth training example is held out for
    validation. The metrics are mean token loss (SFT), mean pair loss at the default beta (DPO), and mean exact-match
    reward (GRPO). Ties go to the earlier trial. Test examples are used only in reports.

    Each trial's model, settings and logs are cached under ``trials/<stage>`` and reused as long as its settings, the
    reward function and the input files are unchanged. The best model, its report and its logs are published to the
    ``<stage>`` folder, which can serve as another job's ``model_dir`` or ``data_dir``.
    """
    parsed_trials = list(map(Trial.parse, trials))
    stages = choose_stages(STAGES, stage)
    if not parsed_trials or len({trial.name for trial in parsed_trials}) < len(
        parsed_trials
    ):
        raise ValueError("name at least one trial, and each only once")
    folder = output_dir or new_work_path(spark, "output")
    model_dir = get_input_id(spark, model_dir or data_dir)
    summaries = []
    for stage_name in stages:
        run = StageRun(spark, data_dir, stage_name)
        model_name = sft_model if stage_name == "sft" else model
        with scratch_tables(spark), NgramModel.load(
            spark, model_dir, model_name
        ) as initial_model:
            stage_trials = StageTrials(
                run,
                initial_model,
                model_paths(spark, model_dir),
                f"{folder}/trials/{stage_name}",
                reward_fn,
                seed,
            )
            results = [stage_trials.result(trial) for trial in parsed_trials]
            best_result = min(results, key=_trial_sort_key)
            _publish_best(run, initial_model, best_result, f"{folder}/{stage_name}")
        result_paths = [f"{result['version']}/{TRIAL_FILE}" for result in results]
        summary = (
            spark.read.schema(_SUMMARY_SCHEMA)
            .json(result_paths, multiLine=True)
            .withColumnRenamed("name", "trial")
        )
        summaries.append(
            summary.withColumn("is_best", col("trial") == best_result["name"])
        )
    return union_all(summaries)


def _trial_sort_key(result: dict) -> float:
    score = result["score_after"]
    return math.inf if score is None else -score if result["stage"] == "grpo" else score


def _publish_best(
    run: StageRun, initial_model: NgramModel, best_result: dict, folder: str
) -> None:
    header = {
        "model": initial_model.name,
        "num_training_samples": best_result["n_examples"],
        "dpo_beta": best_result["beta"],
    }
    report_fn, log_table = (
        (report_responses, "rollouts")
        if run.name == "grpo"
        else (report_probes, "token_scores")
    )
    with publish(run.spark, folder) as version, initial_model.sibling(
        best_result["version"], run.name
    ).save(version) as trained_model:
        report_fn(run, initial_model, trained_model, header, version)
        link_tables(
            run.spark,
            version,
            best_result["version"],
            log_table,
            "training_runs",
            STAGES[run.name].table,
        )
        write_json(run.spark, f"{version}/{TRIAL_FILE}", best_result)
