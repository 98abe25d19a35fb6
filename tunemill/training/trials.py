"""Hyperparameter trials: each trains on most of a stage's train split and is evaluated on the holdout."""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import asdict, dataclass, fields, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunemill.defaults import GRADIENT_ACCUMULATION_STEPS, DPO_BETA, LOGGING_STEPS
from tunemill.models.ngram import NgramModel
from tunemill.operators.batching import Schedule
from tunemill.operators.callbacks import fingerprint
from tunemill.operators.ordering import number_rows
from tunemill.operators.pairs import usable_pairs
from tunemill.operators.rewards import RewardFunction
from tunemill.sources.run_log import RunLog
from tunemill.sources.storage import (
    fingerprint_files,
    materialize,
    read_json,
    new_scratch_folder,
    write_json,
)
from tunemill.sources.tables import find_table, link_tables
from tunemill.sources.versions import publish_once
from tunemill.training.logged import (
    TrainerSettings,
    train_on_chats,
    train_on_pairs,
    train_on_prompts,
)
from tunemill.training.preference import DPO_LEARNING_RATE
from tunemill.training.reinforcement import GRPO_LEARNING_RATE
from tunemill.training.stages import STAGES, StageRun
from tunemill.training.supervised import SFT_LEARNING_RATE

LEARNING_RATES = {
    "sft": SFT_LEARNING_RATE,
    "dpo": DPO_LEARNING_RATE,
    "grpo": GRPO_LEARNING_RATE,
}

# Hold out every Nth training example for validation.
HOLD_OUT_EVERY = 5

# Stores a completed trial's hyperparameters and scores alongside its model and logs.
TRIAL_FILE = "trial.json"


@dataclass(frozen=True)
class Trial:
    """A named hyperparameter configuration. If ``learning_rate`` is None, each stage uses its default."""

    name: str
    learning_rate: float | None = None
    beta: float = DPO_BETA
    epochs: int = 1
    batch_size: int = 1
    accumulation: int = GRADIENT_ACCUMULATION_STEPS
    logging_steps: int = LOGGING_STEPS
    updates: int = 2

    def __post_init__(self):
        if (
            not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name, re.ASCII)
            or self.beta <= 0
        ):
            raise ValueError(f"{self} needs a plain name and a positive beta")
        self.for_stage("sft")

    @classmethod
    def parse(cls, spec: str) -> Trial:
        """Parse a trial spec of the form ``name`` or ``name:setting=value,setting=value``."""
        name, _, raw_settings = spec.partition(":")
        field_types = {
            field.name: int if field.type == "int" else float
            for field in fields(cls)[1:]
        }
        settings = dict(
            item.partition("=")[::2] for item in raw_settings.split(",") if item
        )
        if unknown := settings.keys() - field_types.keys():
            raise ValueError(
                f"trial {name!r} has unknown settings {sorted(unknown)}; choose from {list(field_types)}"
            )
        return cls(
            name,
            **{
                setting: field_types[setting](value)
                for setting, value in settings.items()
            },
        )

    def for_stage(self, stage: str) -> TrainerSettings:
        learning_rate = (
            LEARNING_RATES[stage] if self.learning_rate is None else self.learning_rate
        )
        schedule = Schedule(self.batch_size, self.accumulation, self.epochs)
        return TrainerSettings(
            learning_rate, schedule, self.logging_steps, self.updates
        )


class StageTrials:
    """Runs trials for one stage from a shared initial model stored at ``model_paths``.

    Each trial's folder name includes a hash of everything its result depends on. Completed trials are therefore
    reused after a restart, but only if the hyperparameters, reward function and input files are unchanged.
    """

    def __init__(
        self,
        run: StageRun,
        start: NgramModel,
        model_paths: list[str],
        folder: str,
        reward_fn: RewardFunction | None = None,
        seed: int = 0,
    ):
        self.run = run
        self.start = start
        self.folder = folder
        self.reward_fn = reward_fn
        self.seed = seed
        input_paths = [
            find_table(run.spark, run.data_dir, STAGES[run.name].table),
            *model_paths,
        ]
        self._inputs = {
            "stage": run.name,
            "model": start.name,
            "input_files": fingerprint_files(run.spark, input_paths),
        }
        if run.name == "grpo":
            self._inputs |= {"reward": fingerprint(reward_fn), "seed": seed}
        self._examples_path = new_scratch_folder(run.spark, "table")

    def result(self, trial: Trial) -> dict:
        """Run the trial unless already completed. Return its ``TRIAL_FILE`` contents plus its ``version`` folder."""
        trial = replace(
            trial, learning_rate=trial.for_stage(self.run.name).learning_rate
        )
        digest = hashlib.sha256(
            json.dumps(self._inputs | asdict(trial), sort_keys=True).encode()
        ).hexdigest()
        version_dir = publish_once(
            self.run.spark,
            f"{self.folder}/{trial.name}-{digest[:16]}",
            partial(self._train, trial),
        )
        return read_json(self.run.spark, f"{version_dir}/{TRIAL_FILE}") | {
            "version": version_dir
        }

    @cached_property
    def _examples(self) -> tuple[DataFrame, DataFrame]:
        """The stage's training examples, split into train and holdout DataFrames."""
        examples_df = self.run.examples("train", spread=False)
        numbered_df = number_rows(
            usable_pairs(examples_df) if self.run.name == "dpo" else examples_df,
            start=1,
        )
        materialized_df = materialize(numbered_df, self._examples_path)
        is_holdout = col("position") % HOLD_OUT_EVERY == 0
        return materialized_df.filter(~is_holdout).drop(
            "position"
        ), materialized_df.filter(is_holdout).drop("position")

    def _train(self, trial: Trial, version_dir: str) -> None:
        spark, stage, (train_df, holdout_df) = (
            self.run.spark,
            self.run.name,
            self._examples,
        )
        trainers = {
            "sft": train_on_chats,
            "dpo": partial(train_on_pairs, beta=trial.beta),
            "grpo": partial(train_on_prompts, reward_fn=self.reward_fn, seed=self.seed),
        }
        settings = trial.for_stage(stage)
        log = RunLog(spark, version_dir, 1, stage)
        n_examples = train_df.count()
        link_tables(spark, version_dir, self.run.data_dir, STAGES[stage].table)
        with trainers[stage](self.start, train_df, n_examples, settings, log).save(
            version_dir
        ) as trained_model:
            score_before, score_after = self.run.measure(
                self.start, trained_model, holdout_df
            )
        beta = trial.beta if stage == "dpo" else None
        log.finish(
            model=self.start.name, num_training_samples=n_examples, dpo_beta=beta
        )
        n_steps = trial.epochs * settings.schedule.steps_per_epoch(n_examples)
        metrics = {
            "n_examples": n_examples,
            "n_steps": n_steps,
            "score_before": score_before,
            "score_after": score_after,
        }
        write_json(
            spark, f"{version_dir}/{TRIAL_FILE}", self._inputs | asdict(trial) | metrics
        )
