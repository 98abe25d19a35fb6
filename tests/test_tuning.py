"""Tests for hyperparameter tuning trials: training data, scoring and reuse of completed trials."""

import json
import math
import shutil

import pytest

from tests import brute_force as brute
from tests.helpers import (
    collect_rows,
    stopped_before_publishing,
    read_rows,
    write_table,
)
from tunemill.plans.tuning import tune_trainer_settings
from tunemill.training.trials import Trial


def get_completed_trial_dirs(output_dir) -> set:
    return {marker.parent for marker in output_dir.glob("trials/*/*/*/_COMPLETE")}


def test_reuses_only_completed_identical_trials_and_does_not_train_on_holdout(
    spark, awkward_dir, tmp_path
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "tables")
    output_dir = tmp_path / "tuned"

    def run_trials(*trials):
        return collect_rows(
            tune_trainer_settings(
                spark, str(data_dir), str(output_dir), trials, stage="sft"
            )
        )

    with stopped_before_publishing("/b-"):
        run_trials("a:updates=1", "b:updates=1")
    (first_trial_dir,) = get_completed_trial_dirs(output_dir)
    rows = run_trials("a:updates=1", "b:updates=1")
    assert len(get_completed_trial_dirs(output_dir)) == 2 and {
        row["trial"]: row["is_best"] for row in rows
    } == {"a": True, "b": False}

    chats = [
        tuple(row.values())
        for row in read_rows(awkward_dir, "chat_examples", split="train")
    ]
    write_table(
        data_dir,
        "chat_examples",
        [(*chat[:2], None) if i % 5 == 4 else chat for i, chat in enumerate(chats)],
    )
    previous_dirs, (row,) = get_completed_trial_dirs(output_dir), run_trials(
        "a:updates=1"
    )
    (rerun_trial_dir,) = get_completed_trial_dirs(output_dir) - previous_dirs
    assert (
        brute.Model(rerun_trial_dir, "sft").followers
        == brute.Model(first_trial_dir, "sft").followers
    )
    assert (row["score_before"], row["score_after"], row["is_best"]) == (
        None,
        None,
        True,
    )


def test_parses_and_validates_trial_specs():
    assert Trial.parse("slow:learning_rate=1e-2,epochs=2") == Trial(
        "slow", learning_rate=0.01, epochs=2
    )
    for invalid_spec in (
        "a:epochs=0",
        "a:epoch=2",
        "a:epochs=1.5",
        "a:beta",
        "../a",
        "",
    ):
        with pytest.raises(ValueError):
            Trial.parse(invalid_spec)
