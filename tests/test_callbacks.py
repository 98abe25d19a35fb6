"""Test reward function fingerprinting and the checks that block resuming with a changed function or input files."""

import os
import re
import shutil
import subprocess
import sys
import threading
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pytest

import tunemill
from tests.helpers import read_rows, write_table
from tunemill.operators.callbacks import fingerprint, load_callback
from tunemill.plans import generation

REWARD_MODULE_SOURCE = """
import re
import helpers

WORDS = {"alpha", "beta", "gamma", "delta"}
PATTERN = re.compile("a+")

def depth(n):
    return n and 1 + depth(n - 1)

def reward(completions, **_):
    return [helpers.bonus() + depth(2) + (str(one) in WORDS) + bool(PATTERN.match("a")) for one in completions]
"""


def constant_reward(value, completions, **_):
    return [value] * len(completions)


def make_reward_closure(value):
    return lambda completions, **_: [value] * len(completions)


@dataclass
class Judge:
    value: object

    def __call__(self, completions, **_):
        return [self.value] * len(completions)

    def leniently(self, completions, **_):
        return [1.0] * len(completions)


def make_callable_judge(decorator, value):
    return type("Judge", (), {"__call__": decorator(make_reward_closure(value))})()


def test_explicit_fingerprint_overrides_computed_fingerprint():
    first, second = Judge(0), Judge(1)
    first.fingerprint = second.fingerprint = "judge 1.0"
    assert fingerprint(first) == fingerprint(second) != fingerprint(Judge(0))


@pytest.mark.parametrize(
    "body",
    [
        "import judging.rules; return judging.rules.bonus()",
        "import judging.rules as own; return own.bonus()",
        "from judging import rules; return rules.bonus()",
        "from .rules import bonus; return bonus()",
        "def inner():\n        from . import rules\n        return rules.bonus()\n    return inner()",
    ],
)
def test_fingerprint_follows_function_level_imports(tmp_path, monkeypatch, body):
    def fingerprint_reward(dir_name: str, rules_source: str) -> str:
        package = tmp_path / dir_name / "judging"
        package.mkdir(parents=True)
        for name, source in {
            "__init__": "",
            "rules": rules_source,
            "rewards": f"def reward():\n    {body}",
        }.items():
            (package / f"{name}.py").write_text(source)
        monkeypatch.syspath_prepend(package.parent)
        first, second = (
            fingerprint(load_callback("judging.rewards:reward")) for _ in range(2)
        )
        for name in ("judging", "judging.rules", "judging.rewards"):
            del sys.modules[name]
        assert first == second
        return first

    rules = "POINTS = 1\ndef bonus(): return POINTS"
    assert (
        fingerprint_reward("original", rules)
        == fingerprint_reward("moved", f"UNUSED = 0\n{rules}")
        != fingerprint_reward("changed", rules.replace("1", "2"))
    )


def test_fingerprint_uses_version_of_lazily_imported_library_without_loading_it(
    monkeypatch,
):
    def reward(completions, **_):
        import numpy.f2py.crackfortran
        import only_on_executors

        return only_on_executors.judge(numpy, completions)

    monkeypatch.delitem(sys.modules, "numpy.f2py.crackfortran", raising=False)
    original = fingerprint(reward)
    assert (
        fingerprint(reward) == original and "numpy.f2py.crackfortran" not in sys.modules
    )
    monkeypatch.setattr("importlib.metadata.version", lambda distribution: "0.1")
    assert fingerprint(reward) != original


@pytest.mark.parametrize(
    "name", ["no_such_module:reward", "math:nothing", "math:pi", "missing.py:reward"]
)
def test_load_callback_rejects_missing_or_non_callable_target(name):
    with pytest.raises(ValueError, match=re.escape(name)):
        load_callback(name)


@pytest.mark.parametrize("table", ["chat_examples", "model_weights"])
def test_resume_rejects_changed_input_files(
    spark, empty_dir, awkward_dir, tmp_path, table
):
    data_dir = shutil.copytree(empty_dir, tmp_path / "tables")
    run = partial(
        generation.generate_answers, spark, str(data_dir), f"{tmp_path}/replies"
    )
    run()
    write_table(data_dir, "rollouts", [])
    run()
    write_table(
        data_dir, table, [tuple(row.values()) for row in read_rows(awkward_dir, table)]
    )
    with pytest.raises(ValueError, match="was begun with {'input_files'"):
        run()
