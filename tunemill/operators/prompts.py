"""Prompts for math problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunemill.defaults import MATH_SYSTEM_PROMPT
from tunemill.functions.answers import extract_ground_truth
from tunemill.functions.messages import build_prompt


def prepare_math_prompts(
    problems: DataFrame, system_prompt: str | None = MATH_SYSTEM_PROMPT
) -> DataFrame:
    """Replace ``question`` and ``answer`` with ``prompt`` and ``ground_truth``, keeping rows without ground truth."""
    new_columns = {
        "prompt": build_prompt(col("question"), system_prompt),
        "ground_truth": extract_ground_truth("answer"),
    }
    return problems.withColumns(new_columns).drop("question", "answer")


def ground_truths(problems: DataFrame) -> DataFrame:
    """Return ``example_id`` and ``ground_truth``, the only problem columns needed for scoring."""
    return problems.select(
        "example_id", extract_ground_truth("answer").alias("ground_truth")
    )
