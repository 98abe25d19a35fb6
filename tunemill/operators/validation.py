"""Data quality checks for examples missing a message or text required for training.

Each function returns one row per example and issue: ``example_id``, ``issue`` and ``split``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from tunemill.functions.answers import GROUND_TRUTH_PATTERN
from tunemill.functions.messages import first_message_content


def chat_issues(chats: DataFrame) -> DataFrame:
    return _find_issues(
        chats,
        no_user=first_message_content("messages", "user").isNull(),
        no_assistant=first_message_content("messages", "assistant").isNull(),
    )


def pair_issues(pairs: DataFrame) -> DataFrame:
    return _find_issues(
        pairs,
        no_chosen_reply=first_message_content("chosen", "assistant").isNull(),
        no_rejected_reply=first_message_content("rejected", "assistant").isNull(),
        equal_sides=col("chosen") == col("rejected"),
    )


def problem_issues(problems: DataFrame) -> DataFrame:
    return _find_issues(
        problems,
        no_question=col("question").isNull(),
        no_answer=col("answer").isNull(),
        no_ground_truth=~col("answer").rlike(GROUND_TRUTH_PATTERN),
    )


def _find_issues(examples: DataFrame, **checks: Column) -> DataFrame:
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return examples.select("example_id", explode(issues).alias("issue"), "split")
