"""Answer extraction from worked solutions and model responses, and the exact-match reward.

Answers are intentionally compared as strings: ``72``, `` 72`` and ``72.0`` are three different answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    exists,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    try_element_at,
    when,
)

from tunemill.functions.text import WHITE_SPACE_CLASS, strip

# Patterns for the final answer of a worked solution and for a boxed answer in a response.
GROUND_TRUTH_PATTERN = rf"####{WHITE_SPACE_CLASS}*(-?\p{{Nd}}+)"
BOX_PATTERN = r"\\boxed\{([^}\n]*)\}"


def extract_ground_truth(answer: Column | str) -> Column:
    """Extract the first integer that follows a ``####`` marker, or null. ``#### 1,234`` yields ``1``."""
    return get(regexp_extract_all(answer, lit(GROUND_TRUTH_PATTERN)), 0)


def extract_all_boxed(response: Column | str) -> Column:
    """Extract all boxed answers, left to right. Nested braces and multiline answers are not supported."""
    return regexp_extract_all(response, lit(BOX_PATTERN))


def extract_boxed_or_null(response: Column | str) -> Column:
    """Extract the first boxed answer, or null if there is none."""
    return get(extract_all_boxed(response), 0)


def extract_boxed(response: Column | str) -> Column:
    """Extract the first boxed answer, or an empty string if there is none."""
    return coalesce(extract_boxed_or_null(response), lit(""))


def box_reward(boxed_answer: Column, ground_truth: Column) -> Column:
    """Return 1.0 if the boxed answer (treated as empty when null) equals the ground truth, else 0.0. Never null."""
    return when(coalesce(boxed_answer, lit("")) == ground_truth, 1.0).otherwise(0.0)


def exact_match_reward(response: Column | str, ground_truth: Column) -> Column:
    """Return 1.0 if the response's first boxed answer equals the ground truth, else 0.0. Never null."""
    return box_reward(extract_boxed_or_null(response), ground_truth)


def extract_answer_features(response: Column) -> Column:
    """Extract a struct with only the response features that ``classify_failure`` needs."""
    numbers = regexp_extract_all(response, lit("(-?[0-9]+)"))
    return struct(
        (response.isNull() | (response == "")).alias("is_empty"),
        extract_all_boxed(response).alias("boxes"),
        try_element_at(numbers, lit(-1)).alias("last_number"),
    )


def classify_failure(features: Column, ground_truth: Column) -> Column:
    """Classify why a response was or was not rewarded, distinguishing formatting errors from arithmetic errors."""
    boxed_answers = features["boxes"]
    return (
        when(ground_truth.isNull(), "no_truth")
        .when(features["is_empty"], "no_response")
        .when(get(boxed_answers, 0) == ground_truth, "correct")
        .when(
            exists(boxed_answers, lambda answer: strip(answer) == ground_truth),
            "box_format",
        )
        .when(array_size(boxed_answers) > 0, "wrong_box")
        .when(features["last_number"] == ground_truth, "unboxed_right")
        .otherwise("unboxed_wrong")
    )


def classify_ground_truth(answer: Column | str) -> Column:
    """Label a solution's ground truth as ``plain``, or with the reason a correct response might not match it."""
    ground_truth = extract_ground_truth(answer)
    truncated_suffix = regexp_extract(
        answer, GROUND_TRUTH_PATTERN + r"([,./]\p{Nd})?", 2
    )
    candidates = array_distinct(regexp_extract_all(answer, lit(GROUND_TRUTH_PATTERN)))
    return (
        when(ground_truth.isNull(), "missing")
        .when(truncated_suffix != "", "cut")
        .when(array_size(candidates) > 1, "conflicting")
        .when(~ground_truth.rlike("^-?(0|[1-9][0-9]*)$"), "odd_digits")
        .otherwise("plain")
    )


def solution_lines(answer: Column | str) -> Column:
    """Count the reasoning lines before a solution's final answer, or return -1 if it has no final answer."""
    parts = split(answer, GROUND_TRUTH_PATTERN, 2)
    return when(array_size(parts) == 2, regexp_count(parts[0], lit("\n"))).otherwise(-1)
