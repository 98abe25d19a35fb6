"""Distinguish random strings from ordinary identifiers using two first-order character-level Markov models.

Training and scoring both use Spark expressions. The trained model is a lookup table of log-likelihood ratios for
the bigrams of a fixed alphabet, so its size does not depend on the data.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode_outer,
    instr,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    substring,
    when,
)

from tunemill.llm.spans import let

# Characters used in keys and identifiers, grouped by class.
CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+=",
    "/_-",
]
ALPHABET = "".join(CHARACTER_CLASSES)
ALPHABET_RANGES = "A-Za-z0-9+=/_-"

# Interpolation weight of the character-class model. It prevents words from languages missing from the training
# samples from being scored as random.
CLASS_WEIGHT = 0.5

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}


@dataclass(frozen=True)
class RandomnessModel:
    """Stores ln P(second | first, random) - ln P(second | first, ordinary) for each ``ALPHABET`` bigram."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, candidate: Column) -> Column:
        """Return a string's log-likelihood ratio, which is positive if the string is more likely random.

        Characters outside ``ALPHABET`` are ignored.
        """
        lookup = split(
            lit(" ".join(f"{ratio:.3f}" for ratio in self.log_ratios)), " "
        ).cast("array<double>")

        def sum_log_ratios(data: Column) -> Column:
            return aggregate(
                _bigram_positions(data),
                lit(0.0),
                lambda acc, pos: acc + lookup[_bigram_index(data, pos)],
            )

        return let(_alphabet_bytes(candidate), sum_log_ratios)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model from the character bigram counts of ``sample``, grouped by the ``is_random`` label.

    Null samples and labels are ignored, and samples are not deduplicated. Raises ``ValueError`` unless both labels
    have bigrams, since a model trained on a single class would fail to detect any random key.
    """
    data = col("data")
    bigrams = (
        samples.select("is_random", _alphabet_bytes(col("sample")).alias("data"))
        .withColumn("place", explode_outer(_bigram_positions(data)))
        .select("is_random", substring(data, col("place"), 2).alias("pair"))
        .dropna()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][tuple(bigram.decode())] = count
    if not all(counts.values()):
        raise ValueError(
            "the samples need both random and ordinary strings of two or more key characters"
        )
    probabilities = zip(
        _bigram_probabilities(counts[True]), _bigram_probabilities(counts[False])
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in probabilities)
    )


def _alphabet_bytes(text: Column) -> Column:
    """Remove characters outside the alphabet and cast to binary for constant-time indexing."""
    return regexp_replace(text, f"[^{ALPHABET_RANGES}]+", "").cast("binary")


def _bigram_positions(data: Column) -> Column:
    return when(length(data) > 1, sequence(lit(1), length(data) - 1)).otherwise(array())


def _bigram_index(data: Column, start: Column) -> Column:
    first, second = (
        instr(lit(ALPHABET), substring(data, pos, 1).cast("string")) - 1
        for pos in (start, start + 1)
    )
    return first * len(ALPHABET) + second


def _bigram_probabilities(bigram_counts: Counter[tuple[str, str]]) -> list[float]:
    """Return P(second | first) for all bigrams in order, interpolated with a smoothed character-class model."""
    char_totals = Counter()
    class_bigram_counts = Counter()
    class_totals = Counter()
    for (first, second), count in bigram_counts.items():
        char_totals[first] += count
        class_bigram_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += count
        class_totals[_CHAR_TO_CLASS[first]] += count

    def estimate_probability(first: str, second: str) -> float:
        first_class = _CHAR_TO_CLASS[first]
        second_class = _CHAR_TO_CLASS[second]
        p_class = (
            (class_bigram_counts[first_class, second_class] + 1)
            / (class_totals[first_class] + len(CHARACTER_CLASSES))
            / len(second_class)
        )
        p_char = (bigram_counts[first, second] + len(ALPHABET) * p_class) / (
            char_totals[first] + len(ALPHABET)
        )
        return CLASS_WEIGHT * p_class + (1 - CLASS_WEIGHT) * p_char

    return [
        estimate_probability(first, second)
        for first, second in product(ALPHABET, repeat=2)
    ]
