"""Compute accuracy and compare results from before and after training."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, bool_or, col, count, count_if, when

from tunemill.defaults import PHASES
from tunemill.session import ship_package


def accuracy(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate accuracy metrics from the ``reward``, ``box`` and ``ground_truth`` columns.

    Rows without a ground truth are included in the denominator. Accuracy is null for empty input.
    """
    return scored.groupBy(*group_cols).agg(
        count("*").alias("n_total"),
        count_if(col("reward") == 1).alias("n_correct"),
        count("box").alias("n_boxed"),
        count_if(col("ground_truth").isNull()).alias("n_no_truth"),
        avg("reward").alias("accuracy"),
    )


def compare_runs(
    results: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Pivot the ``before`` and ``after`` phases into one row per key, assuming at most one row per key and phase.

    Each value column becomes ``<name>_before`` and ``<name>_after``. ``has_before`` and ``has_after``
    distinguish a missing phase from a null value. A single aggregation avoids a full outer self-join.
    """
    agg_exprs = []
    for phase in PHASES:
        in_phase = col("phase") == phase
        agg_exprs.append(bool_or(in_phase).alias(f"has_{phase}"))
        agg_exprs += [
            F.max(when(in_phase, col(name))).alias(f"{name}_{phase}")
            for name in value_cols
        ]
    return results.filter(col("phase").isin(*PHASES)).groupBy(*key_cols).agg(*agg_exprs)


def paired_outcomes(comparison: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count outcome transitions and compute the accuracy ``gain`` for problems answered in both phases."""
    correct_before = col("reward_before") == 1
    correct_after = col("reward_after") == 1
    return (
        comparison.filter(col("has_before") & col("has_after"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_paired"),
            count_if(~correct_before & correct_after).alias("n_improved"),
            count_if(correct_before & ~correct_after).alias("n_regressed"),
            count_if(correct_before & correct_after).alias("n_stayed_right"),
            count_if(~correct_before & ~correct_after).alias("n_stayed_wrong"),
        )
        .withColumn("gain", (col("n_improved") - col("n_regressed")) / col("n_paired"))
    )


def with_gain_interval(outcomes: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add ``gain_low`` and ``gain_high``, the paired bootstrap confidence interval, to ``paired_outcomes``."""
    ship_package(outcomes.sparkSession)

    @arrow_udf("array<double>")
    def compute_interval(
        n_paired: pa.Array, n_improved: pa.Array, n_regressed: pa.Array
    ) -> pa.Array:
        counts = zip(
            n_paired.to_pylist(), n_improved.to_pylist(), n_regressed.to_pylist()
        )
        return pa.array(
            [bootstrap_interval(*row, confidence) for row in counts],
            pa.list_(pa.float64()),
        )

    bounds = compute_interval("n_paired", "n_improved", "n_regressed")
    return outcomes.withColumns({"gain_low": bounds[0], "gain_high": bounds[1]})


def bootstrap_interval(
    n: int, n_improved: int, n_regressed: int, confidence: float
) -> list[float]:
    """Return the percentile bootstrap interval for the mean of ``n`` paired differences of 1, 0 or -1.

    No resampling is needed: the distribution of the sum is the n-fold convolution of a single draw's PMF,
    computed by FFT over eight standard deviations on either side of the mean. The cost scales with the square
    root of ``n``.
    """
    half_width = math.ceil(8 * math.sqrt(n_improved + n_regressed)) + 16
    width = 2 * half_width
    draw_pmf = np.zeros(width)
    draw_pmf[[-1, 0, 1]] = (
        n_regressed / n,
        (n - n_improved - n_regressed) / n,
        n_improved / n,
    )
    circular_pmf = np.fft.irfft(np.fft.rfft(draw_pmf) ** n, width)
    sums = np.arange(-half_width, half_width) + (n_improved - n_regressed)
    cdf = np.cumsum(circular_pmf[sums % width])
    tail_prob = (1 - confidence) / 2
    return [
        float(sums[np.argmax(cdf >= level)] / n) for level in (tail_prob, 1 - tail_prob)
    ]
