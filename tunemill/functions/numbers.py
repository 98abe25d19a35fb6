"""Numerically stable arithmetic for losses and schedules that stays exact or finite for extreme inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    array_size,
    call_function,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    transform,
    when,
)

from tunemill.defaults import ADVANTAGE_EPSILON


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient of non-negative numbers without casting to double."""
    return call_function("div", dividend, lit(divisor))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def preference_loss(margin: Column) -> Column:
    """Compute ``ln(1 + exp(-margin))`` without overflowing for any margin."""
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def kl_estimate(logp: Column, ref_logp: Column) -> Column:
    """Return a non-negative per-token KL estimate against the reference model (Shao et al. 2024, equation 4)."""
    log_ratio = ref_logp - logp
    return expm1(log_ratio) - log_ratio


def advantage_scale(squared_deviations: Column, group_size: Column) -> Column:
    """Return the advantage denominator: the sample standard deviation (0 for a single reward) plus epsilon."""
    return (
        sqrt(squared_deviations / greatest(group_size - 1, lit(1))) + ADVANTAGE_EPSILON
    )


def scaled_advantages(rewards: Column) -> Column:
    """Compute the normalized advantage of each reward in an array holding one complete group.

    Each sum is passed to its aggregate's ``finish`` function, so it is evaluated once rather than once per reward.
    Identical rewards yield exactly 0, even when their mean has floating-point rounding error.
    """
    size = array_size(rewards)

    def normalize(total: Column) -> Column:
        def scale(sum_squares: Column) -> Column:
            return transform(
                rewards,
                lambda reward: (reward - total / size)
                / advantage_scale(sum_squares, size),
            )

        return aggregate(
            rewards,
            lit(0.0),
            lambda acc, reward: acc + (reward - total / size) ** 2,
            scale,
        )

    advantages = aggregate(
        rewards, lit(0.0), lambda acc, reward: acc + reward, normalize
    )
    return when(
        array_min(rewards) == array_max(rewards), array_repeat(lit(0.0), size)
    ).otherwise(advantages)
