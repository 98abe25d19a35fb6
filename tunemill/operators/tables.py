"""Table-level aggregations, unions and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    xxhash64,
)

from tunemill.defaults import GRADIENT_ACCUMULATION_STEPS
from tunemill.functions.numbers import integer_divide

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def choose_stages(stages: Iterable[str], choice: str) -> list[str]:
    """Return the stage named by ``choice``, or every stage if it is ``all``."""
    valid_stages = list(stages)
    if choice != "all" and choice not in valid_stages:
        raise ValueError(
            f"unknown stage {choice!r}; choose from {[*valid_stages, 'all']}"
        )
    return valid_stages if choice == "all" else [choice]


def union_stages(stage_dfs: Mapping[str, DataFrame], stage: str = "all") -> DataFrame:
    """Union the selected stages, adding ``stage`` and ``stage_order`` (the 1-based position in the mapping)."""
    selected_stages = choose_stages(stage_dfs, stage)
    return union_all(
        df.select(
            lit(name).alias("stage"), lit(order).alias("stage_order"), "*"
        ).filter(lit(name in selected_stages))
        for order, (name, df) in enumerate(stage_dfs.items(), start=1)
    )


def split_counts(
    examples: DataFrame, examples_per_step: int = GRADIENT_ACCUMULATION_STEPS
) -> DataFrame:
    """Count the examples and optimizer steps per epoch for each split."""
    counts = examples.groupBy("split").agg(count("*").alias("n_examples"))
    ceil_numerator = col("n_examples") + (examples_per_step - 1)
    return counts.withColumn(
        "n_steps", integer_divide(ceil_numerator, examples_per_step)
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str = "example_id"
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, and add the key's row count as ``n_copies``.

    Partial aggregation removes duplicates before the shuffle, so hot keys do not cause skew. The leading hash
    only avoids most comparisons of long values; equality is still determined by the keys themselves.
    """
    columns = [name for name in df.columns if name != "n_copies"]
    first_values = [
        min_by(name, order_by).alias(name) for name in columns if name not in keys
    ]
    deduplicated_df = df.groupBy(xxhash64(*keys), *keys).agg(
        count("*").alias("n_copies"), *first_values
    )
    return deduplicated_df.select(*columns, "n_copies")


def keep_latest(df: DataFrame, keys: Sequence[str], revision: str) -> DataFrame:
    """Keep the row with the highest ``revision`` per key. Tied rows must be exact duplicates."""
    latest_values = [
        max_by(name, revision).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values)


def percentiles(
    df: DataFrame, value_col: str, by: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``value_col`` with a mergeable sketch: one row per group and ``percentile``.

    ``n_values`` and ``max_value`` are exact.
    """
    estimates = percentile_approx(
        value_col, [level / 100 for level in levels], PERCENTILE_ACCURACY
    )
    group_stats = df.groupBy(*by).agg(
        count(value_col).alias("n_values"),
        F.max(value_col).alias("max_value"),
        estimates.alias("estimates"),
    )
    percentile_cols = explode(map_from_arrays(lit(list(levels)), "estimates")).alias(
        "percentile", value_col
    )
    return group_stats.select(*by, "n_values", "max_value", percentile_cols)
