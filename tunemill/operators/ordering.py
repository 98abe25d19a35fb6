"""Consecutive row numbers and running totals in key order, without moving a table or group to one partition.

The key columns are split into ranges of roughly equal size, and each range's lower bound and total are
collected. Each task then processes one range and adds the offset from the preceding ranges. The range bounds
are literals in the query plan, so a retried task produces the same results.

Keys are strings or integers that uniquely identify a row. The input is scanned twice, the first time only for
its keys, so it must be deterministic. The output is sorted by key, both within and across partitions.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from tunemill.session import get_shuffle_partitions, choose_partition_count

# Up to this many rows, a top-k that finishes in a single task is cheaper than numbering every row.
TOP_K_LIMIT = 100_000

RANGE_COL = "_range"


def running_total(
    df: DataFrame,
    amount: Column,
    order_by: str | Sequence[str],
    by: Sequence[str] = (),
    name: str = "running_total",
    ranges: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``amount`` within each ``by`` group."""
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = [*by, *order_cols]
    bounds = _compute_range_bounds(
        df.select(*keys, amount.alias("_amount")), list(by), keys, ranges
    )
    return _with_running_total(df, amount, order_cols, by, name, bounds).drop(RANGE_COL)


def number_rows(
    df: DataFrame,
    order_by: str | Sequence[str] = "example_id",
    by: Sequence[str] = (),
    start: int = 0,
    name: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each ``by`` group, beginning at ``start``."""
    numbered_df = running_total(df, lit(1), order_by, by, name, ranges)
    return numbered_df.withColumn(name, col(name) + (start - 1))


def number_rows_batch_aligned(
    df: DataFrame, batch_size: int, order_by: str = "example_id"
) -> DataFrame:
    """Like ``number_rows``, but align ranges to batch boundaries and keep the range index in ``RANGE_COL``.

    Downstream operations keyed by range and batch then need no additional shuffle.
    """
    batch_starts = number_rows(df.select(order_by), order_by).filter(
        col("position") % batch_size == 0
    )
    range_starts = batch_starts.groupBy(spark_partition_id()).agg(
        F.min(struct("position", order_by)).alias("first")
    )
    sorted_starts = sorted(row.first for row in range_starts.collect())
    bounds = [
        {"key": {order_by: key}, "carry": position} for position, key in sorted_starts
    ]
    return _with_running_total(
        df, lit(1), [order_by], [], "position", bounds
    ).withColumn("position", col("position") - 1)


def take_first(df: DataFrame, n: int, order_by: str = "example_id") -> DataFrame:
    """Return the first ``n`` rows in dataset order, or all if there are fewer, with their ``position``."""
    if n > TOP_K_LIMIT:
        return number_rows(df, order_by).filter(col("position") < n)
    position = row_number().over(Window.orderBy(order_by)).cast("bigint") - 1
    return df.orderBy(order_by).limit(n).withColumn("position", position)


def _with_running_total(
    df: DataFrame,
    amount: Column,
    order_cols: Sequence[str],
    by: Sequence[str],
    name: str,
    bounds: list[dict],
) -> DataFrame:
    keys = [*by, *order_cols]
    key_type = StructType([df.schema[key] for key in keys])
    bound_type = StructType().add("key", key_type).add("carry", LongType())
    bounds_array = from_json(lit(json.dumps(bounds)), ArrayType(bound_type))
    lower_bound = get(bounds_array, col(RANGE_COL))
    continues_group = lit(True)
    for column in by:
        continues_group &= lower_bound["key"][column].eqNullSafe(col(column))

    cumulative_window = (
        Window.partitionBy(RANGE_COL, *by)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(
            RANGE_COL, _floor_index(bounds_array["key"], len(bounds), struct(*keys))
        )
        .repartitionById(max(len(bounds), 1), RANGE_COL)
        .withColumn(
            name,
            F.sum(amount).over(cumulative_window)
            + when(continues_group, lower_bound["carry"]).otherwise(0),
        )
        .sortWithinPartitions(RANGE_COL, *keys)
    )


def _compute_range_bounds(
    amounts: DataFrame, by: list[str], keys: list[str], ranges: int | None
) -> list[dict]:
    """Return each range's first key and offset (``carry``): the total of that key's group in preceding ranges.

    Only a range's last group can extend into the next range, so just one row per range is collected. Very
    small ranges are merged unless the caller specifies the number of ranges.
    """
    spark = amounts.sparkSession
    summaries = (
        amounts.repartitionByRange(ranges or get_shuffle_partitions(spark), *keys)
        .groupBy(spark_partition_id().alias("number"), struct(*by).alias("group"))
        .agg(
            F.min(struct(*keys)).alias("first"),
            F.sum("_amount").alias("total"),
            count("*").alias("size"),
        )
        .groupBy("number")
        .agg(
            F.min("first").alias("first_key"),
            F.min("group").alias("first_group"),
            F.max(struct("group", "total")).alias("last"),
            F.sum("size").alias("size"),
        )
        .collect()
    )
    bounds, group_totals = [], Counter()
    for summary in sorted(summaries, key=lambda summary: summary.number):
        bounds.append(
            {
                "key": summary.first_key.asDict(),
                "carry": group_totals[summary.first_group],
            }
        )
        group_totals[summary.last.group] += summary.last.total
    target_partitions = ranges or choose_partition_count(
        spark, sum(summary.size for summary in summaries)
    )
    return bounds[:: max(len(bounds) // target_partitions, 1)]


def _floor_index(sorted_keys: Column, length: int, key: Column) -> Column:
    """Return the index of the last element less than or equal to ``key``, using binary search."""
    strides = [2**power for power in reversed(range(max(length, 1).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda low, stride: when(
            get(sorted_keys, low + stride) <= key, low + stride
        ).otherwise(low),
    )
