"""Tests for the ordering, deduplication, reward and loss operators on small DataFrames. Completions are synthetic."""

import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, greatest, lit, spark_partition_id

from tests.helpers import assert_same_rows, collect_rows, session_settings
from tunemill.operators import losses, ordering, tables
from tunemill.operators.evaluation import accuracy
from tunemill.plans.datasets import dedup_keep_first, union_stages

GROUPS = st.sampled_from([None, "", "a", "a", "a", "B", '"\\', "\uffff", "😀"])
KEYED_AMOUNTS = st.dictionaries(
    st.tuples(GROUPS, st.integers(-(2**63), 2**63 - 1)), st.integers(-9, 9)
)


@given(amounts=KEYED_AMOUNTS, ranges=st.integers(1, 12))
def test_running_total_is_independent_of_range_count(spark, amounts, ranges):
    df = spark.createDataFrame(
        [(*key, amount) for key, amount in amounts.items()], "g string, k long, n int"
    )
    expected, running_totals = [], Counter()
    for group, key in sorted(amounts, key=lambda pair: (pair[0] is not None, pair)):
        running_totals[group] += amounts[group, key]
        expected.append((group, key, amounts[group, key], running_totals[group]))
    assert (
        ordering.running_total(df, col("n"), "k", by=["g"], ranges=ranges).collect()
        == expected
    )


def test_number_rows_splits_large_group_across_partitions(spark):
    df = spark.range(90_000).select(
        (col("id") ** 3).cast("long").alias("example_id"),
        greatest(col("id") % 9, lit(6)).alias("g"),
    )
    numbered_df = ordering.number_rows(df, by=["g"], start=1, ranges=8).withColumn(
        "task", spark_partition_id()
    )
    table = numbered_df.toArrow()
    assert table["position"].to_pylist() == [
        *range(1, 70_001),
        *range(1, 10_001),
        *range(1, 10_001),
    ]
    assert max(Counter(table["task"].to_pylist()).values()) < 90_000 / 4


def test_number_rows_does_not_over_partition_small_input(spark):
    df = spark.range(500).select(
        col("id").alias("example_id"), floor(col("id") / 300).alias("g")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        table = (
            ordering.number_rows(df, by=["g"])
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert table["position"].to_pylist() == [*range(300), *range(200)]
    assert len(table["task"].unique()) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("top_k_limit", [5, 100])
def test_take_first(spark, monkeypatch, top_k_limit):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", top_k_limit)
    df = spark.range(90, 0, -3).withColumnRenamed("id", "example_id")
    assert sorted(ordering.take_first(df, 7).collect()) == [
        (3 * n + 3, n) for n in range(7)
    ]
    assert ordering.take_first(df, 99).count() == 30


def test_second_deduplication_removes_no_rows(spark, awkward_dir):
    df = dedup_keep_first(spark, awkward_dir)
    assert_same_rows(
        tables.dedup_keep_first(df, ["messages"]),
        [row | {"n_copies": 1} for row in collect_rows(df)],
    )


def test_union_stages_filters_by_stage(spark, awkward_dir):
    dpo_df = union_stages(spark, awkward_dir, "dpo")
    assert dpo_df.dtypes == union_stages(spark, awkward_dir).dtypes
    rows = dpo_df.collect()
    assert [(row.stage, row.stage_order, row.position) for row in rows] == [
        ("dpo", 2, n + 1) for n in range(30)
    ]
    with pytest.raises(ValueError, match="unknown stage 'grpo'"):
        union_stages(spark, awkward_dir, "grpo")


def test_accuracy_is_null_for_empty_input(spark):
    empty_df = spark.createDataFrame(
        [], "reward double, box string, ground_truth string"
    )
    assert accuracy(empty_df).collect() == [(0, 0, 0, 0, None)]


def test_grpo_loss_clips_ratio_only_in_advantage_direction(spark):
    cases = [
        (0, -1.0, 1.0),
        (1, -0.5, 1.0),
        (2, -0.5, -1.0),
        (3, -2.0, 1.0),
        (4, -2.0, -1.0),
    ]
    df = spark.createDataFrame(
        cases, "group_id int, logp double, scaled_advantage double"
    ).withColumns({"gen_idx": lit(0), "old_logp": lit(-1.0), "ref_logp": lit(-1.0)})
    groups = (
        losses.grpo_loss(df.drop("scaled_advantage"), df).orderBy("group_id").collect()
    )
    assert [row.kl for row in groups] == pytest.approx(
        [0, 0.106531, 0.106531, 0.718282, 0.718282], abs=1e-6
    )
    assert [row.loss for row in groups] == pytest.approx(
        [-1, -1.195739, 1.652982, -0.339148, 0.828731], abs=1e-6
    )
