"""Tests on synthetic GRPO token logs that are too large for a single task."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, spark_partition_id, when

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    run_duckdb_query,
    write_table,
)
from tests.test_log_jobs_by_hand import make_problems, make_rollout, token
from tunemill.plans import token_logs, token_logs_sql
from tunemill.sources import logs
from tunemill.sources.tables import read_table

VALUES = ["logp", "old_logp", "ref_logp"]


def make_reply_tokens_df(
    spark, n_distinct: int, n_duplicates: int, n_duplicate_keys: int
):
    """Build 1,000-token replies in one partition, plus duplicate rows of the first ``n_duplicate_keys`` tokens."""
    token_idx = when(col("id") < n_distinct, col("id")).otherwise(
        col("id") % n_duplicate_keys
    )
    group_id = floor(token_idx / 4_000)
    return spark.range(n_distinct + n_duplicates, numPartitions=1).select(
        group_id.alias("group_id"),
        (floor(token_idx / 1_000) % 4).cast("int").alias("gen_idx"),
        (token_idx % 1_000).cast("int").alias("pos"),
        (group_id % 2).alias("run_id"),
        lit("grpo").alias("stage"),
        (group_id % 7).alias("step"),
        lit("reply").alias("segment"),
        *(
            (pmod(F.hash(token_idx, lit(name)), lit(64)) / -64).alias(name)
            for name in VALUES
        ),
    )


@pytest.fixture(scope="module")
def long_log_dir(spark, tmp_path_factory) -> str:
    log_dir = tmp_path_factory.mktemp("long_log")
    make_reply_tokens_df(spark, 800_000, 100_000, 60_000).write.parquet(
        f"{log_dir}/token_scores.parquet"
    )
    rollouts = [
        make_rollout(*divmod(i, 4), 1, rf"\boxed{{{i % 3}}}") for i in range(800)
    ]
    write_table(log_dir, "rollouts", rollouts)
    write_table(log_dir, "math_problems", make_problems("#### 1"))
    return str(log_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            token_logs.grpo_group_loss,
            token_logs_sql.GROUP_LOSSES,
            id="grpo_group_loss",
        ),
        pytest.param(
            token_logs.policy_drift,
            token_logs_sql.KL_DIVERGENCE_CURVES,
            id="policy_drift",
        ),
    ],
)
def test_tokens_are_repartitioned_by_row_count_before_aggregation(
    spark, long_log_dir, job, statement
):
    result_df = job(spark, long_log_dir)
    plan_nodes = re.findall(
        r"\w*collect_set|Exchange .*|FileScan", get_executed_plan(result_df)
    )
    _, partial_agg, exchange, scan = plan_nodes[plan_nodes.index("collect_set") :][:4]
    assert (partial_agg, scan) == ("partial_collect_set", "FileScan")
    assert ", 3), REPARTITION_BY_NUM" in exchange
    assert_same_rows(result_df, run_duckdb_query(long_log_dir, statement))


def test_sequence_level_columns_are_adjacent_in_shuffle(spark, long_log_dir):
    plan = get_executed_plan(token_logs.policy_drift(spark, long_log_dir))
    (projection,) = re.findall(r"REPARTITION_BY_NUM.*\n.*Project \[(.*)\]", plan)
    assert re.findall(r"(\w+)#", projection) == [
        "group_id",
        "gen_idx",
        "run_id",
        "step",
        *VALUES,
        "pos",
    ]


@pytest.mark.parametrize(
    ("n_distinct", "n_repeats"), [(100_000, 0), (400_000, 0), (200_000, 200_000)]
)
def test_partition_size_is_bounded_for_large_or_skewed_logs(
    spark, n_distinct, n_repeats
):
    repartitioned_df = logs.repartition_token_chunks(
        make_reply_tokens_df(spark, n_distinct, n_repeats, 1), 20_000
    )
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_distinct + n_repeats
    assert max(partition_sizes) < 40_000


@pytest.mark.parametrize("per_task", [None, 20])
@pytest.mark.parametrize("n_copies", [0, 2, 50], ids=["empty", "repeated", "crowded"])
def test_deduplicates_only_identical_tokens_even_with_null_or_shared_keys(
    spark, tmp_path, per_task, n_copies
):
    keys = [
        (1, 0, 0),
        (1, 0, 511),
        (1, 0, 512),
        (1, 0, -1),
        (1, 0, None),
        (1, None, 0),
        (None, 0, 0),
    ]
    expected = [
        (*key, run_id, logp)
        for key in keys
        for run_id in (1, None)
        for logp in (-1.0, -2.0)
    ]
    rows = [
        token("grpo", key, 0, "reply", logp, -1.0, -1.0, run_id)
        for *key, run_id, logp in expected
    ]
    rows += [
        token("grpo", (1, 0, 0), 0, "reply", -3.0),
        token("grpo", (1, 0, 1), 0, "pad", -1.0, -1.0, -1.0),
    ]
    write_table(tmp_path, "token_scores", rows * n_copies)
    scores_df = read_table(spark, str(tmp_path), "token_scores")
    deduplicated_df = logs.deduplicate_tokens(
        scores_df, ["reply"], VALUES, per_task, "run_id"
    )
    actual = deduplicated_df.select(
        "group_id", "gen_idx", "pos", "run_id", "logp"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected if n_copies else [])
