"""Streaming jobs that compute rewards, advantages and hourly aggregates for rollouts.

Rollouts are first deduplicated and projected to their keys and boxed answers. Ground truths are looked up per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    day,
    explode,
    hour,
    isnull,
    lit,
    make_timestamp_ntz,
    month,
    posexplode,
    sequence,
    sort_array,
    struct,
    year,
)

from tunemill.defaults import GROUP_SIZE
from tunemill.functions.answers import box_reward
from tunemill.functions.numbers import scaled_advantages
from tunemill.operators.rewards import score_completions
from tunemill.sources.commits import AppendTable, KeyedTable
from tunemill.sources.logs import ROLLOUT_KEY, completion_boxed_answer
from tunemill.sources.storage import cached
from tunemill.streaming.runner import StreamJob

KEY_SCHEMA = "group_id bigint, gen_idx int"
ROLLOUT_SCHEMA = f"{KEY_SCHEMA}, run_id bigint, step bigint, example_id bigint"
ADVANTAGE_SCHEMA = f"{KEY_SCHEMA}, reward double, advantage double"
HOUR_SCHEMA = (
    "run_id bigint, hour_start timestamp_ntz, n_rollouts bigint, n_correct bigint"
)


def stream_rollout_rewards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write each rollout's reward exactly once. Rollouts with no matching problem are quarantined."""
    job = StreamJob(
        spark,
        data_dir,
        output_dir,
        files_per_batch,
        poll_seconds,
        job="rollout_rewards",
    )
    rewards = AppendTable(
        spark, f"{job.folder}/rewards", f"{ROLLOUT_SCHEMA}, reward double"
    )
    quarantine = AppendTable(
        spark, f"{job.folder}/unknown_problems", f"{ROLLOUT_SCHEMA}, box string"
    )
    columns = [*ROLLOUT_KEY, "run_id", "step", "example_id"]
    reward = box_reward(col("box"), col("ground_truth")).alias("reward")

    def write_batch(rollouts: DataFrame, batch_id: int) -> None:
        lookup_df = ground_truths.read(matching=rollouts).withColumn(
            "is_known", lit(True)
        )
        with cached(rollouts.join(lookup_df, "example_id", "left")) as joined_df:
            quarantine.append(
                joined_df.filter(isnull("is_known")).select(*columns, "box"), batch_id
            )
            rewards.append(
                joined_df.filter("is_known").select(*columns, reward), batch_id
            )

    with job.truths() as ground_truths:
        job.for_first_arrivals(
            _read_rollout_stream(job, "run_id", "step"),
            _get_seen_keys_table(job),
            write_batch,
        )
    return rewards.read()


def stream_group_advantages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Write each group's advantages exactly once, in the batch that completes the group."""
    job = StreamJob(
        spark,
        data_dir,
        output_dir,
        files_per_batch,
        poll_seconds,
        job="advantages",
        group_size=group_size,
    )
    advantages = AppendTable(spark, f"{job.folder}/advantages", ADVANTAGE_SCHEMA)
    members = job.keyed_table(
        "members", f"{KEY_SCHEMA}, example_id bigint, box string", ROLLOUT_KEY
    )
    gen_indices = explode(sequence(lit(0), lit(group_size - 1))).alias("gen_idx")
    rewards = sort_array(collect_list(struct("gen_idx", "reward")))["reward"].alias(
        "reward"
    )

    def write_batch(rollouts: DataFrame, batch_id: int) -> None:
        """Append advantages for newly completed groups. Input is deduplicated, so they are never reprocessed."""
        lookup_keys = (
            rollouts.select("group_id").distinct().select("group_id", gen_indices)
        )
        with cached(
            members.read(matching=lookup_keys, before=batch_id + 1)
        ) as completions:
            groups = (
                score_completions(completions, ground_truths.read(matching=completions))
                .groupBy("group_id")
                .agg(rewards)
            )
            complete_groups = groups.filter(array_size("reward") == group_size)
            scores = arrays_zip(
                "reward", scaled_advantages(col("reward")).alias("advantage")
            )
            exploded_df = complete_groups.select(
                "group_id", posexplode(scores).alias("gen_idx", "scored")
            )
            advantages.append(exploded_df.select(*ROLLOUT_KEY, "scored.*"), batch_id)

    with job.truths() as ground_truths:
        job.for_first_arrivals(
            _read_rollout_stream(job).filter(col("gen_idx").between(0, group_size - 1)),
            members,
            write_batch,
        )
    return advantages.read()


def stream_hourly_reward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate rollout count and mean reward per run and hour. Late rollouts update their event-time hour."""
    job = StreamJob(
        spark, data_dir, output_dir, files_per_batch, poll_seconds, job="hourly_reward"
    )
    hourly_totals = job.keyed_table("hours", HOUR_SCHEMA, ["run_id", "hour_start"])
    timestamp_parts = [extract("generated_at") for extract in (year, month, day, hour)]
    hour_start = make_timestamp_ntz(*timestamp_parts, lit(0), lit(0)).alias(
        "hour_start"
    )

    def write_batch(rollouts: DataFrame, batch_id: int) -> None:
        deltas = score_completions(
            rollouts, ground_truths.read(matching=rollouts)
        ).select(
            "run_id",
            hour_start,
            lit(1).alias("n_rollouts"),
            col("reward").cast("int").alias("n_correct"),
        )
        hourly_totals.add(deltas, batch_id)

    with job.truths() as ground_truths:
        rollout_stream = _read_rollout_stream(job, "run_id", "generated_at").dropna(
            subset="generated_at"
        )
        job.for_first_arrivals(rollout_stream, _get_seen_keys_table(job), write_batch)
    return hourly_totals.read().withColumn(
        "mean_reward", col("n_correct") / col("n_rollouts")
    )


def _read_rollout_stream(job: StreamJob, *columns: str) -> DataFrame:
    return job.read("rollouts").select(
        *ROLLOUT_KEY, *columns, "example_id", completion_boxed_answer()
    )


def _get_seen_keys_table(job: StreamJob) -> KeyedTable:
    return job.keyed_table("seen", KEY_SCHEMA, ROLLOUT_KEY)
