"""Reading training logs with duplicates and superseded retries removed.

Logs can be heavily skewed by duplicates of a single row or replays of a single problem. Rows are therefore
projected to the required columns and deduplicated map-side, and joined to their problem only after the shuffle.
Token logs can be too large for that approach; see ``repartition_token_chunks``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from tunemill.functions.answers import (
    extract_answer_features,
    box_reward,
    extract_ground_truth,
    extract_boxed_or_null,
)
from tunemill.functions.arrays import drop_prompt_tokens
from tunemill.functions.messages import message_content_at
from tunemill.functions.numbers import integer_divide
from tunemill.operators.prompts import ground_truths
from tunemill.operators.rewards import score_completions
from tunemill.operators.tables import keep_latest
from tunemill.sources.tables import read_table

ROLLOUT_KEY = ["group_id", "gen_idx"]
RESPONSE_KEY = ["run_id", "phase", "example_id"]
OUTPUT_KEY = ["question_id", "run_id", "phase"]

# A chunk covers 2 ** _TOKEN_CHUNK_BITS consecutive positions of a sequence, which bounds the size of its token set.
_TOKEN_CHUNK_BITS = 9

# A task sorts all its tokens to build the sets, at about 250 bytes per token, so this many use about 100 MB.
TOKENS_PER_TASK = 400_000

# Number of buckets that chunks are hashed into when counting tokens to detect skew.
_N_BUCKETS = 2**12

# Skewed chunks are split so that it takes at least this many pieces to fill a task, which evens out task sizes.
_PIECES_PER_TASK = 16

# For each stage: the segments included in the loss, the required log-probability columns, and the target tokens per
# task. GRPO runs log several replies per prompt, so only their tokens are worth repartitioning.
_LOSS_TOKEN_SPECS = {
    "sft": (["prompt", "reply"], ["logp"], None),
    "dpo": (["reply"], ["logp", "ref_logp"], None),
    "grpo": (["reply"], ["logp", "old_logp", "ref_logp"], TOKENS_PER_TASK),
}


def completion_text() -> Column:
    return message_content_at("completion", 0)


def completion_boxed_answer() -> Column:
    return extract_boxed_or_null(completion_text()).alias("box")


def read_scored_rollouts(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Return deduplicated rollouts for known problems, with ``box``, ``reward`` and the given columns."""
    rollouts = read_table(spark, data_dir, "rollouts")
    distinct_rollouts = rollouts.select(
        *ROLLOUT_KEY, "example_id", completion_boxed_answer(), *columns
    ).distinct()
    return score_completions(
        distinct_rollouts, ground_truths(read_table(spark, data_dir, "math_problems"))
    )


def read_scored_responses(
    spark: SparkSession, data_dir: str, *problem_columns: Column | str
) -> DataFrame:
    """Return the latest attempts at known problems, with ``box``, ``reward`` and the given problem columns.

    ``box`` and ``clues`` are extracted before the shuffle, so the response text is shuffled only if the caller uses it.
    """
    extracted_columns = {
        "box": extract_boxed_or_null("response"),
        "clues": extract_answer_features(col("response")),
    }
    attempts = read_table(spark, data_dir, "eval_responses").withColumns(
        extracted_columns
    )
    ground_truth = extract_ground_truth("answer").alias("ground_truth")
    problems = read_table(spark, data_dir, "math_problems").select(
        "example_id", ground_truth, *problem_columns
    )
    joined_df = keep_latest(attempts, RESPONSE_KEY, "response_id").join(
        problems, "example_id"
    )
    return joined_df.withColumn("reward", box_reward(col("box"), col("ground_truth")))


def read_generated_tokens(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Return ``new_ids``, the tokens after the prompt, for each distinct probe output, optionally filtered by stage."""
    new_ids = drop_prompt_tokens("token_ids", col("prompt_len")).alias("new_ids")
    outputs = (
        read_table(spark, data_dir, "probe_outputs")
        .select(*OUTPUT_KEY, new_ids)
        .dropDuplicates(OUTPUT_KEY)
    )
    if stage is None:
        return outputs
    runs = read_table(spark, data_dir, "training_runs").filter(col("stage") == stage)
    return outputs.join(runs, "run_id", "left_semi")


def deduplicate_tokens(
    tokens: DataFrame,
    segments: Sequence[str],
    value_columns: Sequence[str],
    tokens_per_task: int | None,
    *columns: str,
) -> DataFrame:
    """Return the distinct tokens in ``segments`` whose ``value_columns`` are all non-null, with the given columns.

    Tokens are shuffled as sets, one per chunk of a sequence. Unlike with a plain ``distinct``, the other columns
    are shuffled once per chunk, and adjacent tokens stay co-located so that a later sum can partially aggregate them.
    With ``tokens_per_task``, the sets are built after ``repartition_token_chunks`` instead of in the scan tasks.
    """
    tokens = tokens.filter(col("segment").isin(segments))
    # Count tokens before applying the null filters, so the count can skip the value columns (most of the table).
    if tokens_per_task:
        # Columns shared by a sequence's tokens compress far better in the shuffle when they are adjacent.
        tokens = repartition_token_chunks(
            tokens.select(*ROLLOUT_KEY, *columns, *value_columns, "pos"),
            tokens_per_task,
        )
    for value_column in value_columns:
        tokens = tokens.filter(col(value_column).isNotNull())
    return (
        tokens.groupBy(*_token_chunk_key(), *columns)
        .agg(collect_set(struct("pos", *value_columns)).alias("stretch"))
        .select(*ROLLOUT_KEY, *columns, inline("stretch"))
    )


def repartition_token_chunks(tokens: DataFrame, tokens_per_task: int) -> DataFrame:
    """Count stored tokens and repartition to about ``tokens_per_task`` per task, since a scan task can read millions.

    Each chunk stays in one partition, so grouping by chunk needs no further shuffle. If duplicates make a chunk too
    large for one task, the partition key is salted by read order. Duplicates are then removed across many tasks,
    before a second shuffle.
    """
    partition_keys = _token_chunk_key()
    bucket_sizes = [
        row["count"]
        for row in tokens.groupBy(pmod(F.hash(*partition_keys), _N_BUCKETS))
        .count()
        .collect()
    ]
    n_tokens = sum(bucket_sizes)
    if n_tokens <= tokens_per_task:
        return tokens
    if max(bucket_sizes) > n_tokens / _N_BUCKETS + tokens_per_task:
        partition_keys.append(
            integer_divide(
                monotonically_increasing_id(),
                math.ceil(tokens_per_task / _PIECES_PER_TASK),
            )
        )
    return tokens.repartition(math.ceil(n_tokens / tokens_per_task), *partition_keys)


def _token_chunk_key() -> list[Column | str]:
    return [*ROLLOUT_KEY, shiftright("pos", _TOKEN_CHUNK_BITS)]


def read_loss_tokens(
    spark: SparkSession, data_dir: str, stage: str, *columns: str
) -> DataFrame:
    """Return the distinct tokens that contribute to a stage's loss; see ``deduplicate_tokens``."""
    tokens = read_table(spark, data_dir, "token_scores").filter(col("stage") == stage)
    return deduplicate_tokens(tokens, *_LOSS_TOKEN_SPECS[stage], *columns)
