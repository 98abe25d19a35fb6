"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from tunemill.plans.eval_logs_sql import ACCURACY_BY_PHASE
from tunemill.plans.ingest_sql import PARSED_MATH_LINES
from tunemill.plans.shaping_sql import ASSEMBLED_CHATS
from tunemill.plans.shared_sql import GROUND_TRUTH, MATH_PROMPT, SCORED_ROLLOUTS

PROMPTS_FROM_LINES = f"""
SELECT file_name, line_no, split, {MATH_PROMPT} AS prompt, {GROUND_TRUTH} AS ground_truth
FROM ({PARSED_MATH_LINES}) WHERE status = 'ok'
"""

CURRENT_CHATS = f"""
SELECT example_id, messages, len(list_filter(messages, lambda m: m.role = 'assistant')) > 0 AS has_reply
FROM ({ASSEMBLED_CHATS})
"""

STORED_REWARDS = f"SELECT group_id, gen_idx, run_id, step, example_id, reward FROM ({SCORED_ROLLOUTS})"

COMPLETE_GROUP_ADVANTAGES = f"""
SELECT group_id, gen_idx, reward,
    (reward - avg(reward) OVER peers) / (stddev_samp(reward) OVER peers + 0.0001) AS advantage
FROM ({SCORED_ROLLOUTS}) WHERE gen_idx BETWEEN 0 AND 3
WINDOW peers AS (PARTITION BY group_id) QUALIFY count(*) OVER peers = 4
"""

HOURLY_REWARDS = f"""
SELECT run_id, date_trunc('hour', generated_at) AS hour_start, count(*) AS n_rollouts,
    sum(reward)::BIGINT AS n_correct, avg(reward) AS mean_reward
FROM ({SCORED_ROLLOUTS}) WHERE generated_at IS NOT NULL GROUP BY ALL
"""

CURRENT_ACCURACY = (
    f"SELECT run_id, phase, n_total, n_correct, accuracy FROM ({ACCURACY_BY_PHASE})"
)
