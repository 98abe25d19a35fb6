"""DuckDB reference queries for the ``rollout_logs`` jobs that return exact results."""

from tunemill.plans.shared_sql import (
    BOXED_ANSWER_PATTERN,
    SCORED_ROLLOUTS,
    WHITESPACE_PATTERN,
    GROUND_TRUTH_PATTERN,
)

ROLLOUT_REWARDS = f"""
SELECT group_id, gen_idx, run_id, example_id, ground_truth, predicted, reward FROM ({SCORED_ROLLOUTS})
"""

STRICT_AND_LENIENT_REWARDS = f"""
SELECT group_id, gen_idx, reward AS strict_reward,
    CASE WHEN regexp_replace(boxes[-1], '{WHITESPACE_PATTERN}', '', 'g') = ground_truth THEN 1
        WHEN len(boxes) > 0 THEN 0.1 ELSE 0 END::DOUBLE AS lenient_reward
FROM (SELECT *, regexp_extract_all(text, {BOXED_ANSWER_PATTERN}, 1) AS boxes FROM ({SCORED_ROLLOUTS}))
"""

GROUP_ADVANTAGES = f"""
SELECT group_id, gen_idx, reward, count(*) OVER peers AS group_size,
    reward - avg(reward) OVER peers AS advantage,
    advantage / (coalesce(stddev_samp(reward) OVER peers, 0) + 0.0001) AS scaled_advantage
FROM ({SCORED_ROLLOUTS}) WINDOW peers AS (PARTITION BY group_id)
"""

GROUPS_BY_CORRECT_COUNT = f"""
SELECT run_id, group_size, n_correct, count(*) AS n_groups,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share,
    n_correct NOT IN (0, group_size) AS has_signal
FROM (
    SELECT run_id, count(*) AS group_size, sum(reward)::BIGINT AS n_correct
    FROM ({SCORED_ROLLOUTS}) GROUP BY run_id, group_id
) GROUP BY run_id, group_size, n_correct
"""

REWARD_CURVES = f"""
WITH scored AS (SELECT *, step - (step & 1) AS first_step FROM ({SCORED_ROLLOUTS})),
spreads AS (
    SELECT run_id, first_step, avg(deviation) AS reward_std
    FROM (SELECT run_id, first_step, group_id, coalesce(stddev_samp(reward), 0) AS deviation
        FROM scored GROUP BY ALL)
    GROUP BY ALL
)
SELECT run_id, first_step, count(*) AS n_rollouts, avg(reward) AS mean_reward,
    count(*) FILTER (regexp_matches(text, {BOXED_ANSWER_PATTERN})) / count(*) AS boxed_share,
    avg(coalesce(length(text), 0)) AS mean_chars, reward_std
FROM scored JOIN spreads USING (run_id, first_step) GROUP BY ALL
"""

PROBLEM_SOLVE_RATES = f"""
WITH scored AS ({SCORED_ROLLOUTS}),
wrong AS (
    SELECT example_id, predicted AS top_wrong FROM scored WHERE reward = 0 AND predicted <> ''
    GROUP BY example_id, predicted
    QUALIFY row_number() OVER (PARTITION BY example_id ORDER BY count(*) DESC, predicted) = 1
)
SELECT example_id, count(DISTINCT group_id) AS n_groups, count(group_id) AS n_rollouts,
    count(*) FILTER (reward = 1) AS n_correct, avg(reward) AS solve_rate, top_wrong
FROM math_problems LEFT JOIN scored USING (example_id) LEFT JOIN wrong USING (example_id)
WHERE split = 'train' GROUP BY ALL
"""

GROUND_TRUTH_VALIDATION = rf"""
SELECT example_id, split, truths[1] AS ground_truth, CASE
    WHEN truths[1] IS NULL THEN 'missing'
    WHEN regexp_matches(string_split_regex(answer, {GROUND_TRUTH_PATTERN})[2], '^[,./]\p{{Nd}}') THEN 'cut'
    WHEN list_min(truths) <> list_max(truths) THEN 'conflicting'
    WHEN regexp_matches(truths[1], '[^-0-9]|^-?0.') THEN 'odd_digits'
    ELSE 'plain' END AS verdict
FROM (SELECT *, regexp_extract_all(answer, {GROUND_TRUTH_PATTERN}, 1) AS truths FROM math_problems)
"""

LOG_DEFECT_COUNTS = """
WITH logged AS (
    SELECT run_id, group_id, gen_idx, example_id, count(*) AS copies,
        count(*) OVER (PARTITION BY run_id, group_id) AS size
    FROM rollouts GROUP BY run_id, group_id, gen_idx, example_id
), sequences AS (
    SELECT DISTINCT run_id, group_id, gen_idx, true AS scored FROM token_scores WHERE stage = 'grpo'
)
SELECT run_id, count(copies) AS n_rollouts, coalesce(sum(copies - 1), 0)::BIGINT AS n_repeats,
    count(DISTINCT group_id) FILTER (size > 0) AS n_groups,
    count(DISTINCT group_id) FILTER (size < 4) AS n_short_groups,
    count(copies) FILTER (example_id NOT IN (SELECT example_id FROM math_problems)) AS n_no_problem,
    count(*) FILTER (scored IS NULL) AS n_unscored,
    count(*) FILTER (copies IS NULL) AS n_orphan_sequences
FROM logged FULL JOIN sequences USING (run_id, group_id, gen_idx) GROUP BY ALL
"""
