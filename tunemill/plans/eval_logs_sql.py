"""DuckDB reference queries for the ``eval_logs`` jobs with exact results."""

from tunemill.plans.shared_sql import (
    SCORED_RESPONSES,
    GROUND_TRUTH_PATTERN,
    strip_whitespace_sql,
)

ACCURACY_BY_PHASE = f"""
SELECT run_id, phase, count(*) AS n_total, sum(reward)::BIGINT AS n_correct,
    count(*) FILTER (len(boxes) > 0) AS n_boxed, count(*) FILTER (ground_truth IS NULL) AS n_no_truth,
    avg(reward) AS accuracy
FROM ({SCORED_RESPONSES}) GROUP BY ALL
"""

RESPONSE_PREVIEWS = f"""
SELECT run_id, phase, example_id, left(question, 80) || '...' AS question_preview,
    left(response, 120) || '...' AS response_preview, ground_truth, reward
FROM ({SCORED_RESPONSES})
"""

ACCURACY_BY_SOLUTION_LINES = f"""
SELECT run_id, phase,
    if(ground_truth IS NULL, -1, len(string_split(string_split_regex(answer, {GROUND_TRUTH_PATTERN})[1], chr(10))) - 1)::INT
        AS solution_lines,
    count(*) AS n_total, sum(reward)::BIGINT AS n_correct, avg(reward) AS accuracy
FROM ({SCORED_RESPONSES}) GROUP BY ALL
"""

RESPONSE_KIND_SHARES = f"""
SELECT run_id, phase, kind, count(*) AS n_responses,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, phase) AS share
FROM (
    SELECT run_id, phase, CASE
        WHEN ground_truth IS NULL THEN 'no_truth'
        WHEN coalesce(response, '') = '' THEN 'no_response'
        WHEN reward = 1 THEN 'correct'
        WHEN list_contains(list_transform(boxes, lambda b: {strip_whitespace_sql("b")}), ground_truth) THEN 'box_format'
        WHEN len(boxes) > 0 THEN 'wrong_box'
        WHEN regexp_extract_all(response, '-?[0-9]+')[-1] = ground_truth THEN 'unboxed_right'
        ELSE 'unboxed_wrong' END AS kind
    FROM ({SCORED_RESPONSES})
) GROUP BY run_id, phase, kind
"""

RESPONSES_SIDE_BY_SIDE = f"""
WITH scored AS ({SCORED_RESPONSES})
SELECT run_id, example_id, earlier.response AS response_before, later.response AS response_after,
    earlier.reward AS reward_before, later.reward AS reward_after,
    later.reward - earlier.reward AS reward_delta,
    earlier.response IS DISTINCT FROM later.response AS changed
FROM (FROM scored WHERE phase = 'before') AS earlier
FULL JOIN (FROM scored WHERE phase = 'after') AS later USING (run_id, example_id)
"""

RUNS_RANKED_BY_GAIN = f"""
SELECT *, (rank() OVER (ORDER BY gain DESC))::INT AS gain_rank
FROM (
    SELECT run_id, model, count(*) AS n_paired,
        count(*) FILTER (reward_delta = 1) AS n_improved,
        count(*) FILTER (reward_delta = -1) AS n_regressed,
        count(*) FILTER (reward_before + reward_after = 2) AS n_stayed_right,
        count(*) FILTER (reward_before + reward_after = 0) AS n_stayed_wrong,
        sum(reward_delta) / count(*) AS gain
    FROM ({RESPONSES_SIDE_BY_SIDE}) LEFT JOIN training_runs USING (run_id)
    WHERE reward_delta IS NOT NULL GROUP BY ALL
)
"""
