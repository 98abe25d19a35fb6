"""DuckDB reference queries for ``probe_logs``."""

from tunemill.plans.shared_sql import strip_whitespace_sql

_NEW_IDS = "SELECT DISTINCT question_id, run_id, phase, token_ids[prompt_len::BIGINT + 1:] AS new_ids"

DECODED_ANSWERS = f"""
WITH outputs AS ({_NEW_IDS} FROM probe_outputs),
texts AS (
    SELECT question_id, run_id, phase, string_agg(token, '' ORDER BY place) AS text
    FROM (SELECT *, unnest(new_ids) AS token_id, generate_subscripts(new_ids, 1) AS place FROM outputs)
    JOIN tokenizer_vocab USING (token_id) WHERE NOT is_special GROUP BY ALL
)
SELECT outputs.*, CASE WHEN new_ids IS NOT NULL THEN coalesce({strip_whitespace_sql("text")}, '') END AS answer
FROM outputs LEFT JOIN texts USING (question_id, run_id, phase)
"""

ANSWERS_SIDE_BY_SIDE = f"""
WITH answers AS ({DECODED_ANSWERS})
SELECT run_id, question_id, question, earlier.answer AS answer_before, later.answer AS answer_after, CASE
    WHEN later.phase IS NULL THEN 'only_before'
    WHEN earlier.phase IS NULL THEN 'only_after'
    WHEN earlier.answer IS DISTINCT FROM later.answer THEN 'changed'
    ELSE 'same' END AS outcome
FROM (FROM answers WHERE phase = 'before') AS earlier
FULL JOIN (FROM answers WHERE phase = 'after') AS later USING (run_id, question_id)
LEFT JOIN probe_questions USING (question_id)
"""

NAME_USE_COUNTS = f"""
SELECT run_id, phase, count(*) AS n_answers,
    count(*) FILTER (list_contains(mentions, 'Deep Nova')) AS n_new_name,
    count(*) FILTER (list_contains(mentions, 'Nova')) AS n_old_name,
    n_new_name / n_answers AS new_name_share
FROM (SELECT *, regexp_extract_all(answer, '(Deep )?Nova') AS mentions FROM ({DECODED_ANSWERS}))
JOIN training_runs USING (run_id) WHERE stage = 'dpo' GROUP BY run_id, phase
"""

STOP_REASON_COUNTS = f"""
SELECT run_id, phase, count(*) AS n_outputs, count(place) AS n_ended,
    count(*) FILTER (place IS NULL AND size >= most) AS n_at_limit,
    count(*) FILTER (place IS NULL AND size < most) AS n_broken,
    avg(coalesce(place - 1, size)) AS mean_new_tokens
FROM (
    SELECT *, coalesce(len(new_ids), 0) AS size, if(stage = 'sft', 150, 200) AS most,
        list_position(new_ids, (SELECT token_id FROM tokenizer_vocab WHERE token = '<|endoftext|>')) AS place
    FROM ({_NEW_IDS} FROM probe_outputs) JOIN training_runs USING (run_id) WHERE stage IN ('sft', 'dpo')
) GROUP BY ALL
"""
