"""DuckDB reference queries for ``datasets``."""

from tunemill.plans.shared_sql import GROUND_TRUTH, first_content_sql

_ALL_EXAMPLES = """
SELECT 'chats' AS dataset, 'sft' AS stage, 1 AS stage_order, * FROM chat_examples
UNION ALL BY NAME SELECT 'pairs' AS dataset, 'dpo' AS stage, 2 AS stage_order, * FROM preference_pairs
UNION ALL BY NAME SELECT 'math' AS dataset, 'rl' AS stage, 3 AS stage_order, * FROM math_problems
"""

EXAMPLE_ISSUES = f"""
SELECT * FROM (
    SELECT 'chats' AS dataset, example_id, unnest([
        CASE WHEN {first_content_sql("messages", "user")} IS NULL THEN 'no_user' END,
        CASE WHEN {first_content_sql("messages", "assistant")} IS NULL THEN 'no_assistant' END
    ]) AS issue, split FROM chat_examples
    UNION ALL
    SELECT 'pairs', example_id, unnest([
        CASE WHEN {first_content_sql("chosen", "assistant")} IS NULL THEN 'no_chosen_reply' END,
        CASE WHEN {first_content_sql("rejected", "assistant")} IS NULL THEN 'no_rejected_reply' END,
        CASE WHEN chosen IS NOT NULL AND chosen IS NOT DISTINCT FROM rejected THEN 'equal_sides' END
    ]), split FROM preference_pairs
    UNION ALL
    SELECT 'math', example_id, unnest([
        CASE WHEN question IS NULL THEN 'no_question' END,
        CASE WHEN answer IS NULL THEN 'no_answer' WHEN {GROUND_TRUTH} IS NULL THEN 'no_ground_truth' END
    ]), split FROM math_problems
) WHERE issue IS NOT NULL
"""

SPLIT_SIZES = f"""
SELECT dataset, split, count(*) AS n_examples, ceil(count(*) / 8)::BIGINT AS n_steps
FROM ({_ALL_EXAMPLES}) GROUP BY ALL
"""

TRIAL_EXAMPLES = f"""
SELECT dataset, split, row_number() OVER (PARTITION BY dataset, split ORDER BY example_id) - 1 AS position,
    example_id
FROM ({_ALL_EXAMPLES})
JOIN (VALUES ('chats', 'train', 2500), ('pairs', 'train', 100), ('math', 'train', 10), ('math', 'test', 5))
    AS sizes(dataset, split, size) USING (dataset, split)
QUALIFY position < size
"""

NUMBERED_STAGE_EXAMPLES = f"""
SELECT stage, example_id, stage_order, row_number() OVER (ORDER BY stage_order, example_id) AS position,
    split, messages, chosen, rejected, question, answer
FROM ({_ALL_EXAMPLES})
"""

DISTINCT_CHATS = """
SELECT min(example_id) AS example_id, arg_min(split, example_id) AS split, messages, count(*) AS n_copies
FROM chat_examples GROUP BY messages
"""
