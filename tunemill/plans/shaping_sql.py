"""DuckDB reference queries for the ``shaping`` jobs."""

from tunemill.plans.shared_sql import GROUND_TRUTH, first_content_sql

_LAST_REPLY_INDEX = "list_max(list_transform(messages, lambda m, i: CASE m.role WHEN 'assistant' THEN i END))"


def _render_turns_sql(messages: str) -> str:
    return f"""coalesce(array_to_string(list_transform(
        list_filter({messages}, lambda m: m.role IN ('system', 'user', 'assistant', 'tool')),
        lambda m: concat('<|turn|>', m.role, chr(10), m.content, '<|end|>', chr(10))), ''), '')"""


ASSEMBLED_CHATS = """
SELECT conv_id AS example_id,
    list({'role': role, 'content': text} ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST)
        AS messages,
    count(*)::INT AS n_messages
FROM (SELECT DISTINCT * FROM conversations) GROUP BY conv_id
"""

NUMBERED_PROBE_PROMPTS = """
SELECT question_id, stage, row_number() OVER (PARTITION BY stage ORDER BY question_id) AS number,
    list_filter(
        [{'role': 'system', 'content': system_prompt}, {'role': 'user', 'content': question}],
        lambda m: m.role = 'user' OR m.content <> '') AS prompt
FROM probe_questions
"""

IDENTITY_PAIRS = f"""
SELECT example_id, split,
    list_append(messages[:place - 1], {{'role': 'assistant', 'content': replace(reply, 'Nova', 'Deep Nova')}})
        AS chosen,
    messages[:place] AS rejected
FROM (SELECT *, messages[place].content AS reply FROM (SELECT *, {_LAST_REPLY_INDEX} AS place FROM chat_examples))
WHERE contains(reply, 'Nova')
"""

PAIR_PROMPTS_AND_CONTINUATIONS = """
SELECT example_id, chosen[:shared] AS prompt, chosen[shared + 1:] AS chosen, rejected[shared + 1:] AS rejected
FROM (
    SELECT *, list_max(list_filter(range(least(len(chosen), len(rejected))),
        lambda n: chosen[:n] IS NOT DISTINCT FROM rejected[:n])) AS shared
    FROM preference_pairs WHERE len(chosen) > 0 AND len(rejected) > 0
)
"""

FALLBACK_TEXTS = """
SELECT example_id, coalesce(array_to_string(list_transform(messages, lambda m: CASE m.role
    WHEN 'system' THEN concat('System: ', m.content, chr(10))
    WHEN 'user' THEN concat('User: ', m.content, chr(10))
    WHEN 'assistant' THEN concat('Assistant: ', m.content, ' <|endoftext|>')
    ELSE '' END), ''), '') AS text
FROM chat_examples
"""

TURN_TEMPLATE_TEXTS = f"""
SELECT example_id, {_render_turns_sql("messages")} AS training_text,
    {_render_turns_sql("history")} || '<|turn|>assistant' || chr(10) AS prompt_text
FROM (SELECT *, messages[:coalesce({_LAST_REPLY_INDEX} - 1, len(messages))] AS history FROM chat_examples)
"""

CHAT_PREVIEWS = f"""
SELECT example_id, left({first_content_sql("messages", "user")}, 80) || '...' AS user_prompt,
    left({first_content_sql("messages", "assistant")}, 80) || '...' AS assistant_response
FROM chat_examples
"""

PAIR_PREVIEWS = f"""
SELECT example_id, left({first_content_sql("chosen", "assistant")}, 80) || '...' AS chosen_preview,
    left({first_content_sql("rejected", "assistant")}, 80) || '...' AS rejected_preview
FROM preference_pairs
"""

PROMPT_PREVIEWS = f"""
SELECT example_id, left(question, 80) || '...' AS question_preview, {GROUND_TRUTH} AS ground_truth
FROM math_problems
"""
