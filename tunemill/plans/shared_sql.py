"""Shared DuckDB SQL fragments for reference queries. They reimplement the job logic rather than import it."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
GROUND_TRUTH_PATTERN = rf"'####{WHITESPACE_PATTERN}*(-?\p{{Nd}}+)'"
BOXED_ANSWER_PATTERN = r"'\\boxed\{([^}\n]*)\}'"

MATH_PROMPT = r"""[
    {'role': 'system', 'content': 'You are a helpful assistant that solves problems step-by-step. '
        || 'Always include the final numeric answer inside \boxed{}.'},
    {'role': 'user', 'content': question}
]"""

GROUND_TRUTH = f"regexp_extract_all(answer, {GROUND_TRUTH_PATTERN}, 1)[1]"

SCORED_ROLLOUTS = f"""
SELECT *, coalesce(predicted = ground_truth, false)::DOUBLE AS reward
FROM (
    SELECT rollouts.*, completion[1].content AS text, {GROUND_TRUTH} AS ground_truth,
        coalesce(regexp_extract(completion[1].content, {BOXED_ANSWER_PATTERN}, 1), '') AS predicted
    FROM (SELECT DISTINCT * FROM rollouts) AS rollouts JOIN math_problems USING (example_id)
)
"""

SCORED_RESPONSES = f"""
SELECT *, coalesce(boxes[1] = ground_truth, false)::DOUBLE AS reward
FROM (
    SELECT latest.*, question, answer, {GROUND_TRUTH} AS ground_truth,
        regexp_extract_all(response, {BOXED_ANSWER_PATTERN}, 1) AS boxes
    FROM (
        SELECT * FROM eval_responses
        QUALIFY row_number() OVER (PARTITION BY run_id, phase, example_id ORDER BY response_id DESC) = 1
    ) AS latest JOIN math_problems USING (example_id)
)
"""


def strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def first_content_sql(messages: str, role: str) -> str:
    return f"list_filter({messages}, lambda m: m.role = '{role}')[1].content"
