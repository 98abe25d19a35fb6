"""DuckDB reference queries for the entries returned by the ``reports`` jobs."""

from tunemill.plans.probe_logs_sql import DECODED_ANSWERS
from tunemill.plans.shared_sql import SCORED_RESPONSES

_HEADER_COLUMNS = """
model, replace(strftime(finished_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text,
num_training_samples
"""


def _probe_entries_sql(stage: str, header_columns: str) -> str:
    return f"""
    SELECT run_id, phase, row_number() OVER (PARTITION BY run_id, phase ORDER BY question_id) AS position,
        question, answer, {header_columns}
    FROM ({DECODED_ANSWERS}) JOIN probe_questions USING (question_id) JOIN training_runs USING (run_id)
    WHERE training_runs.stage = '{stage}' AND phase IN ('before', 'after')
    """


SFT_REPORT_ENTRIES = _probe_entries_sql("sft", _HEADER_COLUMNS)

DPO_REPORT_ENTRIES = _probe_entries_sql(
    "dpo", f"{_HEADER_COLUMNS}, coalesce(dpo_beta, 0.2) AS dpo_beta"
)

GRPO_REPORT_ENTRIES = f"""
SELECT run_id, phase, row_number() OVER (PARTITION BY run_id, phase ORDER BY example_id) AS position,
    question, response, ground_truth, avg(reward) OVER (PARTITION BY run_id, phase) AS accuracy,
    {_HEADER_COLUMNS}, num_eval_samples
FROM ({SCORED_RESPONSES}) JOIN training_runs USING (run_id)
WHERE stage = 'grpo' AND phase IN ('before', 'after')
"""
