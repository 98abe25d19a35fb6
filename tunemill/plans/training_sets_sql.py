"""DuckDB reference query for the ``training_sets`` job that does not require a tokenizer."""

from tunemill.plans.shared_sql import GROUND_TRUTH, MATH_PROMPT

MATH_PROMPTS = f"""
SELECT example_id, split, {MATH_PROMPT} AS prompt, {GROUND_TRUTH} AS ground_truth FROM math_problems
"""
