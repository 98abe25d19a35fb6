"""DuckDB reference query for the ``tokenizing`` job that does not require a tokenizer."""

STEP_ASSIGNMENTS = """
WITH numbered AS (
    SELECT example_id, row_number() OVER (ORDER BY example_id) - 1 AS position, count(*) OVER () AS n,
        unnest([('default', 1, 0), ('long', 4, 0), ('long', 4, 1), ('long', 4, 2)]) AS walk
    FROM chat_examples WHERE split = 'train'
)
SELECT walk[1] AS plan, walk[3] AS epoch, example_id, position,
    (walk[3] * ceil(n / walk[2]) + position // walk[2])::BIGINT AS batch,
    (walk[3] * ceil(ceil(n / walk[2]) / 8) + position // walk[2] // 8)::BIGINT AS step
FROM numbered
"""
