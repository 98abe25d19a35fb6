"""DuckDB reference queries for ``ingest``.

DuckDB's JSON parser also accepts NaN and trailing commas, so these queries are valid only for lines with neither.
"""

_MESSAGES_SCHEMA = """'[{"role": "VARCHAR", "content": "VARCHAR"}]'"""


def _is_message_list(key: str) -> str:
    return f"""
    json_type(record, '$.{key}') = 'ARRAY' AND len(list_filter(json_extract(record, '$.{key}[*]'), lambda m:
        json_type(m) NOT IN ('NULL', 'OBJECT')
        OR json_type(m, '$.role') NOT IN ('NULL', 'VARCHAR')
        OR json_type(m, '$.content') NOT IN ('NULL', 'VARCHAR'))) = 0
    """


def _parse_lines_sql(row_filter: str, schema_check: str, **fields: str) -> str:
    select_list = ", ".join(
        f"CASE status WHEN 'ok' THEN {expr} END AS {name}"
        for name, expr in fields.items()
    )
    return rf"""
    WITH records AS (
        SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS record
        FROM (SELECT DISTINCT * FROM dataset_lines WHERE {row_filter} AND regexp_matches(line, '[^ \t\r]'))
    ), checked AS (
        SELECT *, CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN {schema_check} THEN 'ok' ELSE 'bad_schema' END AS status
        FROM records
    )
    SELECT file_name, line_no, split, status,
        CASE status WHEN 'ok' THEN row_number() OVER in_order - 1 END AS position, {select_list}
    FROM checked WINDOW in_order AS (PARTITION BY split, status ORDER BY file_name, line_no)
    """


PARSED_CHAT_LINES = _parse_lines_sql(
    "dataset = 'chats'",
    _is_message_list("messages"),
    messages=f"from_json(record->'messages', {_MESSAGES_SCHEMA})",
)

PARSED_PAIR_LINES = _parse_lines_sql(
    "dataset = 'pairs'",
    f"{_is_message_list('chosen')} AND {_is_message_list('rejected')}",
    chosen=f"from_json(record->'chosen', {_MESSAGES_SCHEMA})",
    rejected=f"from_json(record->'rejected', {_MESSAGES_SCHEMA})",
)

PARSED_MATH_LINES = _parse_lines_sql(
    "dataset = 'math' AND config = 'main'",
    "json_type(record, '$.question') = 'VARCHAR' AND json_type(record, '$.answer') = 'VARCHAR'",
    question="record->>'question'",
    answer="record->>'answer'",
)
