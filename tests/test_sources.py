"""Tests for versioned outputs, keyed tables, reports and JSON Lines ingestion. Malformed lines are synthetic."""

import json
import shutil
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, repeat

from tests.awkward_tables import MALFORMED_LINES
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    make_message,
    session_settings,
    stopped_before_publishing,
    read_rows,
)
from tunemill.plans import datasets, ingest, reports, shaping
from tunemill.plans.eval_logs import merge_eval_responses
from tunemill.sources.commits import AppendTable, KeyedTable
from tunemill.sources.json_lines import LAYOUTS, parse_lines
from tunemill.sources.storage import exists, materialize, scratch_tables, new_work_path
from tunemill.sources.tables import SCHEMAS, read_table


def test_rerun_replaces_output_unless_interrupted(spark, awkward_dir, tmp_path):
    def read_stored_pairs():
        return read_table(spark, str(tmp_path), "preference_pairs")

    initial_rows = collect_rows(
        shaping.build_identity_pairs(spark, awkward_dir, str(tmp_path))
    )
    with stopped_before_publishing("v000002"):
        shaping.build_identity_pairs(spark, awkward_dir, str(tmp_path), new_name="Vega")
    assert_same_rows(read_stored_pairs(), initial_rows)
    assert (tmp_path / "CURRENT").read_text() == "v000001\n"

    rerun_rows = collect_rows(
        shaping.build_identity_pairs(
            spark, awkward_dir, str(tmp_path), "I am", "Call me"
        )
    )
    assert {row["chosen"][-1]["content"] for row in rerun_rows} == {
        "Call me Nova.",
        "Call me Deep Nova.",
    }
    assert_same_rows(read_stored_pairs(), rerun_rows)
    assert (tmp_path / "CURRENT").read_text() == "v000003\n"


def test_unknown_config_raises_and_preserves_output(spark, awkward_dir, tmp_path):
    ingest.load_math_files(spark, awkward_dir, str(tmp_path))
    with pytest.raises(
        ValueError, match=r"unknown configuration 'mian'; the download has \[.*'main'"
    ):
        ingest.load_math_files(spark, awkward_dir, str(tmp_path), config="mian")
    assert read_table(spark, str(tmp_path), "math_problems").count() > 0


def test_cleanup_removes_only_scratch_tables_in_scope(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with pytest.raises(KeyError), scratch_tables(spark):
        scratch_df = materialize(spark.range(2))
        named_df = materialize(spark.range(3), f"{tmp_path}/named")
        raise KeyError
    assert [
        exists(spark, df.inputFiles()[0]) for df in (outer_df, scratch_df, named_df)
    ] == [True, False, True]


def test_work_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert new_work_path(session, "trial").startswith(f"file:{tmp_path}/")
    assert new_work_path(session, "trial") != new_work_path(session, "trial")


def test_work_path_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(session, "trial")


def test_schema_error_reports_missing_columns_and_type_mismatches(
    spark, awkward_dir, tmp_path
):
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    pq.write_table(
        pa.table({"example_id": ["1"], "split": ["train"]}),
        tmp_path / "chat_examples.parquet",
    )
    with pytest.raises(
        ValueError, match="example_id is string, not bigint; column messages is missing"
    ):
        datasets.validate_examples(spark, str(tmp_path))


def test_keyed_table_keeps_highest_revision_across_compactions_and_interruptions(
    spark, tmp_path
):
    schema = "key int, revision int, text string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], fan_in=2)

    def merge(*rows):
        table.merge(spark.createDataFrame(rows, schema), "revision")
        return sorted(table.read().collect())

    assert table.read().collect() == []
    assert merge((1, 5, "a"), (1, 4, "b"), (2, 1, "c"), (2, 1, "c")) == [
        (1, 5, "a"),
        (2, 1, "c"),
    ]
    assert merge((1, 3, "late"), (2, 2, None)) == [(1, 5, "a"), (2, 2, None)]
    with stopped_before_publishing("changes"):
        merge((1, 9, "lost"))
    assert sorted(table.read().collect()) == [(1, 5, "a"), (2, 2, None)]
    for _ in range(3):
        assert merge((1, 6, "d"), (3, 1, "e")) == [
            (1, 6, "d"),
            (2, 2, None),
            (3, 1, "e"),
        ]
    assert sorted(table.read(before=1).collect()) == [(1, 5, "a"), (2, 1, "c")]
    assert {path.split("/")[-5] for path in table.read().inputFiles()} <= {
        "000000001",
        "000000002",
    }


def test_keyed_table_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], fan_in=2, n_buckets=16
    )
    table.upsert(spark.range(0, 4_000_000, 1_000).withColumn("value", lit(0)), 0)
    all_files = set(table.read().inputFiles())
    adjacent_keys_df = spark.range(0, 50_000, 1_000)
    assert (
        len(all_files) > 10
        and len(table.read(matching=adjacent_keys_df).inputFiles()) == 1
    )

    table.upsert(adjacent_keys_df.withColumn("value", lit(1)), 1)
    assert len(all_files - set(table.read().inputFiles())) == 1
    assert sorted(table.read().groupBy("value").count().collect()) == [
        (0, 3_950),
        (1, 50),
    ]


def test_append_table_compacts_and_ignores_duplicate_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", fan_in=2)
    for commit in range(5):
        assert table.next_commit() == commit
        table.append(spark.range(commit, commit + 1), commit)
    table.append(spark.range(99), 3)
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "level2",
        "level0",
    }
    with pytest.raises(ValueError, match="lacks commit 5"):
        table.append(spark.range(1), 6)


def test_merge_keeps_latest_attempts_with_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "eval_responses")
    for batch_id in (2, 0, 1, 2):
        merged_df = merge_eval_responses(
            responses_df.filter(pmod("response_id", lit(3)) == batch_id), str(tmp_path)
        )
    attempts = read_rows(awkward_dir, "eval_responses")
    latest_by_key = {
        (row["run_id"], row["phase"], row["example_id"]): row for row in attempts
    }
    assert_same_rows(
        merged_df.select(responses_df.columns), list(latest_by_key.values())
    )


def test_merge_upserts_retry_and_ignores_stale_attempt(spark, tmp_path):
    def merge_attempts(*attempts):
        rows = [
            (response_id, 5, "after", example_id, text, None)
            for response_id, example_id, text in attempts
        ]
        merged_df = merge_eval_responses(
            spark.createDataFrame(rows, SCHEMAS["eval_responses"]), str(tmp_path)
        )
        return sorted(merged_df.select("example_id", "response").collect())

    assert merge_attempts((2, 1, "first"), (5, 2, "retry")) == [
        (1, "first"),
        (2, "retry"),
    ]
    assert merge_attempts((3, 1, None), (4, 2, "late")) == [(1, None), (2, "retry")]


def test_reports_preserve_key_order_nulls_and_empty_lists(spark, awkward_dir, tmp_path):
    reports.sft_run_report(spark, awkward_dir, str(tmp_path))
    (report_path,) = tmp_path.glob("v000001/reports/run_id=2/*/*.json")
    assert report_path.read_text() == (
        '{"model":"logged nothing","timestamp":null,"num_training_samples":20,"before_sft":[],"after_sft":[]}\n'
    )
    (report_path,) = tmp_path.glob("v000001/reports/run_id=1/*/*.json")
    entries = json.loads(report_path.read_text())["before_sft"]
    assert all(list(entry) == ["question", "answer"] for entry in entries)


def strict_parse(line: str) -> tuple[str, list | None]:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None
    messages = record.get("messages")
    if not isinstance(messages, list) or not all(
        isinstance(msg, dict | None) for msg in messages
    ):
        return "bad_schema", None
    messages = [
        None if msg is None else make_message(msg.get("role"), msg.get("content"))
        for msg in messages
    ]
    if not all(
        isinstance(value, str | None)
        for msg in messages
        if msg
        for value in msg.values()
    ):
        return "bad_schema", None
    return "ok", messages


VALID_LINE = '{"n": [1.5e3, true], "messages": [null, {"role": "user", "content": "a\\n\\u00e9"}, {"role": null}]}'
EDGE_CASE_JSON_VALUES = ["NaN", "-Infinity", "01", "1.", "+1", '"\t"', '"\\x"', "1e999"]
EDGE_CASE_JSON_LINES = [
    *MALFORMED_LINES,
    *(f'{{"messages": [], "n": {value}}}' for value in EDGE_CASE_JSON_VALUES),
    *(
        f'{{"messages": []{suffix}'
        for suffix in [
            ",}",
            "} x",
            "},",
            "} /* note */",
            '}, {"seal": "1"}]',
            "}\x0b",
            "}\x00",
        ]
    ),
    '{"messages": [{"role": "a", "role": "b"}], "n": 1, "n": 2}',
    '\ufeff{"messages": []}',
]
EDITS = st.tuples(
    st.integers(0, len(VALID_LINE)),
    st.integers(0, 6),
    st.text('{}[]",:\\ 1n', max_size=2),
)


@given(edits=st.lists(EDITS, min_size=200))
def test_parse_lines_matches_strict_json_parser(spark, edits):
    lines = EDGE_CASE_JSON_LINES + [
        VALID_LINE[:pos] + text + VALID_LINE[pos + length :]
        for pos, length, text in edits
    ]
    parsed_df = parse_lines(
        spark.createDataFrame([(line,) for line in lines], "line string"),
        LAYOUTS["chats"],
    )
    for row in collect_rows(parsed_df):
        assert (row["status"], row["messages"]) == strict_parse(row["line"]), row[
            "line"
        ]


def test_parses_very_long_string_without_truncation(spark):
    line = concat(
        lit('{"answer": "", "question": "'), repeat(col("id"), 21_000_000), lit('"}')
    )
    parsed_df = parse_lines(spark.range(1).select(line.alias("line")), LAYOUTS["math"])
    assert parsed_df.select("status", F.length("question")).first() == (
        "ok",
        21_000_000,
    )


def test_parse_status_is_independent_of_key_and_value_size(spark):
    prefix = '{"question": "q", "answer": "a"'
    nested_array = "[" * 50_000 + "]" * 50_000
    long_key = "k\\n" * 60_000
    cases = {
        f'{prefix}, "n": {"7" * 1_200}, "x": 0.{"1" * 5_000}}}': "ok",
        f'{prefix}, "n": {nested_array}}}': "ok",
        f'{prefix}, "{long_key}": {{"{long_key}" : "{long_key}"}}}}': "ok",
        f'{prefix}, "{long_key}\\x": 1}}': "malformed",
        f'{prefix}, "n": [{nested_array}}}': "malformed",
        f'{{"question": {nested_array}, "answer": "a"}}': "bad_schema",
        f'{{"question": {"7" * 1_200}, "answer": "a"}}': "bad_schema",
    }
    parsed_df = parse_lines(
        spark.createDataFrame([(line,) for line in cases], "line string"),
        LAYOUTS["math"],
    )
    assert [row.status for row in parsed_df.collect()] == list(cases.values())


def test_json_lines_are_numbered_across_file_splits_and_readable_downstream(
    spark, tmp_path
):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "loaded")
    input_dir.mkdir()
    lines = [
        json.dumps({"question": f"q{n}", "answer": f"#### {n}"}) for n in range(1, 301)
    ]
    (input_dir / "train-0.jsonl").write_text(
        "\r\n".join([*lines[:150], "", "{cut", *lines[150:200]])
    )
    (input_dir / "train-1.jsonl").write_text("\n".join(lines[200:280]))
    (input_dir / "test.jsonl").write_text("\n".join(lines[280:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = ingest.load_json_lines(spark, str(input_dir), "math", output_dir)

    train_df = loaded_df.filter(
        (col("split") == "train") & (col("status") == "ok")
    ).orderBy("position")
    assert [(row.position, row.question) for row in train_df.collect()] == [
        (n, f"q{n + 1}") for n in range(280)
    ]
    (bad_record,) = pq.read_table(f"{output_dir}/v000001/quarantine").to_pylist()
    assert (bad_record["line_no"], bad_record["line"], bad_record["status"]) == (
        152,
        "{cut\r",
        "malformed",
    )
    previews = shaping.prompt_previews(spark, output_dir).collect()
    assert (
        len({row.example_id for row in previews})
        == len({row.ground_truth for row in previews})
        == 300
    )
