"""Test checkpointed stage runs: persisted output, row counts and resume behavior."""

import json

import pytest

from tunemill.llm.stage_runs import COUNTS_FILE, run_stages
from tunemill.llm.tables import read_corpus_table
from tunemill.sources.storage import exists


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stop(spark, docs, data_dir):
    return docs.filter("doc_id < 6 OR raise_error('stopped') IS NULL")


def collect_doc_ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.collect())


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    spark.range(12).selectExpr("id AS doc_id", "'text' AS text").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_failed_run_resumes_after_last_completed_stage(spark, corpus_dir, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark,
            corpus_dir,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("thirds", stop)],
            str(tmp_path),
        )
    result = run_stages(
        spark,
        corpus_dir,
        [("even", stop), ("thirds", make_filter_stage("doc_id % 3 = 0"))],
        str(tmp_path),
    )

    assert collect_doc_ids(result) == [0, 6]
    assert collect_doc_ids(
        read_corpus_table(spark, f"{tmp_path}/even", "documents")
    ) == [0, 2, 4, 6, 8, 10]
    assert {
        path.parts[-3]: json.loads(path.read_text())
        for path in tmp_path.glob(f"*/*/{COUNTS_FILE}")
    } == {
        "even": {"rows_in": 12, "rows_out": 6},
        "thirds": {"rows_in": 6, "rows_out": 2},
    }


def test_resume_rejects_different_input_or_stages(
    spark, corpus_dir, small_dir, tmp_path
):
    stages = [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))]
    assert collect_doc_ids(run_stages(spark, corpus_dir, stages, str(tmp_path))) == []
    for data_dir, other_stages in [(small_dir, stages), (corpus_dir, stages[::-1])]:
        with pytest.raises(ValueError, match="was begun with"):
            run_stages(spark, data_dir, other_stages, str(tmp_path))


@pytest.mark.parametrize("table", ["documents", "benchmark"])
def test_resume_rejects_added_input_files(spark, tmp_path, table):
    docs = spark.range(10).selectExpr("id AS doc_id", "'text' AS text")
    stages = [("all", make_filter_stage("true"))]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        len(
            collect_doc_ids(run_stages(spark, str(tmp_path), stages, f"{tmp_path}/run"))
        )
        == 10
    )
    docs.write.parquet(f"{tmp_path}/{table}.parquet", mode="append")
    with pytest.raises(ValueError, match="was begun with {'input_files'"):
        run_stages(spark, str(tmp_path), stages, f"{tmp_path}/run")


def test_run_without_output_dir_deletes_intermediate_files(spark, corpus_dir):
    intermediate_files = []

    def filter_low_ids(spark, docs, data_dir):
        intermediate_files.extend(docs.inputFiles())
        return docs.filter("doc_id < 3")

    result = run_stages(
        spark,
        corpus_dir,
        [("even", make_filter_stage("doc_id % 2 = 0")), ("low", filter_low_ids)],
    )
    assert collect_doc_ids(result) == [0, 2]
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )
