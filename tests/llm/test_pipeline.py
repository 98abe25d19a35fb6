"""Tests for each corpus pipeline stage, using synthetic documents with injected defects."""

import os

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    sha256,
)
from tunemill.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tunemill.sources.storage import materialize

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = {n: generate_text(150, n) for n in range(80)}
LOW_QUALITY_DOCS = {
    100 + n: generate_text(150, n).replace(" ", "### ") for n in range(30)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_random_words(CLEAN_DOCS[2], 2)}
CONTAMINATED_DOCS = {300: f"{generate_text(100, 'before')} {BENCHMARK_ITEM}"}
# This is a fake credential.
DOCS_WITH_SECRETS = {400: f"{generate_text(150, 'leak')} password=0a1b2c3d4e5f6a7b end"}
REDACTED_DOCS = {400: f"{generate_text(150, 'leak')} [REDACTED] end"}


def write_corpus(spark, corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    docs = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }.items():
        spark.createDataFrame(rows, CORPUS_SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_its_target_defect_and_preserves_columns(spark, tmp_path):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), 0)
        for doc_id in list(CLEAN_DOCS | LOW_QUALITY_DOCS)[::2]
    ]
    corpus_dir = write_corpus(spark, tmp_path, list(texts.items()), labels)
    extra_cols = [
        "score",
        "kept",
        "count",
        "hits",
        "secrets",
        "contaminated",
        "token_ids",
        "label",
    ]
    docs = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        dict.fromkeys(extra_cols, lit("mine"))
    )
    input_dtypes = docs.dtypes

    for (_, stage), removed, changed in zip(
        STAGES,
        [LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}],
        [{}, {}, {}, REDACTED_DOCS],
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed
        } | changed
        expected = [
            (doc_id, text, None, "web", len(text), *["mine"] * len(extra_cols))
            for doc_id, text in texts.items()
        ]
        assert docs.dtypes == input_dtypes and sorted(docs.collect()) == expected

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encoded = STAGES[-1][1](spark, docs, corpus_dir).select("doc_id", "token_ids")
    assert sorted(encoded.collect()) == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize(
    "distinct", [[], [*EDGE_CASE_TEXTS, generate_text(200_000)]], ids=["empty", "odd"]
)
def test_edge_case_duplicate_and_unlabelled_rows_are_output_once(
    spark, tmp_path, distinct
):
    null_id_rows = [(None, text) for text in distinct[:4]]
    corpus_dir = write_corpus(
        spark, tmp_path, list(enumerate(distinct)) * 2 + null_id_rows, []
    )
    result = run(spark, corpus_dir).select("doc_id", "decoded_sha256").collect()
    expected = [
        (doc_id, sha256(text or ""))
        for doc_id, text in [*enumerate(distinct), *null_id_rows]
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_redacts_secrets_when_length_column_is_missing(spark, tmp_path):
    redacted = dict(STAGES)["secret_scan"](
        spark, documents(spark, DOCS_WITH_SECRETS.values()), str(tmp_path)
    )
    assert redacted.collect() == list(enumerate(REDACTED_DOCS.values()))
