"""Tests that mid-task failures and retries do not affect operators that shuffle, train models or write files."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import replace_random_words, generate_text
from tunemill.llm.byte_bpe import BytePairCodec
from tunemill.llm.chat_windows import format_chats
from tunemill.llm.near_duplicates import find_near_duplicates
from tunemill.llm.prefix_trie import build_prefix_trie
from tunemill.llm.quality_classifier import fit_quality_classifier, score_quality
from tunemill.llm.quality_rules import apply_quality_rules
from tunemill.llm.simhash import find_simhash_duplicates
from tunemill.llm.spelled_tokenizers import (
    DEFAULT_BYTE_LEVEL_FILE,
    DEFAULT_SENTENCEPIECE_FILE,
    load_tokenizer,
)
from tunemill.llm.token_alignment import align_tokens, score_links
from tunemill.llm.warc import read_warc_chunks, summarize_records, write_warc
from tunemill.session import build_session
from tunemill.sources.storage import materialize, new_work_path


def archived(docs):
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    return summarize_records(
        read_warc_chunks(
            write_warc(pages, new_work_path(docs.sparkSession, "archives"))
        )
    )


def classified(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    return score_quality(docs, fit_quality_classifier(docs, labels, steps=20))


def docs_to_turns(docs):
    return docs.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
    )


def formatted(docs):
    return format_chats(
        docs_to_turns(docs), BytePairCodec({bytes([byte]): byte for byte in range(256)})
    )


def trie_nodes(docs):
    return build_prefix_trie(docs_to_turns(docs)).nodes


def link_scores(docs):
    a = load_tokenizer(None, DEFAULT_BYTE_LEVEL_FILE)
    b = load_tokenizer(None, DEFAULT_SENTENCEPIECE_FILE)
    return score_links(align_tokens(docs, a, b, ["links"]).drop("text"))


def results_with_and_without_losses(folder: str) -> list[tuple[list[dict], list[dict]]]:
    """Return each operator's rows with and without injected task failures.

    Must run in a separate process because the shared Spark session does not allow task retries.
    """
    spark_conf = {
        "spark.checkpoint.dir": folder,
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.log.level": "OFF",
    }

    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                open(f"{folder}/lost-{TaskContext.get().taskAttemptId()}", "x").close()
                raise ConnectionError("task lost")

    originals = [generate_text(120, seed) for seed in range(60)]
    texts = [
        *originals,
        *originals[:20],
        *(replace_random_words(text, 1) for text in originals[10:30]),
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    with build_session("local[2,2]", spark_conf) as spark:
        docs = materialize(
            spark.createDataFrame(
                rows, "doc_id bigint, text string, lang string, source string"
            )
        )
        flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
        operators = [archived, classified, formatted, trie_nodes, apply_quality_rules]
        operators += [find_near_duplicates, find_simhash_duplicates, link_scores]
        return [
            (collect_rows(operator(flaky_docs)), collect_rows(operator(docs)))
            for operator in operators
        ]


def test_task_retries_do_not_change_results(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(results_with_and_without_losses, str(tmp_path)).result()
    assert len(list(tmp_path.glob("lost-*"))) >= 2 * len(results)
    for retried, baseline in results:
        assert baseline
        assert_same_rows(retried, baseline)
