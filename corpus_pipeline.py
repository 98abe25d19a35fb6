"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, redaction and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes all of
``docs``. All stages except the last preserve the input columns, including extra columns with any name.
Texts are never truncated, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tunemill.llm.decontamination import drop_contaminated
from tunemill.llm.near_duplicates import drop_near_duplicates
from tunemill.llm.quality_classifier import drop_low_quality, fit_quality_classifier
from tunemill.llm.queries import with_round_trips
from tunemill.llm.randomness_model import fit_randomness_model
from tunemill.llm.secret_scan import label_samples, redact_secrets
from tunemill.llm.stage_runs import run_stages
from tunemill.llm.tables import read_corpus_table
from tunemill.sources.tables import repartition_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the byte-level quality classifier on the labelled documents and drop documents scoring below 0.3.

    Duplicate rows are kept or dropped together. If no document is labelled, all rows are kept.
    """
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(repartition_if_small(docs), classifier)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, per cluster connected by five-word shingle similarity >= 0.8.

    Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Duplicate rows are kept or dropped together."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. Keeps all rows; null text stays null."""
    redacted = redact_secrets(
        repartition_if_small(docs), fit_randomness_model(label_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), col("n_chars"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` and byte-level BPE ``token_ids``, with digests of the ids and the decoded text."""
    return with_round_trips(repartition_if_small(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``. Each stage's output is written to shared storage and read back by the next.

    Pass ``output_dir`` to retain every stage's output and row counts, and to resume an interrupted run.
    """
    return run_stages(spark, sf_dir, STAGES, output_dir)
