"""Queries that apply each corpus operator to a full table, with one summary row per document, page or conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tunemill.llm.byte_bpe import BytePairCodec, encode_and_decode
from tunemill.llm.chat_digests import digest_windows
from tunemill.llm.chat_windows import format_chats
from tunemill.llm.decontamination import find_contamination
from tunemill.llm.licenses import scan_licenses
from tunemill.llm.near_duplicates import find_near_duplicates
from tunemill.llm.prefix_trie import build_prefix_trie, digest_ends
from tunemill.llm.quality_classifier import (
    fit_quality_classifier,
    is_held_out,
    score_quality,
)
from tunemill.llm.quality_rules import STATISTICS, apply_quality_rules
from tunemill.llm.randomness_model import fit_randomness_model
from tunemill.llm.secret_scan import RULE_KINDS, label_samples, scan_secrets
from tunemill.llm.simhash import find_simhash_duplicates
from tunemill.llm.spelled_tokenizers import (
    DEFAULT_BYTE_LEVEL_FILE,
    DEFAULT_SENTENCEPIECE_FILE,
    load_tokenizer,
)
from tunemill.llm.tables import read_corpus_table, read_documents
from tunemill.llm.token_alignment import align_tokens, score_links
from tunemill.llm.token_counts import count_tokens
from tunemill.llm.warc import read_warc_chunks, summarize_records, write_warc
from tunemill.sources.storage import new_work_path
from tunemill.sources.tables import repartition_if_small


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's license matches and select the one with the most matched words."""
    candidates = transform(
        "licenses", lambda m: struct(m["matched_words"], -m["start"], m.alias("match"))
    )
    best_match = array_max(candidates)["match"]
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        _count(col("licenses")).alias("n_matches"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        _format_spans(col("licenses"), "license").alias("spans"),
    )


def formatted_chat_digests(
    turns: DataFrame, ranks_file: str | None = None
) -> DataFrame:
    """Format conversations as training windows and hash the turns and targets read back from them."""
    return digest_windows(
        format_chats(turns, BytePairCodec.load(ranks_file)), as_formatted=True
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, then hash the token IDs and the decoded text."""
    return with_round_trips(read_documents(spark, data_dir), ranks_file).drop(
        "token_ids"
    )


def with_round_trips(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count, and SHA-256 digests of the IDs and decoded text."""
    return encode_and_decode(
        docs.select("doc_id", "text"), BytePairCodec.load(ranks_file)
    ).select(
        "doc_id",
        _count(col("token_ids")).alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    return count_tokens(read_documents(spark, data_dir), model_file).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored = score_quality(repartition_if_small(docs), classifier)
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def secret_spans(
    spark: SparkSession, data_dir: str, samples_path: str | None = None
) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of the rule-based matches only.

    The randomness model is trained on the Parquet table at ``samples_path`` (columns ``sample`` and ``is_random``),
    or on words from the documents if no path is given.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    samples = spark.read.parquet(samples_path) if samples_path else label_samples(docs)
    scanned = scan_secrets(repartition_if_small(docs), fit_randomness_model(samples))

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(_count(filter_secrets(kind)).alias(f"n_{kind}") for kind in RULE_KINDS),
        sha2(_format_spans(filter_secrets(*RULE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document with fixed quality rules and distance-based outlier detection per language and source."""
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and summarize the records."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    archives = write_warc(pages, output_dir or new_work_path(spark, "archives"))
    records = summarize_records(read_warc_chunks(archives))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_intact",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and list the overlapping spans."""
    overlaps = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(col("spans")).alias("spans"),
    )


def duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag one document to keep per cluster."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words, threshold
    )


def simhash_components(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 4,
    max_differing_bits: int = 4,
) -> DataFrame:
    """Cluster documents by the Hamming distance of their SimHash fingerprints and flag one to keep per cluster."""
    components = find_simhash_duplicates(
        read_documents(spark, data_dir), shingle_words, max_differing_bits
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def prefix_trie_digests(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the conversation prefix trie with a digest of the conversations that end at it."""
    trie = build_prefix_trie(turns, conversations)
    node_digests = trie.nodes.join(
        digest_ends(trie.ends).hint("merge"), "node", "left"
    ).drop("node", "parent")
    return node_digests.withColumn(
        "ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256))
    )


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align each document's tokens from two tokenizers and score the aligned token pairs by frequency."""
    tok_a = load_tokenizer(a_file, DEFAULT_BYTE_LEVEL_FILE)
    tok_b = load_tokenizer(b_file, DEFAULT_SENTENCEPIECE_FILE)
    sizes = ["n_a", "n_b", "n_groups"]
    docs = read_documents(spark, data_dir)
    digest = (
        when(col("n_groups") > 0, sha2("listing", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = align_tokens(docs, tok_a, tok_b, [*sizes, "links", "listing"]).select(
        "doc_id", *sizes, "links", digest
    )
    return score_links(aligned).select(
        "doc_id", *sizes, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _count(items: Column) -> Column:
    return size(items).cast("bigint")


def _format_spans(spans: Column, *labels: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    fields = [*labels, "start", "end"]
    return array_join(
        transform(spans, lambda span: concat_ws(":", *(span[name] for name in fields))),
        ",",
    )
