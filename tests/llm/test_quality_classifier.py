"""Tests for the byte-level CNN quality classifier: gradients, chunk coverage and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tunemill.llm.byte_cnn import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    KERNEL_SIZE,
    ByteCNN,
    split_into_chunks,
)
from tunemill.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_classifier,
    is_held_out,
    score_quality,
)
from tunemill.llm.queries import quality_scores


def corrupt_text(text: str) -> str:
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [
            generate_text(60, n) if n % 3 else corrupt_text(generate_text(60, n))
            for n in range(150)
        ],
    )
    return docs, docs.select(
        "doc_id", (col("doc_id") % 3 > 0).cast("int").alias("quality")
    )


@pytest.fixture(scope="module")
def network(labelled) -> ByteCNN:
    return fit_quality_classifier(*labelled, steps=60)


@pytest.mark.parametrize(
    "length", [0, 1, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 5_000]
)
def test_chunks_cover_every_convolution_window(length):
    text = bytes(np.random.default_rng(length).integers(1, 127, length, np.uint8))
    chunks, counts = split_into_chunks(pa.array([b"\0" * 300, text, b"\0" * 300]))
    text_chunks = [bytes(chunk) for chunk in chunks[counts[0] : counts[0] + counts[1]]]
    assert text_chunks and all(0 not in chunk for chunk in text_chunks)
    assert all(
        any(text[start : start + KERNEL_SIZE] in chunk for chunk in text_chunks)
        for start in range(length)
    )


def reference_probability(network: ByteCNN, text: str) -> float:
    """Compute the quality probability with a naive forward pass that loops over chunks, filters and positions."""
    data = text.encode().ljust(CHUNK_BYTES, b"\xff")
    chunk_logits = []
    filters, filter_bias, hidden, hidden_bias, output, (output_bias,) = (
        weights.tolist() for weights in network
    )
    for start in [
        *range(0, len(data) - CHUNK_BYTES, CHUNK_STRIDE),
        len(data) - CHUNK_BYTES,
    ]:
        windows = [
            data[pos : pos + KERNEL_SIZE]
            for pos in range(start, start + CHUNK_BYTES - KERNEL_SIZE + 1)
        ]
        pooled = [
            bias
            + max(
                sum(
                    filters[offset][byte][channel] for offset, byte in enumerate(window)
                )
                for window in windows
            )
            for channel, bias in enumerate(filter_bias)
        ]
        activations = [
            max(bias + math.sumprod(pooled, weights), 0)
            for bias, weights in zip(hidden_bias, zip(*hidden))
        ]
        chunk_logits.append(math.sumprod(activations, output))
    return 1 / (1 + math.exp(-output_bias - sum(chunk_logits) / len(chunk_logits)))


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteCNN.untrained(0.5, rng))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(400)[:length] for length in (127, 128, 129, 248, 249, 1_500)),
    ]
    expected = [reference_probability(network, text or "") for text in texts]
    assert column(
        score_quality(documents(spark, texts), network), "score"
    ) == pytest.approx(expected, rel=1e-9)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteCNN.untrained(0.5, rng))
    )
    texts = pa.array([generate_text(99, n)[:200] for n in range(4)])
    labels = np.array([0, 1, 1, 0])

    def loss(perturbed: ByteCNN) -> float:
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, grad in (
        network.gradient(split_into_chunks(texts)[0], labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, grad.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + dw}))
            for dw in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        )


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, network):
    clean = generate_text(2_000)
    corrupted = corrupt_text(generate_text(200_000))
    texts = [clean, f"{clean} {corrupted}", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    scores = column(score_quality(docs, network), "score")
    assert (
        scores[0] > 0.9 and scores[1] < 0.1 and all(0 <= score <= 1 for score in scores)
    )
    assert scores == [
        network.probabilities(pa.array([text or ""]))[0] for text in texts
    ]
    assert column(drop_low_quality(docs, network), "doc_id") == [
        n for n, score in enumerate(scores) if score >= 0.3
    ]


def test_weights_are_unaffected_by_held_out_labels_duplicates_nulls_and_partitioning(
    spark, labelled, network
):
    docs, labels = labelled
    flipped = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    invalid_labels = spark.sql("VALUES (NULL, 1), (1, NULL), (9999, 0)")
    labels = labels.withColumn("quality", flipped).union(invalid_labels)
    retrained = fit_quality_classifier(
        docs.union(docs).repartition(7), labels.union(labels), steps=60
    )
    assert all(map(np.array_equal, network, retrained))


def test_scores_are_constant_with_fewer_than_two_classes(labelled):
    docs, labels = labelled
    texts = pa.array(["", generate_text(50), corrupt_text(generate_text(50))])
    assert (
        fit_quality_classifier(docs.limit(0), labels).probabilities(texts).tolist()
        == [0.5] * 3
    )
    positive_only_network = fit_quality_classifier(
        docs, labels.filter("quality = 1"), max_documents=8
    )
    assert positive_only_network.probabilities(texts) == pytest.approx(0.9)


def test_held_out_recall_on_sample_documents(spark, sample_dir):
    rows = quality_scores(spark, sample_dir).collect()
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    assert sorted(row.doc_id for row in rows) == [
        row["doc_id"] for row in read_rows(sample_dir, "documents")
    ]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in [(1, 0.97), (0, 0.8)]:
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
