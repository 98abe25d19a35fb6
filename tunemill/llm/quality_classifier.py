"""Train a text quality classifier on labelled documents and use it to score a corpus.

The ``byte_cnn`` model is trained on a bounded sample. Its weights, about 100 kB regardless of data size, are
serialized with the scoring tasks, so no text is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tunemill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    get_segment_positions,
)
from tunemill.llm.byte_cnn import CHUNK_BYTES, ByteCNN, split_into_chunks, fit_network

MIN_SCORE = 0.3
N_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return coalesce(crc32(doc_id.cast("string")) % N_FOLDS == 0, lit(False))


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_documents: int = 16_384,
    max_chunks: int = 16,
    steps: int = 1_200,
    seed: int = 0,
) -> ByteCNN:
    """Train a classifier on the ``text`` of documents whose ``doc_id`` is labelled 0 or 1 and is not held out.

    The sample is limited to the first ``max_documents`` documents ordered by id hash. Each contributes at most
    ``max_chunks`` chunks spaced evenly across its full text, for up to 32 MiB in total by default. Both the sample
    and the trained model are independent of partitioning.

    Null ids and labels are ignored. Duplicate ids count once and use their lowest label. Unless both classes are
    present, all texts get the same score; with no labels, that score is 0.5.
    """
    label = col(label_col).cast("int")
    train_labels = labels.filter(label.isin(0, 1) & ~is_held_out(col("doc_id")))
    sampled_labels = (
        train_labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_documents)
    )
    chunks = map_texts(
        lambda texts: _sample_chunks_evenly(texts, max_chunks), "binary", "text"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", chunks.alias("chunks"))
        .groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = flatten_bytes(sample["chunks"].combine_chunks())
    chunk_counts = np.diff(offsets) // CHUNK_BYTES
    return fit_network(
        data.reshape(-1, CHUNK_BYTES),
        chunk_counts,
        sample["label"].to_numpy(),
        steps,
        seed,
    )


def score_quality(
    docs: DataFrame,
    model: ByteCNN,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= min_score``, otherwise 0).

    The score depends only on the text, which is never truncated. Null text is scored as an empty string. All rows
    are preserved, including duplicates, and empty input produces empty output. Existing ``score`` and ``predicted``
    columns are overwritten; other columns pass through unchanged, including nulls.
    """
    scored = docs.withColumn(
        "score", map_texts(model.probabilities, "double", text_col)
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: ByteCNN,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, preserving all columns."""
    return docs.filter(map_texts(model.probabilities, "double", text_col) >= min_score)


def _sample_chunks_evenly(texts: pa.StringArray, max_chunks: int) -> pa.Array:
    chunks, counts = split_into_chunks(texts)
    sample_sizes = np.minimum(counts, max_chunks)
    text_indices, positions = get_segment_positions(sample_sizes)
    chunk_indices = lengths_to_offsets(counts)[text_indices] + (
        2 * positions + 1
    ) * counts[text_indices] // (2 * sample_sizes[text_indices])
    return unflatten_bytes(
        chunks[chunk_indices].ravel(), lengths_to_offsets(sample_sizes * CHUNK_BYTES)
    )
