"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints (Charikar 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so exact duplicates add no
search cost. The remaining matches are found by an exact search in ``vantage_trees``.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, min_by, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from tunemill.llm.batches import map_texts, lengths_to_offsets, get_segment_positions
from tunemill.llm.components import connected_components
from tunemill.llm.vantage_trees import (
    FINGERPRINT_BITS,
    TreeSizes,
    link_close_fingerprints,
)
from tunemill.llm.wide_joins import anti_join_wide, inner_join_wide
from tunemill.llm.words import SPACE, WHITESPACE_LOWER_TABLE
from tunemill.sources.storage import materialize, scratch_tables, new_work_path

SHINGLE_WORDS = 5
MAX_DIFFERING_BITS = 4
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def simhash(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of each full, untruncated text as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words joined
    by single spaces; a shorter text forms one shingle. A bit is set if it is set in the XXH64 hashes of more than
    half of the shingles, including duplicates, so ties leave it unset. Null, empty or blank text yields 0.
    """
    if shingle_words < 1:
        raise ValueError("shingles need at least one word")
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text_col)


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_differing_bits: int = MAX_DIFFERING_BITS,
    *,
    text_col: str = "text",
    sizes: TreeSizes = TreeSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Rows are linked if their ``simhash`` fingerprints differ in at most ``max_differing_bits`` bits, with no false
    negatives. ``component_id`` is the minimum ID in the connected component, and rows with that ID are ``kept``.

    Texts with no words have fingerprint 0 and are linked like any others. Rows with null or duplicate IDs are
    linked independently by their own text. A component containing only null IDs has a null ``component_id`` and is
    kept. Empty input yields empty output. Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    with scratch_tables(spark):
        rows = materialize(docs.select(col("doc_id").cast("bigint"), fingerprint))
        distinct_fingerprints = materialize(
            rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = link_close_fingerprints(
            distinct_fingerprints.select("fingerprint"), max_differing_bits, sizes
        )
        labels = materialize(
            _assign_component_ids(distinct_fingerprints, connected_components(edges))
        )
        labelled = rows.join(labels.hint("merge"), "fingerprint")
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return materialize(
            labelled.select(*rows.columns, "component_id", is_kept),
            new_work_path(spark, "components"),
        )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_differing_bits: int = MAX_DIFFERING_BITS,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_simhash_duplicates`` marks as ``kept``, with all columns unchanged.

    Texts with no words, including nulls, are deduplicated to one row. Rows with a null ID are always retained. If
    several kept rows share an ID and fingerprint, only the one with the smallest row hash is retained; fingerprints
    are recomputed only for these duplicate IDs. Empty input yields empty output.
    """
    components = find_simhash_duplicates(
        docs, shingle_words, max_differing_bits, text_col=text_col
    )
    id_stats = (
        components.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or("kept"), count("*"))
    )
    affected_ids = materialize(
        id_stats.toDF("doc_id", "kept", "count").filter("NOT kept OR count > 1")
    )
    unaffected_docs = anti_join_wide(docs, affected_ids, "doc_id")
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rows = docs.select("doc_id", col(text_col).alias("text"), struct("*").alias("row"))
    duplicates = inner_join_wide(rows, duplicate_ids, "doc_id").withColumn(
        "fingerprint", simhash("text", shingle_words)
    )
    keys = ["doc_id", "fingerprint"]
    deduplicated = duplicates.groupBy(keys).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    retained = deduplicated.join(
        components.filter("kept").select(keys).distinct().hint("merge"), keys
    )
    return unaffected_docs.union(retained.select("row.*"))


def _assign_component_ids(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Set each fingerprint's ``component_id`` to the minimum ``first_id`` in its component."""
    members = components.selectExpr(
        "root", "explode(array(node, root)) AS fingerprint"
    ).distinct()
    with_roots = materialize(
        distinct_fingerprints.join(members.hint("merge"), "fingerprint", "left")
    )
    linked = with_roots.filter("root IS NOT NULL")
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    singletons = with_roots.filter("root IS NULL").select("fingerprint", "first_id")
    return (
        linked.join(component_ids, "root")
        .select("fingerprint", "component_id")
        .union(singletons)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> np.ndarray:
    word_lists = [
        text.translate(WHITESPACE_LOWER_TABLE).split()
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    n_words = np.fromiter(map(len, word_lists), np.int64)
    word_buffer = b"".join(b" ".join([*words, b""]) for words in word_lists)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(word_buffer, np.uint8) == SPACE) + 1
    )

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, positions = get_segment_positions(n_shingles)
    word_indices = lengths_to_offsets(n_words)[text_indices] + positions
    starts = word_starts[word_indices]
    ends = (
        word_starts[word_indices + np.minimum(n_words, shingle_words)[text_indices]] - 1
    )
    shingles = map(word_buffer.__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_indices)
    )

    # Building a histogram per byte takes an eighth of the work of counting each bit separately.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, FINGERPRINT_BITS // 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )
