"""Exact and near-duplicate document clustering.

1. Compute a HyperMinHash sketch of each document's word shingle set in a single pass over the texts.
2. Verify documents with the same set fingerprint against the one with the lowest id. Confirmed duplicates skip
   the remaining comparisons.
3. Bucket sketches by LSH band and link those whose estimated similarity is high enough. Each connected component
   is a candidate cluster. Hot buckets with many dissimilar documents, such as those sharing boilerplate, fall back
   to prefix filtering on their rarest shingles, which introduces no false negatives.
4. Fetch the candidates' texts and verify links on the full shingle sets. Large clusters whose members mostly fall
   just below the threshold, such as edited copies or templated pages, are compared using each member's delta from
   their shared content; see ``set_changes``.

Steps 3 and 4 avoid enumerating candidate pairs; see ``group_links``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    min_by,
    octet_length,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tunemill.llm import hyperminhash
from tunemill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    sum_segments,
)
from tunemill.llm.columns import unique_column_name, whole_text
from tunemill.llm.components import connected_components
from tunemill.llm.group_links import BLOCK_MEMBERS, link_within_groups
from tunemill.llm.prefix_filter import group_by_rare_elements
from tunemill.llm.set_changes import link_by_deltas
from tunemill.llm.sieve_joins import sieve_anti_join, sieve_join
from tunemill.llm.wide_joins import anti_join_wide, inner_join_wide
from tunemill.llm.words import (
    WHITESPACE_LOWER_TABLE,
    Words,
    factorize_rows,
    split_words,
)
from tunemill.sources.storage import materialize, scratch_tables, new_work_path

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Block size multiplier for deltas, which are much smaller and faster to compare than full texts.
CHANGES_PER_TEXT = 32

_SKETCH_TYPE = "struct<n_shingles:bigint,hash_sum:bigint,square_sum:bigint,registers:binary,bands:array<bigint>>"

# Order-independent set fingerprint: the size, the sum of element hashes and the sum of their squares.
_SET_KEY = ["n_shingles", "hash_sum", "square_sum"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    *,
    text_col: str = "text",
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each document is represented by the set of ``shingle_words``-word shingles in its untruncated text; a shorter
    text yields one shingle. Words are split on ASCII whitespace and compared ignoring ASCII case. Documents are
    linked if the Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the lowest id in
    the connected component, and the document with that id is marked ``kept``. Every link is verified exactly. The
    probability of missing a link right at the threshold is at most about ``hyperminhash.MAX_MISS_PROBABILITY``.

    Null, empty and blank texts have no shingles or links. Rows with a null id have no links or component and are
    kept. Rows with the same id share one component, which includes the links of all their texts. Empty input
    produces empty output. Other columns are ignored regardless of name.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    nodes = docs.select(
        col("doc_id").cast("bigint").alias("node"), col(text_col).alias("text")
    )
    sketch = map_texts(
        partial(
            _compute_sketches, shingle_words, hyperminhash.choose_band_width(threshold)
        ),
        _SKETCH_TYPE,
        "text",
    )

    def link_hot_buckets(members: DataFrame) -> DataFrame:
        shingles = map_texts(
            partial(_hash_shingle_sets, shingle_words), "array<bigint>", "text"
        ).alias("elements")
        hot_bucket_docs = inner_join_wide(
            nodes, materialize(members.select("node").distinct()), "node"
        )
        groups = group_by_rare_elements(
            materialize(hot_bucket_docs.select("node", shingles)), exact_threshold
        )
        return link_within_groups(
            _with_sketches(groups, valid_sketches), compare_sketches, block_members
        )

    def link_large_clusters(members: DataFrame) -> DataFrame:
        deltas = _diff_against_reference(members, shingle_words)
        return link_by_deltas(deltas, exact_threshold, CHANGES_PER_TEXT * block_members)

    with scratch_tables(spark):
        sketches = materialize(
            nodes.select("node", sketch.alias("sketch")).select("node", "sketch.*")
        )
        valid_sketches = sketches.where("node IS NOT NULL AND n_shingles > 0")
        exact_duplicates = _link_exact_duplicates(
            valid_sketches.select("node", *_SET_KEY), nodes, shingle_words
        )
        buckets = _with_sketches(
            _find_band_collisions(
                sieve_anti_join(valid_sketches, exact_duplicates, "node", *_SET_KEY)
            ),
            valid_sketches,
        )
        compare_sketches = partial(
            _make_sketch_comparator, hyperminhash.estimate_lower_bound(threshold)
        )
        clusters = _group_by_component(
            link_within_groups(
                buckets, compare_sketches, block_members, link_hot_buckets
            )
        )

        compare_sets = partial(_make_exact_comparator, shingle_words, exact_threshold)
        links = link_within_groups(
            _with_texts(clusters, nodes),
            compare_sets,
            block_members,
            link_large_clusters,
        )

        components = connected_components(
            links.union(exact_duplicates.select("node", "root"))
        )
        result = sketches.join(components.hint("merge"), "node", "left").select(
            col("node").alias("doc_id"),
            "n_shingles",
            coalesce("root", "node").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
        return materialize(result, new_work_path(spark, "components"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` component, preserving all columns.

    If several rows share a retained id, keep only the one with the lowest row hash.
    """
    dedup_results = find_near_duplicates(
        docs, shingle_words, threshold, text_col=text_col
    ).where("doc_id IS NOT NULL")
    affected_ids = materialize(
        dedup_results.groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
        .drop("count")
    )
    unaffected_docs = anti_join_wide(docs, affected_ids, "doc_id")
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    row_col = unique_column_name(docs, "row")
    duplicate_rows = inner_join_wide(
        docs.select("doc_id", struct("*").alias(row_col)), duplicate_ids, "doc_id"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        min_by(row_col, xxhash64(to_json(row_col))).alias(row_col)
    )
    return unaffected_docs.union(deduplicated.select(f"{row_col}.*"))


def _link_exact_duplicates(
    fingerprints: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Link each document to the lowest id with the same fingerprint, if their texts or shingle sets are equal."""
    id_ranges = fingerprints.groupBy(_SET_KEY).agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    duplicate_keys = materialize(id_ranges.where("root < last").drop("last"))
    candidates = materialize(
        fingerprints.join(duplicate_keys.hint("merge"), _SET_KEY)
        .repartition("node")
        .distinct()
    )
    texts = materialize(inner_join_wide(nodes, candidates, "node").distinct())
    root_texts = texts.where("node = root").select(
        *_SET_KEY, col("text").alias("first_text")
    )
    pairs = texts.where("node != root").join(root_texts.hint("merge"), _SET_KEY)
    texts_if_different = {
        name: when(col("text") != col("first_text"), col(name))
        for name in ("text", "first_text")
    }
    is_equal = (
        size(
            _shingle_symmetric_difference(shingle_words, "text", "first_text")[
                "elements"
            ]
        )
        == 0
    )
    return materialize(
        pairs.withColumns(texts_if_different)
        .where(is_equal)
        .select("node", "root", *_SET_KEY)
    )


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for each member of an LSH bucket with more than one entry."""
    entries = sketches.select(explode("bands").alias("group"), "node")
    shared_buckets = materialize(
        entries.groupBy("group").count().where("count > 1").select("group")
    )
    return sieve_join(entries, shared_buckets, "group")


def _with_sketches(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Join members to their sketches. Deduplicate groups by membership, as near-duplicates collide in many groups."""
    members = materialize(members)
    group_fingerprints = members.groupBy("group").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.sum(xxhash64("node").cast("decimal(28, 0)")).alias("roster_hash"),
    )
    unique_groups = (
        group_fingerprints.where("first < last")
        .groupBy("first", "last", "roster_hash")
        .agg(F.min("group").alias("group"))
    )
    retained_members = members.join(
        unique_groups.select("group").hint("merge"), "group"
    )
    groups = materialize(
        retained_members.groupBy("node").agg(collect_set("group").alias("groups"))
    )
    sized_sketches = sketches.select(
        "node", "n_shingles", "registers", octet_length("registers").alias("n_bytes")
    )
    return (
        inner_join_wide(sized_sketches, groups, "node")
        .distinct()
        .withColumn("group", explode("groups"))
        .drop("groups")
    )


def _group_by_component(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its connected component id as ``group``."""
    members = connected_components(links).selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    )
    return materialize(members.distinct())


def _diff_against_reference(members: DataFrame, shingle_words: int) -> DataFrame:
    """Return each member's set ``size`` and symmetric difference (``elements``) with its group's reference member."""
    references = materialize(
        members.groupBy("group").agg(min_by("text", xxhash64("text")).alias("model"))
    )
    diffs = members.join(references, "group").withColumn(
        "compared", _shingle_symmetric_difference(shingle_words, "text", "model")
    )
    return diffs.select("group", "node", "compared.*")


def _with_texts(members: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = (
        inner_join_wide(nodes, members, "node")
        .withColumn("text", whole_text("text"))
        .distinct()
    )
    return texts.withColumn("n_bytes", octet_length("text"))


def _extract_shingles(shingle_words: int, text: str) -> set[bytes]:
    words = split_words(text, WHITESPACE_LOWER_TABLE)
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    return {b" ".join(words[start : start + shingle_words]) for start in starts}


def _shingle_symmetric_difference(
    shingle_words: int, text_col: str, reference_col: str
) -> Column:
    """Return a text's shingle count (``size``) and unhashed symmetric difference with a reference (``elements``)."""

    @arrow_udf("struct<size:bigint,elements:array<binary>>")
    def diff_shingles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_reference_shingles = lru_cache(16)(
            partial(_extract_shingles, shingle_words)
        )
        for texts, references in batches:
            sizes, differences = [], []
            for text, reference in zip(texts, references):
                shingles = _extract_shingles(shingle_words, text.as_py())
                sizes.append(len(shingles))
                differences.append(shingles ^ get_reference_shingles(reference.as_py()))
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(differences, pa.list_(pa.binary())),
            ]
            yield pa.StructArray.from_arrays(columns, ["size", "elements"])

    return diff_shingles(whole_text(text_col), whole_text(reference_col))


def _hash_shingle_sets(shingle_words: int, texts: pa.StringArray) -> pa.ListArray:
    """Return the distinct shingle hashes of each text."""
    words = Words.of(texts, WHITESPACE_LOWER_TABLE)
    shingles = words.windows(shingle_words, keep_short=True)
    hashes = words.hashes(shingles).view(np.int64)
    is_first = ~pd.Index(hashes + shingles.texts).duplicated()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[shingles.offsets], hashes[is_first]
    )


def _compute_sketches(
    shingle_words: int, band_width: int, texts: pa.StringArray
) -> pa.StructArray:
    sets = _hash_shingle_sets(shingle_words, texts)
    hashes = sets.values.to_numpy().view(np.uint64)
    text_indices = sets.value_parent_indices().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    registers = hyperminhash.sketch(hashes, text_indices, len(texts))
    bands = hyperminhash.compute_band_keys(registers, band_width)
    row_offsets = np.arange(len(texts) + 1)
    columns = {
        "n_shingles": sizes,
        "hash_sum": sum_segments(hashes.view(np.int64), lengths_to_offsets(sizes)),
        "square_sum": sum_segments(
            (hashes * hashes).view(np.int64), lengths_to_offsets(sizes)
        ),
        "registers": unflatten_bytes(
            registers.ravel(), row_offsets * registers.strides[0]
        ).cast(pa.binary()),
        "bands": pa.ListArray.from_arrays(row_offsets * bands.shape[1], bands.ravel()),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _make_sketch_comparator(
    least_estimate: float, members: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    data, _ = flatten_bytes(members["registers"].combine_chunks())
    registers = data.view(np.uint16).reshape(members.num_rows, -1)
    sizes = members["n_shingles"].to_numpy()

    def are_likely_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        estimates = hyperminhash.estimate_jaccard(
            registers[query], sizes[query], registers[candidates], sizes[candidates]
        )
        return estimates >= least_estimate

    return are_likely_matches


def _make_exact_comparator(
    shingle_words: int, threshold: Fraction, members: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard comparator. Shingles are factorized by their words to rule out hash collisions."""
    shingles = Words.of(
        members["text"].combine_chunks(), WHITESPACE_LOWER_TABLE
    ).windows(shingle_words, keep_short=True)
    shingle_ids = factorize_rows(shingles.columns)
    is_first = ~pd.Index(shingle_ids * members.num_rows + shingles.texts).duplicated()
    sizes = sum_segments(is_first, shingles.offsets)
    sets = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sizes), shingle_ids[is_first]
    )

    def are_matches(query: int, candidates: np.ndarray) -> np.ndarray:
        in_query_set = np.zeros(len(shingle_ids), bool)
        in_query_set[sets[query].values.to_numpy()] = True
        candidate_sets = sets.take(candidates)
        overlap = sum_segments(
            in_query_set[candidate_sets.values.to_numpy()],
            candidate_sets.offsets.to_numpy(),
        )
        return (
            overlap * threshold.denominator
            >= (sizes[query] + sizes[candidates] - overlap) * threshold.numerator
        )

    return are_matches
