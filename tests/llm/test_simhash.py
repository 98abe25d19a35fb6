"""Test SimHash against a reference implementation and vantage-point trees against brute-force search."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit
from xxhash import xxh64_intdigest

from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_component_roots,
)
from tunemill.llm import vantage_trees
from tunemill.llm.queries import simhash_components
from tunemill.llm.simhash import (
    drop_simhash_duplicates,
    find_simhash_duplicates,
    simhash,
)
from tunemill.llm.vantage_trees import (
    TreeSizes,
    find_close_pairs,
    link_close_fingerprints,
    tree_masks,
)
from tunemill.operators.tables import union_all


def reference_fingerprint(text: str | None, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def brute_force_close_pairs(values: list[int], radius: int) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(values), 2)
        if (a ^ b).bit_count() <= radius
    ]


def reference_components(docs: list[tuple], width: int, radius: int) -> list[dict]:
    fingerprints = [reference_fingerprint(text, width) for _, text in docs]
    roots = find_component_roots(brute_force_close_pairs(fingerprints, radius))
    doc_ids_by_root = {}
    for i, (doc_id, _) in enumerate(docs):
        doc_ids_by_root.setdefault(roots.get(i, i), set()).update({doc_id} - {None})
    component_ids = [
        min(doc_ids_by_root[roots.get(i, i)], default=None) for i in range(len(docs))
    ]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": to_signed_int64(fingerprint),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for (doc_id, _), fingerprint, component_id in zip(
            docs, fingerprints, component_ids
        )
    ]


def flip_random_bits(
    value: int, n_bits: int, rng: random.Random, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


def make_edge_case_fingerprints() -> list[int]:
    """Return random values, pairs at and just beyond each radius, a chain, a dense cluster, and boundary values."""
    rng = random.Random(0)
    points = [rng.getrandbits(64) for _ in range(700)]
    points += [
        flip_random_bits(value, 1 + i % 7, rng) for i, value in enumerate(points[:500])
    ]
    for _ in range(60):
        points.append(flip_random_bits(points[-1], 4, rng))
    points += [
        flip_random_bits(points[0], rng.randint(1, 7), rng, among=20)
        for _ in range(300)
    ]
    return sorted({*points, 0, 15, 2**63, 2**64 - 1}, key=lambda _: rng.random())


@pytest.mark.parametrize("width", [1, 4])
def test_simhash_matches_reference_on_edge_cases(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  b\nC d",
        "x y " * 50 + generate_text(20),
        generate_text(30_000),
    ]
    actual = (
        documents(spark, texts)
        .select("doc_id", simhash("text", width))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1] for row in actual] == [
        to_signed_int64(reference_fingerprint(text, width)) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 4, 6, 40])
def test_tree_finds_each_close_pair_once(radius):
    points = make_edge_case_fingerprints()[: 300 if radius == 40 else None]
    is_visitor = np.arange(len(points)) % 3 == 0
    actual = np.hstack(
        list(find_close_pairs(np.array(points, np.uint64), is_visitor, radius))
    )
    expected = [
        pair
        for pair in brute_force_close_pairs(points, radius)
        if not is_visitor[list(pair)].all()
    ]
    assert sorted(map(tuple, np.sort(actual.T).tolist())) == expected


def test_triangle_inequality_prunes_most_comparisons(monkeypatch):
    values = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    count_bits = np.bitwise_count
    comparison_counts = []
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda bits: comparison_counts.append(bits.size) or count_bits(bits),
    )
    list(find_close_pairs(values, np.zeros(len(values), bool), 4))
    assert sum(comparison_counts) < len(values) ** 2 / 2 / 4


@pytest.mark.parametrize(
    ("n_points", "n_masks"), [(10**6, 1), (10**9, 5), (10**11, 15)]
)
def test_masks_assign_close_fingerprints_to_same_tree_at_any_scale(n_points, n_masks):
    masks = tree_masks(n_points, 4, 2**20)
    rng = random.Random(0)
    assert len(masks) == n_masks and all(
        n_points >> mask.bit_count() <= 2**20 for mask in masks
    )
    assert all(
        any(not diff_bits & mask for mask in masks)
        for diff_bits in (flip_random_bits(0, 4, rng) for _ in range(5_000))
    )


@pytest.mark.parametrize(
    "sizes", [TreeSizes(), TreeSizes(2**20, 300, 200), TreeSizes(100, 100, 50)], ids=str
)
def test_sharded_search_matches_brute_force_components(spark, sizes):
    points = make_edge_case_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in points], "fingerprint bigint"
    )
    expected = [
        (to_signed_int64(points[i]), to_signed_int64(points[j]))
        for i, j in brute_force_close_pairs(points, 4)
    ]
    assert find_component_roots(
        link_close_fingerprints(fingerprints_df, 4, sizes).collect()
    ) == find_component_roots(expected)


def test_dense_cluster_is_split_into_bounded_tasks(spark):
    cluster_df = spark.range(2**11).selectExpr(
        "0L AS shard", "id AS fingerprint", "false AS is_visitor"
    )
    assignments_df = union_all(
        vantage_trees._shard_tasks(
            cluster_df, 4, TreeSizes(shard_members=600, task_visitors=300)
        )
    )
    tasks = (
        assignments_df.groupBy("shard", "task")
        .agg(count_if(~col("is_visitor")), count_if("is_visitor"))
        .collect()
    )
    assert (
        max(task[2] for task in tasks) <= 600
        and max(task[3] for task in tasks) < 1.3 * 300
    )


def test_finds_exact_and_near_duplicates_with_edge_case_rows(spark):
    base = generate_text(1_500, "base")
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(base, i % 12, i) for i in range(40)),
        *[generate_text(30)] * 40,
        base.upper(),
    ]
    docs = [
        *enumerate(texts),
        (None, base),
        (None, "only here"),
        (3, base),
        (20, texts[20]),
    ]
    expected = reference_components(docs, 5, 4)
    assert (
        1
        < len({row["component_id"] for row in expected[len(EDGE_CASE_TEXTS) :][:40]})
        < 30
    )
    assert_same_rows(
        find_simhash_duplicates(
            spark.createDataFrame(docs, "doc_id bigint, text string")
        ),
        expected,
    )


def test_deduplication_preserves_columns_and_distinguishes_rows_with_same_id(spark):
    a = generate_text(1_500, "a")
    b = generate_text(100, "b")
    long_text = generate_text(60_000)
    retained_rows = [(1, a), (2, b), (2, long_text), (5, None), (None, a)]
    duplicate_rows = [
        (1, a),
        (2, a.upper()),
        (3, replace_random_words(a, 1)),
        (3, b),
        (4, replace_random_words(long_text, 2)),
        (6, ""),
        (7, " "),
    ]
    reference_rows = reference_components(retained_rows[:-1] + duplicate_rows[1:], 5, 4)
    assert [row["kept"] for row in reference_rows] == [True] * 4 + [False] * 6
    conflicting_columns = dict.fromkeys(
        ["row", "fingerprint", "kept", "count", "a.b"], lit("mine")
    )

    def make_df(rows):
        return spark.createDataFrame(rows, "doc_id bigint, body string").withColumns(
            conflicting_columns
        )

    assert_same_rows(
        drop_simhash_duplicates(
            make_df(duplicate_rows + retained_rows), text_col="body"
        ),
        make_df(retained_rows),
    )
    assert drop_simhash_duplicates(make_df([]), text_col="body").collect() == []


def test_simhash_components_match_reference_on_sample_documents(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"}
        for row in reference_components(docs, 4, 4)
    ]
    assert not all(row["kept"] for row in expected)
    assert_same_rows(simhash_components(spark, small_dir), expected)
