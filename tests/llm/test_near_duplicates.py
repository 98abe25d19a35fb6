"""Tests for near-duplicate detection against brute force, plus sketches, group search and connected components."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, recorded_plans, run_duckdb_query
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    find_component_roots,
)
from tunemill.llm import group_links, hyperminhash, near_duplicates
from tunemill.llm.components import connected_components
from tunemill.llm.group_links import link_within_groups
from tunemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tunemill.llm.prefix_filter import group_by_rare_elements
from tunemill.llm.queries import duplicate_components
from tunemill.llm.queries_sql import DUPLICATE_COMPONENTS
from tunemill.llm.set_changes import (
    delta_encode_sets,
    change_comparison,
    link_by_deltas,
)

DIFFERENCES_SCHEMA = "group bigint, node bigint, size bigint, elements array<bigint>"


def brute_force_components(texts, shingle_size: int, threshold_pct: int) -> list[dict]:
    sets = []
    for text in texts:
        words = tuple(
            re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        )
        sets.append(
            {
                words[i : i + shingle_size]
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    roots = find_component_roots(
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingles),
            "component_id": roots.get(n, n),
            "kept": n not in roots,
        }
        for n, shingles in enumerate(sets)
    ]


def make_edge_case_corpus() -> list[str | None]:
    chain = generate_text(400, "chain").split()
    base = generate_text(200, "base")
    passage = generate_text(100, "passage")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "É x y",
        "é x y",
        generate_text(60_000),
        replace_random_words(generate_text(60_000), 500),
    ]
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 200, 10)]
    texts += [replace_random_words(base, n % 9, n) for n in range(120)]
    texts += [f"{passage} {generate_text(3 + n % 30, n)}" for n in range(120)]
    texts += [f"{passage} {generate_text(36, n)}" for n in range(300)]
    # Prefixes of the same text, including pairs with a Jaccard similarity of exactly 17/20 and 16/20.
    texts += [
        generate_text(n, seed)
        for seed, lengths in enumerate([(22, 19), (24, 20), (22, 18)] * 10)
        for n in lengths
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block_members"), [(3, 85, 1024), (5, 80, 16)]
)
def test_components_match_brute_force(spark, width, percent, block_members):
    texts = make_edge_case_corpus()
    with recorded_plans(spark) as plans:
        actual = find_near_duplicates(
            documents(spark, texts), width, percent / 100, block_members=block_members
        )
    assert_same_rows(actual, brute_force_components(texts, width, percent))
    # Each additional Python operator in a plan would keep an extra Python worker alive per task.
    assert max(plan.count("ArrowEvalPython") for plan in plans) == 1
    used_large_group_paths = [
        any(marker in plan for plan in plans) for marker in ("dense_rank", "changes#")
    ]
    assert used_large_group_paths == [block_members < len(texts)] * 2


@pytest.fixture
def rows_sent(monkeypatch) -> Counter:
    """Count the rows passed to group searches, keyed by comparison column."""
    original_search = group_links._search
    counts = Counter()

    def search_and_count(members, *args, **kwargs):
        counts.update(
            dict.fromkeys(
                {"registers", "text", "changes", "value"} & {*members.columns},
                members.count(),
            )
        )
        return original_search(members, *args, **kwargs)

    monkeypatch.setattr(group_links, "_search", search_and_count)
    return counts


def test_templated_pages_just_below_threshold_avoid_all_pairs_comparison(
    spark, rows_sent
):
    template = generate_text(176, "template")
    texts = [f"{template} {generate_text(22 + n % 5, n)}" for n in range(600)]
    texts += [f"{text} more" for text in texts[::100]]
    actual = find_near_duplicates(documents(spark, texts), 3, 0.85, block_members=32)
    assert_same_rows(actual, brute_force_components(texts, 3, 85))
    assert len(texts) / 2 < rows_sent["text"] + rows_sent["changes"] < 2 * len(texts)


def test_searched_rows_scale_near_linearly_with_edited_copies(
    spark, rows_sent, record_property
):
    row_counts = []
    for n_copies in (400, 1_600):
        texts = [
            replace_random_words(generate_text(200, "page"), 4, n)
            for n in range(n_copies)
        ]
        expected = brute_force_components(texts, 3, 85)
        assert_same_rows(
            find_near_duplicates(documents(spark, texts), 3, 0.85, block_members=64),
            expected,
        )
        assert (
            not all(row["kept"] for row in expected)
            and rows_sent["text"] < 1.2 * n_copies
        )
        row_counts.append(rows_sent.copy())
        rows_sent.clear()
    record_property("rows_sent", row_counts)
    assert all(
        row_counts[1][col] <= 5 * row_counts[0][col]
        for col in ("registers", "text", "changes")
    )


def test_hash_collisions_do_not_link_dissimilar_sets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SET_KEY", ["n_shingles"])
    a = generate_text(100, "a")
    b = generate_text(100, "b")
    texts = [
        a,
        b,
        b,
        a.upper(),
        generate_text(100, "c"),
        replace_random_words(b, 1),
        "x y z x y z",
        "y z x y z x y",
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), 3, 0.85),
        brute_force_components(texts, 3, 85),
    )


def test_delta_comparison_matches_full_set_comparison(spark):
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(12), rng.randint(1, 12 if n % 2 else 3)), 100 + n % 70}
        for n in range(120)
    ]
    rows = [
        (n % 2, n, len(elements), list(elements ^ sets[n % 2]))
        for n, elements in enumerate(sets)
    ]
    deltas = delta_encode_sets(
        spark.createDataFrame(rows, DIFFERENCES_SCHEMA)
    ).toArrow()
    for group, threshold in [(0, Fraction(1, 3)), (1, Fraction(3, 4))]:
        members = deltas.filter(deltas["group"].to_numpy() == group)
        member_sets, are_linked = [
            sets[n] for n in members["node"].to_pylist()
        ], change_comparison(threshold, members)
        expected = [
            [len(a & b) >= threshold * len(a | b) for b in member_sets]
            for a in member_sets
        ]
        actual = [
            are_linked(i, np.arange(len(member_sets))) for i in range(len(member_sets))
        ]
        assert (
            np.triu(expected, 1).any()
            and (np.triu(actual, 1) == np.triu(expected, 1)).all()
        )


def test_link_by_deltas_prunes_candidates_without_changing_components(spark, rows_sent):
    rng, n_groups = random.Random(0), 150
    pages = [
        {*range(20), *range(100 * n, 100 * n + rng.randrange(7))}
        for n in range(1, 8 * n_groups)
    ]
    sets = [
        page ^ {*rng.sample(range(15, 25), rng.choice([0, 1, 4]))} for page in pages
    ]
    rows = [
        (n % n_groups, n, len(elements), list(elements ^ sets[n % n_groups]))
        for n, elements in enumerate(sets)
    ]
    links = link_by_deltas(
        spark.createDataFrame(rows, DIFFERENCES_SCHEMA), Fraction(17, 20), 100
    ).collect()
    pairs = (
        (m, n, a, b)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if (n - m) % n_groups == 0
    )
    assert find_component_roots(links) == find_component_roots(
        (m, n) for m, n, a, b in pairs if 20 * len(a & b) >= 17 * len(a | b)
    )
    assert (
        len(find_component_roots(links)) > 50 and rows_sent["changes"] < len(sets) / 2
    )


def test_large_sparse_group_merges_between_rounds_instead_of_pairing_all_blocks(
    spark, rows_sent
):
    n_members, block_size = 2_400, 40

    def is_linked(left, right):
        return (left * right * 2_654_435_761 + left + right) % 1_000_003 % 60 == 0

    def make_pseudorandom_comparator(members):
        values = members["value"].to_numpy()
        return lambda index, candidates: is_linked(values[index], values[candidates])

    members = spark.range(n_members).selectExpr(
        "1L AS group", "id AS node", "1 AS n_bytes", "id AS value"
    )
    links = link_within_groups(
        members, make_pseudorandom_comparator, block_size
    ).collect()
    values = np.arange(n_members)
    assert find_component_roots(links) == find_component_roots(
        np.argwhere(is_linked(values[:, None], values)).tolist()
    )
    assert rows_sent["value"] < n_members * (n_members / block_size) / 4


@pytest.mark.parametrize("n_own", [30, 12])
def test_prefix_filter_groups_all_similar_sets_and_prunes_templated_sets(spark, n_own):
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(9), rng.randint(1, 9)), *range(100 * n, 100 * n + n % 3)}
        for n in range(1, 300)
    ]
    templated_sets = [
        {*range(10, 80), *range(100 * n, 100 * n + n_own)} for n in range(300, 400)
    ]
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets + templated_sets)),
        "node bigint, elements array<bigint>",
    )
    groups_by_node = defaultdict(set)
    for group, node in group_by_rare_elements(sets_df, Fraction(3, 4)).collect():
        groups_by_node[node].add(group)
    assert max(groups_by_node) < len(sets)
    similar_pairs = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert similar_pairs and all(
        groups_by_node[m] & groups_by_node[n] for m, n in similar_pairs
    )


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(100, seed) for seed in "abc")
    rows = [
        (None, a),
        (None, a),
        (1, a),
        (1, a),
        (2, a.upper()),
        (2, b),
        (3, replace_random_words(b, 1)),
        (4, c),
        (5, None),
    ]
    docs = spark.createDataFrame(
        rows + rows[-2:], "doc_id bigint, text string"
    ).withColumn("row", lit("mine"))
    actual = (
        find_near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    )
    assert len(actual) == len(rows) + 2
    assert set(actual) == {
        (None, None, True),
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
        (4, 4, True),
        (5, 5, True),
    }
    expected = [
        {"doc_id": n, "text": text, "row": "mine"}
        for n, text in [*rows[:3], *rows[-2:]]
    ]
    assert_same_rows(drop_near_duplicates(docs), expected)


def random_sketches(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(n_shared).integers(
        2**64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    set_ids = np.repeat(np.arange(n_pairs), n_shared + n_unique)
    return tuple(
        hyperminhash.sketch(part.ravel(), set_ids, n_pairs)
        for part in (hashes[:, n_unique:], hashes[:, :-n_unique])
    )


def test_register_encodes_leading_zeros_and_mantissa():
    bucket_3_hashes = [3 << 56 | 0b1_0000000101_111 << 36, 3 << 56 | 1 << 52]
    (registers,) = hyperminhash.sketch(
        np.array(bucket_3_hashes, np.uint64), np.zeros(2, np.int64), 1
    )
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(registers[3], 2**hyperminhash.MANTISSA_BITS) == (3 + 1, 0b101)


@pytest.mark.parametrize("scale", [1, 10, 100])
def test_pairs_at_threshold_share_a_band_and_meet_estimate_lower_bound(scale):
    left, right = random_sketches(1_000, 34 * scale, 3 * scale)
    width = hyperminhash.choose_band_width(0.85)
    size = 37 * scale
    assert (
        (
            hyperminhash.compute_band_keys(left, width)
            == hyperminhash.compute_band_keys(right, width)
        )
        .any(axis=1)
        .all()
    )
    estimates = [
        hyperminhash.estimate_jaccard(a, size, b[None], np.array([size]))[0]
        for a, b in zip(left, right)
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.004)
    assert min(estimates) >= hyperminhash.estimate_lower_bound(0.85)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = random_sketches(5_000, 0, 1_024)
    mean_collisions = (
        ((left == right) & (left != hyperminhash.EMPTY_REGISTER)).sum(axis=1).mean()
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(1_024, np.array([1_024]))[0], rel=0.2
    )
    assert not (
        hyperminhash.compute_band_keys(left, 7)
        == hyperminhash.compute_band_keys(right, 7)
    ).any()


def test_large_group_search_bounds_task_size_and_comparison_count(spark):
    n_members, block_size = 6_000, 200
    comparisons = spark.sparkContext.accumulator(0)

    def make_distance_comparator(members):
        assert members.num_rows < 3 * block_size
        values = members["value"].to_numpy()

        def are_close(index, candidates):
            comparisons.add(len(candidates))
            return abs(values[candidates] - values[index]) <= 1

        return are_close

    # All values are equal except for one outlier and a chain whose members match only their neighbours.
    members = spark.range(n_members).selectExpr(
        "1L AS group",
        "id AS node",
        "1 AS n_bytes",
        "CASE WHEN id = 0 THEN 99 WHEN id < 6 THEN id ELSE 0 END AS value",
    )
    links = link_within_groups(members, make_distance_comparator, block_size).collect()
    assert find_component_roots(sorted(map(sorted, links))) == dict.fromkeys(
        range(2, n_members), 1
    )
    assert len(links) < 3 * n_members and comparisons.value < 20 * n_members


def test_connected_components_on_long_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(100), 100)
    links = [
        *pairwise(path),
        *((999, n) for n in range(200, 300)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    assert dict(
        connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    ) == find_component_roots(links)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, DUPLICATE_COMPONENTS)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(duplicate_components(spark, sample_dir), expected)
