"""Tests for the prefix trie against a reference dictionary of all prefixes, using synthetic conversations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, sha256
from tunemill.llm import centroid_rollup, prefix_trie
from tunemill.llm.batches import rebatch_by_key
from tunemill.llm.centroid_rollup import sum_subtrees_in_memory
from tunemill.llm.prefix_trie import build_prefix_trie
from tunemill.llm.queries import prefix_trie_digests
from tunemill.sources.tables import SCHEMAS


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves = Counter()
    saved_tokens = Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += node not in n_children
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    return [
        {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": n_children[node],
            "n_leaves": n_leaves[node],
            "saved_tokens": saved_tokens[node],
            "ends_sha256": sha256(
                ",".join(str(n) for n in ids if len(conversations[n]) == len(node))
            ),
        }
        for node, ids in ids_by_prefix.items()
    ]


def make_branching_conversations() -> dict[int, list[tuple]]:
    """Generate conversations that each extend a prefix of an earlier one. IDs are sparse and some are negative."""
    rng, conversations = random.Random(0), [[]]
    turns = [
        (role, text)
        for role in ("user", "use", "", None)
        for text in [*EDGE_CASE_TEXTS, "r", "ra", "a"]
    ]
    for _ in range(200):
        base = rng.choice(conversations)
        conversations.append(
            base[: rng.randint(0, len(base) + 3)]
            + rng.choices(turns, k=rng.choice([0, 1, 2, 9]))
        )
    return dict(
        zip(rng.sample(range(-(2**18), 2**18), len(conversations)), conversations)
    )


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 7 * pos - 20 if pos else None, *turn)
        for conv_id, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def fill_nulls(conversations) -> dict[int, list[tuple[str, str]]]:
    return {
        n: [(role or "", text or "") for role, text in turns]
        for n, turns in conversations.items()
    }


@settings(max_examples=200)
@given(
    steps=st.lists(
        st.tuples(
            st.sampled_from([0, 1, 1, 1, 2, 5, 99]),
            st.integers(1, 50),
            st.integers(-9, 9),
        )
    )
)
def test_centroid_rollup_computes_subtree_sums_for_any_weighted_forest(steps):
    parents = np.array(
        [
            max(node - parent_offset, 0)
            for node, (parent_offset, _, _) in enumerate(steps)
        ],
        int,
    )
    node_values = np.array([step[1:] for step in steps], int).reshape(-1, 2)
    expected = node_values.copy()
    for node in reversed(np.flatnonzero(parents != np.arange(len(steps)))):
        expected[parents[node]] += expected[node]
    assert (
        sum_subtrees_in_memory(parents, expected[:, 0], node_values) == expected
    ).all()


@given(keys=st.lists(st.integers(0, 5)).map(sorted), size=st.integers(1, 4))
@settings(max_examples=100)
def test_rebatch_splits_only_at_key_boundaries(keys, size):
    batches = pa.table({"key": pa.array(keys, pa.int8())}).to_batches(size)
    tables = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(tables, []) == keys and sum(len(set(table)) for table in tables) == len(
        set(keys)
    )
    assert all(len(table) < keys.count(table[0]) + size for table in tables)


def test_matches_reference_with_empty_conversations_and_conflicting_columns(spark):
    conversations = make_branching_conversations()
    ids = spark.createDataFrame(
        [(n,) for n in [*conversations, *conversations, None]], "conv_id bigint"
    )
    conflicting_cols = dict.fromkeys(
        ["node", "depth", "high", "block", "n_tokens", "top"], lit("mine")
    )
    actual = prefix_trie_digests(
        make_turns_df(spark, conversations).withColumns(conflicting_cols), ids
    )
    assert [] in conversations.values()
    assert_same_rows(actual, reference_trie(fill_nulls(conversations)))


def test_small_blocks_and_components_match_reference_with_few_split_levels(
    spark, monkeypatch
):
    conversations = {
        n: turns for n, turns in make_branching_conversations().items() if turns
    }
    conversations[0] = [("user", "again")] * 300
    conversations |= {
        n: conversations[0][: 40 * n] + [("user", "aside")] for n in range(1, 7)
    }
    original_split = centroid_rollup._split
    split_calls = []
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 7)
    monkeypatch.setattr(
        centroid_rollup,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    trie = build_prefix_trie(make_turns_df(spark, conversations), component_nodes=50)
    expected = [
        {name: row[name] for name in list(row)[:-1]}
        for row in reference_trie(fill_nulls(conversations))
    ]
    assert_same_rows(trie.nodes.drop("node", "parent"), expected)
    assert 2 < len(split_calls) < 7
    end_depths = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert dict(end_depths.collect()) == {
        n: len(turns) for n, turns in conversations.items()
    }


def test_handles_ties_duplicates_null_ids_long_texts_and_precomputed_token_counts(
    spark,
):
    tied_turns = [
        (0, "user", "x" * 10**6, 5),
        (0, "user", "y", 5),
        (0, "user", "y", 5),
        (1, "assistant", "z", None),
    ]
    rows = (
        [(1, *turn) for turn in tied_turns]
        + [(2, *turn) for turn in tied_turns[::-1]]
        + [(None, *tied_turns[0])]
    )
    turns = spark.createDataFrame(rows, f"{SCHEMAS['conversations']}, size int")
    nodes = build_prefix_trie(turns, tokens_col="size").nodes.select(
        "depth", "n_convs", "saved_tokens"
    )
    assert sorted(nodes.collect()) == [
        (0, 2, 15),
        (1, 2, 15),
        (2, 2, 10),
        (3, 2, 5),
        (4, 2, 0),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert prefix_trie_digests(make_turns_df(spark, {})).collect() == []
