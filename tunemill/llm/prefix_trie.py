"""Conversation prefix trie and token savings from prefix caching.

Conversations that start with the same turns share the nodes for those turns. A trainer or server that caches a
shared prefix avoids recomputing its tokens for each additional conversation.

Texts are read once and never shuffled. A node's id is a 128-bit hash of its turns: the XOR of the SHA-256 hashes of
each turn and its depth (Zobrist 1970). This is a cumulative aggregate, so even a single very long conversation can
be hashed across many tasks. With a trillion nodes, the probability of an id collision is below 10^-14 per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from tunemill.functions.numbers import integer_divide
from tunemill.llm.batches import ddl_to_arrow_schema, rows_to_batches, rows_in
from tunemill.llm.centroid_rollup import COMPONENT_NODES, sum_subtrees
from tunemill.llm.columns import whole_text
from tunemill.operators.ordering import number_rows
from tunemill.session import ship_package
from tunemill.sources.storage import materialize, scratch_tables, new_work_path

ROOT = bytes(16)

# Number of turns per block when hashing a conversation.
BLOCK_TURNS = 2**12

# Ids that differ only in this many low bits are concatenated into the same chunk of a node's id list.
PIECE_BITS = 16

_DIGEST_HALVES = ["high", "low"]
_DIGESTS_SCHEMA = "node binary, ends_sha256 string"


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens_col: str | None = None,
    *,
    component_nodes: int = COMPONENT_NODES,
) -> PrefixTrie:
    """Build a prefix trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows, with no limit on length or count.

    Each distinct prefix of ``depth`` turns is a ``node``, with the root at depth 0. ``n_convs`` counts the
    conversations that start with that prefix. ``conversations`` can supply additional ids, which count toward the
    root even if they have no turns. Each node records its ``parent``, its own and its parent's lowest ``conv_id``,
    and ``n_children``. Two metrics are aggregated over its subtree, including the node itself: ``n_leaves`` counts
    leaf nodes, and ``saved_tokens`` sums the tokens in each node's last turn times ``n_convs - 1``. Token counts
    come from ``tokens_col``, using the maximum if identical turns disagree, and default to the text length in code
    points.

    Null roles and texts are treated as empty, null token counts as zero, and null turn numbers sort first. Ties on
    turn number are broken by content hash, consistently across conversations, and duplicate rows count as separate
    turns. Rows with a null ``conv_id`` are dropped. With no conversations, the trie is empty and has no root. Other
    columns are ignored regardless of name.
    """
    spark = turns.sparkSession
    text = whole_text("text")
    content_hash = unhex(sha2(concat(sha2(whole_text("role"), 256), text), 256))
    n_tokens = zeroifnull(tokens_col) if tokens_col else length(text)
    hashed_turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        *(
            _extract_digest_half(content_hash, name).alias(name)
            for name in _DIGEST_HALVES
        ),
        n_tokens.cast("bigint").alias("n_tokens"),
    )
    with scratch_tables(spark):
        steps = materialize(
            _build_transitions(materialize(hashed_turns.filter("conv_id IS NOT NULL")))
        )
        visits = steps.unionByName(
            _build_root_visits(steps, conversations), allowMissingColumns=True
        )
        nodes = materialize(_aggregate_nodes(visits))
        paths = steps.select(col("conv_id").alias("walk"), "node", "parent")
        subtree_totals = sum_subtrees(
            nodes, paths, ["n_leaves", "saved_tokens"], component_nodes
        )
        output_dir = new_work_path(spark, "trie")
        return PrefixTrie(
            materialize(
                _with_parent_and_child_count(subtree_totals, nodes),
                f"{output_dir}/nodes",
            ),
            materialize(
                visits.filter("n_later = 0").select("conv_id", "node"),
                f"{output_dir}/ends",
            ),
        )


def digest_ends(ends: DataFrame) -> DataFrame:
    """Return the SHA-256 of the ascending, comma-separated conversation ids for each ``node`` in a trie's ``ends``.

    SHA-256 is sequential, so the id list is built in parallel as bounded chunks, and only the finished chunks are
    streamed through the task that hashes them. Empty input produces empty output.
    """
    ship_package(ends.sparkSession)
    schema = ddl_to_arrow_schema(_DIGESTS_SCHEMA)

    def hash_node(node: bytes, chunks: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                hash_node(*group)
                for group in groupby(rows_in(batches), itemgetter("node"))
            ),
            schema,
            "node",
        )

    ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    ).alias("ids")
    chunks = ends.groupBy("node", shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        ids
    )
    return (
        chunks.repartition("node")
        .sortWithinPartitions("node", "piece")
        .mapInArrow(hash_partition, _DIGESTS_SCHEMA)
    )


def _extract_digest_half(digest: Column, name: str) -> Column:
    return conv(
        F.hex(substring(digest, 1 + 8 * _DIGEST_HALVES.index(name), 8)), 16, -10
    ).cast("bigint")


def _halves_to_bytes(*halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _build_transitions(turns: DataFrame) -> DataFrame:
    """Return one ``parent`` to ``node`` transition per turn, with its ``depth`` and the number of remaining turns."""
    numbered_turns = number_rows(
        turns, ["turn", *_DIGEST_HALVES], by=["conv_id"], start=1, name="depth"
    )
    turn_hash = unhex(sha2(concat_ws(" ", "depth", *_DIGEST_HALVES), 256))
    hashed_turns = numbered_turns.drop("turn").withColumns(
        {name: _extract_digest_half(turn_hash, name) for name in _DIGEST_HALVES}
    )
    hashed_turns = materialize(
        hashed_turns.withColumn("block", integer_divide("depth", BLOCK_TURNS))
    )

    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = (
        hashed_turns.groupBy("conv_id", "block")
        .agg(
            F.max("depth").alias("depth"),
            *(bit_xor(name).alias(name) for name in _DIGEST_HALVES),
        )
        .select(
            "conv_id",
            "block",
            F.max("depth").over(conversation_window).alias("n_turns"),
            struct(
                *(
                    zeroifnull(bit_xor(name).over(preceding_window)).alias(name)
                    for name in _DIGEST_HALVES
                )
            ).alias("carry"),
        )
    )
    running_window = (
        Window.partitionBy("conv_id", "block")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    node_halves = [
        bit_xor(name).over(running_window).bitwiseXOR(col("carry")[name])
        for name in _DIGEST_HALVES
    ]
    return hashed_turns.join(blocks.hint("merge"), ["conv_id", "block"]).select(
        "conv_id",
        "depth",
        "n_tokens",
        _halves_to_bytes(*node_halves).alias("node"),
        _halves_to_bytes(
            *(
                half.bitwiseXOR(col(name))
                for half, name in zip(node_halves, _DIGEST_HALVES)
            )
        ).alias("parent"),
        (col("n_turns") - col("depth")).alias("n_later"),
    )


def _build_root_visits(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    turn_counts = steps.filter("depth = 1").selectExpr(
        "conv_id", "n_later + 1 AS n_later"
    )
    if conversations is not None:
        default_counts = conversations.selectExpr("bigint(conv_id)", "0L").dropna()
        turn_counts = (
            turn_counts.union(default_counts)
            .groupBy("conv_id")
            .agg(F.max("n_later").alias("n_later"))
        )
    return turn_counts.withColumns(
        {"depth": lit(0), "n_tokens": lit(0), "node": lit(ROOT)}
    )


def _aggregate_nodes(visits: DataFrame) -> DataFrame:
    """Return one row per node with its contribution to the subtree totals. ``mass`` counts visits to its subtree."""
    nodes = visits.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("walk"),
        count("*").alias("n_convs"),
        F.sum(col("n_later") + 1).alias("mass"),
        (F.max("n_later") == 0).cast("bigint").alias("n_leaves"),
        ((count("*") - 1) * F.max("n_tokens")).alias("saved_tokens"),
    )
    return nodes.withColumns({"top": lit(ROOT), "is_leaf": col("n_leaves") == 1})


def _with_parent_and_child_count(
    subtree_totals: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``. Only nodes shared by multiple conversations need a lookup."""
    shared_nodes = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "walk AS parent_conv_id"
    )
    parent_lookup = materialize(
        nodes.groupBy("parent")
        .agg(count("*").alias("n_children"))
        .join(shared_nodes, "parent")
    )
    return (
        subtree_totals.join(
            parent_lookup.selectExpr("parent AS node", "n_children"), "node", "left"
        )
        .join(parent_lookup.drop("n_children"), "parent", "left")
        .select(
            "node",
            "parent",
            col("walk").alias("conv_id"),
            "depth",
            when(col("depth") > 0, coalesce("parent_conv_id", "walk")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            coalesce("n_children", (~col("is_leaf")).cast("bigint")).alias(
                "n_children"
            ),
            "n_leaves",
            "saved_tokens",
        )
    )
