"""Find all 64-bit fingerprints within a Hamming radius of each other using vantage-point trees (Yianilos 1993).

Each node picks one fingerprint as its vantage point and splits its members at the median distance into an inner
and an outer child. By the triangle inequality, two fingerprints can match only if their distances from the vantage
point differ by at most the radius. Only outer members within that radius of the split threshold are therefore
replicated to the inner child, as query-only points (``is_visitor``). A query point descends only into children
that could contain a match, and every matching pair ends up in a common leaf.

The upper levels of a tree run as Spark joins and produce shards of bounded size. Each task then applies the same
splitting rule locally to its shard and returns one edge per fingerprint instead of all pairs.

Unrelated fingerprints are roughly equidistant, so searching a tree of size n costs about n^1.75. The input is
therefore partitioned into a forest of trees with a fixed average size, which keeps the cost proportional to the
input size without missing any pair; see ``tree_masks``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    median,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tunemill.operators.tables import union_all
from tunemill.session import ship_package, get_shuffle_partitions
from tunemill.sources.storage import materialize

FINGERPRINT_BITS = 64
LEAF_SIZE = 48

# Number of matching pairs a task buffers before merging them into its connected components.
PAIRS_PER_MERGE = 2**18


@dataclass(frozen=True)
class TreeSizes:
    """Average fingerprints per tree, maximum members per shard, and average query points (visitors) per task."""

    tree_members: int = 6_000
    shard_members: int = 4_000
    task_visitors: int = 16_000

    def __post_init__(self):
        if min(self.tree_members, self.shard_members, self.task_visitors) < 1:
            raise ValueError(f"all values of {self} must be at least 1")


def link_close_fingerprints(
    points: DataFrame, radius: int, sizes: TreeSizes = TreeSizes()
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``radius`` bits.

    ``points`` must be a materialized table of distinct ``fingerprint`` values. ``sizes`` does not affect connectivity.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1} bits")
    spark = points.sparkSession
    ship_package(spark)
    n_points = points.count()
    n_trees = lit(max(-(-n_points // sizes.tree_members), 1))
    masks = (
        np.array(tree_masks(n_points, radius, sizes.tree_members), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), n_trees) for mask in masks
    )
    tree_ids = array(
        *(bucket * len(masks) + mask_index for mask_index, bucket in enumerate(buckets))
    )
    sharded = points.select(
        explode(tree_ids).alias("shard"), "fingerprint", lit(False).alias("is_visitor")
    )

    def search_shard(table: pa.Table) -> pa.Table:
        fingerprints = table["fingerprint"].to_numpy()
        is_visitor = table["is_visitor"].to_numpy()
        roots = _find_component_roots(
            len(fingerprints),
            find_close_pairs(fingerprints.view(np.uint64), is_visitor, radius),
        )
        is_linked = fingerprints[roots] != fingerprints
        return pa.table(
            {"node": fingerprints[is_linked], "root": fingerprints[roots[is_linked]]}
        )

    tasks = union_all(_shard_tasks(sharded, radius, sizes)).repartition(
        get_shuffle_partitions(spark), "shard", "task"
    )
    return tasks.groupBy("shard", "task").applyInArrow(
        search_shard, "node bigint, root bigint"
    )


def tree_masks(n_points: int, radius: int, tree_members: int) -> list[int]:
    """Return bit masks such that matching fingerprints agree under at least one. Each masked value selects a tree.

    With the bits split into ``radius + k`` blocks, matching fingerprints agree on at least ``k`` (Manku et al. 2007).
    Uses the smallest ``k`` that gives at least as many masked values as trees. ``k = 0`` gives one zero mask and tree.
    """
    for n_matching_blocks in range(FINGERPRINT_BITS - radius + 1):
        bounds = np.linspace(
            0, FINGERPRINT_BITS, radius + n_matching_blocks + 1, dtype=int
        ).tolist()
        masks = list(
            map(
                sum,
                combinations(
                    [2**high - 2**low for low, high in pairwise(bounds)],
                    n_matching_blocks,
                ),
            )
        )
        if n_points <= tree_members << min(mask.bit_count() for mask in masks):
            break
    return masks


def find_close_pairs(
    fingerprints: np.ndarray, is_visitor: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``radius``, one leaf at a time, excluding pairs of two query points."""
    stack = [(np.flatnonzero(~is_visitor), np.flatnonzero(is_visitor))]
    while stack:
        members, queries = stack.pop()
        member_values = fingerprints[members]
        if len(members) <= LEAF_SIZE or (member_values == member_values[0]).all():
            candidates = np.concatenate([members, queries])
            is_close = (
                np.bitwise_count(member_values[:, None] ^ fingerprints[candidates])
                <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), len(candidates))
            yield members[rows[rows < columns]], candidates[columns[rows < columns]]
            continue
        vantage = member_values[len(member_values) // 2]
        distances = np.bitwise_count(member_values ^ vantage)
        query_distances = np.bitwise_count(fingerprints[queries] ^ vantage)
        threshold = min(int(np.median(distances)), int(distances.max()) - 1)
        boundary_members = members[
            (distances > threshold) & (distances <= threshold + radius)
        ]
        stack.append(
            (
                members[distances <= threshold],
                np.append(
                    queries[query_distances <= threshold + radius], boundary_members
                ),
            )
        )
        stack.append(
            (
                members[distances > threshold],
                queries[query_distances > threshold - radius],
            )
        )


def _shard_tasks(
    points: DataFrame, radius: int, sizes: TreeSizes
) -> Iterator[DataFrame]:
    """Split oversized shards level by level, yielding the rows of each level's other shards with task IDs assigned."""
    fingerprint = col("fingerprint")
    is_visitor = col("is_visitor")
    is_oversized = col("n_members") > sizes.shard_members
    n_tasks = greatest(ceil(col("n_visitors") / sizes.task_visitors), lit(1))
    task_ids = when(is_visitor, array(pmod(xxhash64(fingerprint), n_tasks))).otherwise(
        sequence(lit(0), n_tasks - 1)
    )
    for level in count():
        sampling_key = when(~is_visitor, xxhash64(lit(level), fingerprint))
        shard_stats = materialize(
            points.groupBy("shard").agg(
                count_if(~is_visitor).alias("n_members"),
                count_if(is_visitor).alias("n_visitors"),
                min_by(fingerprint, sampling_key).alias("vantage"),
            )
        )
        finished = points.join(
            shard_stats.filter(~is_oversized).filter("n_members + n_visitors > 1"),
            "shard",
        )
        yield finished.select(*points.columns, explode(task_ids).alias("task"))
        if shard_stats.filter(is_oversized).isEmpty():
            return
        points = materialize(
            _split_shards(
                points,
                shard_stats.filter(is_oversized).select("shard", "vantage"),
                radius,
            )
        )


def _split_shards(
    points: DataFrame, vantage_points: DataFrame, radius: int
) -> DataFrame:
    """Route rows to inner and outer child shards. With only 65 possible distances, the median uses little memory."""
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    is_visitor = col("is_visitor")
    threshold = col("cut")
    threshold_expr = least(floor(median(distance)), F.max(distance) - 1).alias("cut")
    thresholds = materialize(
        points.filter(~is_visitor)
        .join(vantage_points, "shard")
        .groupBy("shard", "vantage")
        .agg(threshold_expr)
    )

    def route_to_child(name: str, condition: Column, as_visitor: Column) -> Column:
        return when(
            condition,
            struct(
                xxhash64("shard", lit(name)).alias("shard"),
                as_visitor.alias("is_visitor"),
            ),
        )

    inner = route_to_child(
        "inner", distance <= threshold + radius, is_visitor | (distance > threshold)
    )
    outer = route_to_child(
        "outer",
        distance > when(is_visitor, threshold - radius).otherwise(threshold),
        is_visitor,
    )
    return (
        points.join(thresholds, "shard")
        .select("fingerprint", inline(array(inner, outer)))
        .dropna()
    )


def _find_component_roots(
    n_nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(n_nodes)
    buffer = []
    n_buffered = 0
    for batch in pairs:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= PAIRS_PER_MERGE:
            roots = _merge_components(roots, np.hstack(buffer))
            buffer = []
            n_buffered = 0
    return _merge_components(roots, np.hstack(buffer)) if buffer else roots


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
