"""Link similar members within each group without enumerating pairs or loading a large group into one task.

Each task searches a bounded set of members and returns one link per member, pointing to the root of its connected
component. Members that are already connected are not compared again, so near-duplicates cost one comparison each.

A group too large for one task is hash-partitioned into blocks, and a few of its members are replicated to every
block as anchors. Members linked to the most frequent root are "settled": they are connected regardless of block.
Only the remaining "unresolved" members are then compared with all other blocks. No link is lost, and a very large
group of near-duplicates still takes linear work.

That would be quadratic for a hot group, meaning one with many unresolved members. In such a group, they are first
compared with only two blocks, then four, and so on. After each round, all links found so far are merged and the
members of the largest component are marked as settled. If a fraction ``p`` of the pairs is similar, a member is
connected after about ``1 / p`` comparisons, regardless of group size. Only members that remain unresolved are
compared with all others. The caller may also supply a custom search for hot groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tunemill.llm.components import connected_components
from tunemill.operators.tables import union_all
from tunemill.session import ship_package
from tunemill.sources.storage import materialize

# Preprocesses a task's members and returns a function that tests which candidates are similar to a given member.
ComparatorFactory = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_BYTES = 4 * 2**20
BLOCK_MEMBERS = 128
MEMBERS_PER_ANCHOR = 16

# A group with more than this many blocks of unresolved members is treated as a hot group.
MAX_UNRESOLVED_BLOCKS = 4


def link_within_groups(
    members: DataFrame,
    comparer: ComparatorFactory,
    block_members: int = BLOCK_MEMBERS,
    search_hot_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``node``, ``root``) that form the same components as all similar pairs within each group.

    ``members`` must have ``group``, ``node``, the member's size as ``n_bytes``, and any columns ``comparer`` reads.
    A block holds about ``block_members`` rows or ``BLOCK_BYTES``, whichever is smaller, and a task holds at most two
    blocks. If given, ``search_hot_groups`` replaces the default search for hot groups: it receives all their members
    and returns their links.
    """
    ship_package(members.sparkSession)
    load = greatest(col("n_bytes"), lit(BLOCK_BYTES // block_members))
    members = materialize(members.withColumn("load", load))
    group_sizes = members.groupBy("group").agg(
        _count_blocks(col("load")).alias("n_blocks")
    )
    large_groups = materialize(group_sizes.filter("n_blocks > 1"))
    if large_groups.isEmpty():
        return _search(members, comparer).select("node", "root")

    small_group_links = _search(
        members.join(large_groups, "group", "left_anti"), comparer
    )
    split_members = members.join(large_groups, "group")
    anchor_links = materialize(_search_blocks(split_members, comparer))
    split_members = materialize(_with_settled_flag(split_members, anchor_links))
    layouts, link_dfs = materialize(_compute_block_layouts(split_members)), [
        small_group_links
    ]
    is_hot = col("n_loose") > MAX_UNRESOLVED_BLOCKS
    if search_hot_groups and not layouts.filter(is_hot).isEmpty():
        link_dfs.append(
            search_hot_groups(
                split_members.join(layouts.filter(is_hot), "group", "left_semi").select(
                    members.columns
                )
            )
        )
        layouts = layouts.filter(~is_hot)
    link_dfs += _search_in_rounds(
        split_members, layouts, anchor_links.select("node", "root"), comparer
    )
    return union_all(links.select("node", "root") for links in link_dfs)


def _search_in_rounds(
    members: DataFrame,
    layouts: DataFrame,
    links: DataFrame,
    comparer: ComparatorFactory,
) -> Iterator[DataFrame]:
    """Yield the links from each round. A group's last round compares its unresolved members with all others."""
    n_blocks = col("n_loose") + col("n_settled")
    n_target_blocks = 2
    while True:
        needs_more_rounds = (col("n_loose") > MAX_UNRESOLVED_BLOCKS) & (
            n_blocks > 2 * n_target_blocks
        )
        yield _search_block_pairs(
            members.join(layouts.filter(~needs_more_rounds), "group"),
            n_blocks,
            comparer,
        )
        if layouts.filter(needs_more_rounds).isEmpty():
            yield links
            return
        members = members.join(layouts.filter(needs_more_rounds), "group")
        new_links = _search_block_pairs(members, lit(n_target_blocks), comparer)
        links = connected_components(links.union(new_links.select("node", "root")))
        member_roots = members.join(links, "node", "left").select(
            "group", "node", coalesce("root", "node").alias("root")
        )
        members = materialize(
            _with_settled_flag(
                members.drop("is_settled", "n_loose", "n_settled"), member_roots
            )
        )
        layouts = materialize(_compute_block_layouts(members))
        n_target_blocks = 2 * n_target_blocks


def _count_blocks(load: Column) -> Column:
    return ceil(zeroifnull(F.sum(load)) / BLOCK_BYTES).cast("int")


def _hash_bucket(n_buckets: Column, salt: str) -> Column:
    return pmod(xxhash64("node", lit(salt)), n_buckets).cast("int")


def _search_blocks(members: DataFrame, comparer: ComparatorFactory) -> DataFrame:
    n_blocks = col("n_blocks")
    is_anchor = _hash_bucket(n_blocks * MEMBERS_PER_ANCHOR, "anchor") == 0
    blocks = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(_hash_bucket(n_blocks, "block"))
    )
    return _search(
        members.withColumn("task", explode(blocks)), comparer, goes_first=is_anchor
    )


def _with_settled_flag(members: DataFrame, member_roots: DataFrame) -> DataFrame:
    """Add ``is_settled``: whether a member is linked to the most frequent root in its group."""
    root_counts = member_roots.groupBy("group", "root").count()
    top_roots = root_counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    settled = member_roots.join(top_roots, ["group", "root"]).select(
        "group", "node", lit(True).alias("is_settled")
    )
    return members.join(settled.distinct(), ["group", "node"], "left").fillna(
        {"is_settled": False}
    )


def _compute_block_layouts(members: DataFrame) -> DataFrame:
    """Count the unresolved (``n_loose``) and settled (``n_settled``) blocks of each group with unresolved members."""
    block_counts = members.groupBy("group").agg(
        _count_blocks(when(~col("is_settled"), col("load"))).alias("n_loose"),
        _count_blocks(when(col("is_settled"), col("load"))).alias("n_settled"),
    )
    return block_counts.filter("n_loose > 0")


def _search_block_pairs(
    members: DataFrame, n_target_blocks: Column, comparer: ComparatorFactory
) -> DataFrame:
    """Compare each unresolved block with the first ``n_target_blocks`` blocks, numbering settled blocks first."""
    is_settled = col("is_settled")
    n_unresolved = col("n_loose")
    n_settled = col("n_settled")
    block = when(is_settled, _hash_bucket(n_settled, "pair")).otherwise(
        n_settled + _hash_bucket(n_unresolved, "pair")
    )
    first_partner = when(
        is_settled, when(block < n_target_blocks, n_settled)
    ).otherwise(0)
    partners = sequence(
        first_partner,
        when(block < n_target_blocks, n_unresolved + n_settled).otherwise(
            n_target_blocks
        )
        - 1,
    )
    paired_members = (
        members.withColumn("partner", explode(partners))
        # Each pair's task also compares members within a block, so a self-pair is needed only if it is the only block.
        .filter((col("partner") != block) | (n_unresolved + n_settled == 1)).withColumn(
            "task", sort_array(array(block, col("partner")))
        )
    )
    return _search(
        paired_members, comparer, goes_first=is_settled, first_are_connected=True
    )


def _search(
    members: DataFrame,
    comparer: ComparatorFactory,
    goes_first: Column | bool = False,
    first_are_connected: bool = False,
) -> DataFrame:
    """Find connected components per group (and ``task``, if present), using each one's first member as its root."""

    def find_roots(table: pa.Table) -> pa.Table:
        table = table.sort_by([("goes_first", "descending"), ("node", "ascending")])
        n_connected = (
            int(table["goes_first"].to_numpy().sum()) if first_are_connected else 0
        )
        roots = find_component_roots(table.num_rows, comparer(table), n_connected)
        return pa.table(
            {
                "group": table["group"],
                "node": table["node"],
                "root": table["node"].take(roots),
            }
        )

    keys = [name for name in ("group", "task") if name in members.columns]
    # Repartition explicitly: after a join on group, Spark would keep all of a group's tasks in one partition.
    grouped = (
        members.withColumn("goes_first", lit(goes_first))
        .repartition(*keys)
        .groupBy(keys)
    )
    return grouped.applyInArrow(find_roots, "group bigint, node bigint, root bigint")


def find_component_roots(
    n: int, compare: Callable[[int, np.ndarray], np.ndarray], n_connected: int = 0
) -> np.ndarray:
    """Map each of ``n`` members to its component's lowest index. The first ``n_connected`` are already connected."""
    roots = np.zeros(n, np.int64)
    root = 0
    frontier = list(range(n_connected))
    unvisited = np.arange(n_connected, n)
    while len(unvisited):
        if not frontier:
            root, unvisited = unvisited[0], unvisited[1:]
            roots[root], frontier = root, [root]
            continue
        is_similar = compare(frontier.pop(), unvisited)
        roots[unvisited[is_similar]] = root
        frontier.extend(unvisited[is_similar])
        unvisited = unvisited[~is_similar]
    return roots
