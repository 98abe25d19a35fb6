"""Delta-encode sets against the elements shared by the majority of their group.

Near-duplicates of a page share almost all their elements, so comparing full sets is mostly redundant work. A set can
be compared exactly using only the majority elements it lacks, the other elements it shares with another member,
and its count of unique elements. This takes a few integers per edit, regardless of page length.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)

from tunemill.llm.batches import lengths_to_offsets
from tunemill.llm.group_links import link_within_groups
from tunemill.sources.storage import materialize


def link_by_deltas(sets: DataFrame, threshold: Fraction, block_size: int) -> DataFrame:
    """Return edges with the same connected components as an all-pairs Jaccard ``threshold`` test within each group.

    Two sets are linked if their symmetric difference is small enough relative to their sizes. Each set's cost is
    the weighted count of its unique elements and deltas, minus that size-based allowance. Any two sets whose costs
    sum to 0 or less are linked, and both are also linked to the group's minimum-cost set. Other pairs can only
    match through shared deltas, so the search skips sets with no deltas or too many unique elements to match even
    the best candidate.
    """
    weight = threshold.denominator + threshold.numerator
    allowance = threshold.denominator - threshold.numerator
    base_cost = (
        col("n_own").cast("bigint") * weight - col("size").cast("bigint") * allowance
    )
    cost = base_cost + size("changes").cast("bigint") * weight
    deltas = materialize(delta_encode_sets(sets))
    min_cost_node = F.min(struct(cost.alias("charge"), "node")).alias("cheapest")
    bounds = deltas.groupBy("group").agg(min_cost_node, F.min(base_cost).alias("best"))
    members = deltas.join(materialize(bounds), "group")
    direct_edges = members.filter(cost + col("cheapest.charge") <= 0).select(
        "node", col("cheapest.node").alias("root")
    )
    candidates = members.filter(
        (size("changes") > 0) & (base_cost + col("best") <= 0)
    ).select(deltas.columns)
    return direct_edges.union(
        link_within_groups(
            candidates, partial(change_comparison, threshold), block_size
        )
    )


def delta_encode_sets(sets: DataFrame) -> DataFrame:
    """Replace ``elements`` with ``n_own`` and ``changes`` for each ``node`` in a ``group``, preserving ``size``.

    ``elements`` is the symmetric difference between the node's set and any fixed reference set for the group, such
    as one member's set. Elements are assigned IDs by value and are never hashed. A group's majority elements are
    numbered from 1 in a single task; there are fewer of them than twice the average number of elements per row.
    All other shared elements get negative IDs.
    """
    sets = materialize(sets.withColumn("member", monotonically_increasing_id()))
    exploded = sets.select("group", "member", explode("elements").alias("element"))
    group_sizes = materialize(sets.groupBy("group").agg(count("*").alias("n_members")))
    counts = (
        exploded.groupBy("group", "element")
        .count()
        .filter("count > 1")
        .join(group_sizes, "group")
    )
    is_majority = 2 * col("count") > col("n_members")
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("element"))
    element_ids = materialize(
        counts.filter(is_majority)
        .select("group", "element", row_number.cast("bigint").alias("number"))
        .union(
            counts.filter(~is_majority).select(
                "group", "element", -1 - monotonically_increasing_id()
            )
        )
    )
    majority_counts = materialize(
        element_ids.filter("number > 0")
        .groupBy("group")
        .agg(F.max("number").alias("n_common"))
    )
    shared = (
        exploded.join(element_ids, ["group", "element"])
        .groupBy("member")
        .agg(collect_list("number").alias("shared"))
    )

    shared_ids, majority_ids = (
        coalesce(ids, array()) for ids in (col("shared"), sequence(lit(1), "n_common"))
    )
    deltas = concat(
        array_except(majority_ids, shared_ids), array_except(shared_ids, majority_ids)
    )
    return (
        sets.join(shared, "member", "left")
        .join(majority_counts, "group", "left")
        .select(
            "group",
            "node",
            "size",
            (size("elements") - size(shared_ids)).alias("n_own"),
            deltas.alias("changes"),
        )
        .withColumn("n_bytes", 8 * size("changes"))
    )


def change_comparison(
    threshold: Fraction, members: pa.Table
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard predicate for ``delta_encode_sets`` rows, using an inverted index from delta to rows."""
    deltas = members["changes"].combine_chunks()
    _, codes, counts = np.unique(
        deltas.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    n_deltas = deltas.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(deltas)), n_deltas)
    offsets = lengths_to_offsets(n_deltas)
    inverted_index = pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts), row_indices[np.argsort(codes)]
    )
    sizes = members["size"].to_numpy().astype(np.int64)
    base_sizes = sizes - members["n_own"].to_numpy() - n_deltas

    def are_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        postings = inverted_index.take(
            codes[offsets[row] : offsets[row + 1]]
        ).values.to_numpy()
        overlap = (base_sizes[row] + base_sizes[candidates]) // 2 + np.bincount(
            postings, minlength=len(sizes)
        )[candidates]
        return (
            overlap * threshold.denominator
            >= (sizes[row] + sizes[candidates] - overlap) * threshold.numerator
        )

    return are_linked
