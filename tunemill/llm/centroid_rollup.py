"""Compute subtree sums over a forest using centroid decomposition.

A component is a connected part of the forest, identified by its ``top`` node. Its centroid is the deepest node whose
subtree has more than half of the component's mass. That subtree's total is added to each node on the path from the
centroid to the top, which are exactly the nodes with more than half of the mass. Removing the centroid leaves
components of at most half the mass, which are split recursively. The number of levels is therefore logarithmic
regardless of tree depth or fan-out.

Components too large for a single task are split with Spark operations, one full level per iteration. The rest are
decomposed in memory within tasks, in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tunemill.llm.batches import rebatch_by_key
from tunemill.operators.tables import union_all
from tunemill.session import ship_package
from tunemill.sources.storage import materialize

COMPONENT_NODES = 2**9


def sum_subtrees(
    nodes: DataFrame,
    walks: DataFrame,
    values: Sequence[str],
    component_nodes: int = COMPONENT_NODES,
) -> DataFrame:
    """Replace the integer columns ``values`` with their sums over each node's subtree, and drop ``top`` and ``mass``.

    ``nodes`` is a materialized table of ``node``, ``parent`` (null for a root), ``depth`` and ``top`` (the node's
    root). ``mass`` is the subtree sum of arbitrary positive weights. ``walks`` lists paths down from the roots as rows
    of ``walk``, ``node`` and ``parent``, and each node references one ``walk`` that passes through it. Walks determine
    which child of a centroid a node descends from. Tasks receive components of at most ``component_nodes`` nodes.
    """
    if component_nodes < 1:
        raise ValueError("a component has at least one node")
    ship_package(nodes.sparkSession)
    schema = nodes.drop("top", "mass").schema
    pending = nodes.withColumns(
        {_added(name): lit(0).cast("bigint") for name in values}
    )
    small_parts = []
    while True:
        sizes = pending.groupBy("top").agg(
            count("*").alias("n_nodes"), F.max("mass").alias("whole_mass")
        )
        large = materialize(
            sizes.filter(col("n_nodes") > component_nodes).drop("n_nodes")
        )
        if large.isEmpty():
            break
        small_parts.append(pending.join(large, "top", "left_anti"))
        pending = materialize(_split(pending, large, walks, values))

    def roll_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for components in rebatch_by_key(batches, "top"):
            yield from _roll_up_components(components, values).select(
                schema.names
            ).to_batches()

    partitioned = (
        union_all([*small_parts, pending])
        .repartition("top")
        .sortWithinPartitions("top")
    )
    return partitioned.mapInArrow(roll_up_partition, schema)


def sum_subtrees_in_memory(
    parents: np.ndarray, masses: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the subtree sums of the rows of ``values`` for an in-memory forest. A root is its own parent."""
    nodes = np.arange(len(parents))
    sums = np.zeros_like(values)
    parents, masses = parents.copy(), masses.copy()
    while masses.any():
        roots = _find_roots(parents)
        path = np.flatnonzero(2 * masses > masses[roots])
        centroids = np.setdiff1d(
            path, parents[path][parents[path] != path], assume_unique=True
        )
        centroid_by_root = np.zeros_like(nodes)
        centroid_by_root[roots[centroids]] = centroids

        parents[centroids], totals = centroids, np.zeros_like(values)
        np.add.at(totals, _find_roots(parents), values)
        sums[path] += totals[centroid_by_root[roots[path]]]
        masses[path] -= masses[centroid_by_root[roots[path]]]
        parents = np.where(masses[parents] == 0, nodes, parents)
    return sums


def _find_roots(parents: np.ndarray) -> np.ndarray:
    while ((ancestors := parents[parents]) != parents).any():
        parents = ancestors
    return ancestors


def _added(name: str) -> str:
    """Return the name of the column that accumulates totals from a node's removed descendant centroids."""
    return f"{name}_added"


def _split(
    nodes: DataFrame, large: DataFrame, walks: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Split each large component at its centroid, which becomes a single-node component whose sums are final."""
    is_on_path = 2 * col("mass") > col("whole_mass")
    deepest = F.max(struct("depth", "node", "mass")).alias("centroid")
    # Group by a new key so that the preceding join can still split the skewed partition of a very large component.
    paths = (
        nodes.join(large, "top")
        .filter(is_on_path)
        .groupBy(struct("top", "whole_mass").alias("component"))
    )
    centroids = materialize(paths.agg(deepest).select("component.*", "centroid"))
    children = walks.join(centroids, col("parent") == col("centroid.node"))
    branches = materialize(children.select("top", "walk", col("node").alias("branch")))

    is_centroid = col("node") == col("centroid.node")
    new_top = when(is_centroid, col("node")).when(
        col("depth") > col("centroid.depth"), col("branch")
    )
    assigned = (
        nodes.join(centroids, "top")
        .join(branches, ["top", "walk"], "left")
        .withColumn("new_top", new_top)
    )
    assigned = materialize(assigned.drop("branch"))
    subtrees = assigned.filter("new_top IS NOT NULL").groupBy("top")
    totals = materialize(
        subtrees.agg(
            struct(*(F.sum(name).alias(name) for name in values)).alias("totals")
        )
    )

    updates = {
        "top": coalesce("new_top", "top"),
        "mass": col("mass") - when(is_on_path, col("centroid.mass")).otherwise(0),
    }
    for name in values:
        updates[_added(name)] = col(_added(name)) + when(
            is_on_path, col("totals")[name]
        ).otherwise(0)
    return assigned.join(totals, "top").withColumns(updates).select(nodes.columns)


def _roll_up_components(components: pa.Table, values: Sequence[str]) -> pa.Table:
    parent_rows = pc.index_in(components["parent"], components["node"].combine_chunks())
    parents = pc.if_else(
        pc.equal(components["node"], components["top"]),
        np.arange(components.num_rows),
        parent_rows,
    )
    inputs = np.column_stack([components[name].to_numpy() for name in values])
    for name, sums in zip(
        values,
        sum_subtrees_in_memory(
            parents.to_numpy(), components["mass"].to_numpy(), inputs
        ).T,
    ):
        components = components.drop(name).append_column(
            name, pc.add(components[_added(name)], sums)
        )
    return components
