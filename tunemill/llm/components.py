"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The edge count never increases, and the number of steps grows with the logarithm of the component size. Each step is
a min aggregation with a map-side combine, followed by a join in which adaptive query execution (AQE) splits the
skewed partitions of high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tunemill.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges as two id columns, map each non-root ``node`` to ``root``, the minimum id in its component."""
    id_cols = edges.columns
    edges = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and never appears as a ``root``."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    return (
        endpoints.groupBy("id")
        .agg((bool_or("is_node") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour.

    The key is emitted as an aggregate to force a new shuffle in the join, which AQE needs to split skewed partitions.
    """
    return (
        edges.groupBy(col("node").alias("key"))
        .agg(F.max("node"), F.min("root"))
        .drop("key")
        .toDF("node", "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbours(edges), "node").select(
        new_node.alias("node"), col("least").alias("root")
    )
