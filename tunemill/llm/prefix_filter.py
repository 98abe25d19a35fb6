"""Prefix filtering: candidate generation for a Jaccard join with no false negatives (Chaudhuri et al. 2006).

Given a global element order, two sets with similarity at least ``t`` must share an element in their prefixes of
length ``size - ceil(t * size) + 1``. Elements are ordered by ascending frequency, so a set with more unshared
elements than its prefix length is pruned, regardless of how much it otherwise overlaps with other sets.

Positional filtering (Xiao et al. 2008) also bounds the overlap by the number of elements remaining in either set,
starting at their first common element. This limits the size of a matching set, so a set is dropped from an
element's group if no member is small enough.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, explode, xxhash64

from tunemill.functions.numbers import integer_divide
from tunemill.llm.sieve_joins import sieve_join
from tunemill.sources.storage import materialize


def group_by_rare_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Prefix-filter each node's distinct ``elements`` into ``group`` and ``node`` rows. Similar sets share a group."""
    size = col("size")
    entries = sets.select(
        "node",
        xxhash64("elements").alias("set_hash"),
        F.size("elements").cast("bigint").alias("size"),
        "elements",
    ).select("node", "set_hash", size, explode("elements").alias("group"))
    shared_elements = materialize(entries.groupBy("group").count().filter("count > 1"))

    # The join drops unshared elements. They would sort first, so rank from the most frequent element instead.
    reverse_rank = dense_rank().over(
        Window.partitionBy("node", "set_hash").orderBy(desc("count"), desc("group"))
    )
    min_overlap = integer_divide(
        size * threshold.numerator + threshold.denominator - 1, threshold.denominator
    )
    n_remaining = col("n_left").cast("bigint")
    prefix_entries = (
        sieve_join(entries, shared_elements, "group")
        .withColumn("n_left", reverse_rank)
        .filter(n_remaining >= min_overlap)
    )

    max_match_size = (
        integer_divide(
            n_remaining * (threshold.numerator + threshold.denominator),
            threshold.numerator,
        )
        - size
    )
    members = materialize(
        prefix_entries.select(
            "group", "node", size, max_match_size.alias("largest_partner")
        )
    )
    bounds = members.groupBy("group").agg(
        F.min(size).alias("smallest"), F.max("largest_partner").alias("largest")
    )
    within_size_bounds = (col("smallest") <= col("largest_partner")) & (
        size <= col("largest")
    )
    return (
        members.join(materialize(bounds), "group")
        .filter(within_size_bounds)
        .select("group", "node")
    )
