"""Assign consecutive turn numbers within conversations of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tunemill.operators.ordering import running_total
from tunemill.sources.storage import materialize


def renumber_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Replace ``turn`` with each row's zero-based position in its conversation. ``turn`` and ``key`` must be non-null.

    Ties are broken by ``role``, then ``text``. Offsets come from a range-partitioned running total over the keys
    alone, so texts are shuffled only once and only tied rows need to be in the same partition.
    """
    counts = materialize(turns.groupBy(key, "turn").count())
    offsets = running_total(counts, col("count"), "turn", by=[key]).select(
        key, "turn", (col("running_total") - col("count")).alias("n_earlier")
    )
    tie_index = (
        row_number().over(Window.partitionBy(key, "turn").orderBy("role", "text")) - 1
    )
    renumbered = turns.join(offsets.hint("merge"), [key, "turn"]).withColumn(
        "turn", col("n_earlier") + tie_index
    )
    return renumbered.select(turns.columns)
