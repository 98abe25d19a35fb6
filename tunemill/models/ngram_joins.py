"""Join backend for n-gram models that are too large to broadcast.

Tokens are joined once per context length and once more to look up their weight. The model-side tables are
materialized first, because adaptive query execution (AQE) only splits partitions skewed by frequent contexts when
both sides of the join are plain shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
    log,
    min_by,
    nullifzero,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)

from tunemill.models.ngram_layout import (
    CONTEXT_COLUMNS,
    ENTRY_KEYS,
    left_pad_tokens,
    build_context,
)
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.models.windows import NO_TOKEN
from tunemill.sources.storage import ManagedWorkFolder, materialize


def token_windows(sequences: DataFrame, first_pos: Column) -> DataFrame:
    """Explode ``input_ids`` into one row per token, starting at ``first_pos``, with the four preceding tokens.

    ``next_id`` holds the token and ``pos`` its position. A sequence with no such tokens yields one row of nulls.
    """
    passthrough_cols = [name for name in sequences.columns if name != "input_ids"]
    start, count = col("_start"), col("_count")
    window_cols = [*CONTEXT_COLUMNS, "next_id"]
    shifted = [
        F.slice("_ids", start + shift, count).alias(name)
        for shift, name in enumerate(window_cols, start=1)
    ]
    return (
        sequences.select(
            *passthrough_cols,
            left_pad_tokens("input_ids").alias("_ids"),
            first_pos.alias("_start"),
            greatest(array_size("input_ids") - first_pos, lit(0)).alias("_count"),
        )
        .select(
            *passthrough_cols,
            start,
            posexplode_outer(arrays_zip(*shifted)).alias("_offset", "_window"),
        )
        .select(*passthrough_cols, (start + col("_offset")).alias("pos"), "_window.*")
    )


class JoinedWeights:
    """Scoring and n-gram counting for ``NgramModel``, using joins against the weights table."""

    def __init__(self, weights: DataFrame, tokenizer: VocabularyTokenizer):
        self._weights = weights
        self._tokenizer = tokenizer
        length = array_size(array_remove(array("context.*"), NO_TOKEN)).alias("length")
        totals = weights.groupBy("context").agg(F.sum("weight").alias("total"))
        self._folder = ManagedWorkFolder(weights.sparkSession, "model-totals")
        self._totals = materialize(
            totals.select("context.*", length, "total"), self._folder.path
        )
        self._lengths, self._empty_total = self._totals.agg(
            sort_array(collect_set(nullifzero("length")), asc=False),
            min_by("total", "length"),
        ).first()

    def release(self) -> None:
        self._folder.remove()

    def with_context(self, windows: DataFrame) -> DataFrame:
        """Add each window's longest matching ``context`` and that context's ``total`` weight."""
        joined, contexts, total_cols = windows, [], []
        for length in self._lengths:
            join_keys = CONTEXT_COLUMNS[-length:]
            total_col = f"_total{length}"
            lookup = self._totals.filter(col("length") == length).select(
                *join_keys, col("total").alias(total_col)
            )
            joined = joined.join(lookup, join_keys, "left")
            contexts.append(
                when(isnotnull(total_col), build_context(*map(col, join_keys)))
            )
            total_cols.append(total_col)
        return joined.select(
            *windows.columns,
            coalesce(*contexts, build_context()).alias("context"),
            coalesce(*total_cols, lit(self._empty_total).cast("bigint")).alias("total"),
        )

    def with_logp(self, tokens: DataFrame, output_col: str) -> DataFrame:
        """Add each token's log-probability to the output of ``token_windows``."""
        probability = (zeroifnull("weight") + 1) / (col("total") + self._tokenizer.size)
        weighted = self.with_context(tokens).join(self._weights, ENTRY_KEYS, "left")
        return weighted.select(
            *tokens.columns, when(isnotnull("pos"), log(probability)).alias(output_col)
        )

    def uses(self, sequences: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        tokens = token_windows(sequences, col("first_pos")).filter(isnotnull("pos"))
        weighted = self.with_context(tokens).join(self._weights, ENTRY_KEYS, "left")
        is_listed = isnotnull("weight").alias("is_listed")
        return weighted.select(
            *group_cols,
            *ENTRY_KEYS,
            is_listed,
            lit(1).cast("bigint").alias("n_uses"),
            "amount",
        )
