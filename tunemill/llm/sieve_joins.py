"""Bloom filter joins between wide rows and a key table that is much smaller but grows with the data.

The keys are never broadcast. Instead, a fixed-size Bloom filter is broadcast, with one bit set per key hash. Only
rows that pass the filter can match, so only those are shuffled for the exact join. With very many keys the filter
saturates and passes every row, which is slower but does not affect the result. For very wide rows such as full
texts, use ``wide_joins``, which falls back to another strategy in that case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum Bloom filter size, in 64-bit words.
SIEVE_WORDS = 2**19


def sieve_join(rows: DataFrame, keyed: DataFrame, *keys: str) -> DataFrame:
    """Inner join ``rows`` with ``keyed`` on ``keys``, prefiltering with a Bloom filter."""
    return _bloom_filter_join(rows, keyed, keys, "left_semi").join(
        keyed.hint("merge"), list(keys)
    )


def sieve_left_join(rows: DataFrame, keyed: DataFrame, *keys: str) -> DataFrame:
    """Left join ``rows`` with ``keyed`` on ``keys``, shuffling only the rows that pass the Bloom filter."""
    joined_candidates = _bloom_filter_join(rows, keyed, keys, "left_semi").join(
        keyed.hint("merge"), list(keys), "left"
    )
    return _bloom_filter_join(rows, keyed, keys, "left_anti").unionByName(
        joined_candidates, allowMissingColumns=True
    )


def sieve_anti_join(rows: DataFrame, keyed: DataFrame, *keys: str) -> DataFrame:
    """Return the ``rows`` with no match in ``keyed`` on ``keys``, preserving column order."""
    false_positives = _bloom_filter_join(rows, keyed, keys, "left_semi").join(
        keyed.select(*keys).hint("merge"), list(keys), "left_anti"
    )
    return _bloom_filter_join(rows, keyed, keys, "left_anti").unionByName(
        false_positives
    )


def _bloom_filter_join(
    rows: DataFrame, keyed: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*(col(key).cast(keyed.schema[key].dataType) for key in keys))
    word_index = shiftrightunsigned(key_hash, 6) % SIEVE_WORDS
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom = broadcast(
        keyed.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    return rows.join(
        bloom,
        isnotnull(keys[0])
        & (word_index == bloom["word"])
        & (bit_mask.bitwiseAND(bloom["bits"]) != 0),
        how,
    )
