"""Inner, anti and left joins of wide rows, such as documents, to any number of keys without shuffling unmatched rows.

Small enough key sets use a Bloom filter; see ``sieve_joins``. For larger sets, only the keys are joined, each tagged
with the file stripe it was read from. Matching keys are written partitioned by stripe, and a task that rereads a
stripe looks up only that stripe's keys. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftright, xxhash64

from tunemill.llm import sieve_joins
from tunemill.session import ship_package
from tunemill.sources.storage import materialize, new_scratch_folder
from tunemill.sources.task_files import TaskFileSystem

# At this many bits per key, the Bloom filter has a false positive rate of about 6%.
BLOOM_BITS_PER_KEY = 16

# A stripe is 2 ** STRIPE_BITS consecutive rows of a file. Each task caches the keys of a few stripes.
STRIPE_BITS = 18
MAX_CACHED_STRIPES = 8


def inner_join_wide(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` with the materialized ``lookup_df`` on a single ``key``. Null keys never match."""
    if _fits_bloom_filter(lookup_df):
        return sieve_joins.sieve_join(df, lookup_df, key)
    df, is_matched = _flag_matches(df, lookup_df, key)
    return df.filter(is_matched).join(lookup_df.hint("merge"), key)


def anti_join_wide(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` that ``inner_join_wide`` would not match, preserving column order."""
    if _fits_bloom_filter(lookup_df):
        return sieve_joins.sieve_anti_join(df, lookup_df, key)
    df, is_matched = _flag_matches(df, lookup_df, key)
    return df.filter(~is_matched)


def left_join_wide(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the ``inner_join_wide`` rows, plus the ``anti_join_wide`` rows with null ``lookup_df`` columns."""
    if _fits_bloom_filter(lookup_df):
        return sieve_joins.sieve_left_join(df, lookup_df, key)
    df, is_matched = _flag_matches(df, lookup_df, key)
    matched_df = df.filter(is_matched).join(lookup_df.hint("merge"), key)
    return df.filter(~is_matched).unionByName(matched_df, allowMissingColumns=True)


def _fits_bloom_filter(lookup_df: DataFrame) -> bool:
    return lookup_df.count() * BLOOM_BITS_PER_KEY <= 64 * sieve_joins.SIEVE_WORDS


def _flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return ``df``, materialized unless backed by Parquet files, and a column flagging keys found in ``lookup_df``."""
    spark = df.sparkSession
    ship_package(spark)
    folder = new_scratch_folder(spark, "table")
    task_fs = TaskFileSystem.of(spark, folder)
    try:
        df.select(_stripe_id(df))
    except AnalysisException:
        df = materialize(df)
    keys_with_stripe = df.select(_stripe_id(df).alias("stripe"), col(key).alias("key"))
    matched_keys = keys_with_stripe.join(
        lookup_df.select(col(key).alias("key")).hint("merge"), "key", "left_semi"
    )
    matched_keys.repartition("stripe").distinct().write.partitionBy("stripe").parquet(
        folder
    )

    @arrow_udf("boolean")
    def has_match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fs, path = task_fs.open(folder)

        @lru_cache(MAX_CACHED_STRIPES)
        def load_stripe_keys(stripe: int) -> pa.Array | None:
            if (
                fs.get_file_info(f"{path}/stripe={stripe}").type
                == pa.fs.FileType.NotFound
            ):
                return None
            return pq.read_table(f"{path}/stripe={stripe}", filesystem=fs)[
                "key"
            ].combine_chunks()

        if fs.get_file_info(path).type == pa.fs.FileType.NotFound:
            raise FileNotFoundError(
                f"{folder} is gone, or is not shared with this executor"
            )
        for stripes, keys in batches:
            mask = np.zeros(len(keys), bool)
            for stripe in stripes.unique().to_pylist():
                if (stripe_keys := load_stripe_keys(stripe)) is not None:
                    mask |= pc.is_in(keys, stripe_keys.cast(keys.type)).to_numpy(
                        zero_copy_only=False
                    )
            yield pa.array(mask)

    return df, has_match(_stripe_id(df), col(key))


def _stripe_id(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    return xxhash64(
        metadata["file_path"], shiftright(metadata["row_index"], STRIPE_BITS)
    )
