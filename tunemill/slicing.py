"""Processing Arrow batches in slices, so that Python worker memory scales with slice size rather than batch size.

Vectorized code needs many times its input size in memory. Workers are reused, and a task uses one for each of its
Python steps, so any memory retained after a batch soon adds up across all workers on an executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20

# Maximum number of rows in a small batch, and of tokens generated from those rows.
SMALL_BATCH_ROWS = 1_700
SMALL_BATCH_TOKENS = 2**19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Batches of Spark's default size leave hundreds of megabytes in the buffer pools of the executor and of every worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


@contextmanager
def short_batches(spark: SparkSession, new_tokens_per_row: int = 1) -> Iterator[None]:
    """Cap the rows per Arrow batch for actions run in this context, unless the session's limit is already lower.

    Intended for greedy decoding, where a batch's output is returned all at once and can be 100 times its input size.
    """
    max_rows = (
        min(SMALL_BATCH_ROWS, SMALL_BATCH_TOKENS // max(new_tokens_per_row, 1)) or 1
    )
    previous_limit = spark.conf.get(_BATCH_ROWS_SETTING, None)
    # Spark treats zero or a negative value as unlimited.
    if previous_limit is not None and 0 < int(previous_limit) <= max_rows:
        yield
        return
    spark.conf.set(_BATCH_ROWS_SETTING, max_rows)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_ROWS_SETTING)
        else:
            spark.conf.set(_BATCH_ROWS_SETTING, previous_limit)


def slices[Rows: (pa.Array, pa.RecordBatch)](
    values: Rows, sizes: np.ndarray, limit: int
) -> Iterator[Rows]:
    """Split an array or batch into contiguous slices. A slice can exceed ``limit`` by less than its first row's size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for start, end in pairwise([0, *boundaries, len(values)]):
        yield values[start:end]


def map_slices(
    func: Callable[..., pa.Array], *columns: pa.Array, sizes: np.ndarray, limit: int
) -> pa.Array:
    """Apply ``func`` to the columns one slice at a time (see ``slices``) and concatenate the results."""
    result = pa.concat_arrays(
        list(map(func, *(slices(column, sizes, limit) for column in columns)))
    )
    pa.default_memory_pool().release_unused()
    return result
