"""Helpers for applying vectorized functions to a column in bounded slices of each Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tunemill.llm.columns import whole_text
from tunemill.session import ship_package
from tunemill.slicing import BATCH_BYTES, limit_batch_bytes, slices

SLICE_BYTES = 2**20
MAX_OUTPUT_BATCH_ROWS = 4096


def map_texts(
    func: Callable[[pa.StringArray], pa.Array | list],
    result_type: str,
    text_col: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the full text of each row, passing it about ``slice_bytes`` of texts per call.

    Also sets the session's Arrow batch byte limit, unless one is already configured.
    """
    spark = SparkSession.active()
    ship_package(spark)
    limit_batch_bytes(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in slices(
                texts, pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield pa.array(func(text_slice), arrow_type)
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not copy it into a downstream filter and evaluate it twice.
    return over_slices.asNondeterministic()(whole_text(text_col))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given consecutive segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_distinct_fragments(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts between adjacent bytes ``a`` and ``b`` wherever ``boundary_table[a, b]`` is true.

    Returns the distinct fragments, the dictionary index of each occurrence, and the offsets of each text's
    occurrences. Most words repeat, so tokenizing only the distinct fragments is much cheaper.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = unflatten_bytes(data, boundaries).dictionary_encode()
    distinct = (
        fragments.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return distinct, fragments.indices.to_numpy(), np.searchsorted(boundaries, offsets)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def rows_in(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow batches as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches so that no ``key`` value spans two tables. The input must be sorted by a non-null ``key``."""
    buffer = []
    for batch in filter(len, batches):
        if last_group_start := pc.index(batch[key], batch[key][-1]).as_py():
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        elif buffer and buffer[-1][key][-1] != batch[key][0]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, bounded by row count and by the total length of ``payload_col``."""
    buffer, payload_size = [], 0
    for row in rows:
        buffer.append(row)
        payload_size += len(row[payload_col])
        if payload_size >= BATCH_BYTES or len(buffer) == MAX_OUTPUT_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, payload_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
