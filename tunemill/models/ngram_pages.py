"""File format for n-gram shards: sorted pages followed by a page directory. A context never spans pages.

Contexts are stored most recent token first. In this order each context sorts directly before its extensions, which
keeps a sequence's backoff contexts close together and puts the empty context first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tunemill.models.ngram_layout import CONTEXT_COLUMNS

# Columns of the rows packed into pages. All but the last form the sort key.
PAGE_COLUMNS = [*reversed(CONTEXT_COLUMNS), "next_id", "weight"]

KEY_DTYPE = np.dtype(f"S{8 * len(CONTEXT_COLUMNS)}")

_CELL_DTYPE = np.dtype("<i8")
_ROW_BYTES = 2 * _CELL_DTYPE.itemsize
_CONTEXT_BYTES = KEY_DTYPE.itemsize + 2 * _CELL_DTYPE.itemsize


def sort_keys(contexts: np.ndarray) -> np.ndarray:
    """Encode contexts as order-preserving byte strings. Adding one makes NO_TOKEN sort before all token IDs."""
    return (
        np.ascontiguousarray(contexts.astype(np.uint64) + np.uint64(1), ">u8")
        .view(KEY_DTYPE)
        .ravel()
    )


class Page:
    """Zero-copy views of a serialized page: each context's key, most likely token, weight offset and rows."""

    def __init__(self, data: bytes):
        cells = np.frombuffer(data, _CELL_DTYPE)
        n_contexts, n_rows = cells[:2]
        section_sizes = [
            2,
            len(CONTEXT_COLUMNS) * n_contexts,
            n_contexts,
            n_contexts + 1,
            n_rows,
        ]
        (
            _,
            keys,
            self.favourites,
            self.weight_before,
            self.next_ids,
            self.weight_through,
        ) = np.split(cells, np.cumsum(section_sizes))
        self.keys = keys.view(KEY_DTYPE)

    @staticmethod
    def pack(rows: np.ndarray) -> bytes:
        contexts = rows[:, :-2]
        next_ids = rows[:, -2]
        weights = rows[:, -1]
        context_starts = _context_start_indices(rows)
        cumulative_weights = np.cumsum(weights)
        context_ids = np.searchsorted(
            context_starts, np.arange(len(rows)), side="right"
        )
        sections = [
            [len(context_starts), len(rows)],
            sort_keys(contexts[context_starts]).view(_CELL_DTYPE),
            next_ids[np.lexsort([-weights, context_ids])[context_starts]],
            np.append(
                (cumulative_weights - weights)[context_starts], cumulative_weights[-1]
            ),
            next_ids,
            cumulative_weights,
        ]
        return np.concatenate(sections, dtype=_CELL_DTYPE).tobytes()

    def nearest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and tokens of the last context that sorts at or before each key."""
        indices = np.searchsorted(self.keys, keys, side="right") - 1
        return indices, (self.keys[indices].view(">u8") - np.uint64(1)).astype(
            np.int64
        ).reshape(len(keys), -1)

    def choose(
        self,
        context_ids: np.ndarray,
        random_bits: np.ndarray | None,
        token_ids: np.ndarray,
    ) -> np.ndarray:
        """Sample next-token IDs with add-one smoothing, or decode greedily if ``random_bits`` is None."""
        if random_bits is None:
            return self.favourites[context_ids]
        weight_ends = self.weight_before[context_ids + 1]
        totals = weight_ends - self.weight_before[context_ids]
        draw_offsets = random_bits % (totals + len(token_ids)) - totals
        row_indices = np.searchsorted(
            self.weight_through,
            weight_ends + np.minimum(draw_offsets, -1),
            side="right",
        )
        return np.where(
            draw_offsets < 0,
            self.next_ids[row_indices],
            token_ids[np.maximum(draw_offsets, 0)],
        )


class Directory:
    """A shard's page index: the first key of each page and the byte offsets of the page boundaries."""

    ENTRY_BYTES = KEY_DTYPE.itemsize + _CELL_DTYPE.itemsize

    def __init__(self, data: bytes):
        n_pages = len(data) // self.ENTRY_BYTES
        self.keys = np.frombuffer(data, KEY_DTYPE, n_pages)
        self.offsets = np.frombuffer(data, _CELL_DTYPE, offset=self.keys.nbytes)


def pack_pages(batches: Iterable[pa.RecordBatch], page_bytes: int) -> Iterator[bytes]:
    """Pack sorted rows into pages. A page may exceed ``page_bytes`` by less than the size of its last context."""
    buffered_rows = np.empty((0, len(PAGE_COLUMNS)), np.int64)
    for batch in filter(len, batches):
        rows = np.vstack(
            [
                buffered_rows,
                np.column_stack([batch[name].to_numpy() for name in PAGE_COLUMNS]),
            ]
        )
        context_starts = _context_start_indices(rows)
        page_ids = (
            context_starts * _ROW_BYTES
            + np.arange(len(context_starts)) * _CONTEXT_BYTES
        ) // page_bytes
        *full_pages, buffered_rows = np.split(
            rows, context_starts[1:][np.diff(page_ids) > 0]
        )
        yield from map(Page.pack, full_pages)
    if len(buffered_rows):
        yield Page.pack(buffered_rows)


def write_shard(file: BinaryIO, pages: Iterable[bytes]) -> dict:
    """Write the pages and their directory, and return the shard's metadata. Requires at least one page."""
    keys, offsets = [], [0]
    for page in pages:
        file.write(page)
        keys.append(Page(page).keys[:1].tobytes())
        offsets.append(offsets[-1] + len(page))
    directory = b"".join(keys) + np.array(offsets, _CELL_DTYPE).tobytes()
    file.write(directory)
    max_page_bytes = max(len(directory), int(np.diff(offsets).max()))
    return {
        "first_key": keys[0],
        "offset": offsets[-1],
        "n_bytes": len(directory),
        "largest_page": max_page_bytes,
    }


def _context_start_indices(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(True, (rows[1:, :-2] != rows[:-1, :-2]).any(axis=1))
    )
