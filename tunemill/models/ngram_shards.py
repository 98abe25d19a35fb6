"""Sharded backend that generates from an n-gram model of any size within the tasks that hold the prompts.

A single shuffle writes the weights to shared storage as sorted shards; see ``ngram_pages``. Only the shard manifest
is broadcast. Workers fetch pages on demand into a size-limited cache and store nothing on local disk. Generation
needs no shuffle or additional job, regardless of how many tokens it produces.
"""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemill.models.base import continuations
from tunemill.models.ngram_layout import CONTEXT_COLUMNS, last_window
from tunemill.models.ngram_pages import (
    KEY_DTYPE,
    PAGE_COLUMNS,
    Directory,
    Page,
    pack_pages,
    sort_keys,
    write_shard,
)
from tunemill.models.page_cache import (
    CONCURRENT_FETCHES,
    WORKER_PAGES,
    Extent,
    PageCache,
)
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.models.windows import NO_TOKEN, extend_windows, last_windows
from tunemill.sources.storage import ManagedWorkFolder
from tunemill.sources.task_files import TaskFileSystem

# Target page size, reduced if the cache could not otherwise hold PAGES_PER_CACHE pages.
PAGE_BYTES = 2**16
PAGES_PER_CACHE = 32

# Limits the size of the broadcast shard manifest. With full pages, this allows about 100 TB of weights.
MAX_SHARDS = 2**20

_SHARDS_SCHEMA = (
    "name string, first_key binary, offset bigint, n_bytes bigint, largest_page bigint"
)


class ShardSet:
    """The shard manifest broadcast to workers: the location and first context of each shard."""

    def __init__(
        self,
        files: TaskFileSystem,
        folder: str,
        shards: list[dict],
        token_ids: np.ndarray,
        cache_bytes: int,
    ):
        self.files = files
        self.folder = folder
        self.token_ids = token_ids
        self.cache_bytes = cache_bytes
        self.keys = np.array([shard["first_key"] for shard in shards], KEY_DTYPE)
        self.directories = [
            Extent(folder, shard["name"], shard["offset"], shard["n_bytes"])
            for shard in shards
        ]
        self.concurrent = (
            1 if files.locate(folder).kind == "LocalFileSystem" else CONCURRENT_FETCHES
        )

    def choose(self, windows: np.ndarray, random_bits: np.ndarray | None) -> np.ndarray:
        """Select the next token for each window from its longest matching context.

        Look up the last context that sorts at or before the window. If it is a suffix of the window, it is the longest
        match. Otherwise their common suffix bounds the match length, so truncate the window to that suffix and retry.
        """
        contexts = windows[:, ::-1].copy()
        next_ids = np.full(len(windows), NO_TOKEN)
        while len(pending := np.flatnonzero(next_ids == NO_TOKEN)):
            keys = sort_keys(contexts[pending])
            for page, key_indices in self._pages_of(keys):
                window_indices, (context_ids, candidates) = pending[
                    key_indices
                ], page.nearest(keys[key_indices])
                suffix_mask = np.logical_and.accumulate(
                    candidates == contexts[window_indices], axis=1
                )
                contexts[window_indices] = np.where(suffix_mask, candidates, NO_TOKEN)
                is_match = (contexts[window_indices] == candidates).all(axis=1)
                matched = window_indices[is_match]
                next_ids[matched] = page.choose(
                    context_ids[is_match],
                    None if random_bits is None else random_bits[matched],
                    self.token_ids,
                )
        return next_ids

    def _pages_of(self, keys: np.ndarray) -> Iterator[tuple[Page, np.ndarray]]:
        """Yield each page whose range covers any of the keys exactly once, with the indices of those keys."""
        shards = _group_by_range(self.keys, keys)
        extents = []
        key_indices_by_page = []
        for index, directory in self._visit(
            [self.directories[shard_id] for shard_id, _ in shards], Directory
        ):
            _, shard_key_indices = shards[index]
            for page_id, page_key_indices in _group_by_range(
                directory.keys, keys[shard_key_indices]
            ):
                start, end = directory.offsets[page_id : page_id + 2].tolist()
                extents.append(
                    self.directories[shards[index][0]]._replace(
                        offset=start, n_bytes=end - start
                    )
                )
                key_indices_by_page.append(shard_key_indices[page_key_indices])
        return (
            (page, key_indices_by_page[index])
            for index, page in self._visit(extents, Page)
        )

    def _visit[Parsed](
        self, extents: list[Extent], parse: Callable[[bytes], Parsed]
    ) -> Iterator[tuple[int, Parsed]]:
        filesystem, path = self._store

        def fetch(extent: Extent) -> Parsed:
            with filesystem.open_input_file(f"{path}/{extent.name}") as shard:
                return parse(shard.read_at(extent.n_bytes, extent.offset))

        return self._cache.visit(extents, fetch, self.cache_bytes, self.concurrent)

    @cached_property
    def _store(self) -> tuple[pa.fs.FileSystem, str]:
        return self.files.open(self.folder)

    @cached_property
    def _cache(self) -> PageCache:
        """The worker's page cache. This model's pages are evicted when its broadcast is dropped.

        Spark drops a broadcast from a worker when that worker starts a task that does not use it.
        """
        weakref.finalize(self, WORKER_PAGES.drop, self.folder)
        return WORKER_PAGES


class ShardedWeights:
    """Generation for ``NgramModel``. Shards stay in shared storage until released, so new executors can read them."""

    def __init__(
        self, weights: DataFrame, tokenizer: VocabularyTokenizer, cache_bytes: int
    ):
        spark = weights.sparkSession
        self._tokenizer = tokenizer
        self._folder = ManagedWorkFolder(spark, "model-shards")
        files = TaskFileSystem.of(spark, self._folder.path)
        try:
            shards = _write_shards(weights, files, self._folder.path, cache_bytes)
        except Exception:
            self._folder.remove()
            raise
        shard_set = ShardSet(
            files, self._folder.path, shards, tokenizer.token_ids, cache_bytes
        )
        self._shared = spark.sparkContext.broadcast(shard_set)

    def release(self) -> None:
        self._shared.destroy()
        self._folder.remove()

    def continue_tokens(
        self, prompts: DataFrame, max_new_tokens: int, seeds: Column | None
    ) -> DataFrame:
        broadcast_manifest = self._shared
        eos_id = self._tokenizer.eos_id

        def generate(suffixes: pa.Array, batch_seeds: np.ndarray | None) -> pa.Array:
            windows = last_windows(suffixes, len(CONTEXT_COLUMNS))
            return extend_windows(
                windows,
                batch_seeds,
                broadcast_manifest.value.choose,
                eos_id,
                max_new_tokens,
            )

        continuations_col = continuations(
            generate, self._tokenizer, last_window("input_ids"), seeds, max_new_tokens
        )
        return prompts.withColumn("continuations", continuations_col)


def _write_shards(
    weights: DataFrame, files: TaskFileSystem, folder: str, cache_bytes: int
) -> list[dict]:
    """Write the shards and return their metadata in key order. Each task attempt uses unique file names."""
    page_bytes = max(min(PAGE_BYTES, cache_bytes // PAGES_PER_CACHE), 1)
    pages_per_shard = max(page_bytes // Directory.ENTRY_BYTES, 8)
    schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, (filesystem, path) = pack_pages(batches, page_bytes), files.open(folder)
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.pages"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{name}", compression=None
            ) as file:
                shard = write_shard(
                    file, chain([first_page], islice(pages, pages_per_shard - 1))
                )
            yield pa.RecordBatch.from_pylist([shard | {"name": name}], schema)

    rows = weights.select("context.*", "next_id", "weight")
    partitioned = rows.repartitionByRange(
        *reversed(CONTEXT_COLUMNS)
    ).sortWithinPartitions(PAGE_COLUMNS[:-1])
    shards = (
        partitioned.mapInArrow(write_partition, _SHARDS_SCHEMA)
        .orderBy("first_key")
        .take(MAX_SHARDS + 1)
    )
    if (
        len(shards) > MAX_SHARDS
        or max(shard.largest_page for shard in shards) > cache_bytes
    ):
        raise ValueError(
            f"a cache of {cache_bytes} bytes is too small for this model's contexts or their number"
        )
    return [shard.asDict() | {"first_key": bytes(shard.first_key)} for shard in shards]


def _group_by_range(
    first_keys: np.ndarray, keys: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group keys by range and return a (range index, key indices) pair for each non-empty range."""
    range_ids = np.searchsorted(first_keys, keys, side="right") - 1
    order = np.argsort(range_ids)
    unique_range_ids, group_starts = np.unique(range_ids[order], return_index=True)
    return list(zip(unique_range_ids.tolist(), np.split(order, group_starts[1:])))
