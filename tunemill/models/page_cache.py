"""A size-bounded LRU cache for the pages of large models, held in each Python worker's memory."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

# Object stores have high latency but handle many concurrent requests.
CONCURRENT_FETCHES = 16


class Extent(NamedTuple):
    """A byte range in one file of a model's folder."""

    folder: str
    name: str
    offset: int
    n_bytes: int


class PageCache:
    """LRU page cache. All models on a worker share one cache, and therefore one size limit."""

    def __init__(self):
        self._pages: OrderedDict[Extent, object] = OrderedDict()
        self.n_bytes = self.peak_bytes = self.fetched_bytes = 0

    @property
    def folders(self) -> set[str]:
        return {extent.folder for extent in self._pages}

    def visit[Page](
        self,
        extents: Sequence[Extent],
        fetch: Callable[[Extent], Page],
        limit: int,
        concurrency: int = 1,
    ) -> Iterator[tuple[int, Page]]:
        """Yield ``(index, page)`` for each of the distinct ``extents``, caching at most ``limit`` bytes.

        Cache hits are yielded first: a fixed-order scan larger than the cache would evict each page just before
        it is needed. Eviction runs before each fetch, so in-flight pages also count toward the limit.
        """
        misses = []
        for index, extent in enumerate(extents):
            if extent in self._pages:
                self._pages.move_to_end(extent)
                yield index, self._pages[extent]
            else:
                misses.append(index)
        if not misses:
            return
        max_page_bytes = max(extents[index].n_bytes for index in misses)
        if max_page_bytes > limit:
            raise ValueError(
                f"a page of {max_page_bytes} bytes does not fit in a cache of {limit}"
            )
        batch_size = min(concurrency, limit // max_page_bytes)
        with ThreadPoolExecutor(batch_size) as pool:
            for start in range(0, len(misses), batch_size):
                indices = misses[start : start + batch_size]
                batch = [extents[index] for index in indices]
                self._shrink_to(limit - sum(extent.n_bytes for extent in batch))
                for index, extent, page in zip(
                    indices, batch, (pool.map if batch_size > 1 else map)(fetch, batch)
                ):
                    self._keep(extent, page)
                    yield index, page

    def drop(self, folder: str) -> None:
        """Evict all pages of the model in ``folder``."""
        for extent in [extent for extent in self._pages if extent.folder == folder]:
            del self._pages[extent]
            self.n_bytes -= extent.n_bytes
        if not self._pages:
            self.peak_bytes = self.fetched_bytes = 0

    def _keep(self, extent: Extent, page: object) -> None:
        self._pages[extent] = page
        self.n_bytes += extent.n_bytes
        self.fetched_bytes += extent.n_bytes
        self.peak_bytes = max(self.peak_bytes, self.n_bytes)

    def _shrink_to(self, max_bytes: int) -> None:
        while self.n_bytes > max_bytes:
            self.n_bytes -= self._pages.popitem(last=False)[0].n_bytes


WORKER_PAGES = PageCache()
