"""Split long conversations at window boundaries, so parallel formatting gives the same result as a single task.

Each window's start depends on where the previous one ended, and so on all earlier windows. However, the only state
that a segment of turns needs is the remaining token capacity of the open window. Each segment therefore uses its own
token counts to precompute a transition for every possible entry state. A sequential pass then chains these
transitions, with one cheap step per segment.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    sequence,
    sort_array,
    struct,
    when,
)

from tunemill.functions.numbers import integer_divide
from tunemill.llm.batches import ddl_to_arrow_schema, rows_to_batches, rows_in
from tunemill.sources.storage import materialize

_TRANSITIONS_SCHEMA = (
    "key string, segment bigint, n_pinned int, n_turns int, "
    "tokens_through array<bigint>, n_windows array<bigint>, room_left array<bigint>"
)
_ROUTES_SCHEMA = "key string, first bigint, last bigint, segment bigint, is_new boolean, first_window bigint"


@dataclass(frozen=True)
class WindowBudget:
    """The token limit of a window, and how much of it may be used to repeat the system turn and recent history.

    ``segment_turns`` only controls how many turns of a conversation one task processes. It does not affect the windows.
    """

    max_tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 1024
    system_share: float = 0.75

    def __post_init__(self):
        has_capacity = self.max_tokens > 0 and 0 <= self.system_share < 1
        if (
            not has_capacity
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.segment_turns
        ):
            raise ValueError(f"{self} leaves no room for turns")

    @property
    def system_tokens(self) -> int:
        return int(self.max_tokens * self.system_share)


def route_turns(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each ``turn`` of a ``key`` to the ``segment`` that formats it and to any that need it as context.

    ``turns`` must be numbered consecutively from 0 and have ``role`` and ``n_tokens`` columns. Each segment starts at
    a window boundary, and ``first_window`` is the index of that window. ``is_new`` is false for context rows.
    """
    is_pinned = (col("role") == "system") & (col("n_tokens") <= budget.system_tokens)
    capacity = budget.max_tokens - when(is_pinned, col("n_tokens")).otherwise(0)
    first_turns = turns.filter("turn = 0").select(
        "key", is_pinned.cast("int").alias("n_pinned"), capacity.alias("room")
    )
    position = col("turn") - col("n_pinned")
    size = budget.segment_turns
    base_segment = integer_divide(position, size)
    is_overlap = position % size >= size - budget.history_turns
    segments = (
        turns.join(materialize(first_turns), "key")
        .filter(position >= 0)
        .withColumn(
            "segment",
            explode(sequence(base_segment, base_segment + is_overlap.cast("int"))),
        )
        .repartition("key", "segment")
        .groupBy("key", "segment", "n_pinned", "room")
        .agg(
            sort_array(collect_list(struct("turn", "n_tokens")))["n_tokens"].alias(
                "sizes"
            ),
            count_if(col("segment") == base_segment).alias("n_turns"),
        )
        .filter("n_turns > 0")
    )
    transitions_schema = ddl_to_arrow_schema(_TRANSITIONS_SCHEMA)
    routes_schema = ddl_to_arrow_schema(_ROUTES_SCHEMA)

    def add_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            segment | _compute_transitions(segment, budget)
            for segment in rows_in(batches)
        )
        return rows_to_batches(rows, transitions_schema, "room_left")

    def build_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows_in(batches), itemgetter("key"))
        return rows_to_batches(
            chain.from_iterable(
                _compute_routes(rows, budget) for _, rows in conversations
            ),
            routes_schema,
            "key",
        )

    transitions = (
        segments.mapInArrow(add_transitions, _TRANSITIONS_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key", "segment")
    )
    routes = transitions.mapInArrow(build_routes, _ROUTES_SCHEMA).repartition(
        "key", "first"
    )
    return routes.withColumn("turn", explode(sequence("first", "last"))).drop(
        "first", "last"
    )


def _compute_transitions(segment: dict, budget: WindowBudget) -> dict:
    """Compute a segment's window count and final remaining capacity for each possible start of its first window."""
    capacity = segment["room"]
    n = len(segment["sizes"])
    offsets = [0, *accumulate(segment["sizes"])]
    n_overlap = n - segment["n_turns"]
    n_windows = [0] * (n + 1)
    remaining_tokens = [0] * (n + 1)
    for start in reversed(range(n_overlap, n)):
        min_offset = max(
            offsets[start] - budget.history_tokens, offsets[start + 1] - capacity
        )
        limit = (
            offsets[
                bisect_left(
                    offsets, min_offset, max(start - budget.history_turns, 0), start
                )
            ]
            + capacity
        )
        next_start = max(bisect_right(offsets, limit) - 1, start + 1)
        n_windows[start] = n_windows[next_start] + 1
        remaining_tokens[start] = (
            remaining_tokens[next_start] if next_start < n else limit - offsets[n]
        )
    end = min(bisect_right(offsets, offsets[n_overlap] + capacity), n)
    totals = [
        offset - offsets[n_overlap] for offset in offsets[n_overlap + 1 : end + 1]
    ]
    return {
        "tokens_through": totals,
        "n_windows": n_windows[n_overlap:end],
        "room_left": remaining_tokens[n_overlap:end],
    }


def _compute_routes(segments: Iterable[dict], budget: WindowBudget) -> Iterator[dict]:
    """Carry the remaining capacity across segments. Turns that fit in the open window are routed to its segment."""
    remaining_tokens = n_windows = open_segment = 0
    for segment in segments:
        index = segment["segment"]
        n_pinned = segment["n_pinned"]
        n_fitting = bisect_right(segment["tokens_through"], remaining_tokens)
        first = n_pinned + index * budget.segment_turns
        start = first + n_fitting
        end = first + segment["n_turns"]
        routes = [(first, start, open_segment, True)]
        base_row = {"key": segment["key"], "first_window": n_windows}
        if start < end:
            history_start = max(start - budget.history_turns, n_pinned)
            routes += [
                (0, n_pinned, index, index == 0),
                (history_start, start, index, False),
                (start, end, index, True),
            ]
            remaining_tokens = segment["room_left"][n_fitting]
            open_segment = index
            n_windows += segment["n_windows"][n_fitting]
        else:
            remaining_tokens -= segment["tokens_through"][-1]
        for low, high, target, is_new in routes:
            if low < high:
                yield base_row | {
                    "first": low,
                    "last": high - 1,
                    "segment": target,
                    "is_new": is_new,
                }
