"""Format conversations as training windows that fit a token budget.

Turns are shuffled once, sorted, and streamed through a task that buffers one window at a time. Conversations longer
than ``segment_turns`` are first split at window boundaries into segments that are formatted in parallel; see
``window_starts``. Each segment also receives the system turn and its preceding history, so the output matches that
of a single task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tunemill.llm import chat_markup
from tunemill.llm.batches import ddl_to_arrow_schema, rows_to_batches, rows_in, slices
from tunemill.llm.byte_bpe import ENCODE_SLICE_BYTES, BytePairCodec
from tunemill.llm.columns import whole_text
from tunemill.llm.turn_order import renumber_turns
from tunemill.llm.wide_joins import anti_join_wide, inner_join_wide
from tunemill.llm.window_starts import WindowBudget, route_turns
from tunemill.session import ship_package
from tunemill.sources.storage import materialize

WINDOWS_SCHEMA = (
    "conv_id bigint, window_no bigint, text string, n_tokens bigint, n_context_turns int, "
    "loss_spans array<struct<start:int,end:int>>, over_budget boolean"
)

_MAX_TURN = 2**63 - 1


def format_chats(
    turns: DataFrame, codec: BytePairCodec, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows, numbered by ``window_no`` from 0.

    A window holds as many complete turns as fit. It starts with ``n_context_turns`` turns repeated from earlier
    windows: the system turn, if the conversation starts with one, followed by as much recent history as the budget
    allows. ``loss_spans`` marks the assistant texts as end-exclusive code point offsets. Context turns are excluded,
    so each reply contributes to the loss exactly once. ``n_tokens`` counts roles and texts with ``codec``, and each
    marker as one token. Unless ``is_split`` is true, a single task emits all of a conversation's windows in order.

    Turns are never truncated: an oversized turn becomes the only new turn in a window flagged ``over_budget``.
    A system turn that exceeds the budget's ``system_share`` would leave too little capacity in every window, so it
    is treated as a regular turn and is not repeated.

    A null role or text is treated as empty, null turn numbers sort last, and rows with a null ``conv_id`` form one
    conversation. Ties on turn number are broken by role, then text, and duplicate rows are kept as separate turns.
    Empty input returns an empty DataFrame. Other columns are ignored, regardless of name.
    """
    spark = turns.sparkSession
    ship_package(spark)
    broadcast_codec = spark.sparkContext.broadcast(codec)
    schema = ddl_to_arrow_schema(WINDOWS_SCHEMA)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_token_counts(batches, broadcast_codec.value)

    def format_segments(df: DataFrame, is_split: bool) -> DataFrame:
        def build_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with_counts = batches if is_split else count_tokens(batches)
            segments = groupby(rows_in(with_counts), itemgetter("conv_id", "segment"))
            return rows_to_batches(
                chain.from_iterable(
                    _iter_numbered_windows(rows, budget) for _, rows in segments
                ),
                schema,
                "text",
            )

        return (
            df.drop("key")
            .repartition("conv_id", "segment")
            .sortWithinPartitions("conv_id", "segment", "turn", "role", "text")
            .mapInArrow(build_windows, WINDOWS_SCHEMA)
            .withColumn("is_split", lit(is_split))
        )

    escaped = _escape_turns(turns)
    unsplit_cols = {"segment": lit(0), "is_new": lit(True), "first_window": lit(0)}
    long_keys = materialize(
        escaped.groupBy("key")
        .count()
        .filter(col("count") > budget.segment_turns)
        .select("key")
    )
    if long_keys.isEmpty():
        return format_segments(escaped.withColumns(unsplit_cols), False)
    numbered = renumber_turns(
        materialize(inner_join_wide(escaped, long_keys, "key")), "key"
    )
    with_counts = materialize(
        numbered.mapInArrow(count_tokens, f"{numbered.schema.toDDL()}, n_tokens bigint")
    )
    segmented = with_counts.join(
        route_turns(with_counts, budget).hint("merge"), ["key", "turn"]
    )
    # Use separate union branches so that a downstream filter on ``is_split`` prunes the one it does not need.
    return format_segments(
        anti_join_wide(escaped, long_keys, "key").withColumns(unsplit_cols), False
    ).union(format_segments(segmented, True))


def _escape_turns(turns: DataFrame) -> DataFrame:
    """Escape roles and texts for the chat markup, and add a non-null conversation ``key``."""
    return turns.select(
        col("conv_id").cast("bigint"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        chat_markup.escape_role(whole_text("role")).alias("role"),
        chat_markup.escape_text(whole_text("text")).alias("text"),
        whole_text("conv_id").alias("key"),
    )


def _with_token_counts(
    batches: Iterable[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slices(
            batch, pc.binary_length(batch["text"]).to_numpy(), ENCODE_SLICE_BYTES
        ):
            counts = sum(
                codec.encode(batch_slice[name]).value_lengths().to_numpy()
                for name in ("role", "text")
            )
            yield batch_slice.append_column(
                "n_tokens", pa.array(counts + chat_markup.MARKUP_TOKENS, pa.int64())
            )


def _iter_numbered_windows(
    rows: Iterator[dict], budget: WindowBudget
) -> Iterator[dict]:
    first = next(rows)
    for window_no, window in enumerate(
        _split_into_windows(chain([first], rows), budget), first["first_window"]
    ):
        yield {"conv_id": first["conv_id"], "window_no": window_no} | window


def _split_into_windows(rows: Iterator[dict], budget: WindowBudget) -> Iterator[dict]:
    """Split one segment into windows.

    ``buffer`` holds the current window's turns: history first, then new turns from index ``first_new``. Each turn
    stores a prefix sum of tokens, so any span's size is a subtraction and binary search finds the longest history
    that fits.
    """
    system: list[dict] = []
    buffer: list[dict] = []
    first_new = 0
    total_tokens = 0
    capacity = budget.max_tokens
    for index, turn in enumerate(rows):
        is_first_turn = index == 0 and (turn["segment"] == 0 or turn["turn"] == 0)
        if (
            is_first_turn
            and turn["role"] == "system"
            and turn["n_tokens"] <= budget.system_tokens
        ):
            system, capacity = [turn], capacity - turn["n_tokens"]
            continue
        turn["tokens_before"] = total_tokens
        total_tokens += turn["n_tokens"]
        if (
            first_new < len(buffer)
            and total_tokens - buffer[0]["tokens_before"] > capacity
        ):
            yield _render_window([*system, *buffer], budget)
            for emitted_turn in (*system, *buffer):
                emitted_turn["is_new"] = False
            first_new = len(buffer)
        if first_new == len(buffer):
            min_offset = max(
                turn["tokens_before"] - budget.history_tokens, total_tokens - capacity
            )
            history_start = bisect_left(
                buffer, min_offset, key=itemgetter("tokens_before")
            )
            buffer = buffer[max(history_start, len(buffer) - budget.history_turns) :]
            first_new = len(buffer) + (not turn["is_new"])
        buffer.append(turn)
    if any(turn["is_new"] for turn in (*system, *buffer)):
        yield _render_window([*system, *buffer], budget)


def _render_window(turns: list[dict], budget: WindowBudget) -> dict:
    parts, loss_spans, length = [], [], 0
    for turn in turns:
        header = chat_markup.format_turn_header(turn["role"])
        start = length + len(header)
        if turn["is_new"] and turn["role"] == "assistant":
            loss_spans.append((start, start + len(turn["text"])))
        parts += [header, turn["text"], chat_markup.TURN_END]
        length = start + len(turn["text"]) + len(chat_markup.TURN_END)
    n_tokens = sum(turn["n_tokens"] for turn in turns)
    return {
        "text": "".join(parts),
        "n_tokens": n_tokens,
        "n_context_turns": sum(not turn["is_new"] for turn in turns),
        "loss_spans": loss_spans,
        "over_budget": n_tokens > budget.max_tokens,
    }
