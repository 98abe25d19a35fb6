"""Parse formatted windows into per-conversation digests to verify that formatting is lossless."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, size, transform

from tunemill.functions.arrays import drop_first
from tunemill.llm.batches import ddl_to_arrow_schema, rows_to_batches, rows_in
from tunemill.llm.chat_markup import extract_loss_texts, parse_turns
from tunemill.operators.tables import union_all
from tunemill.session import ship_package

DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint, n_tokens bigint"
)
_TOTAL_COLUMNS = ["n_turns", "loss_chars", "formatted_chars", "n_windows", "n_tokens"]


def digest_windows(windows: DataFrame, as_formatted: bool = False) -> DataFrame:
    """Parse the windows from ``format_chats`` and return one digest row per conversation.

    ``turns_sha256`` hashes each turn as role, newline, text, newline, excluding turns repeated as context.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is inherently sequential,
    so a conversation's windows stream through one task, without being held in memory together.

    Set ``as_formatted`` if the windows come directly from ``format_chats``. Only split conversations are then
    reshuffled, and the job fails if the windows of any other conversation are not contiguous.

    Windows with a null ``conv_id`` form one conversation, and empty input returns an empty DataFrame. A missing or
    duplicate window, or one with null text, fails the job because the digest would be invalid. Other columns are
    ignored.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = (
        windows.withColumn(
            "loss", array_join(extract_loss_texts(col("text"), col("loss_spans")), "")
        )
        .withColumn("turns", parse_turns(col("text")))
        .withColumn("turns", drop_first("turns", col("n_context_turns")))
    )
    contents = parsed.select(
        "conv_id",
        "window_no",
        "is_split",
        "loss",
        "n_tokens",
        array_join(lines, "").alias("lines"),
        size("turns").alias("n_turns"),
        length("loss").alias("loss_chars"),
        length("text").alias("formatted_chars"),
        lit(1).alias("n_windows"),
    )
    ship_package(windows.sparkSession)
    schema = ddl_to_arrow_schema(DIGESTS_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows_in(batches), itemgetter("conv_id"))
        return rows_to_batches(
            (_digest_conversation(conv_id, rows) for conv_id, rows in conversations),
            schema,
            "turns_sha256",
        )

    needs_shuffle = col("is_split") if as_formatted else lit(True)
    shuffled = contents.filter(needs_shuffle).repartition("conv_id")
    ordered_parts = contents.filter(~needs_shuffle), shuffled.sortWithinPartitions(
        "conv_id", "window_no"
    )
    return union_all(
        part.mapInArrow(digest_partition, DIGESTS_SCHEMA) for part in ordered_parts
    )


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(_TOTAL_COLUMNS, 0)
    for index, window in enumerate(windows):
        if window["window_no"] != index or None in (
            window["lines"],
            window["loss"],
            window["n_tokens"],
        ):
            raise ValueError(
                f"the windows of conversation {conv_id} are incomplete or out of order"
            )
        turns_hash.update(window["lines"].encode())
        loss_hash.update(window["loss"].encode())
        for name in _TOTAL_COLUMNS:
            totals[name] += window[name]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    } | totals
