"""Convert conversations between one row per turn and one row per chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)


def assemble_messages(turns: DataFrame) -> DataFrame:
    """Return ``example_id`` and ordered ``messages`` for each ``conv_id``.

    Rows are deduplicated, with map-side aggregation before the shuffle. Messages are ordered by turn, role and
    text, each with nulls last. Each group is a single chat and produces one output row.
    """
    return assemble_numbered(turns).drop("turns")


def assemble_numbered(turns: DataFrame) -> DataFrame:
    """Like ``assemble_messages``, but also return each message's turn number in ``turns``."""
    sort_key = []
    for name in ("turn", "role", "text"):
        sort_key += [col(name).isNull().alias(f"no_{name}"), col(name)]
    sorted_turns = sort_array(collect_set(struct(*sort_key))).alias("ordered")
    messages = transform(
        "ordered",
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("content")),
    )
    chats = turns.groupBy(col("conv_id").alias("example_id")).agg(sorted_turns)
    return chats.select(
        "example_id", messages.alias("messages"), col("ordered.turn").alias("turns")
    )


def explode_numbered(chats: DataFrame) -> DataFrame:
    """Explode the output of ``assemble_numbered`` back into one row per turn."""
    exploded = chats.select("example_id", inline(arrays_zip("turns", "messages")))
    return exploded.select("example_id", "turns", "messages.*").toDF(
        "conv_id", "turn", "role", "text"
    )


def explode_messages(chats: DataFrame) -> DataFrame:
    """Return one row per element of ``messages``: ``example_id``, ``message_idx``, ``role`` and ``content``."""
    exploded = chats.select(
        "example_id", posexplode("messages").alias("message_idx", "message")
    )
    return exploded.select(
        "example_id", "message_idx", "message.role", "message.content"
    )
