"""Column expressions for building and querying arrays of ``(role, content)`` messages.

Roles are matched exactly. Arrays, messages and fields are nullable, and lookups return null for missing values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    get,
    least,
    lit,
    nullif,
    reverse,
    struct,
    when,
    zip_with,
)


def message(role: str, content: Column) -> Column:
    return struct(lit(role).alias("role"), content.alias("content"))


def build_prompt(user: Column, system: Column | str | None = None) -> Column:
    """Build a prompt from a system message (omitted if null or empty) followed by the user message."""
    user_msg = message("user", user)
    system_text = lit(system).cast("string")
    return when(
        system_text != "", array(message("system", system_text), user_msg)
    ).otherwise(array(user_msg))


def message_content_at(messages: Column | str, index: int) -> Column:
    """Return the content of the message at ``index``, using Python indexing: 0 is the first and -1 the last."""
    return get(messages, index if index >= 0 else array_size(messages) + index)[
        "content"
    ]


def first_message_content(messages: Column | str, role: str) -> Column:
    """Return the content of the first message with ``role``."""
    return get(F.filter(messages, lambda msg: msg["role"] == role), 0)["content"]


def first_role_index(messages: Column, role: str) -> Column:
    """Return the zero-based index of the first message with ``role``."""
    return nullif(array_position(messages["role"], role), lit(0)).cast("int") - 1


def last_role_index(messages: Column, role: str) -> Column:
    """Return the zero-based index of the last message with ``role``."""
    return array_size(messages) - 1 - first_role_index(reverse(messages), role)


def messages_before(messages: Column, index: Column) -> Column:
    """Return the messages before ``index``, or all messages if ``index`` is null."""
    return F.slice(messages, 1, coalesce(index, array_size(messages)))


def shared_prompt_length(left: Column | str, right: Column | str) -> Column:
    """Return the common prefix length of two non-empty arrays, capped to leave at least one message in each."""
    first_mismatch = array_position(
        zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    limit = least(nullif(first_mismatch, lit(0)), array_size(left), array_size(right))
    return limit.cast("int") - 1
