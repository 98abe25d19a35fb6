"""Slicing and padding for arrays of token IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, array_size, concat, greatest, least, lit


def drop_first(items: Column | str, count: Column) -> Column:
    """Drop the first ``count`` elements, returning an empty array if none remain."""
    size = array_size(items)
    return F.slice(items, least(count, size) + 1, greatest(size - count, lit(0)))


def drop_prompt_tokens(token_ids: Column | str, prompt_len: Column) -> Column:
    """Return the generated tokens that follow the prompt."""
    return drop_first(token_ids, prompt_len)


def pad(items: Column, length: Column, pad_value: int, side: str = "right") -> Column:
    """Pad the array to ``length`` with ``pad_value`` on the given side."""
    if side not in ("left", "right"):
        raise ValueError(f"unknown padding side {side!r}; choose 'left' or 'right'")
    padding = array_repeat(lit(pad_value), length - array_size(items))
    return concat(items, padding) if side == "right" else concat(padding, items)
