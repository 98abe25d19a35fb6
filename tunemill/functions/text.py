"""Column expressions for truncating, trimming and formatting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, rpad, substring, translate, when

from tunemill.defaults import PREVIEW_WIDTH

# Unicode whitespace, as a regex class and as literal characters. Spark's \s and trim cover only a subset.
WHITE_SPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def ellipsize(text: Column | str, width: int = PREVIEW_WIDTH) -> Column:
    """Truncate to ``width`` code points and append an ellipsis, even if nothing was truncated."""
    return concat(substring(text, 1, width), lit("..."))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def iso_timestamp(local_time: Column) -> Column:
    """Format a timezone-naive timestamp as ``2025-01-31T09:05:00.250000``, omitting fractional seconds if zero.

    Avoids ``date_format``, which converts through the session time zone, where some local times do not exist.
    """
    text = translate(local_time.cast("string"), " ", "T")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
