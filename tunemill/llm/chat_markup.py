"""ChatML formatting helpers, and parsers that extract turns and training targets from formatted chats.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent injection of turn markers or other control tokens,
one backslash is added wherever a text has ``<``, any number of backslashes, and ``|``. Roles are percent-encoded.
Both escapes are lossless and leave ordinary texts and roles unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    zip_with,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn token overhead in addition to the role and text: two markers and two newlines.
MARKUP_TOKENS = 4

_TURN_PATTERN = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def format_turn_header(role: str) -> str:
    return f"{TURN_START}{role}\n"


def escape_text(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def escape_role(role: Column) -> Column:
    return url_encode(role)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat into the original, unescaped ``role`` and ``text`` of each turn."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape_text(text).alias("text")
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in a loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape_text(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )
