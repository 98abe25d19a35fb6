"""Schema definitions and context expressions for n-gram weight tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, concat, lit, struct

from tunemill.models.windows import NO_TOKEN

# Fields of the ``context`` struct, oldest token first. Shorter contexts are left-padded with NO_TOKEN.
CONTEXT_COLUMNS = ["prev4_id", "prev3_id", "prev2_id", "prev1_id"]

# Composite key of the weights table.
ENTRY_KEYS = ["context", "next_id"]

USAGE_SCHEMA = (
    f"context struct<{','.join(f'{name}:bigint' for name in CONTEXT_COLUMNS)}>, "
    "next_id bigint, is_listed boolean, n_uses bigint, amount double"
)


def build_context(*token_ids: Column) -> Column:
    """Build the ``context`` struct from up to four tokens, oldest first."""
    padded_ids = [lit(NO_TOKEN).cast("bigint")] * (
        len(CONTEXT_COLUMNS) - len(token_ids)
    ) + list(token_ids)
    return struct(
        *(token.alias(name) for token, name in zip(padded_ids, CONTEXT_COLUMNS))
    )


def left_pad_tokens(token_ids: Column | str) -> Column:
    """Left-pad the tokens with a full context window of NO_TOKEN."""
    return concat(
        array_repeat(lit(NO_TOKEN).cast("bigint"), len(CONTEXT_COLUMNS)), token_ids
    )


def last_window(token_ids: Column | str) -> Column:
    """Return the last context window of a sequence. The next token depends only on this window."""
    return F.slice(
        left_pad_tokens(token_ids), -len(CONTEXT_COLUMNS), len(CONTEXT_COLUMNS)
    )
