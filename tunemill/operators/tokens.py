"""Tokenization and decoding of DataFrame columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size

from tunemill.models.base import Tokenizer


def tokenize(df: DataFrame, text: Column | str, tokenizer: Tokenizer) -> DataFrame:
    """Add ``input_ids`` and the token count ``n_tokens``. Both are null when the text is null."""
    encoded_df = df.withColumn("input_ids", tokenizer.encode(text))
    return encoded_df.withColumn("n_tokens", array_size("input_ids"))


def decode(
    df: DataFrame,
    token_ids: Column | str,
    tokenizer: Tokenizer,
    output_col: str = "text",
) -> DataFrame:
    """Decode token IDs into ``output_col``, skipping special tokens and trimming whitespace."""
    return df.withColumn(output_col, tokenizer.decode(token_ids))
