"""Tokenization, batching and step assignment jobs for inspecting trainer inputs and estimating their cost.

``tokenizer_file`` is the path to a ``tokenizer.json``; if omitted, the public ``byte_bpe_50k`` vocabulary is used.
``eos_token`` is the tokenizer's end-of-sequence token, used to terminate each response and pad batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, array_size, col, lit

from tunemill.defaults import END_OF_TEXT
from tunemill.functions.templates import fallback_template, render_chat
from tunemill.models.tokenizers import SubwordTokenizer, VocabularyTokenizer
from tunemill.operators import batching
from tunemill.operators.chats import explode_messages
from tunemill.operators.ordering import number_rows
from tunemill.operators.pairs import SIDES
from tunemill.operators.tables import percentiles, union_all
from tunemill.operators.tokens import decode, tokenize
from tunemill.sources.tables import read_split, read_table

SCHEDULES = {
    "default": batching.Schedule(),
    "long": batching.Schedule(batch_size=4, epochs=3),
}


def tokenize_messages(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    eos_token: str = END_OF_TEXT,
) -> DataFrame:
    """Tokenize the content of every chat message with a subword vocabulary."""
    messages = explode_messages(
        read_table(spark, data_dir, "chat_examples", spread=True)
    )
    return tokenize(
        messages, "content", SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    ).drop("content")


def decode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every message with the stored vocabulary, to find text the models cannot produce."""
    tokenizer = VocabularyTokenizer.load(spark, data_dir)
    messages = explode_messages(
        read_table(spark, data_dir, "chat_examples", spread=True)
    )
    encoded = tokenize(
        messages.filter(col("content").isNotNull()), "content", tokenizer
    )
    n_known = array_size(array_remove("input_ids", tokenizer.unknown_id))
    return decode(encoded, "input_ids", tokenizer, "decoded").select(
        "example_id",
        "message_idx",
        "n_tokens",
        (col("n_tokens") - n_known).alias("n_unknown"),
        "decoded",
        (col("decoded") == col("content")).alias("intact"),
    )


def token_length_quantiles(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[int] = (50, 90, 99),
    tokenizer_file: str | None = None,
    eos_token: str = END_OF_TEXT,
) -> DataFrame:
    """Estimate token length percentiles for chat, chosen and rejected sequences, to size memory and length limits."""
    chats = read_table(spark, data_dir, "chat_examples", spread=True)
    pairs = read_table(spark, data_dir, "preference_pairs", spread=True)
    sequences = pairs.unpivot("split", list(SIDES), "source", "messages").union(
        chats.select("split", lit("chats"), "messages")
    )
    tokenized = _tokenize_chats(
        sequences, SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    )
    return percentiles(tokenized, "n_tokens", ["source", "split"], levels).select(
        "source",
        "split",
        "percentile",
        col("n_values").alias("n_sequences"),
        col("max_value").alias("max_tokens"),
        "n_tokens",
    )


def assign_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training chat an epoch, batch and optimizer step under the default and long schedules."""
    chats = read_split(spark, data_dir, "chat_examples", "train").select("example_id")
    numbered = number_rows(chats)
    n_chats = chats.count()
    assignments = union_all(
        batching.assign_steps(numbered, schedule, n_chats).withColumn(
            "plan", lit(schedule_name)
        )
        for schedule_name, schedule in SCHEDULES.items()
    )
    return assignments.select(
        "plan", "epoch", "example_id", "position", "batch", "step"
    )


def pad_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 8,
    pad_id: int | None = None,
    side: str = "right",
    tokenizer_file: str | None = None,
    eos_token: str = END_OF_TEXT,
) -> DataFrame:
    """Batch the training chats in dataset order, pad each batch to its longest sequence and add attention masks."""
    tokenizer = SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    chats = read_split(spark, data_dir, "chat_examples", "train")
    text = render_chat("messages", fallback_template(eos_token))
    batched = batching.tokenize_in_batches(chats, text, tokenizer, batch_size)
    return batching.pad_batch(batched, "batch", tokenizer.eos_id, pad_id, side)


def padding_overhead(
    spark: SparkSession,
    data_dir: str,
    batch_sizes: Sequence[int] = (1, 8, 32, 128),
    tokenizer_file: str | None = None,
    eos_token: str = END_OF_TEXT,
) -> DataFrame:
    """Compute the fraction of padding tokens in the training chats at each batch size."""
    numbered = number_rows(read_split(spark, data_dir, "chat_examples", "train"))
    chats = _tokenize_chats(
        numbered, SubwordTokenizer.load(spark, tokenizer_file, eos_token)
    )
    return batching.padding_by_batch_size(chats, batch_sizes)


def _tokenize_chats(chats: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    return tokenize(
        chats,
        render_chat("messages", fallback_template(tokenizer.eos_token)),
        tokenizer,
    )
