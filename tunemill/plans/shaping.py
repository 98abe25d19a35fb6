"""Preprocessing jobs that assemble chats, build prompts and preference pairs, and render and preview them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tunemill.defaults import NEW_NAME, OLD_NAME
from tunemill.functions.messages import build_prompt, last_role_index, messages_before
from tunemill.functions.templates import TURN_TEMPLATE, ChatTemplate, render_chat
from tunemill.operators.chats import assemble_messages
from tunemill.operators.ordering import number_rows
from tunemill.operators.pairs import (
    SIDES,
    build_preference_pairs,
    split_preference_prompt,
)
from tunemill.operators.previews import preview_chats, preview_pairs, preview_prompts
from tunemill.operators.prompts import prepare_math_prompts
from tunemill.sources.storage import materialize
from tunemill.sources.tables import read_table, table_path
from tunemill.sources.versions import publish


def assemble_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the turns of each conversation into an ordered array of messages."""
    chats = assemble_messages(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("n_messages", array_size("messages"))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each probe question, numbered in ``question_id`` order within its stage."""
    questions = read_table(spark, data_dir, "probe_questions")
    numbered = number_rows(
        questions, "question_id", by=["stage"], start=1, name="number"
    )
    prompt = build_prompt(col("question"), col("system_prompt"))
    return numbered.select("question_id", "stage", "number", prompt.alias("prompt"))


def build_identity_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_name: str = OLD_NAME,
    new_name: str = NEW_NAME,
) -> DataFrame:
    """Build and write a ``preference_pairs`` table for training the assistant to use a new name."""
    pairs = build_preference_pairs(
        read_table(spark, data_dir, "chat_examples"), old_name, new_name
    )
    with publish(spark, output_dir) as version_dir:
        return materialize(pairs, table_path(version_dir, "preference_pairs"))


def split_pair_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each preference pair into its shared prompt and its chosen and rejected continuations."""
    pairs = split_preference_prompt(read_table(spark, data_dir, "preference_pairs"))
    return pairs.select("example_id", "prompt", *SIDES)


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each chat as training text with the fallback template."""
    chats = read_table(spark, data_dir, "chat_examples")
    return chats.select("example_id", render_chat("messages").alias("text"))


def render_with_template(
    spark: SparkSession, data_dir: str, template: ChatTemplate | None = TURN_TEMPLATE
) -> DataFrame:
    """Render each chat as training text and as the prompt for its final assistant response.

    A ``template`` of None selects the fallback template.
    """
    messages = col("messages")
    history = messages_before(messages, last_role_index(messages, "assistant"))
    return read_table(spark, data_dir, "chat_examples").select(
        "example_id",
        render_chat(messages, template).alias("training_text"),
        render_chat(history, template, add_generation_prompt=True).alias("prompt_text"),
    )


def chat_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated previews of each chat's first user message and first assistant response."""
    return preview_chats(read_table(spark, data_dir, "chat_examples"))


def pair_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated previews of the first assistant response in each pair's chosen and rejected chats."""
    return preview_pairs(read_table(spark, data_dir, "preference_pairs"))


def prompt_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a truncated question preview and the ground truth for each math prompt."""
    return preview_prompts(
        prepare_math_prompts(read_table(spark, data_dir, "math_problems"))
    )
