"""Tokenizer and language model interfaces required by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, arrow_udf, lit, posexplode_outer

from tunemill.defaults import MAX_NEW_TOKENS
from tunemill.functions.arrays import drop_first
from tunemill.functions.templates import ChatTemplate
from tunemill.slicing import map_slices, slices

# Prompts are processed in slices that each generate up to roughly this many new tokens.
SLICE_NEW_TOKENS = 2**19


class Tokenizer(Protocol):
    eos_token: str
    eos_id: int

    # Decodes a batch of token id lists to unstripped text. For use inside a task.
    decode_batch: Callable[[pa.ListArray], pa.Array]

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without adding tokens or truncating. Null input returns null."""

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, skipping special, unknown and null ids and stripping surrounding whitespace."""


class LanguageModel(Protocol):
    """Implement this to use another model runtime with the operators in ``tunemill.operators.inference``."""

    name: str
    tokenizer: Tokenizer
    template: ChatTemplate | None

    def save(self, folder: str) -> Self:
        """Write the model and its tokenizer to a new folder and return the saved model."""

    def sibling(self, folder: str, name: str) -> Self:
        """Load another model that shares this model's tokenizer and settings."""

    def release(self) -> None:
        """Free the model's executor resources. Existing results are materialized, and the model can be reused."""

    def continue_tokens(
        self, prompts: DataFrame, max_new_tokens: int, seeds: Column | None
    ) -> DataFrame:
        """Add ``continuations`` of ``input_ids``, with the ``new_ids`` and their unstripped ``text`` for each seed.

        Generation stops at the EOS token or at ``max_new_tokens``. The seed is the only source of sampling randomness.
        Without ``seeds``, the list contains a single greedy continuation.
        """

    @staticmethod
    def score_tokens(
        sequences: DataFrame, models: Mapping[str, Self], first_pos: Column
    ) -> DataFrame:
        """Explode ``input_ids`` into one row per token, starting at position ``first_pos``.

        Each row has ``pos``, ``token_id`` and one log-probability column per named model. A sequence with
        no tokens in that range produces a single row with nulls in these columns.
        """

    @staticmethod
    def partial_scores(
        sequences: DataFrame, models: Mapping[str, Self], first_pos: Column
    ) -> DataFrame:
        """Like ``score_tokens``, for callers that only sum: a row may aggregate any number of a sequence's tokens."""


def has_same_tokenization(model: LanguageModel, other: LanguageModel) -> bool:
    """Return whether two models encode the same messages as the same tokens."""
    return model.tokenizer is other.tokenizer and model.template == other.template


def continuations(
    generate: Callable[[pa.ListArray, np.ndarray | None], pa.ListArray],
    tokenizer: Tokenizer,
    prompt_ids: Column | str,
    seeds: Column | None,
    max_new_tokens: int = max(MAX_NEW_TOKENS.values()),
) -> Column:
    """Build the ``continue_tokens`` column from a function that generates one continuation per prompt in a batch.

    New tokens are decoded in the same call to avoid sending them to a second Python worker.
    ``max_new_tokens`` is the limit enforced by ``generate``. Here it only determines the number of prompts per call.

    Sampled output is streamed one slice at a time, so the worker never holds a whole batch of samples. Spark runs each
    such iterator UDF in its own worker, so greedy output is returned per batch instead, which lets any number of
    models share one worker.
    """
    decode_batch = tokenizer.decode_batch

    def generate_slice(prompts: pa.Array, seed_lists: pa.Array) -> pa.Array:
        counts = seed_lists.value_lengths().to_numpy()
        all_seeds = seed_lists.flatten()
        inputs = prompts.take(np.repeat(np.arange(len(prompts)), counts))
        new_ids = generate(
            inputs, None if all_seeds.null_count else all_seeds.to_numpy()
        ).cast(pa.list_(pa.int64()))
        outputs = pa.StructArray.from_arrays(
            [new_ids, decode_batch(new_ids)], ["new_ids", "text"]
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(counts)]), outputs
        )

    def get_max_output_tokens(seed_lists: pa.Array) -> np.ndarray:
        return seed_lists.value_lengths().to_numpy().astype(np.int64) * max_new_tokens

    if seeds is None:
        seeds = array(lit(None).cast("bigint"))

        def generate_ids(prompts: pa.Array, seed_lists: pa.Array) -> pa.Array:
            sizes = get_max_output_tokens(seed_lists)
            return map_slices(
                generate_slice, prompts, seed_lists, sizes=sizes, limit=SLICE_NEW_TOKENS
            )

    else:

        def generate_ids(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for prompts, seed_lists in batches:
                split_batch = partial(
                    slices,
                    sizes=get_max_output_tokens(seed_lists),
                    limit=SLICE_NEW_TOKENS,
                )
                yield from map(
                    generate_slice, split_batch(prompts), split_batch(seed_lists)
                )
                pa.default_memory_pool().release_unused()

    return arrow_udf(generate_ids, "array<struct<new_ids:array<bigint>,text:string>>")(
        prompt_ids, seeds
    )


def explode_scores(
    sequences: DataFrame, logps: Mapping[str, Column], first_pos: Column
) -> DataFrame:
    """Explode each model's array of log-probabilities into the rows returned by ``score_tokens``."""
    other_cols = [name for name in sequences.columns if name != "input_ids"]
    array_cols = {
        "token_id": drop_first("input_ids", first_pos).cast("array<bigint>"),
        **logps,
    }
    return (
        sequences.select(
            *other_cols,
            first_pos.alias("_start"),
            *(col.alias(name) for name, col in array_cols.items()),
        )
        .select(
            *other_cols,
            "_start",
            posexplode_outer(arrays_zip(*array_cols)).alias("_offset", "_token"),
        )
        .select(
            *other_cols, (F.col("_start") + F.col("_offset")).alias("pos"), "_token.*"
        )
    )
