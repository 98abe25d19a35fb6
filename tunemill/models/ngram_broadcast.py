"""Broadcast backend for n-gram models that fit on every executor, which avoids shuffling tokens."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tunemill.models.base import continuations
from tunemill.models.ngram_layout import CONTEXT_COLUMNS, USAGE_SCHEMA, last_window
from tunemill.models.tokenizers import VocabularyTokenizer
from tunemill.models.windows import (
    NO_TOKEN,
    extend_windows,
    last_windows,
    scored_windows,
)
from tunemill.slicing import map_slices, slices

# Target number of tokens per slice when scoring and counting. Each token needs over 100 bytes of working memory.
SLICE_TOKENS = 2**17


class ContextIndex:
    """Model weights held as arrays and hash indexes for vectorized lookup of context windows.

    A token's code is its 1-based position in the sorted vocabulary. Context IDs are assigned in sorted order, so
    the empty context has ID 0.
    """

    def __init__(self, rows: pa.Table, token_ids: np.ndarray):
        self.ids = pd.Index(np.concatenate([[NO_TOKEN], token_ids]))
        rows = rows.sort_by(
            [(name, "ascending") for name in [*reversed(CONTEXT_COLUMNS), "next_id"]]
        )
        contexts = np.column_stack([rows[name].to_numpy() for name in CONTEXT_COLUMNS])
        is_context_start = np.concatenate(
            [[True], (contexts[1:] != contexts[:-1]).any(axis=1)]
        )
        context_ids = np.cumsum(is_context_start) - 1
        context_starts = np.flatnonzero(is_context_start)

        self.contexts = contexts[context_starts]
        self.followers = self.codes(rows["next_id"].to_numpy())
        self.weights = rows["weight"].to_numpy()
        self.entries = pd.Index(context_ids * len(self.ids) + self.followers)
        self.totals = np.add.reduceat(self.weights, context_starts)
        self.weight_through = np.cumsum(self.weights)
        self.weight_before = np.cumsum(self.totals) - self.totals
        self.favourites = self.followers[
            np.lexsort([-self.weights, context_ids])[context_starts]
        ]

        # Build a trie, most recent token first. Each level holds its edges and the context ID ending at each edge.
        lengths = (self.contexts != NO_TOKEN).sum(axis=1)
        nodes, self.levels = 0, []
        for length in range(1, lengths.max() + 1):
            nodes, edges = pd.factorize(
                nodes * len(self.ids) + self.codes(self.contexts[:, -length])
            )
            node_context_ids = np.zeros(len(edges) + 1, np.int64)
            node_context_ids[nodes[lengths == length]] = np.flatnonzero(
                lengths == length
            )
            self.levels.append((pd.Index(edges), node_context_ids))

    def codes(self, token_ids: np.ndarray) -> np.ndarray:
        return self.ids.get_indexer(token_ids.ravel()).reshape(token_ids.shape)

    def longest_contexts(self, windows: np.ndarray) -> np.ndarray:
        """Return the ID of the longest matching context for each encoded window.

        A trie miss maps to node -1, which has no context.
        """
        nodes = 0
        context_ids = np.zeros(len(windows), np.int64)
        for length, (edges, node_context_ids) in enumerate(self.levels, start=1):
            nodes = edges.get_indexer(nodes * len(self.ids) + windows[:, -length])
            # A context sorts after its suffixes, so the highest ID is the longest match.
            np.maximum(context_ids, node_context_ids[nodes], out=context_ids)
        return context_ids

    def locate(
        self, sequences: pa.ListArray, first_pos: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a composite (context, token) key for each scored token, and each sequence's offset into the keys."""
        windows, tokens, offsets = scored_windows(
            sequences, first_pos, len(CONTEXT_COLUMNS), self.codes
        )
        return self.longest_contexts(windows) * len(self.ids) + tokens, offsets

    def generate(
        self, eos_id: int, limit: int, prompts: pa.ListArray, seeds: np.ndarray | None
    ) -> pa.Array:
        windows = self.codes(last_windows(prompts, len(CONTEXT_COLUMNS)))
        generated = extend_windows(
            windows, seeds, self.choose, self.ids.get_loc(eos_id), limit
        )
        return pa.ListArray.from_arrays(
            generated.offsets, self.ids.to_numpy()[generated.values.to_numpy()]
        )

    def choose(self, windows: np.ndarray, random_bits: np.ndarray | None) -> np.ndarray:
        """Sample next-token codes with add-one smoothing, or decode greedily if ``random_bits`` is None."""
        context_ids = self.longest_contexts(windows)
        if random_bits is None:
            return self.favourites[context_ids]
        totals = self.totals[context_ids]
        draws = random_bits % (totals + len(self.ids) - 1)
        weight_offsets = self.weight_before[context_ids] + np.minimum(draws, totals - 1)
        sampled_codes = self.followers[
            np.searchsorted(self.weight_through, weight_offsets, side="right")
        ]
        return np.where(draws < totals, sampled_codes, draws - totals + 1)


class BroadcastWeights:
    """Generation, scoring and n-gram counting for ``NgramModel``, one slice of an Arrow batch at a time."""

    def __init__(
        self, spark: SparkSession, rows: pa.Table, tokenizer: VocabularyTokenizer
    ):
        self._shared = spark.sparkContext.broadcast(
            ContextIndex(rows, tokenizer.token_ids)
        )
        self._tokenizer = tokenizer
        self.n_rows = rows.num_rows

    def release(self) -> None:
        self._shared.unpersist()

    def continue_tokens(
        self, prompts: DataFrame, max_new_tokens: int, seeds: Column | None
    ) -> DataFrame:
        broadcast_index = self._shared
        eos_id = self._tokenizer.eos_id

        def generate(suffixes: pa.Array, batch_seeds: np.ndarray | None) -> pa.Array:
            return broadcast_index.value.generate(
                eos_id, max_new_tokens, suffixes, batch_seeds
            )

        continuations_col = continuations(
            generate, self._tokenizer, last_window("input_ids"), seeds, max_new_tokens
        )
        return prompts.withColumn("continuations", continuations_col)

    def logps(self, first_pos: Column) -> Column:
        """Return the log-probabilities of ``input_ids``, starting at ``first_pos``."""
        broadcast_index = self._shared

        def score_slice(sequences: pa.Array, start_positions: pa.Array) -> pa.Array:
            index = broadcast_index.value
            keys, offsets = index.locate(sequences, start_positions)
            row_indices = index.entries.get_indexer(keys)
            smoothed_weights = (
                np.where(row_indices >= 0, index.weights[row_indices], 0) + 1
            )
            smoothed_totals = index.totals[keys // len(index.ids)] + len(index.ids) - 1
            return pa.ListArray.from_arrays(
                offsets, np.log(smoothed_weights / smoothed_totals)
            )

        @arrow_udf("array<double>")
        def score_ids(sequences: pa.Array, start_positions: pa.Array) -> pa.Array:
            lengths = sequences.value_lengths().to_numpy()
            return map_slices(
                score_slice,
                sequences,
                start_positions,
                sizes=lengths,
                limit=SLICE_TOKENS,
            )

        return score_ids("input_ids", first_pos)

    def uses(self, sequences: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        broadcast_index = self._shared

        def count_slice(batch_slice: pa.RecordBatch) -> pa.Table:
            index = broadcast_index.value
            keys, offsets = index.locate(
                batch_slice["input_ids"], batch_slice["first_pos"]
            )
            row_indices = np.repeat(np.arange(batch_slice.num_rows), np.diff(offsets))
            tokens = (
                pa.table(batch_slice.select([*group_cols, "amount"]))
                .take(row_indices)
                .append_column("key", [keys])
            )
            sums = tokens.group_by([*group_cols, "key"], use_threads=False).aggregate(
                [([], "count_all"), ("amount", "sum")]
            )
            keys = sums["key"].to_numpy()
            context_ids, codes = np.divmod(keys, len(index.ids))
            columns = {name: sums[name] for name in group_cols} | {
                "context": pa.StructArray.from_arrays(
                    list(index.contexts[context_ids].T), CONTEXT_COLUMNS
                ),
                "next_id": index.ids.to_numpy()[codes],
                "is_listed": index.entries.get_indexer(keys) >= 0,
                "n_uses": sums["count_all"],
                "amount": sums["amount_sum"],
            }
            return pa.table(columns)

        def count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in _token_slices(batch):
                    yield from count_slice(batch_slice).to_batches()
                pa.default_memory_pool().release_unused()

        group_fields = [
            f"{name} {dtype}" for name, dtype in sequences.dtypes if name in group_cols
        ]
        return sequences.mapInArrow(
            count_uses, ", ".join([*group_fields, USAGE_SCHEMA])
        )


def _token_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of fewer than ``2 * SLICE_TOKENS`` tokens, regardless of sequence length."""
    for batch_slice in slices(
        batch, batch["input_ids"].value_lengths().to_numpy(), SLICE_TOKENS
    ):
        # Only the first sequence of a slice can exceed the limit.
        if batch_slice.num_rows and len(batch_slice["input_ids"][0]) > SLICE_TOKENS:
            yield from _split_sequence(batch_slice[:1])
            batch_slice = batch_slice[1:]
        if batch_slice.num_rows:
            yield batch_slice


def _split_sequence(row: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a sequence into chunks, each prefixed with its first token's context. The overlap is not counted twice."""
    tokens = row["input_ids"].flatten()
    passthrough = row.drop_columns(["input_ids", "first_pos"])
    for start in range(row["first_pos"][0].as_py(), len(tokens), SLICE_TOKENS):
        overlap = min(start, len(CONTEXT_COLUMNS))
        chunk = tokens[start - overlap : start + SLICE_TOKENS]
        input_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk)
        yield passthrough.append_column("input_ids", input_ids).append_column(
            "first_pos", pa.array([overlap])
        )
