"""Vectorized operations on one Arrow batch, for models that predict the next token from a fixed context window."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Left padding for window positions before the start of the text.
NO_TOKEN = -1


def random_bits(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return 63 random bits per seed for one step (SplitMix64, Steele et al. 2014).

    Each value depends only on its row's seed and the step, so it is deterministic across batching and retries.
    """
    bits = seeds.astype(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> np.uint64(31))) >> np.uint64(1)).astype(np.int64)


def last_windows(sequences: pa.ListArray, width: int) -> np.ndarray:
    """Return the last ``width`` tokens of each sequence."""
    lengths = sequences.value_lengths().to_numpy()[:, None]
    tokens = np.append(sequences.flatten().to_numpy(), NO_TOKEN)
    lags = np.arange(width, 0, -1)
    return tokens[np.where(lags <= lengths, np.cumsum(lengths, axis=0) - lags, -1)]


def extend_windows(
    windows: np.ndarray,
    seeds: np.ndarray | None,
    next_token_fn: Callable[[np.ndarray, np.ndarray | None], np.ndarray],
    eos_id: int,
    limit: int,
) -> pa.ListArray:
    """Generate new tokens for each row of ``windows``, which holds the last tokens of each prompt.

    ``next_token_fn`` returns each window's next token, sampling if given random bits and decoding greedily
    otherwise. Greedy decoding is deterministic, so duplicate windows are decoded only once.
    """
    inverse_indices = np.arange(len(windows))
    if seeds is None:
        windows, inverse_indices = np.unique(windows, axis=0, return_inverse=True)
    tokens = np.empty((len(windows), limit), windows.dtype)
    lengths = np.zeros(len(windows), np.int32)
    active_rows = np.arange(len(windows))
    for step in range(limit):
        if not len(active_rows):
            break
        next_tokens = next_token_fn(
            windows, None if seeds is None else random_bits(seeds[active_rows], step)
        )
        tokens[active_rows, step] = next_tokens
        lengths[active_rows] += 1
        is_active = next_tokens != eos_id
        active_rows = active_rows[is_active]
        windows = np.column_stack([windows[:, 1:], next_tokens])[is_active]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(
        offsets, tokens[np.arange(limit) < lengths[:, None]]
    ).take(inverse_indices.ravel())


def scored_windows(
    sequences: pa.ListArray,
    first_pos: pa.Array,
    width: int,
    remap_ids: Callable = np.asarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each token from ``first_pos`` onward with its context window of ``width`` preceding tokens.

    Returns the windows and target tokens, both mapped through ``remap_ids``, and each sequence's offset into them.
    """
    lengths = sequences.value_lengths().to_numpy().astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    padded = remap_ids(
        np.insert(sequences.flatten().to_numpy(), np.repeat(bounds, width), NO_TOKEN)
    )
    counts = np.maximum(lengths - first_pos.to_numpy(), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first_window_starts = bounds[1:] - counts + width * np.arange(len(lengths))
    starts = np.arange(offsets[-1]) + np.repeat(
        first_window_starts - offsets[:-1], counts
    )
    rows = np.lib.stride_tricks.sliding_window_view(padded, width + 1)[starts]
    return rows[:, :-1], rows[:, -1], offsets
