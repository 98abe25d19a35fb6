"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Each chunk is convolved, max-pooled and scored through a hidden layer,
and the mean chunk logit determines the text's probability. Per-chunk pooling lets the network detect locally absent
features, such as lexical diversity, and averaging makes scores comparable across text lengths.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tunemill.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    get_segment_positions,
)

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
KERNEL_SIZE = 3
N_FILTERS = 32
N_HIDDEN = 32

# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING_BYTE = 0xFF

TEXTS_PER_STEP = 48
CHUNKS_PER_STEP = 3
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02

# Sized so that a batch's convolution outputs fit in the CPU cache.
_CHUNK_BATCH_SIZE = 32


def split_into_chunks(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the chunk count per text. The last chunk of each text is aligned to the text's end."""
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + -(-last_starts // CHUNK_STRIDE)
    text_indices, chunk_indices = get_segment_positions(counts)
    starts = offsets[text_indices] + np.minimum(
        chunk_indices * CHUNK_STRIDE, last_starts[text_indices]
    )
    chunks = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES
    )[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_indices, None]] = PADDING_BYTE
    return chunks, counts


class ByteCNN(NamedTuple):
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at kernel offset ``k``."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, probability: float, rng: np.random.Generator) -> ByteCNN:
        """Initialize a network with random filters that predicts ``probability`` for every text."""
        weights = (
            rng.normal(0, 0.3, (KERNEL_SIZE, 256, N_FILTERS)),
            np.full(N_FILTERS, -1.0),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(N_HIDDEN),
            np.array([math.log(probability / (1 - probability))]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Score full texts. Summation order is fixed, so a score does not depend on the rest of the batch."""
        chunks, counts = split_into_chunks(texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        pooled = (
            np.concatenate([self._responses(batch).max(axis=0) for batch in batches])
            + self.filter_bias
        )
        hidden = np.maximum(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias, 0
        )
        chunk_logits = (hidden * self.output).sum(axis=1, dtype=np.float64)
        return _sigmoid(
            np.add.reduceat(chunk_logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.output_bias
        )

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> ByteCNN:
        """Compute the gradient of the mean log loss. Each text must have the same number of consecutive ``chunks``."""
        chunks_per_text = len(chunks) // len(labels)
        responses = self._responses(chunks)
        max_responses = responses.max(axis=0)
        positions = np.arange(len(responses), dtype=np.uint8)[:, None, None]
        argmax = ((responses == max_responses) * positions).max(axis=0)
        pooled = max_responses + self.filter_bias
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        logits = (hidden @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_chunk_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(
            chunks
        )
        grad_hidden = np.outer(grad_chunk_logits, self.output) * (hidden > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad in enumerate(grad_filters):
            np.add.at(
                grad,
                (
                    np.take_along_axis(chunks, argmax + offset, axis=1),
                    np.arange(N_FILTERS),
                ),
                grad_pooled,
            )
        return ByteCNN(
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ hidden,
            grad_chunk_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter."""
        n_positions = CHUNK_BYTES - KERNEL_SIZE + 1
        responses = self.filters[0].take(chunks.T[:n_positions], axis=0)
        for offset in range(1, KERNEL_SIZE):
            responses += self.filters[offset].take(
                chunks.T[offset : offset + n_positions], axis=0
            )
        return responses


def fit_network(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteCNN:
    """Train with AdamW (Loshchilov and Hutter 2019). ``counts`` is the number of consecutive chunks per text.

    If either class is absent, training is skipped and the network predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    network = ByteCNN.untrained((labels.sum() + 1) / (len(labels) + 2), rng)
    if len(np.unique(labels)) < 2:
        return network
    offsets = lengths_to_offsets(counts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=TEXTS_PER_STEP)
        # Sample evenly spaced chunks from each text to approximate the mean over all of its chunks.
        fractions = (
            np.arange(CHUNKS_PER_STEP) + rng.random((TEXTS_PER_STEP, 1))
        ) / CHUNKS_PER_STEP
        chunk_indices = offsets[text_indices, None] + (
            fractions * counts[text_indices, None]
        ).astype(np.int64)
        grads = network.gradient(chunks[chunk_indices.ravel()], labels[text_indices])
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (direction + WEIGHT_DECAY * weights)
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
