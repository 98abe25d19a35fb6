"""Batch computation of HyperMinHash set sketches (Yu and Weber 2017).

Each hash maps to one of 256 buckets. A bucket stores its minimum hash as a 16-bit floating-point number: the
leading-zero count and the ten bits after the first set bit. This is a quarter the size of a plain MinHash signature.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_BUCKETS = 2**BUCKET_BITS
EMPTY_REGISTER = 0

# Maximum probability that two sets exactly at the threshold share no LSH band. It drops steeply as similarity rises.
MAX_MISS_PROBABILITY = 1e-5

# Number of standard errors an estimate may fall below the threshold before the pair is pruned.
ESTIMATE_MARGIN = 5

_VALUE_BITS = 53

# Fixed order in which each empty bucket probes the other buckets for a register to copy.
_DENSIFICATION_ORDER = (
    np.random.RandomState(0).random_sample((N_BUCKETS, N_BUCKETS)).argsort(axis=0)
)
_BAND_HASH_MULTIPLIERS = np.random.RandomState(1).randint(
    2**63, size=N_BUCKETS, dtype=np.uint64
) * np.uint64(2) + np.uint64(1)


def sketch(hashes: np.ndarray, set_indices: np.ndarray, n_sets: int) -> np.ndarray:
    """Return one row of registers per set, given each element's 64-bit hash and set index."""
    min_hashes = np.full(n_sets * N_BUCKETS, 2**_VALUE_BITS, np.uint64)
    buckets = set_indices * N_BUCKETS + (hashes >> np.uint64(64 - BUCKET_BITS)).astype(
        np.int64
    )
    np.minimum.at(min_hashes, buckets, hashes & np.uint64(2**_VALUE_BITS - 1))
    fractions, bit_lengths = np.frexp(np.maximum(min_hashes, 1).astype(np.float64))
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int64)
    # Store the leading-zero count plus one, so that only an empty bucket encodes to EMPTY_REGISTER.
    registers = (_VALUE_BITS - bit_lengths + 1) << MANTISSA_BITS | mantissas
    return registers.astype(np.uint16).reshape(n_sets, N_BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that ``MAX_MISS_PROBABILITY`` allows, to minimize false positives."""
    widths = range(1, N_BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (N_BUCKETS // w) <= MAX_MISS_PROBABILITY
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers, together with its position, to a 64-bit key.

    Empty buckets would make all small sets look similar, so the sketches are densified first (Shrivastava 2017).
    """
    densified = registers.astype(np.uint64)
    set_indices, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for attempt, source_buckets in enumerate(_DENSIFICATION_ORDER, start=1):
        if not len(set_indices):
            break
        fill_values = registers[set_indices, source_buckets[buckets]].astype(np.uint64)
        densified[set_indices, buckets] = fill_values | np.uint64(attempt << 16)
        set_indices = set_indices[fill_values == EMPTY_REGISTER]
        buckets = buckets[fill_values == EMPTY_REGISTER]
    n_bands = N_BUCKETS // width
    weighted = (densified * _BAND_HASH_MULTIPLIERS)[:, : n_bands * width]
    return weighted.reshape(len(registers), n_bands, width).sum(axis=2).view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others, correcting for expected register collisions."""
    is_occupied = registers != EMPTY_REGISTER
    n_equal = ((other_registers == registers) & is_occupied).sum(axis=1, dtype=np.int16)
    n_occupied = ((other_registers != EMPTY_REGISTER) | is_occupied).sum(
        axis=1, dtype=np.int16
    )
    return (n_equal - expected_collisions(size, other_sizes)) / n_occupied


def estimate_lower_bound(threshold: float) -> float:
    return (
        threshold
        - ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold) / N_BUCKETS)
        - 1 / N_BUCKETS
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers for disjoint sets. Sizes are rounded to powers of sqrt(2)."""
    row, columns = (
        np.rint(2 * np.log2(sizes)).astype(np.int64) for sizes in (size, other_sizes)
    )
    return _collision_table()[row, columns]


@cache
def _collision_table() -> np.ndarray:
    """For each pair of set sizes, sum the probabilities that both minimum hashes encode to the same register value."""
    mantissa_bounds = 1 + np.arange(2**MANTISSA_BITS + 1) / 2**MANTISSA_BITS
    sizes = 2 ** (np.arange(64)[:, None] / 2)
    table = np.zeros((len(sizes), len(sizes)))
    for leading_zeros in range(_VALUE_BITS):
        survival_probs = np.exp(
            sizes * np.log1p(-mantissa_bounds / 2 ** (leading_zeros + 1) / N_BUCKETS)
        )
        interval_probs = np.diff(survival_probs, axis=1)
        table += N_BUCKETS * interval_probs @ interval_probs.T
    return table
