"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Each leaf packs the rank of the pair starting at its position into the high bits and the position into the low bits.
Internal nodes store the minimum of their children, so the root is the leftmost pair with the lowest rank. A merge
updates three leaves: those of the preceding live token and of the pair's left and right tokens. Each is an O(log n)
point update, so a piece of n bytes takes O(n log n).

``merge_piece`` processes a single piece. ``merge_pieces`` is the vectorized version for a batch of pieces.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NO_RANK = 2**31 - 1
TOMBSTONE = -1

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1


class PairTree:
    """Min segment tree over the pair ranks of one piece. The length of ``ranks`` must be a power of two."""

    def __init__(self, ranks: list[int]):
        self.width = len(ranks)
        self.nodes = [0] * self.width + [
            rank << _POSITION_BITS | position for position, rank in enumerate(ranks)
        ]
        for node in range(self.width - 1, 0, -1):
            self.nodes[node] = min(self.nodes[2 * node], self.nodes[2 * node + 1])

    def best(self) -> tuple[int, int]:
        """Return the lowest rank and its leftmost position."""
        return divmod(self.nodes[1], 2**_POSITION_BITS)

    def update(self, position: int, rank: int) -> None:
        """Set a leaf and propagate the minimum toward the root, stopping at the first unchanged node."""
        nodes = self.nodes
        node = self.width + position
        min_key = rank << _POSITION_BITS | position
        while node and nodes[node] != min_key:
            nodes[node] = min_key
            if nodes[node ^ 1] < min_key:
                min_key = nodes[node ^ 1]
            node >>= 1


def merge_piece(ids: list[int], get_rank: Callable[[int, int], int]) -> list[int]:
    """Merge token ids in place, leaving ``TOMBSTONE`` in freed slots. The last id must be an unmergeable sentinel."""
    tree = PairTree(list(map(get_rank, ids, ids[1:])))
    prev_index = list(range(-1, len(ids)))
    next_index = list(range(1, len(ids)))
    while (best := tree.best())[0] != NO_RANK:
        merged_id, left = best
        right = next_index[left]
        predecessor = prev_index[left]
        successor = next_index[right]
        ids[left], ids[right] = merged_id, TOMBSTONE
        next_index[left], prev_index[successor] = successor, left
        if left:
            tree.update(predecessor, get_rank(ids[predecessor], merged_id))
        tree.update(right, NO_RANK)
        tree.update(left, get_rank(merged_id, ids[successor]))
    return ids


class PairForest:
    """Vectorized ``PairTree`` with one tree per row of ``ranks``, stored contiguously in a flat array."""

    def __init__(self, ranks: np.ndarray):
        n_trees, self.width = ranks.shape
        nodes = np.empty((n_trees, 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks << _POSITION_BITS | np.arange(self.width)
        self.levels = np.arange(self.width.bit_length())[:, None]
        for level_start in self.width >> self.levels[1:, 0]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def best(self, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``trees`` that still have a mergeable pair, with the rank and position of each one's best pair."""
        roots = self.nodes[trees * 2 * self.width + 1]
        has_pair = roots >> _POSITION_BITS != NO_RANK
        return (
            trees[has_pair],
            roots[has_pair] >> _POSITION_BITS,
            roots[has_pair] & _POSITION_MASK,
        )

    def update(
        self, trees: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree and update its ancestors to the running minimum of the leaf and the path's siblings."""
        path = trees * 2 * self.width + (positions + self.width >> self.levels)
        leaf_and_siblings = np.vstack(
            [ranks << _POSITION_BITS | positions, self.nodes[path[:-1] ^ 1]]
        )
        self.nodes[path] = np.minimum.accumulate(leaf_and_siblings)


def merge_pieces(
    token_matrix: np.ndarray, get_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply a vectorized ``merge_piece`` to each row of ``token_matrix``."""
    forest = PairForest(get_ranks(token_matrix[:, :-1], token_matrix[:, 1:]))
    ids = token_matrix.ravel()
    trees = np.arange(len(token_matrix))
    prev_index = np.arange(len(ids)) - 1
    next_index = np.arange(len(ids)) + 1
    while True:
        trees, merged_ids, positions = forest.best(trees)
        if not len(trees):
            return token_matrix
        row_starts = trees * token_matrix.shape[1]
        left = row_starts + positions
        right = next_index[left]
        predecessors = prev_index[left]
        successors = next_index[right]
        ids[left], ids[right] = merged_ids, TOMBSTONE
        next_index[left], prev_index[successors] = successors, left
        ranks = get_ranks(
            np.stack([ids[predecessors], merged_ids]),
            np.stack([merged_ids, ids[successors]]),
        )
        has_predecessor = positions > 0
        forest.update(
            trees[has_predecessor],
            (predecessors - row_starts)[has_predecessor],
            ranks[0, has_predecessor],
        )
        forest.update(trees, right - row_starts, NO_RANK)
        forest.update(trees, positions, ranks[1])
