"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Text is pre-tokenized into pieces with a regex. Within each piece, the lowest-ranked adjacent token pair is merged
until no mergeable pair remains; ties go to the leftmost pair. A segment tree finds that pair; see ``pair_trees``.
No shuffle is required.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from tunemill.llm.batches import (
    unflatten_bytes,
    split_distinct_fragments,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    get_segment_positions,
    slices,
)
from tunemill.llm.columns import expand_struct
from tunemill.llm.pair_trees import TOMBSTONE, NO_RANK, merge_piece, merge_pieces
from tunemill.llm.vocabulary_files import read_vocabulary
from tunemill.session import ship_package

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that matches the rank files.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN.pattern), "isolated")

# SPLIT_PATTERN always starts a new piece at a space that follows a visible ASCII character.
_PIECE_BOUNDARIES = np.zeros((256, 256), bool)
_PIECE_BOUNDARIES[ord("!") : ord("~") + 1, ord(" ")] = True

ENCODE_SLICE_BYTES = 4 * 2**20
DECODE_SLICE_TOKENS = 2**19

# A batch of segment trees this size fits in the CPU cache. With fewer trees, vectorization is not worth the overhead.
MAX_FOREST_LEAVES = 2**16
MIN_FOREST_TREES = 32


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize text. ``regex`` is fast but uses newer Unicode than ``tokenizers``, so rare characters bypass it."""
    if text.isascii() or text.isprintable():
        return SPLIT_PATTERN.findall(text)
    return [piece for piece, _ in _SPLITTER.pre_tokenize_str(text)]


class BytePairCodec:
    """BPE codec holding the vocabulary and merge table of a rank file. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must rank each of the 256 single bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.no_token = max(tokens_by_rank) + 1
        self.n_ids = self.no_token + 1
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.n_ids)],
            pa.large_binary(),
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.merges = {
            ranks[token[:split_at]] * self.n_ids + ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self.pairs = pd.Index(list(self.merges), np.int64)
        self.pair_ranks = np.array([*self.merges.values(), NO_RANK])

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        """Load a codec from a file with one base64 token and its rank per line."""
        lines = map(bytes.split, read_vocabulary(path, DEFAULT_RANKS).splitlines())
        return cls({b64decode(token): int(rank) for token, rank in filter(None, lines)})

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        fragments, fragment_indices, offsets = split_distinct_fragments(
            texts, _PIECE_BOUNDARIES
        )
        piece_lists = pa.array(
            map(split_pieces, fragments),
            pa.list_(pa.large_binary()),
            size=len(fragments),
        )
        pieces = piece_lists.values.dictionary_encode()
        fragment_ids = _concat_selected_lists(
            self._encode_pieces(pieces.dictionary), pieces.indices, piece_lists.offsets
        )
        return _concat_selected_lists(fragment_ids, fragment_indices, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(self.no_token).to_numpy()
        data, offsets = flatten_bytes(
            self.tokens.take(
                np.where((ids >= 0) & (ids < self.no_token), ids, self.no_token)
            )
        )
        return unflatten_bytes(
            data, offsets[lengths_to_offsets(_lengths(id_lists))]
        ).cast(pa.binary())

    def _encode_pieces(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Look up pieces that are already tokens, and merge the rest in batches bucketed by length."""
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        ids = np.full(len(data), TOMBSTONE, np.int32)
        ids[offsets[:-1]] = vocab_ids = (
            pc.index_in(pieces, self.tokens).fill_null(TOMBSTONE).to_numpy()
        )
        widths = np.where(
            vocab_ids == TOMBSTONE, 2 ** np.ceil(np.log2(lengths)).astype(np.int64), 0
        )
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            n_trees = max(1, MAX_FOREST_LEAVES // width)
            for batch in np.split(bucket, range(n_trees, len(bucket), n_trees)):
                rows, positions = get_segment_positions(lengths[batch])
                byte_indices = offsets[batch][rows] + positions
                padded_ids = np.full((len(batch), width + 1), self.no_token)
                padded_ids[rows, positions] = self.byte_ids[data[byte_indices]]
                ids[byte_indices] = self._merge(padded_ids)[rows, positions]
        is_live = ids != TOMBSTONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_live)[offsets], ids[is_live]
        )

    def _merge(self, padded_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of token ids. Rows are right-padded with ``no_token``, which never merges."""
        if len(padded_ids) >= MIN_FOREST_TREES:
            return merge_pieces(padded_ids, self._ranks_of)
        return np.array(
            [merge_piece(ids, self._rank_of) for ids in padded_ids.tolist()]
        )

    def _rank_of(self, left: int, right: int) -> int:
        return self.merges.get(left * self.n_ids + right, NO_RANK)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer((left * self.n_ids + right).ravel())
        ].reshape(left.shape)


def _concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with each text's encoding, without truncation or special tokens.

    Null or empty text produces an empty list. All rows are preserved, including duplicates, and empty input returns
    an empty DataFrame. Other columns pass through unchanged; an existing ``token_ids`` column is replaced.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    ids = map_texts(
        lambda texts: broadcast_codec.value.encode(texts),
        "array<int>",
        text_col,
        ENCODE_SLICE_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    docs: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each list of ids. A partial encoding may decode to invalid UTF-8.

    Null lists, null ids and out-of-vocabulary ids decode to empty bytes. Rows and other columns are handled as
    in ``encode_texts``.
    """
    ship_package(docs.sparkSession)
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from map(
                broadcast_codec.value.decode,
                slices(id_lists, _lengths(id_lists), DECODE_SLICE_TOKENS),
            )

    return docs.withColumn("decoded", decode.asNondeterministic()(ids_col))


def encode_and_decode(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF, using one Python worker per task instead of two."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.StringArray) -> pa.StructArray:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    result = map_texts(
        round_trip,
        "struct<token_ids:array<int>,decoded:binary>",
        text_col,
        ENCODE_SLICE_BYTES,
    )
    return expand_struct(docs, result)


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
