"""Tokenizers as column expressions: one for a vocabulary table and one for a ``tokenizer.json`` file."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, isnotnull, when
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from tunemill.defaults import END_OF_TEXT
from tunemill.functions.text import strip
from tunemill.session import ship_package
from tunemill.slicing import limit_batch_bytes, map_slices
from tunemill.sources.storage import read_bytes
from tunemill.sources.tables import read_table

UNKNOWN_TOKEN = "<|unk|>"

# The vocabulary is broadcast to every executor. It does not grow with the data, and real ones are far smaller.
MAX_VOCABULARY_SIZE = 2_000_000

# Batch sizes: bytes of text to split into pieces at a time, and pieces per tokenizer call.
SLICE_BYTES = 2**20
PIECES_PER_CALL = 2**10

# Size limit of the per-task cache that reuses the token ids of recent pieces across slices.
ENCODE_CACHE_BYTES = 2**22


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path of ``name`` under ``TOKENIZER_DIR`` on the submitting machine."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


class VocabularyTokenizer:
    """Greedy left-to-right, longest-match tokenizer backed by a ``(token_id, token, is_special)`` table."""

    def __init__(self, table: DataFrame, eos_token: str = END_OF_TEXT):
        spark = table.sparkSession
        ship_package(spark)
        limit_batch_bytes(spark)
        vocab = table.limit(MAX_VOCABULARY_SIZE + 1).toArrow().sort_by("token_id")
        if vocab.num_rows > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a vocabulary may have at most {MAX_VOCABULARY_SIZE} tokens"
            )
        token_to_id = dict(
            zip(vocab["token"].to_pylist(), vocab["token_id"].to_pylist())
        )
        if missing := {eos_token, UNKNOWN_TOKEN} - token_to_id.keys():
            raise ValueError(f"the vocabulary lacks {sorted(missing)}")

        self.table, self.eos_token = table, eos_token
        self.token_ids = vocab["token_id"].to_numpy()
        self.size = len(token_to_id)
        self.eos_id = token_to_id[eos_token]
        self.unknown_id = token_to_id[UNKNOWN_TOKEN]
        by_word = not any(" " in token.lstrip(" ") for token in token_to_id)
        prefixes = {
            token[:end]: None for token in token_to_id for end in range(1, len(token))
        } | token_to_id
        vocab_bc = spark.sparkContext.broadcast(
            (prefixes, vocab.filter(pc.invert(vocab["is_special"])))
        )

        def encode_pieces(pieces: list[str]) -> list[list[int]]:
            return list(
                map(
                    partial(_tokenize_longest_match, prefixes=vocab_bc.value[0]), pieces
                )
            )

        encoder = _BatchEncoder(encode_pieces, pa.int64(), by_word)

        def encode_texts(texts: pa.Array) -> pa.Array:
            return encoder.encode(texts)

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            non_special = vocab_bc.value[1]
            indices = pc.index_in(
                id_lists.values.cast(pa.int64()),
                non_special["token_id"].combine_chunks(),
            )
            tokens = (
                non_special["token"]
                .combine_chunks()
                .cast(pa.string())
                .take(indices)
                .fill_null("")
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(id_lists.offsets, tokens), ""
            )

        self._encode_texts = arrow_udf(encode_texts, ArrayType(LongType()))
        self._decode_ids = arrow_udf(decode_ids, StringType())
        self.decode_batch = decode_ids

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, eos_token: str = END_OF_TEXT
    ) -> VocabularyTokenizer:
        return cls(read_table(spark, folder, "tokenizer_vocab"), eos_token)

    def encode(self, text: Column | str) -> Column:
        return self._encode_texts(text)

    def decode(self, token_ids: Column | str) -> Column:
        return _apply_decoder(self._decode_ids, token_ids)


class SubwordTokenizer:
    """Tokenizer built from the contents of a ``tokenizer.json`` file, as included in model checkpoints."""

    def __init__(
        self, spark: SparkSession, definition: str, eos_token: str = END_OF_TEXT
    ):
        ship_package(spark)
        limit_batch_bytes(spark)
        self.eos_token = eos_token
        self.eos_id = _open_tokenizer(definition).token_to_id(eos_token)
        if self.eos_id is None:
            raise ValueError(f"the tokenizer has no token {eos_token!r}")
        definition_bc = spark.sparkContext.broadcast(definition)
        by_word = _respects_word_boundaries(definition)

        def encode_pieces(pieces: list[str]) -> list[list[int]]:
            encodings = _open_tokenizer(definition_bc.value).encode_batch_fast(
                pieces, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        encoder = _BatchEncoder(encode_pieces, pa.int32(), by_word)

        def encode_texts(texts: pa.Array) -> pa.Array:
            return encoder.encode(texts)

        def encode_lists(text_lists: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                text_lists.offsets, encode_texts(text_lists.values)
            )

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                _open_tokenizer(definition_bc.value).decode_batch(id_lists.to_pylist()),
                pa.string(),
            )

        self._encode_texts = arrow_udf(encode_texts, ArrayType(IntegerType()))
        self._encode_lists = arrow_udf(
            encode_lists, ArrayType(ArrayType(IntegerType()))
        )
        self._decode_ids = arrow_udf(decode_ids, StringType())
        self.decode_batch = decode_ids

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, eos_token: str = END_OF_TEXT
    ) -> SubwordTokenizer:
        """Load from ``path``, defaulting to the public ``byte_bpe_50k`` vocabulary in ``$TOKENIZER_DIR``."""
        definition = (
            read_bytes(spark, path)
            if path
            else resolve_vocabulary_path("byte_bpe_50k.json").read_bytes()
        )
        return cls(spark, definition.decode(), eos_token)

    def encode(self, text: Column | str) -> Column:
        return self._encode_texts(text)

    def encode_each(self, texts: Column | str) -> Column:
        """Apply ``encode`` to each element of an array column."""
        return self._encode_lists(texts)

    def decode(self, token_ids: Column | str) -> Column:
        valid_ids = F.filter(token_ids, lambda token_id: token_id.between(0, 2**31 - 1))
        return _apply_decoder(self._decode_ids, valid_ids)


def _apply_decoder(
    decode_udf: Callable[[Column], Column], token_ids: Column | str
) -> Column:
    """Apply a decoder UDF, handling null arrays and trimming whitespace in the JVM.

    The JVM step also prevents Spark from fusing the decoder with an upstream UDF that produced the ids, which
    would evaluate that UDF twice.
    """
    return when(isnotnull(token_ids), strip(decode_udf(coalesce(token_ids, array()))))


@lru_cache(maxsize=4)
def _open_tokenizer(definition: str) -> tokenizers.Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _respects_word_boundaries(definition: str) -> bool:
    """Return whether this is a plain byte-level tokenizer, where no token spans a word and the following space."""
    tokenizer = _open_tokenizer(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _tokenize_longest_match(text: str, prefixes: dict[str, int | None]) -> list[int]:
    """Tokenize one text. ``prefixes`` maps full tokens to their ids and all other token prefixes to ``None``."""
    ids, start = [], 0
    while start < len(text):
        best_id = prefixes[UNKNOWN_TOKEN]
        best_end = start + 1
        for end in range(start + 1, len(text) + 1):
            candidate = text[start:end]
            if candidate not in prefixes:
                break
            if prefixes[candidate] is not None:
                best_id, best_end = prefixes[candidate], end
        ids.append(best_id)
        start = best_end
    return ids


class _BatchEncoder:
    """Tokenizes a task's batches in slices, calling ``encode_pieces`` only on cache misses.

    A piece is a whole text or, with ``by_word``, a word and its leading space. Words repeat so often that
    caching them saves most of the work, but it is correct only if no token spans a word boundary.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[list[int]]],
        id_type: pa.DataType,
        by_word: bool,
    ):
        self._encode_pieces = encode_pieces
        self._by_word = by_word
        self._recent = pa.array([], pa.large_string())
        self._recent_ids = pa.array([], pa.list_(id_type))

    def encode(self, texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return map_slices(self._encode_slice, texts, sizes=sizes, limit=SLICE_BYTES)

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        filled = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        _, offset_buffer, byte_buffer = filled.buffers()
        text_offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if self._by_word:
            content = np.frombuffer(byte_buffer, np.uint8, text_offsets[-1])
            is_boundary[1:-1] = (
                (content[1:] == ord(" "))
                & (content[:-1] >= ord("!"))
                & (content[:-1] <= ord("~"))
            )
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)

        piece_ids = self._ids_of(
            pa.LargeStringArray.from_buffers(
                len(bounds) - 1, pa.py_buffer(bounds), byte_buffer
            )
        )
        id_offsets = piece_ids.offsets.take(np.searchsorted(bounds, text_offsets))
        return pa.ListArray.from_arrays(
            id_offsets, piece_ids.values, mask=texts.is_null()
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        # Cached pieces are distinct and come first, so dictionary encoding preserves their indices.
        n_cached = len(self._recent)
        dict_encoded = pa.concat_arrays([self._recent, pieces]).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[n_cached:]
        batches = (
            distinct[i : i + PIECES_PER_CALL]
            for i in range(n_cached, len(distinct), PIECES_PER_CALL)
        )
        new_ids = (
            pa.array(self._encode_pieces(batch.to_pylist()), self._recent_ids.type)
            for batch in batches
        )
        ids = pa.concat_arrays([self._recent_ids, *new_ids])
        self._remember(distinct, ids, indices.to_numpy())
        return ids.take(indices)

    def _remember(
        self, pieces: pa.Array, ids: pa.ListArray, used_indices: np.ndarray
    ) -> None:
        """Cache as many pieces as fit in ``ENCODE_CACHE_BYTES``, prioritizing those at ``used_indices``."""
        is_unused = np.ones(len(pieces), bool)
        is_unused[used_indices] = False
        order = np.argsort(is_unused, kind="stable")
        # In addition to its text, each entry stores two offsets and its token ids, at most eight bytes each.
        sizes = pc.binary_length(pieces).to_numpy() + 8 * (
            2 + ids.value_lengths().to_numpy().astype(np.int64)
        )
        retained_indices = order[np.cumsum(sizes[order]) <= ENCODE_CACHE_BYTES]
        self._recent, self._recent_ids = pieces.take(retained_indices), ids.take(
            retained_indices
        )
