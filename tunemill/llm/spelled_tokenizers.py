"""Wrappers for public tokenizers that map each token ID to the bytes it represents."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tunemill.llm.batches import (
    unflatten_bytes,
    split_distinct_fragments,
    flatten_bytes,
)
from tunemill.llm.vocabulary_files import read_vocabulary

DEFAULT_BYTE_LEVEL_FILE = "byte_bpe_50k.json"
DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"

SPACE_MARK = "▁"

# Limits for each worker's cache of encoded words: the number of entries and the length of a cached word.
MAX_CACHED_WORDS = 2**19
MAX_CACHED_WORD_CHARS = 32

_WORDS_PER_CALL = 256

_EMPTY_PAIR_MASK = np.zeros((256, 256), bool)
_WORD_END_MASK = _EMPTY_PAIR_MASK.copy()
_WORD_END_MASK[ord("!") : ord("~") + 1, ord(" ")] = True


class ByteMappedTokenizer(ABC):
    """Base tokenizer for texts with a leading space. ``spellings`` maps each token ID to its bytes.

    If no token can span a word and the following space, ``by_word`` enables word-by-word encoding. This produces
    the same IDs, and a repeated word costs only a cache lookup.
    """

    def __init__(self, spellings: list[bytes], by_word: bool):
        self.spellings = pa.array(spellings, pa.large_binary())
        self.by_word = by_word
        self.lengths = np.array([len(token_bytes) for token_bytes in spellings])
        self._remembered: dict[str, bytes] = {}

    @abstractmethod
    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token IDs of each text. Special tokens are not added, and any in the input are plain text."""

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        words, indices, offsets = split_distinct_fragments(
            texts, _WORD_END_MASK if self.by_word else _EMPTY_PAIR_MASK
        )
        data, byte_offsets = flatten_bytes(
            pa.array(self._packed_ids(words), pa.large_binary()).take(indices)
        )
        ids = data.view(np.int32)
        return pa.LargeListArray.from_arrays(byte_offsets[offsets] // ids.itemsize, ids)

    def decode(self, id_lists: pa.LargeListArray) -> pa.LargeBinaryArray:
        data, byte_offsets = flatten_bytes(self.spellings.take(id_lists.values))
        return unflatten_bytes(data, byte_offsets[id_lists.offsets.to_numpy()])

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._remembered) >= MAX_CACHED_WORDS:
            self._remembered.clear()
        packed = list(map(self._remembered.get, words))
        for cache_misses in batched(
            [index for index, ids in enumerate(packed) if ids is None], _WORDS_PER_CALL
        ):
            for index, ids in zip(
                cache_misses, self.encode_each([words[index] for index in cache_misses])
            ):
                packed[index] = array("i", ids).tobytes()
                if len(words[index]) <= MAX_CACHED_WORD_CHARS:
                    self._remembered[words[index]] = packed[index]
        return packed


class ByteLevelTokenizer(ByteMappedTokenizer):
    """Wrapper for a byte-level ``tokenizer.json``, whose vocabulary represents each byte as a printable character."""

    def __init__(self, definition: str):
        self._definition = definition
        tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        if "ByteLevel" not in json.dumps(json.loads(definition)["pre_tokenizer"]):
            raise ValueError(
                "only a byte-level tokenizer.json says which bytes its tokens stand for"
            )
        printable_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=256)
        )
        spellings = [b""] * (max(tokenizer.get_vocab().values()) + 1)
        added = {
            token_id: token.content
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        for token, token_id in tokenizer.get_vocab().items():
            spellings[token_id] = (
                added[token_id].encode()
                if token_id in added
                else token.translate(byte_decoder).encode("latin1")
            )
        uses_default_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        adds_only_specials = all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        super().__init__(
            spellings,
            uses_default_regex and adds_only_specials and tokenizer.normalizer is None,
        )

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Load the tokenizer lazily in each process, because pickling loses its ``encode_special_tokens`` setting."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceTokenizer(ByteMappedTokenizer):
    """Wrapper for a SentencePiece model. If the model adds a prefix space, it replaces the text's leading space."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._adds_space = self._model.normalize("a") != "a"
        spellings = list(map(self._spelling, range(self._model.get_piece_size())))
        preserves_spaces = (
            self._model.normalize(" a  a ").replace(SPACE_MARK, " ").endswith(" a  a ")
        )
        super().__init__(
            spellings,
            preserves_spaces
            and not any(b" " in piece.lstrip(b" ") for piece in spellings),
        )

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        id_lists = self._model.encode(
            [text[1:] for text in texts] if self._adds_space else texts, num_threads=1
        )
        # A trailing space becomes an empty input, which gets no prefix space, so emit the space token explicitly.
        return [ids or [self._model.piece_to_id(SPACE_MARK)] for ids in id_lists]

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return (
            b""
            if self._model.is_unknown(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )


def load_tokenizer(path: str | None, default_name: str) -> ByteMappedTokenizer:
    """Load a byte-level ``.json`` tokenizer or a SentencePiece model. See ``read_vocabulary`` for path resolution."""
    content = read_vocabulary(path, default_name)
    return (
        ByteLevelTokenizer(content.decode())
        if (path or default_name).endswith(".json")
        else SentencePieceTokenizer(content)
    )
