"""Locate and read the vocabulary file of a public tokenizer."""

from __future__ import annotations

from pathlib import Path

from tunemill.models.tokenizers import resolve_vocabulary_path

# Vocabularies are broadcast, so cap their size. The largest published ones are about a tenth of this limit.
MAX_VOCABULARY_BYTES = 64 * 2**20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read a vocabulary file on the driver from ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else resolve_vocabulary_path(default_name)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{file} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return file.read_bytes()
