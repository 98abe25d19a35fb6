"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "tab\tseparated\r\nlines\n\nand  gaps \n",
    "no break and\x1cother\x85spaces \x00 nul",
    "émoji 😀😀 日本語のテキスト É ß İ \U0010ffff",
    "it's they'll 'S 1234567 3.14 <|endoftext|> \\ \"quoted\"",
    "same line\nsame line\nsame line\r\n \n \n",
]


def generate_text(n_words: int, seed: object = 0) -> str:
    """Generate text from random pronounceable pseudo-words, a few of which occur frequently."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object = 0) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def column(df: DataFrame, name: str) -> list:
    """Return a column's values, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[name].to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_component_roots(edges) -> dict[int, int]:
    """Map each node to the minimum id in its connected component, omitting the roots themselves."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
