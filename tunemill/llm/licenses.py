"""Detect exact or reworded license notices anywhere in a document.

Each template is reduced to a few fingerprints by winnowing (Schleimer et al. 2003). An inverted index from
fingerprints to template positions identifies candidate templates and their locations in a text. Only those
candidates are aligned with the text, word by word within a band around the seed diagonal (Smith and Waterman 1981).
Related licenses share almost all their words, so identifying phrases must match exactly. No shuffle is required.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tunemill.llm.batches import map_texts
from tunemill.llm.license_templates import LicenseTemplate, standard_templates
from tunemill.llm.words import ALPHANUMERIC_LOWER_TABLE, Words, split_words, word_spans

# A text that shares NGRAM_WORDS + WINNOW_WINDOW_SIZE - 1 consecutive words with a template always hits a fingerprint.
NGRAM_WORDS = 3
WINNOW_WINDOW_SIZE = 3

# Maximum drift of an alignment from its fingerprint diagonals, in words, and the score of each alignment step.
BAND_WORDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1

# Templates are broadcast, so their size is capped. The entire SPDX license list fits within this limit.
MAX_TEMPLATE_CHARS = 8 * 2**20
MAX_TEMPLATE_WORDS = 2**18

# Each alignment cell packs its score, match count and start position into one integer, so a maximum keeps all three.
_SCORE, _MATCHED = 2**42, 2**22

# Suffixes that indicate a different license, as in "version 2.1" or "BSD-3-Clause-Clear", but not "GPL-2.0-or-later".
_NAME_CONTINUATION_PATTERN = re.compile(
    r"(?<=\d)\.(?!0\b)\d|-(?!only\b|or-later\b)[0-9A-Za-z]"
)

MATCHES_TYPE = "array<struct<license:string,start:bigint,end:bigint,matched_words:bigint,coverage:double>>"


class Alignment(NamedTuple):
    """A local alignment: its score, matched word count, and first and last word positions in the text."""

    score: int
    matched: int
    first: int
    last: int


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Return the positions of the minimum hash in each window of ``WINNOW_WINDOW_SIZE``; ties go to the rightmost."""
    windows = np.lib.stride_tricks.sliding_window_view(
        hashes, min(WINNOW_WINDOW_SIZE, len(hashes))
    )
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: Sequence[int], words: Sequence[int], min_diag: int, max_diag: int
) -> Alignment:
    """Return the best local alignment, restricting template word ``i`` to words ``i + min_diag`` to ``i + max_diag``.

    Words are non-negative IDs. Each row of the band is vectorized, using a running maximum for gaps within the row.
    """
    band_offsets = np.arange(max_diag - min_diag + 1)
    positions = np.arange(min_diag, max_diag + len(template))
    padded_words = np.full(len(positions), -1)
    padded_words[(positions >= 0) & (positions < len(words))] = words[
        max(min_diag, 0) : max(max_diag + len(template), 0)
    ]
    best = Alignment(0, 0, 0, 0)
    prev_row = np.zeros(len(band_offsets) + 1, np.int64)
    gap_costs = -GAP * _SCORE * band_offsets
    for i, word_id in enumerate(template):
        match_cells = np.where(prev_row[:-1] > 0, prev_row[:-1], i + band_offsets) + (
            MATCH * _SCORE + _MATCHED
        )
        row = np.where(
            padded_words[i : i + len(band_offsets)] == word_id,
            match_cells,
            prev_row[:-1] + MISMATCH * _SCORE,
        )
        row = (
            np.maximum.accumulate(
                np.maximum(row, prev_row[1:] + GAP * _SCORE) + gap_costs
            )
            - gap_costs
        )
        prev_row[:-1] = np.where(row >= _SCORE, row, 0)
        if row.max() >= (best.score + 1) * _SCORE:
            best_offset = int((row // _SCORE).argmax())
            score, path_info = divmod(int(row[best_offset]), _SCORE)
            best = Alignment(
                score,
                path_info // _MATCHED,
                min_diag + path_info % _MATCHED,
                min_diag + i + best_offset,
            )
    return best


class LicenseIndex:
    """Tokenized templates with an inverted index from fingerprints to (template, position) postings."""

    def __init__(self, templates: Iterable[tuple], min_coverage: float):
        templates = sorted({LicenseTemplate(*t) for t in templates if t[0] and t[1]})
        if sum(len(t.text) for t in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"the templates have over {MAX_TEMPLATE_CHARS} characters; scan with fewer at a time"
            )
        words = Words.of(
            pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC_LOWER_TABLE
        )
        self.min_coverage = min_coverage
        self.names = [t.license for t in templates]
        self.word_ids = {
            word: word_id
            for word_id, word in enumerate(words.vocabulary.to_pylist(), start=1)
        }
        self.words = [
            words.ids[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        self.required = [
            [
                _join_padded_words(split_words(phrase, ALPHANUMERIC_LOWER_TABLE))
                for phrase in t.required
            ]
            for t in templates
        ]
        normalized_texts = [
            _join_padded_words(split_words(t.text, ALPHANUMERIC_LOWER_TABLE))
            for t in templates
        ]
        for name, template_words, text, phrases in zip(
            self.names, self.words, normalized_texts, self.required
        ):
            if not NGRAM_WORDS <= len(template_words) <= MAX_TEMPLATE_WORDS:
                raise ValueError(
                    f"templates need at least {NGRAM_WORDS} words and at most {MAX_TEMPLATE_WORDS}: {name}"
                )
            if not all(phrase in text for phrase in phrases):
                raise ValueError(
                    f"a template of {name} lacks a phrase that it requires"
                )
        self.ends_in_name = [
            text.endswith(tuple(phrases))
            for text, phrases in zip(normalized_texts, self.required)
        ]

        ngrams = words.windows(NGRAM_WORDS)
        postings = defaultdict(list)
        self.least_hits = np.ones(len(templates), int)
        hashes = words.hashes(ngrams)
        for template_id, text in enumerate(normalized_texts):
            template_hashes = hashes[
                ngrams.offsets[template_id] : ngrams.offsets[template_id + 1]
            ]
            fingerprint_positions = winnow(template_hashes).tolist()
            # Require a quarter of the fingerprints expected to survive randomly placed edits at the minimum coverage.
            min_hit_ratio = (
                1
                if text in self.required[template_id]
                else min_coverage**NGRAM_WORDS / 4
            )
            self.least_hits[template_id] = max(
                len(fingerprint_positions) * min_hit_ratio, 1
            )
            for position in fingerprint_positions:
                postings[template_hashes[position]].append((template_id, position))
        self.fingerprints = pd.Index(list(postings), np.uint64)
        self.postings = pa.array(
            postings.values(),
            pa.large_list(pa.struct({"number": "int32", "place": "int32"})),
        )

    def scan(self, texts: pa.StringArray) -> list[list[tuple]]:
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        ngrams = words.windows(NGRAM_WORDS)
        fingerprint_ids = self.fingerprints.get_indexer(words.hashes(ngrams))
        postings = self.postings.take(fingerprint_ids[fingerprint_ids >= 0])
        hits = np.repeat(
            np.flatnonzero(fingerprint_ids >= 0), postings.value_lengths().to_numpy()
        )
        template_ids, positions = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        pair_ids, _ = pd.factorize(ngrams.texts[hits] * len(self.names) + template_ids)
        seeds = np.stack(
            [
                ngrams.texts[hits],
                template_ids,
                ngrams.places[hits] - positions,
                positions,
            ]
        )

        hits_by_pair = defaultdict(lambda: defaultdict(set))
        for text_id, template_id, diag, position in seeds.T[
            np.bincount(pair_ids)[pair_ids] >= self.least_hits[template_ids]
        ].tolist():
            hits_by_pair[text_id, template_id][diag].add(position)
        bands = defaultdict(list)
        for (text_id, template_id), hits_by_diag in hits_by_pair.items():
            bands[text_id] += self._bands(template_id, hits_by_diag)
        return [
            self.confirm(texts[i].as_py(), bands[i]) if bands.get(i) else []
            for i in range(len(texts))
        ]

    def confirm(self, text: str, bands: Iterable[tuple[int, int, int]]) -> list[tuple]:
        """Verify candidates by banded alignment. Resolve overlaps by score, then coverage, then license name."""
        words, (starts, ends) = split_words(text, ALPHANUMERIC_LOWER_TABLE), word_spans(
            text, ALPHANUMERIC_LOWER_TABLE
        )
        word_ids = np.array([self.word_ids.get(word, 0) for word in words], int)
        candidates = []

        def has_required_phrases(template_id: int, first: int, last: int) -> bool:
            return all(
                map(
                    _join_padded_words(words[max(first, 0) : last + 1]).__contains__,
                    self.required[template_id],
                )
            )

        for template_id, min_diag, max_diag in bands:
            if not has_required_phrases(
                template_id, min_diag, max_diag + len(self.words[template_id])
            ):
                continue
            alignment = align_in_band(
                self.words[template_id], word_ids, min_diag, max_diag
            )
            coverage = alignment.matched / len(self.words[template_id])
            if coverage >= self.min_coverage and has_required_phrases(
                template_id, alignment.first, alignment.last
            ):
                if not (
                    self.ends_in_name[template_id]
                    and _NAME_CONTINUATION_PATTERN.match(text, ends[alignment.last])
                ):
                    candidates.append((alignment, coverage, self.names[template_id]))
        is_covered = np.zeros(len(words), bool)
        matches = []
        for alignment, coverage, name in sorted(
            candidates, key=lambda c: (-c[0].score, -c[1], c[2], c[0].first)
        ):
            if not is_covered[alignment.first : alignment.last + 1].any():
                is_covered[alignment.first : alignment.last + 1] = True
                matches.append(
                    (
                        name,
                        int(starts[alignment.first]),
                        int(ends[alignment.last]),
                        alignment.matched,
                        coverage,
                    )
                )
        return sorted(matches, key=lambda match: match[1])

    def _bands(
        self, template_id: int, hits_by_diag: dict[int, set[int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Cluster diagonals around those with the most hits, in bands too narrow for two copies of the template."""
        n_words = len(self.words[template_id])
        sorted_diags = sorted(hits_by_diag)
        max_drift = min(
            max(BAND_WORDS, round(n_words * (1 - self.min_coverage))),
            (n_words - 1) // 2,
        )
        for center in sorted(sorted_diags, key=lambda diag: -len(hits_by_diag[diag])):
            if center in hits_by_diag:
                min_diag = center - max_drift
                max_diag = center + max_drift
                diags_in_range = sorted_diags[
                    bisect_left(sorted_diags, min_diag) : bisect_right(
                        sorted_diags, max_diag
                    )
                ]
                cluster = [diag for diag in diags_in_range if diag in hits_by_diag]
                if (
                    len(set().union(*map(hits_by_diag.pop, cluster)))
                    >= self.least_hits[template_id]
                ):
                    yield template_id, max(cluster[0] - BAND_WORDS, min_diag), min(
                        cluster[-1] + BAND_WORDS, max_diag
                    )


def _join_padded_words(words: Iterable[bytes]) -> bytes:
    """Join words with a space on both sides of each, so that substring searches match only whole words."""
    return b" ".join([b"", *words, b""])


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple] | None = None,
    min_coverage: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column with the non-overlapping license notices in each text, ordered by position.

    A template consists of a license name, a text and an optional tuple of required phrases. A license may have
    several templates; the default is ``standard_templates()``. Texts are scanned in full regardless of length, and
    word comparison ignores punctuation and ASCII case. Each match has a ``license``, a ``start`` and exclusive
    ``end`` in code points, a ``matched_words`` count, and a ``coverage`` (the fraction of template words matched) of
    at least ``min_coverage``. It must also contain every required phrase with no words inserted or changed, so that
    an unknown variant is not mistaken for a known license.
    When matches overlap, the best alignment is kept; ties are broken by higher coverage, then by license name.

    Null or empty texts yield an empty list. Null, empty and duplicate templates are ignored. All rows are preserved,
    including duplicates, and empty input yields empty output. Other columns pass through unchanged, including
    nulls; an existing ``licenses`` column is replaced.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the coverage must be above 0 and at most 1")
    index = LicenseIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return docs.withColumn(
        "licenses",
        map_texts(
            lambda texts: broadcast_index.value.scan(texts), MATCHES_TYPE, text_col
        ),
    )
