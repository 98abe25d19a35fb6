"""Tests for license scanning, using synthetic documents with injected license notices."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    replace_random_words,
    generate_text,
)
from tunemill.llm import licenses
from tunemill.llm.license_templates import standard_templates
from tunemill.llm.licenses import LicenseIndex, align_in_band, scan_licenses, winnow
from tunemill.llm.queries import license_matches

STANDARD_TEMPLATES = standard_templates()
FULL_LICENSE_TEXTS = {
    t.license: t.text for t in sorted(STANDARD_TEMPLATES, key=lambda t: len(t.text))
}

GNU_HEADER = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
    "later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY."
)
CREATIVE_COMMONS_NOTICE = "This work is licensed under a Creative Commons Attribution{} International License."

# The deliberately modified texts simulate related licenses that have no template.
LICENSE_VARIANTS = {
    GNU_HEADER.format("General", 2): ["GPL-2.0"],
    GNU_HEADER.format("General", 3): ["GPL-3.0"],
    GNU_HEADER.format("Affero General", 3): ["AGPL-3.0"],
    GNU_HEADER.format("Lesser General", 3): ["LGPL-3.0"],
    GNU_HEADER.format("Lesser General", 2.1): ["LGPL-2.1"],
    GNU_HEADER.format("Simpler General", 3): [],
    GNU_HEADER.format("General", 2.5): [],
    CREATIVE_COMMONS_NOTICE.format("-NonCommercial 4.0"): ["CC-BY-NC-4.0"],
    CREATIVE_COMMONS_NOTICE.format("-NonCommercial-NoDerivatives 4.0"): [
        "CC-BY-NC-ND-4.0"
    ],
    CREATIVE_COMMONS_NOTICE.format("-NonCommercial-ShareAlike 4.0"): [
        "CC-BY-NC-SA-4.0"
    ],
    CREATIVE_COMMONS_NOTICE.format("-NonCommercial 2.5"): [],
    FULL_LICENSE_TEXTS["BSD-3-Clause"]
    .replace("COPYRIGHT HOLDER", "REGENT")
    .replace("copyright holder", "University"): ["BSD-3-Clause"],
    FULL_LICENSE_TEXTS["Apache-2.0"].partition("APPENDIX:")[0]: ["Apache-2.0"],
    FULL_LICENSE_TEXTS["GPL-3.0"]
    .replace("GNU GENERAL", "GNU AFFERO GENERAL")
    .replace("GNU Gen", "GNU Affero Gen"): ["AGPL-3.0"],
    re.sub("(?i)mozilla", "Example", FULL_LICENSE_TEXTS["MPL-1.1"]): [
        "LicenseRef-all-rights-reserved"
    ],
    f"{FULL_LICENSE_TEXTS['LGPL-3.0']} {FULL_LICENSE_TEXTS['MIT']} {FULL_LICENSE_TEXTS['CC0-1.0']}": [
        "LGPL-3.0",
        "MIT",
        "CC0-1.0",
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": [],
    "Released under the GNU General Public License, version 2.0.": ["GPL-2.0"],
    "Released under the GNU General Public License, version 2.7.": [],
}


def find_license_matches(
    text: str, templates=STANDARD_TEMPLATES
) -> list[tuple[str, str, float]]:
    (matches,) = LicenseIndex(templates, 0.8).scan(pa.array([text]))
    return [
        (name, text[start:end], coverage) for name, start, end, _, coverage in matches
    ]


def test_each_standard_template_matches_only_its_own_license():
    texts = [
        f"😀 é {generate_text(20)}\n{t.text}\n{generate_text(20, 1)}"
        for t in STANDARD_TEMPLATES
    ]
    scanned = LicenseIndex(STANDARD_TEMPLATES, 0.8).scan(pa.array(texts))
    for (name, template, _), text, matches in zip(STANDARD_TEMPLATES, texts, scanned):
        stripped = template.strip(string.whitespace + string.punctuation)
        assert [
            (match[0], text[match[1] : match[2]], match[4]) for match in matches
        ] == [(name, stripped, 1.0)]


def test_license_variants_match_expected_license_or_none():
    scanned = LicenseIndex(STANDARD_TEMPLATES, 0.8).scan(
        pa.array(list(LICENSE_VARIANTS))
    )
    assert [[match[0] for match in matches] for matches in scanned] == list(
        LICENSE_VARIANTS.values()
    )


def test_index_scan_matches_brute_force_alignment():
    index = LicenseIndex(STANDARD_TEMPLATES, 0.8)
    rng = random.Random(0)
    originals = [t.text for t in STANDARD_TEMPLATES if 100 < len(t.text) < 12_000]
    edited = [
        replace_random_words(text, len(text.split()) * rng.randrange(25) // 100, n)
        for n, text in enumerate(originals * 3)
    ]
    texts = [f"{generate_text(30, n)} {text}" for n, text in enumerate(edited)]
    texts += [text for text in LICENSE_VARIANTS if len(text) < 20_000]
    all_candidates = [
        [(n, -len(words), len(text) // 2) for n, words in enumerate(index.words)]
        for text in texts
    ]
    expected = list(map(index.confirm, texts, all_candidates))
    assert len(texts) / 3 < sum(map(bool, expected)) < len(texts)
    assert index.scan(pa.array(texts)) == expected


def test_short_template_matches_by_coverage_and_enforces_required_phrases():
    text = "this is free for any honest use"
    template = "this is free for any lawful use"
    assert find_license_matches(text, [("own", template)]) == [("own", text, 6 / 7)]
    assert find_license_matches(text, [("own", template, ("lawful",))]) == []
    with pytest.raises(ValueError, match="lacks a phrase"):
        find_license_matches(text, [("own", template, ("honest",))])


def test_ignores_comment_markers_case_and_line_breaks():
    notice = "LICENSED under the\n * Apache license,\n * version 2.0"
    assert find_license_matches(f"/*\n * {notice}\n */") == [
        ("Apache-2.0", notice, 1.0)
    ]


def test_coverage_is_fraction_of_template_words_matched():
    template = generate_text(200, "license")
    words = template.split()
    edited = " ".join(
        [
            *words[:50],
            "three",
            "new",
            "words",
            *words[50:120],
            *words[125:160],
            "other",
            *words[161:],
        ]
    )
    assert find_license_matches(
        f"{generate_text(30)} {edited} {generate_text(30, 1)}", [("own", template)]
    ) == [("own", edited, 194 / 200)]
    assert (
        find_license_matches(replace_random_words(template, 60), [("own", template)])
        == []
    )


def test_short_notice_for_unknown_license_does_not_match():
    assert (
        find_license_matches(
            "Released under the Example License. This work is licensed under CC BY 3.0."
        )
        == []
    )


@pytest.mark.parametrize(
    "notice", ["All rights reserved", "Released under the MIT License"]
)
def test_finds_every_adjacent_copy_of_a_notice(notice):
    assert [match[1] for match in find_license_matches(f"{notice}. " * 40)] == [
        notice
    ] * 40


def test_breaks_ties_by_name_and_handles_invalid_templates():
    templates = [
        ("b", "same three words"),
        ("a", "Same three words!"),
        ("a", "Same three words!"),
        ("c", None),
    ]
    assert find_license_matches("the same three words", templates) == [
        ("a", "same three words", 1.0)
    ]
    assert find_license_matches("the same three words", []) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_matches("", [("short", "two words")])


@given(hashes=st.lists(st.integers(0, 5), min_size=licenses.WINNOW_WINDOW_SIZE))
def test_winnowing_selects_minimum_hash_of_every_window(hashes):
    selected = set(winnow(np.array(hashes)))
    for start in range(len(hashes) - licenses.WINNOW_WINDOW_SIZE + 1):
        window = range(start, start + licenses.WINNOW_WINDOW_SIZE)
        assert min(hashes[pos] for pos in selected.intersection(window)) == min(
            hashes[pos] for pos in window
        )


@settings(max_examples=200)
@given(
    template=st.binary(max_size=12),
    text=st.binary(max_size=25),
    low=st.integers(-12, 8),
    width=st.integers(0, 40),
)
def test_banded_alignment_score_matches_masked_full_matrix(template, text, low, width):
    template, text, scores = (
        [byte % 3 for byte in template],
        [byte % 3 for byte in text],
        {},
    )
    for i, j in np.ndindex(len(template), len(text)):
        if low <= j - i <= low + width:
            diagonal = scores.get((i - 1, j - 1), 0) + (
                licenses.MATCH if template[i] == text[j] else licenses.MISMATCH
            )
            scores[i, j] = max(
                0,
                diagonal,
                max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0))
                + licenses.GAP,
            )
    assert align_in_band(template, text, low, low + width).score == max(
        scores.values(), default=0
    )


def test_finds_notice_at_end_of_very_long_text(spark):
    filler = generate_text(300_000)
    scanned = scan_licenses(
        documents(
            spark, [*EDGE_CASE_TEXTS, f"{filler} Released under the MIT License."]
        )
    )
    match = {
        "license": "MIT",
        "start": len(filler) + 1,
        "end": len(filler) + 31,
        "matched_words": 5,
        "coverage": 1.0,
    }
    assert column(scanned, "licenses") == [[]] * len(EDGE_CASE_TEXTS) + [[match]]


def test_query_finds_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "All rights reserved": "LicenseRef-all-rights-reserved",
    }
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    expected = [
        next((name for notice, name in notices.items() if notice in text), None)
        for text in texts
    ]
    assert set(expected) == {None, *notices.values()}
    assert column(license_matches(spark, sample_dir), "license") == expected
