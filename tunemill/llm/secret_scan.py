"""Detect and redact credentials using only native Spark expressions.

Three regex rules match known secret formats. Any other long run of key characters is flagged if it is more likely
under a Markov model of random strings than under one of ordinary identifiers. No text is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode_outer,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tunemill.llm.columns import whole_text
from tunemill.llm.randomness_model import ALPHABET, RandomnessModel
from tunemill.llm.spans import (
    Measure,
    find_all,
    max_preceding_ends,
    let,
    merge_overlaps,
    replace_byte_spans,
)
from tunemill.session import get_shuffle_partitions

# Patterns for credential assignments, cloud access key IDs and hexadecimal keys.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_KEY_PATTERN = "[0-9a-f]{16,}"
MIN_ASSIGNED_CHARS = 12

# Prefilter: every qualifying assignment ends with this pattern, which is much cheaper to check than the keywords.
LONG_VALUE_PATTERN = rf"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED_CHARS}}}"""

# Every access key and hexadecimal key is contained in a candidate. The characters are listed explicitly because
# Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
CANDIDATE_PATTERN = f"[{re.escape(ALPHABET)}]{{16,}}"

# Minimum log-likelihood ratio for a candidate, in total and per character. The per-character threshold prevents a
# small bias from accumulating into a false positive on a long string.
MIN_LOG_RATIO = 6.0
MIN_LOG_RATIO_PER_CHAR = 0.2

# Number of consecutive words per synthetic identifier.
PHRASE_WORDS = 3

# Common identifier words. They are always included in the generated samples so that a model can be trained even on
# an empty or non-Latin corpus.
IDENTIFIER_WORDS = """
    get set add remove create delete update insert select find load save read write open close start stop send parse
    format convert build check handle process return default user account name value key index count size length
    number string list array table column row field record item element node parent child root path file folder
    source target input output result error exception message event request response client server host port
    connection session context config settings options service manager factory provider controller model view page
    image text content header body title description type class object method function module package version
    public private static abstract internal current previous next first last maximum minimum total time date timeout
    buffer stream cache queue thread worker task job status state query database project application example test
"""

# Repeating units of horizontal rules and table borders.
LINE_DIVIDERS = ["-", "=", "_", "/", "+", "+-", "-="]

# Tie-break order for spans with the same start offset.
RULE_KINDS = ["assign", "access", "hex"]
KINDS = [*RULE_KINDS, "random"]


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each detected secret.

    Texts are scanned without truncation, and offsets are in code points. Each kind has its own leftmost
    non-overlapping matches, so spans of different kinds may overlap. Spans are sorted by start, with ties broken in
    ``KINDS`` order. ``random`` spans come from the model and are dropped if contained in a rule-based span.

    Null or empty text yields an empty array. All rows are preserved, including duplicates, and empty input yields
    empty output. Other columns pass through unchanged, nulls included; an existing ``secrets`` column is replaced.
    """
    return docs.withColumn(
        "secrets",
        let(whole_text(text_col), lambda text: _secret_spans(text, model, length)),
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    replacement: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Redact the spans that ``scan_secrets`` detects, merging overlaps. Nulls and all other data are unchanged."""

    def redact(text: Column) -> Column:
        spans = transform(
            _secret_spans(text, model, octet_length),
            lambda span: span.dropFields("kind"),
        )
        return replace_byte_spans(text, merge_overlaps(spans), replacement)

    return docs.withColumn(
        text_col, when(col(text_col).isNotNull(), let(whole_text(text_col), redact))
    )


def label_samples(
    docs: DataFrame, max_documents: int = 1_000, text_col: str = "text"
) -> DataFrame:
    """Generate labelled training samples for ``fit_randomness_model`` from an unlabelled corpus.

    Uses the first ``max_documents`` distinct texts in hash order, untruncated, plus ``IDENTIFIER_WORDS``. After
    rule matches are removed, the remaining ASCII words are grouped into phrases. Negative (ordinary) samples are
    these phrases in common identifier styles; positive (random) samples are their digests in common key encodings.

    Null and empty texts are skipped, and texts and phrases are deduplicated. Both labels are always present, even
    for empty input. Other columns are ignored.
    """
    texts = docs.select(whole_text(text_col).alias("text")).filter(col("text") != "")
    hashed = texts.withColumn("hash", xxhash64("text"))
    sampled_hashes = (
        hashed.select("hash").distinct().orderBy("hash").limit(max_documents)
    )
    sanitized_text = regexp_replace(
        "text", "|".join([ACCESS_KEY_PATTERN, HEX_KEY_PATTERN, ASSIGNMENT_PATTERN]), " "
    )
    words = regexp_extract_all(sanitized_text, lit("[A-Za-z]+"), 0)
    phrases = (
        hashed.join(broadcast(sampled_hashes), "hash")
        .select("text")
        .union(
            docs.sparkSession.range(1, numPartitions=1).select(lit(IDENTIFIER_WORDS))
        )
        .distinct()
        .select(explode_outer(let(words, _extract_phrases)).alias("phrase"))
        .filter(col("phrase") != "")
        .distinct()
        .repartition(get_shuffle_partitions(docs.sparkSession), xxhash64("phrase"))
    )
    labelled_samples = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, samples in (
            (False, _generate_identifiers(col("phrase"))),
            (True, _generate_random_keys(col("phrase"))),
        )
        for sample in samples
    ]
    return phrases.select(inline(array(*labelled_samples)))


def _secret_spans(text: Column, model: RandomnessModel, length_fn: Measure) -> Column:
    def has_long_value(span: Column) -> Column:
        return (
            length(regexp_extract(span["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_likely_random(span: Column) -> Column:
        threshold = greatest(
            lit(MIN_LOG_RATIO), length(span["value"]) * MIN_LOG_RATIO_PER_CHAR
        )
        return model.log_ratio(span["value"]) >= threshold

    def tag_spans(kind: str, spans: Column) -> Column:
        labels = lit(KINDS.index(kind)).alias("kind_no"), lit(kind).alias("kind")
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"), *labels, span["end"].alias("end")
            ),
        )

    def drop_nested_random_spans(sorted_spans: Column, max_ends: Column) -> Column:
        filtered = F.filter(
            sorted_spans,
            lambda span, i: (span["kind"] != "random") | (span["end"] > max_ends[i]),
        )
        return transform(
            filtered,
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def find_all_if(can_match: Column, pattern: str) -> Column:
        return when(can_match, find_all(text, pattern, length_fn)).otherwise(array())

    def find_tagged_spans(candidates: Column) -> Column:
        return concat(
            tag_spans(
                "assign",
                F.filter(
                    find_all_if(text.rlike(LONG_VALUE_PATTERN), ASSIGNMENT_PATTERN),
                    has_long_value,
                ),
            ),
            tag_spans("access", find_all_if(size(candidates) > 0, ACCESS_KEY_PATTERN)),
            tag_spans("hex", find_all_if(size(candidates) > 0, HEX_KEY_PATTERN)),
            tag_spans("random", F.filter(candidates, is_likely_random)),
        )

    return let(
        sort_array(
            let(find_all(text, CANDIDATE_PATTERN, length_fn), find_tagged_spans)
        ),
        lambda spans: let(
            max_preceding_ends(spans),
            lambda max_ends: drop_nested_random_spans(spans, max_ends),
        ),
    )


def _extract_phrases(words: Column) -> Column:
    starts = sequence(lit(1), greatest(size(words), lit(1)), lit(PHRASE_WORDS))
    return transform(
        starts,
        lambda start: lower(array_join(F.slice(words, start, PHRASE_WORDS), " ")),
    )


def _generate_identifiers(phrase: Column) -> list[Column]:
    """Generate non-random samples from a phrase: identifiers, a path, a query string, a date and a divider line."""
    number = pmod(
        xxhash64(phrase), F.pow(10, 1 + length(phrase) % 4).cast("bigint")
    ).cast("string")
    date = date_from_unix_date(pmod(F.hash(phrase), lit(25_000))).cast("string")
    pascal_case = translate(initcap(phrase), " ", "")
    return [
        translate(phrase, " ", "_"),
        concat_ws("/", translate(phrase, " ", "/"), number),
        upper(translate(phrase, " ", "-")),
        pascal_case,
        concat(overlay(pascal_case, substring(phrase, 1, 1), 1), number),
        concat_ws("=", substring_index(phrase, " ", -1), translate(phrase, " ", "+")),
        concat_ws("-", date, number),
        repeat(lit(LINE_DIVIDERS)[length(phrase) % len(LINE_DIVIDERS)], 8),
    ]


def _generate_random_keys(phrase: Column) -> list[Column]:
    """Encode a phrase's digest as hex, base64, URL-safe base64, and uppercase and lowercase alphanumeric keys."""
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    url_safe = translate(base64, "+/=", "-_")
    return [
        substring(digest, 1, 24),
        base64,
        url_safe,
        upper(alphanumeric),
        lower(alphanumeric),
    ]
