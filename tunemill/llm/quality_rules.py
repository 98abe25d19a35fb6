"""Flag documents whose text statistics are outliers for their language and source.

Texts are read once and never shuffled. Later stages use a materialized table of five statistics per document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
)

from tunemill.llm.batches import map_texts, sum_segments
from tunemill.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    quantize,
    squared_distance,
)
from tunemill.llm.words import WHITESPACE_TABLE, Words, factorize_rows
from tunemill.sources.storage import materialize

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_WORDS = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Outlier detection features, each mapped to its minimum scale: a difference too small to indicate quality.
# Log and square root transforms make the counts and rates approximately normally distributed.
COORDINATES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / n_words)": 0.05,
    "sqrt(n_dup_lines / n_words)": 0.05,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# Key of the group containing all documents. Other group keys are JSON arrays.
_POOLED_GROUP = "all"


def apply_quality_rules(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    *,
    support: float = 0.75,
    tail_probability: float = 1e-6,
    min_group_size: int = 30,
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``by`` columns, statistics of the untruncated text and quality flags for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols`` counts matches of
    ``SYMBOL_PATTERN``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated trigrams. ``base_failed`` flags texts that are too short or too repetitive.

    A minimum covariance determinant (MCD) estimate is fitted to the remaining documents in each group. Groups with
    fewer than ``min_group_size`` of them fall back to the estimate for the first ``by`` column (the language). If
    that group is also too small, they use the pooled estimate over all documents, which has no minimum size.
    ``distance`` is the Mahalanobis distance under the selected estimate and is null only if ``base_failed``. A
    document is marked ``kept`` unless it is ``base_failed`` or its distance exceeds the ``1 - tail_probability``
    quantile for normally distributed data.

    Null and empty texts have no words and fail. A null language or source is a regular grouping value, and
    ``doc_id`` is only passed through. Duplicate rows are counted separately and get the same result. Empty input
    produces empty output. Other columns are ignored regardless of name.
    """
    stats_col = map_texts(
        _compute_text_statistics,
        f"struct<{','.join(f'{name}:bigint' for name in STATISTICS)}>",
        text_col,
    )
    doc_stats = docs.select(
        "doc_id", struct(*by).alias("by"), stats_col.alias("statistics")
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    features = array(*(quantize(expr(formula)) for formula in COORDINATES))
    df = (
        materialize(doc_stats.select("doc_id", "by", "statistics.*"))
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn("point", when(~col("base_failed"), features))
    )

    group_keys = [
        *(_group_key(by[:depth]) for depth in dict.fromkeys([len(by), 1])),
        lit(_POOLED_GROUP),
    ]
    points = df.filter("not base_failed").select(
        explode(array(*group_keys)).alias("group"), "point"
    )
    min_points = when(col("group") == _POOLED_GROUP, 1).otherwise(min_group_size)
    estimates = fit_mcd(points, list(COORDINATES.values()), support, min_points)

    df = df.withColumn("distance", lit(None).cast("double"))
    distance = coalesce("distance", sqrt(squared_distance(len(COORDINATES))))
    for group_key in group_keys:
        joined = df.withColumn("group", group_key).join(estimates, "group", "left")
        df = joined.withColumn("distance", distance).select(df.columns)
    max_distance = chi_square_quantile(1 - tail_probability, len(COORDINATES)) ** 0.5
    passes_rules = ~col("base_failed") & (col("distance") <= max_distance)
    return df.select(
        "doc_id",
        "by.*",
        *STATISTICS,
        "base_failed",
        "distance",
        passes_rules.alias("kept"),
    )


def _group_key(columns: Sequence[str]) -> Column:
    return to_json(array(*(col("by")[name].cast("string") for name in columns)))


def _compute_text_statistics(texts: pa.StringArray) -> pa.StructArray:
    words = Words.of(texts, WHITESPACE_TABLE)
    vocabulary = words.vocabulary.cast(pa.large_string())

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return sum_segments(word_values.to_numpy()[words.ids - 1], words.offsets)

    columns = [
        np.diff(words.offsets),
        sum_per_text(pc.utf8_length(vocabulary)),
        sum_per_text(pc.count_substring_regex(vocabulary, SYMBOL_PATTERN)),
        np.fromiter(
            map(_count_repeated_lines, texts.cast(pa.binary()).to_pylist()), np.int64
        ),
        sum_segments(_is_repeated(words), words.offsets),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _is_repeated(words: Words) -> np.ndarray:
    ngrams = words.windows(REPEAT_NGRAM_WORDS)
    ngram_ids = factorize_rows([ngrams.texts, *ngrams.columns])
    repeat_starts = (words.offsets[ngrams.texts] + ngrams.places)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_NGRAM_WORDS)] = True
    return is_repeated
