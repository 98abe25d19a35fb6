"""Detect benchmark contamination in a corpus by word n-gram overlap.

Questions and answers are normalized, split into word windows (n-grams) and compiled into an Aho-Corasick automaton.
Each document is normalized the same way and scanned once, regardless of the number of windows; hits are mapped back
to the original text only afterwards. Documents are shuffled only if they match an automaton other than the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tunemill.llm.batches import map_texts
from tunemill.llm.columns import unique_column_name, whole_text, expand_struct
from tunemill.llm.spans import let, merge_overlaps
from tunemill.llm.wide_joins import left_join_wide
from tunemill.llm.word_automaton import NO_WORD, WordAutomaton
from tunemill.llm.words import ALPHANUMERIC_LOWER_TABLE, Words, word_spans
from tunemill.operators.tables import union_all
from tunemill.sources.storage import (
    split_evenly,
    materialize,
    scratch_tables,
    new_work_path,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# In each worker, an automaton uses about 25 times as much memory as its benchmark text.
MAX_AUTOMATON_TEXT_BYTES = 8 * 2**20

_PASSAGE_WINDOWS = 1_000
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
_HITS_TYPE = f"struct<n_words:bigint,item_ids:array<string>,word_ranges:{_SPANS_TYPE},spans:{_SPANS_TYPE}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    item_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing the overlap between each untruncated text and the ``item_cols`` of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case. A window is
    ``window_words`` consecutive words of a question or answer; shorter texts form a single window. A word is a hit
    if it is part of a matched window. The new columns are ``n_words``, ``n_hit``, ``item_ids`` (sorted string ids of
    matched items), ``spans`` (end-exclusive code point offsets of hits in the original text), and ``contaminated``
    (true if there are hits and they cover at least ``min_hit_percent`` of the words).

    A benchmark larger than ``automaton_bytes`` is partitioned into parts of about that size, each with its own
    automaton and scan; the result is the same. Only hits are materialized between scans, never the documents.

    Null and empty texts have no words in either input. An item with a null ``item_id`` produces hits but is not
    listed, and items are deduplicated. All documents are preserved, including duplicates; empty input returns an
    empty DataFrame, and an empty benchmark produces no hits. Other columns pass through, except that those with the
    same name as a new column are replaced.
    """
    hits_col = unique_column_name(docs, "hits")
    scanned = _with_hits(
        docs, hits_col, benchmark, item_cols, window_words, automaton_bytes, text_col
    )
    hits = col(hits_col)
    result = struct(
        hits["n_words"].alias("n_words"),
        _count_hit_words(hits).alias("n_hit"),
        hits["item_ids"].alias("item_ids"),
        hits["spans"].alias("spans"),
        _is_contaminated(hits, min_hit_percent).alias("contaminated"),
    )
    return expand_struct(scanned, result).drop(hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    item_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    hits_col = unique_column_name(docs, "hits")
    scanned = _with_hits(
        docs, hits_col, benchmark, item_cols, window_words, automaton_bytes, text_col
    )
    return scanned.filter(~_is_contaminated(col(hits_col), min_hit_percent)).drop(
        hits_col
    )


def _count_hit_words(hits: Column) -> Column:
    return aggregate(
        hits["word_ranges"],
        lit(0).cast("bigint"),
        lambda acc, run: acc + run["end"] - run["start"],
    )


def _is_contaminated(hits: Column, min_hit_percent: int) -> Column:
    return let(
        _count_hit_words(hits),
        lambda n_hit: (n_hit > 0) & (100 * n_hit >= min_hit_percent * hits["n_words"]),
    )


def _with_hits(
    docs: DataFrame,
    hits_col: str,
    benchmark: DataFrame,
    item_cols: Sequence[str],
    window_words: int,
    automaton_bytes: int,
    text_col: str,
) -> DataFrame:
    spark = docs.sparkSession

    def scan_texts(scanner: Broadcast[_BenchmarkScanner]) -> Column:
        return map_texts(lambda texts: scanner.value.scan(texts), _HITS_TYPE, text_col)

    def broadcast_scanner(items: DataFrame) -> Broadcast[_BenchmarkScanner]:
        return spark.sparkContext.broadcast(
            _BenchmarkScanner(items.toArrow(), window_words)
        )

    join_key = unique_column_name(docs, "text_digest")
    extra_col = unique_column_name(docs, "more_hits")
    keyed = docs.withColumn(join_key, unhex(sha2(whole_text(text_col), 256)))

    def materialize_hits(items: DataFrame) -> DataFrame:
        scanner = broadcast_scanner(items)
        hits = materialize(
            keyed.select(join_key, scan_texts(scanner).alias(extra_col)).filter(
                size(col(extra_col)["spans"]) > 0
            )
        )
        scanner.destroy()
        return hits

    with scratch_tables(spark):
        first, *rest = _partition_by_size(
            _split_into_passages(benchmark, item_cols, window_words), automaton_bytes
        )
        first_hits = scan_texts(broadcast_scanner(first))
        if not rest:
            return docs.withColumn(hits_col, first_hits)
        extra_hits = (
            union_all(map(materialize_hits, rest))
            .groupBy(join_key)
            .agg(collect_set(extra_col).alias(extra_col))
        )
        extra_hits = materialize(extra_hits, new_work_path(spark, "hits"))
    joined = left_join_wide(keyed, extra_hits, join_key).withColumn(
        hits_col, first_hits
    )
    all_hits = array_prepend(coalesce(extra_col, array()), col(hits_col))
    return joined.withColumn(hits_col, let(all_hits, _merge_hits)).drop(
        join_key, extra_col
    )


def _split_into_passages(
    benchmark: DataFrame, item_cols: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct ``item_id`` and ``text`` rows, splitting long items so that each window is in one passage."""
    words = regexp_extract_all("text", lit(r"[0-9A-Za-z\P{ASCII}]+"), 0)
    last_window = greatest(size("words") - window_words + 1, lit(1))
    passages = transform(
        sequence(lit(1), last_window, lit(_PASSAGE_WINDOWS)),
        lambda start: array_join(
            F.slice("words", start, _PASSAGE_WINDOWS + window_words - 1), " "
        ),
    )
    return (
        benchmark.select(
            col("item_id").cast("string"),
            explode(array(*map(whole_text, item_cols))).alias("text"),
        )
        .select("item_id", words.alias("words"))
        .select("item_id", explode_outer(passages).alias("text"))
        .distinct()
    )


def _partition_by_size(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Compute the total size of the items and partition them into DataFrames of about ``part_bytes`` each."""
    n_bytes = (
        items.select(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    return split_evenly(items, items.columns, 1 + n_bytes // part_bytes)


def _merge_hits(hits: Column) -> Column:
    """Merge an array of per-automaton hits for one text into a single struct."""
    return struct(
        hits[0]["n_words"].alias("n_words"),
        sort_array(array_distinct(flatten(hits["item_ids"]))).alias("item_ids"),
        *(
            merge_overlaps(flatten(hits[field])).alias(field)
            for field in ("word_ranges", "spans")
        ),
    )


class _BenchmarkScanner:
    """Benchmark matcher. Only the items are broadcast; each worker lazily builds the much larger automaton."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC_LOWER_TABLE)
        self.window_words = window_words

    @cached_property
    def word_ids(self) -> dict[bytes, int]:
        return {
            word: word_id
            for word_id, word in enumerate(self.words.vocabulary.to_pylist(), start=1)
        }

    @cached_property
    def automaton(self) -> WordAutomaton:
        windows = self.words.windows(self.window_words, keep_short=True)
        return WordAutomaton(windows.columns, windows.texts, len(self.words.vocabulary))

    def scan(self, texts: pa.StringArray) -> list[tuple]:
        words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
        word_ids = self.word_ids
        id_map = [
            NO_WORD,
            *(
                word_ids.get(word, NO_WORD)
                for word in words.vocabulary.to_numpy(zero_copy_only=False)
            ),
        ]
        states = self.automaton.scan(
            np.array(id_map, np.int32)[words.ids], words.offsets
        )
        return [
            self._hits(text, states[start:end])
            for text, (start, end) in zip(texts, pairwise(words.offsets))
        ]

    def _hits(self, text: pa.StringScalar, states: np.ndarray) -> tuple:
        widths = self.automaton.widths[states]
        if not widths.any():
            return len(states), [], [], []
        match_ends = np.flatnonzero(widths)
        # Matches are sorted by end position, so a run of overlapping matches ends when no later match overlaps it.
        min_starts = np.minimum.accumulate((match_ends + 1 - widths[match_ends])[::-1])[
            ::-1
        ]
        is_run_end = np.append(min_starts[1:] > match_ends[:-1], True)
        runs = list(
            zip(
                min_starts[np.roll(is_run_end, 1)].tolist(),
                (match_ends[is_run_end] + 1).tolist(),
            )
        )
        starts, ends = word_spans(text.as_py(), ALPHANUMERIC_LOWER_TABLE)
        item_ids = (
            self.item_ids.take(self.automaton.labels_at(states[match_ends]))
            .drop_null()
            .unique()
            .to_pylist()
        )
        return (
            len(states),
            sorted(item_ids),
            runs,
            [(starts[start], ends[end - 1]) for start, end in runs],
        )
