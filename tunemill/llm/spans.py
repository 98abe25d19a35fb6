"""Spark expressions for text spans, represented as structs with a ``start`` and an exclusive ``end``.

The expressions operate within a row and take O(n log n) time for n spans, so they scale to texts with many spans.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

Measure = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside a higher-order function, Spark would otherwise re-evaluate the expression on every use.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative values using a Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def get_levels(items: Column) -> Column:
        return sequence(lit(0), log2(size(items) + 1).cast("int"))

    return let(
        values.cast("array<bigint>"),
        lambda items: aggregate(get_levels(items), items, scan_step),
    )


def find_all(text: Column, pattern: str, length_fn: Measure = length) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans with the matched ``value``.

    Offsets are in code points, or in bytes if ``length_fn`` is ``octet_length``. Matches must be non-empty.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(
                gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
            ),
            add,
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def max_preceding_ends(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span (0 for the first), then the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), lit(0).cast("bigint"))


def merge_overlaps(spans: Column) -> Column:
    """Sort spans and merge those that overlap. Adjacent spans are not merged."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(sorted_spans, lambda span, i: span["start"] >= max_ends[i])[
            "start"
        ]
        ends = F.filter(
            max_ends,
            lambda end, i: (i > 0)
            & coalesce(get(sorted_spans, i)["start"] >= end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sort_array(spans),
        lambda sorted_spans: let(
            max_preceding_ends(sorted_spans),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def replace_byte_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``. The spans must be sorted and disjoint.

    Offsets are in bytes so the text can be sliced without counting characters.
    """

    def replace_spans(data: Column, byte_spans: Column) -> Column:
        segments = zip_with(
            array_prepend(byte_spans["end"].cast("array<int>"), lit(0)),
            array_append(byte_spans["start"].cast("array<int>"), length(data)),
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(segments, replacement)

    return let(
        text.cast("binary"),
        lambda data: let(spans, lambda byte_spans: replace_spans(data, byte_spans)),
    )
