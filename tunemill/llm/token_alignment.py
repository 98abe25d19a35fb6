"""Align the tokens that two tokenizers, A and B, produce for the same text.

Alignment is used to transfer per-token labels, loss masks or teacher probabilities to a model with a different
vocabulary. Each token is a byte interval. The intervals of both tokenizers are sorted by start offset and merged
into a group until a start reaches the running maximum of the end offsets. A group is therefore a minimal span
whose boundaries both tokenizers share. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    inline_outer,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tunemill.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from tunemill.llm.columns import unique_column_name, expand_struct
from tunemill.llm.spelled_tokenizers import ByteMappedTokenizer
from tunemill.sources.storage import materialize

# Names and types of the columns that ``align_tokens`` can add. Each is an attribute of ``Alignment``.
FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "array<struct<start:bigint,end:bigint,n_a:bigint,n_b:bigint>>",
    "overlaps": "array<struct<a_pos:bigint,b_pos:bigint,n_bytes:bigint>>",
    "links": "array<struct<a_id:int,b_id:int,n_links:int>>",
    "listing": "string",
}

ALIGN_SLICE_BYTES = 2**19

# When two tokens end at the same byte, one is a suffix of the other, so the number of linked ID pairs is roughly
# bounded by the vocabularies' size in bytes, regardless of the corpus. Above this threshold, use a shuffle join.
MAX_BROADCAST_PAIRS = 2**22


class Alignment:
    """The tokens, groups and overlaps of a batch of concatenated texts.

    Tokens are indexed across the batch, with all A tokens before all B tokens. Both tokenizers have a token
    boundary at the end of each text, so no group spans two texts.
    """

    def __init__(self, texts: pa.Array, a: ByteMappedTokenizer, b: ByteMappedTokenizer):
        prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
        a_ids = a.encode(prefixed)
        b_ids = b.encode(prefixed)
        is_lossless = pc.and_(
            pc.equal(a.decode(a_ids), prefixed), pc.equal(b.decode(b_ids), prefixed)
        )
        has_tokens = pc.and_(is_lossless, pc.greater(pc.binary_length(texts), 0))
        self.a_ids, self.b_ids = (
            pc.if_else(has_tokens, ids, pa.scalar([], ids.type))
            for ids in (a_ids, b_ids)
        )
        self.n_a, self.n_b = (
            ids.value_lengths().to_numpy() for ids in (self.a_ids, self.b_ids)
        )

        flat_ids = [ids.flatten().to_numpy() for ids in (self.a_ids, self.b_ids)]
        byte_offsets = [
            lengths_to_offsets(tokenizer.lengths[ids])
            for tokenizer, ids in zip((a, b), flat_ids)
        ]
        self._ids = np.concatenate(flat_ids)
        self._first_b = len(flat_ids[0])
        self._starts = np.concatenate([offsets[:-1] for offsets in byte_offsets])
        self._ends = np.concatenate([offsets[1:] for offsets in byte_offsets])
        self._text_starts = byte_offsets[0][lengths_to_offsets(self.n_a)]

        # The sort is stable, so the A token comes first when two tokens have the same start offset.
        self._order = np.lexsort([self._starts])
        running_max_end = np.maximum.accumulate(self._ends[self._order])
        self._opens = self._starts[self._order] >= np.append(0, running_max_end)[:-1]
        self._group_starts = self._starts[self._order[self._opens]]
        self._group_offsets = np.searchsorted(self._group_starts, self._text_starts)
        self.n_groups = np.diff(self._group_offsets)

    @property
    def groups(self) -> pa.ListArray:
        text_starts = np.repeat(self._text_starts[:-1], self.n_groups)
        ends = np.append(self._group_starts, self._text_starts[-1])[1:]
        group_ids = np.cumsum(self._opens) - 1
        is_b = self._order >= self._first_b
        sizes = {
            "n_a": np.bincount(group_ids[~is_b]),
            "n_b": np.bincount(group_ids[is_b]),
        }
        return _build_struct_lists(
            self._group_offsets,
            start=self._group_starts - text_starts,
            end=ends - text_starts,
            **sizes,
        )

    @property
    def overlaps(self) -> pa.ListArray:
        a, b = self._overlapping
        text_indices = self._texts_of(a)
        return _build_struct_lists(
            self._offsets_by(text_indices),
            a_pos=a - lengths_to_offsets(self.n_a)[text_indices],
            b_pos=b - self._first_b - lengths_to_offsets(self.n_b)[text_indices],
            n_bytes=np.minimum(self._ends[a], self._ends[b])
            - np.maximum(self._starts[a], self._starts[b]),
        )

    @property
    def links(self) -> pa.ListArray:
        a, b = self._overlapping
        has_same_end = self._ends[a] == self._ends[b]
        a, b = a[has_same_end], b[has_same_end]
        n_ids = int(self._ids.max(initial=0)) + 1
        keys, counts = np.unique(
            (self._texts_of(a) * n_ids + self._ids[a]) * n_ids + self._ids[b],
            return_counts=True,
        )
        text_indices, pair_keys = np.divmod(keys, n_ids**2)
        a_id, b_id, n_links = (
            values.astype(np.int32) for values in (*np.divmod(pair_keys, n_ids), counts)
        )
        return _build_struct_lists(
            self._offsets_by(text_indices), a_id=a_id, b_id=b_id, n_links=n_links
        )

    @property
    def listing(self) -> pa.StringArray:
        run_ids = 2 * np.cumsum(self._opens) + (self._order >= self._first_b)
        run_order = np.argsort(run_ids, kind="stable")
        run_ids = run_ids[run_order]
        text_offsets = lengths_to_offsets(self.n_a + self.n_b)
        delimiters = np.where(
            np.diff(run_ids, append=0) == 0,
            ord(","),
            np.where(run_ids % 2, ord(";"), ord("|")),
        )
        encoded_ids = pa.array(self._ids[self._order[run_order]]).dictionary_encode()
        id_strings = pc.binary_join_element_wise(
            encoded_ids.dictionary.cast(pa.string()), "", ","
        )
        data, byte_offsets = flatten_bytes(id_strings.take(encoded_ids.indices))
        data = data.copy()
        data[byte_offsets[1:] - 1] = delimiters
        return pc.binary_slice(
            unflatten_bytes(data, byte_offsets[text_offsets]), 0, -1
        ).cast(pa.string())

    @cached_property
    def _overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token indices of every overlap, in order.

        Every token except the first in its group starts inside the other tokenizer's most recent token, and every
        overlap begins this way. Finding overlaps therefore takes linear time, even if a group spans a whole text.
        """
        is_b = self._order >= self._first_b
        a, b = (
            np.maximum.accumulate(np.where(mask, self._order, 0))[~self._opens]
            for mask in (~is_b, is_b)
        )
        return a, b

    def _texts_of(self, a_indices: np.ndarray) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_a)), self.n_a)[a_indices]

    def _offsets_by(self, texts: np.ndarray) -> np.ndarray:
        return np.searchsorted(texts, np.arange(len(self.n_a) + 1))


def align_tokens(
    docs: DataFrame,
    a: ByteMappedTokenizer,
    b: ByteMappedTokenizer,
    fields: Sequence[str] = ("a_ids", "b_ids", "groups", "overlaps"),
    text_col: str = "text",
) -> DataFrame:
    """Prefix each text with a space, encode it with both tokenizers without truncation, and add the chosen ``FIELDS``.

    - ``a_ids`` and ``b_ids`` are the token IDs, and ``n_a`` and ``n_b`` are the token counts.
    - ``groups`` holds the byte range of each of the ``n_groups`` groups (the prefix space is byte 0) and its number
      of consecutive tokens from each tokenizer. ``listing`` formats their IDs as ``a1,a2|b1;a3|b2,b3``.
    - ``overlaps`` holds the positions of each pair of overlapping tokens and the number of bytes they share.
    - ``links`` counts, for each ID pair, the overlaps whose tokens end at the same byte.

    A text has no tokens if it is null, is empty or fails to round-trip through either tokenizer, for example due to
    normalization. Its arrays and listing are then empty. All rows are preserved, including duplicates, and empty
    input gives empty output. Other columns pass through, including nulls; any named after a chosen field is replaced.
    """
    if not fields or not FIELDS.keys() >= set(fields):
        raise ValueError(f"choose fields from {list(FIELDS)}, not {list(fields)}")
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast((a, b))

    def align_batch(texts: pa.StringArray) -> pa.StructArray:
        alignment = Alignment(texts, *broadcast_tokenizers.value)
        return pa.StructArray.from_arrays(
            [getattr(alignment, name) for name in fields], fields
        )

    result_type = f"struct<{','.join(f'{name}:{FIELDS[name]}' for name in fields)}>"
    return expand_struct(
        docs, map_texts(align_batch, result_type, text_col, ALIGN_SLICE_BYTES)
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Aggregate ``links`` across all rows, returning ``a_id``, ``b_id``, ``count`` and ``is_best``.

    ``is_best`` marks the most frequent pair for each B ID, including ties, so the best pairs map one vocabulary onto
    the other. Counts are pre-aggregated before the shuffle. Duplicate rows each count; null arrays count as empty.
    """
    links = aligned.select(inline("links"))
    counts = links.groupBy("a_id", "b_id").agg(F.sum("n_links").alias("count"))
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with scores based on their corpus-wide frequency. Materializes the input once.

    ``n_links`` is the number of links, ``n_best`` is the number belonging to a best pair, and ``count_sum`` is the sum
    of their pair counts; see ``count_links``. All three are 0 for an empty or null array. All rows are preserved,
    including duplicates, and empty input gives empty output. Other columns pass through, so drop text columns first.
    """
    row_id_col = unique_column_name(aligned, "row")
    indexed = materialize(aligned.withColumn(row_id_col, monotonically_increasing_id()))
    counts = materialize(count_links(indexed))
    lookup = broadcast(counts) if counts.count() <= MAX_BROADCAST_PAIRS else counts
    n_links = col("n_links")
    score_exprs = {
        "n_links": n_links,
        "n_best": when(col("is_best"), n_links),
        "count_sum": n_links * col("count"),
    }
    scores = (
        indexed.select(row_id_col, inline_outer("links"))
        .join(lookup, ["a_id", "b_id"], "left")
        .groupBy(row_id_col)
        .agg(
            *(zeroifnull(F.sum(expr)).alias(name) for name, expr in score_exprs.items())
        )
    )
    return (
        indexed.drop("links", *score_exprs)
        .join(scores.hint("merge"), row_id_col)
        .drop(row_id_col)
    )


def _build_struct_lists(offsets: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns.values(), list(columns))
    )
