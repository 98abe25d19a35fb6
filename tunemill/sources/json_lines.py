"""Strict parsing of downloaded JSON Lines datasets, inside the JVM.

Spark's JSON reader is permissive: it ignores text after the first value and coerces numbers to strings. That
would let corrupt records into a training set, so each line is validated here and assigned a status.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
)

from tunemill.operators.ordering import number_rows
from tunemill.sources.storage import UNLIMITED_STRING_LENGTH_OPTIONS, materialize

LINE_KEY = ["file_name", "line_no"]

_STRICT_JSON_OPTIONS = UNLIMITED_STRING_LENGTH_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mismatch",
    "maxNumLen": str(2**31 - 1),
}
_UNLIMITED_DEPTH_JSON_OPTIONS = _STRICT_JSON_OPTIONS | {
    "maxNestingDepth": str(2**31 - 1)
}

# The parser's default nesting limit. It skips fields outside the schema iteratively, but parses the rest recursively.
_MAX_SAFE_DEPTH = 1_000

# The parser's key length limit is not configurable. The pattern's first alternative matches a valid key that may
# exceed it, and the second matches any other string.
_LONG_KEY_CHARS = 10_000
_JSON_STRING_PATTERN = (
    rf'(")(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}}){{{_LONG_KEY_CHARS},}}+(")(?=[ \t\r\n]*:)'
    r'|("(?:[^"\\]++|\\.)*+"?)'
)


@dataclass(frozen=True)
class RecordLayout:
    """The required fields of a record, grouped into string fields and message list fields."""

    texts: tuple[str, ...] = ()
    message_lists: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return self.texts + self.message_lists

    @property
    def schema(self) -> str:
        """The schema used for parsing. Leaf fields are variants, which preserve the original JSON type."""
        columns = [f"{name} variant" for name in self.texts]
        columns += [
            f"{name} array<struct<role:variant,content:variant>>"
            for name in self.message_lists
        ]
        return ", ".join([*columns, "_mismatch string"])


LAYOUTS = {
    "chats": RecordLayout(message_lists=("messages",)),
    "pairs": RecordLayout(message_lists=("chosen", "rejected")),
    "math": RecordLayout(texts=("question", "answer")),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the columns ``file_name``, ``line_no`` (1-based), ``split`` and ``line``.

    The split is the file name prefix, as in ``train-0003.jsonl`` or ``test.jsonl``. Large files are
    read in parallel by multiple tasks.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        regexp_extract("_metadata.file_name", r"^[^-.]*", 0).alias("split"),
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
    )
    # Materialize first, because the read order is only stable within a single scan.
    numbered_lines = number_rows(
        materialize(lines), ["block", "read_order"], ["file_name"], 1, "line_no"
    )
    return numbered_lines.select(*LINE_KEY, "split", "line")


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Return the key columns, ``split`` and text of each non-blank line."""
    return lines.filter(col("line").rlike(r"[^ \t\r]")).select(
        *LINE_KEY, "split", "line"
    )


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add a ``status`` column and the layout's fields, which are null unless the status is ``ok``.

    A line is ``malformed`` unless it is exactly one JSON object, and ``bad_schema`` if a required field is
    missing or has the wrong type.
    """
    record = col("_record")
    matches_schema = record["_mismatch"].isNull()
    field_values = {}
    for name in layout.texts:
        matches_schema &= schema_of_variant(record[name]) == "STRING"
        field_values[name] = record[name].cast("string")
    for name in layout.message_lists:
        matches_schema &= forall(
            record[name],
            lambda msg: _is_string_or_null(msg["role"])
            & _is_string_or_null(msg["content"]),
        )
        field_values[name] = record[name].cast(
            "array<struct<role:string,content:string>>"
        )
    status = (
        when(~_is_single_json_object(col("_json")), "malformed")
        .when(matches_schema, "ok")
        .otherwise("bad_schema")
    )
    return (
        lines.withColumn("_json", _strip_long_key_names(col("line")))
        .withColumn("_record", _parse_json_line(col("_json"), layout))
        .withColumn("status", status)
        .withColumns(
            {
                name: when(col("status") == "ok", value)
                for name, value in field_values.items()
            }
        )
        .drop("_json", "_record")
    )


def _strip_long_key_names(line: Column) -> Column:
    """Replace very long keys with empty strings. No layout uses them, and the line's validity is unchanged."""
    return when(
        octet_length(line) > _LONG_KEY_CHARS,
        regexp_replace(line, _JSON_STRING_PATTERN, "$1$2$3"),
    ).otherwise(line)


def _parse_json_line(line: Column, layout: RecordLayout) -> Column:
    """Parse without a depth limit, unless the layout's fields might be nested deeply enough to overflow the stack."""

    def may_exceed_safe_depth(text: Column) -> Column:
        return (octet_length(text) > _MAX_SAFE_DEPTH) & (
            regexp_count(text, lit(r"[\[{]")) >= _MAX_SAFE_DEPTH
        )

    projected_json = to_json(
        from_json(
            line,
            layout.schema.replace("variant", "string"),
            _UNLIMITED_DEPTH_JSON_OPTIONS,
        )
    )
    unlimited_depth_record = when(
        may_exceed_safe_depth(line) & ~may_exceed_safe_depth(projected_json),
        from_json(line, layout.schema, _UNLIMITED_DEPTH_JSON_OPTIONS),
    )
    return unlimited_depth_record.otherwise(
        from_json(line, layout.schema, _STRICT_JSON_OPTIONS)
    )


def _is_string_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _is_single_json_object(line: Column) -> Column:
    """Check that the line is exactly one complete JSON object.

    In ``[line, sentinel]``, the sentinel parses as the second and last element only if that holds. The sentinel
    contains the line's own hash, so the line cannot spoof it.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped_json = concat(lit("["), line, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed_sentinels = from_json(
        wrapped_json, "array<struct<seal:string>>", _UNLIMITED_DEPTH_JSON_OPTIONS
    )["seal"]
    return line.rlike(r"^[ \t\r\n]*\{") & get(parsed_sentinels, 1).eqNullSafe(sentinel)
