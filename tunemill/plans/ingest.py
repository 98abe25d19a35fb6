"""Ingestion of downloaded JSON Lines files into typed, ordered splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, array_size, col, lit, when

from tunemill.operators.ordering import number_rows
from tunemill.operators.tables import union_all
from tunemill.sources.json_lines import (
    LAYOUTS,
    LINE_KEY,
    filter_non_blank_lines,
    parse_lines,
    read_lines,
)
from tunemill.sources.shards import write_shards
from tunemill.sources.storage import cached, materialize
from tunemill.sources.tables import DATASET_TABLES, read_table, table_path
from tunemill.sources.versions import publish

# Capped because each split becomes a directory and all split names are literals in the query plan.
MAX_SPLITS = 10_000


def load_lines(
    lines: DataFrame, dataset: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the lines of a ``chats``, ``pairs`` or ``math`` dataset and return each with its ``status``.

    Valid lines are written to the dataset's example table, partitioned by split, so other jobs can use the output
    directory as input. Each gets a ``position`` within its split, ordered by file and line, and an ``example_id``
    that follows the same order and is unique across splits. Invalid lines are written to ``quarantine`` with
    their raw text. Blank lines and duplicates from restarted downloads are dropped.
    """
    if dataset not in LAYOUTS:
        raise ValueError(f"unknown dataset {dataset!r}; choose from {sorted(LAYOUTS)}")
    layout = LAYOUTS[dataset]
    is_valid = col("status") == "ok"
    deduplicated_df = filter_non_blank_lines(lines).dropDuplicates(LINE_KEY)
    parsed_df = parse_lines(deduplicated_df, layout).withColumn(
        "line", when(~is_valid, col("line"))
    )
    split_names = sorted(
        row.split
        for row in lines.select("split").dropna().distinct().take(MAX_SPLITS + 1)
    )
    if len(split_names) > MAX_SPLITS:
        raise ValueError(f"a dataset may have at most {MAX_SPLITS} splits")
    splits = lit(split_names).cast("array<string>")
    example_id = col("position") * array_size(splits) + array_position(
        splits, col("split")
    )
    with publish(lines.sparkSession, output_dir) as version_dir, cached(parsed_df):
        numbered_df = number_rows(
            parsed_df.filter(is_valid).drop("line", "status"), LINE_KEY, by=["split"]
        )
        sorted_df = numbered_df.withColumn(
            "example_id", example_id
        ).sortWithinPartitions("split", "position")
        valid_df = write_shards(
            sorted_df, table_path(version_dir, DATASET_TABLES[dataset]), by_split=True
        )
        invalid_df = materialize(
            parsed_df.filter(~is_valid).drop(*layout.fields),
            f"{version_dir}/quarantine",
        )
    combined_df = union_all([valid_df.withColumn("status", lit("ok")), invalid_df])
    return combined_df.select(*LINE_KEY, "split", "status", "position", *layout.fields)


def load_json_lines(
    spark: SparkSession, data_dir: str, dataset: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of ``chats``, ``pairs`` or ``math`` JSON Lines files, each named after its split."""
    return load_lines(read_lines(spark, data_dir), dataset, output_dir)


def load_chat_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded chats by split, and quarantine invalid lines."""
    return load_lines(
        _read_dataset_lines(spark, data_dir, "chats"), "chats", output_dir
    )


def load_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded preference pairs by split, and quarantine invalid lines."""
    return load_lines(
        _read_dataset_lines(spark, data_dir, "pairs"), "pairs", output_dir
    )


def load_math_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: str = "main",
) -> DataFrame:
    """Load one configuration of the downloaded math problems by split, and quarantine invalid lines.

    A ``config`` that is not among the downloaded configurations is rejected, leaving the published output unchanged.
    """
    lines = _read_dataset_lines(spark, data_dir, "math")
    config_lines = lines.filter(col("config") == config)
    if config_lines.isEmpty() and (
        available_configs := lines.select("config")
        .dropna()
        .distinct()
        .orderBy("config")
        .take(20)
    ):
        raise ValueError(
            f"unknown configuration {config!r}; the download has {[row.config for row in available_configs]}"
        )
    return load_lines(config_lines, "math", output_dir)


def _read_dataset_lines(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_lines").filter(
        col("dataset") == dataset
    )
