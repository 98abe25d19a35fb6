"""Jobs that validate, count, union and export the three example tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tunemill.operators import tables
from tunemill.operators.ordering import number_rows, take_first
from tunemill.operators.validation import chat_issues, pair_issues, problem_issues
from tunemill.sources.shards import (
    FORMATS,
    sort_for_sharding,
    list_splits,
    load_split,
    write_shards,
)
from tunemill.sources.storage import cached, materialize
from tunemill.sources.tables import (
    DATASET_TABLES,
    read_validated_table,
    read_split,
    read_table,
)
from tunemill.sources.versions import publish

# The example table for each stage, in training order.
STAGE_TABLES = {
    "sft": "chat_examples",
    "dpo": "preference_pairs",
    "rl": "math_problems",
}

# Number of examples per dataset and split used in a short trial run.
TRIAL_SIZES = {
    ("chats", "train"): 2_500,
    ("pairs", "train"): 100,
    ("math", "train"): 10,
    ("math", "test"): 5,
}


def validate_examples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find examples that are invalid for training and write the report to ``issues``.

    Fails fast if a table has a missing column or a column of the wrong type.
    """
    validators = {"chats": chat_issues, "pairs": pair_issues, "math": problem_issues}
    issues = tables.union_all(
        _with_dataset_label(
            validators[dataset](read_validated_table(spark, data_dir, table)), dataset
        )
        for dataset, table in DATASET_TABLES.items()
    )
    with publish(spark, output_dir) as version_dir:
        return materialize(issues, f"{version_dir}/issues")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples and optimizer steps per epoch in every split of every dataset."""
    return tables.union_all(
        _with_dataset_label(
            tables.split_counts(read_table(spark, data_dir, table)), dataset
        )
        for dataset, table in DATASET_TABLES.items()
    )


def take_first_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first examples of each split for training and testing in a short trial run."""
    trial_examples = tables.union_all(
        _with_dataset_label(
            take_first(read_split(spark, data_dir, DATASET_TABLES[dataset], split), n),
            dataset,
        )
        for (dataset, split), n in TRIAL_SIZES.items()
    )
    return trial_examples.select("dataset", "split", "position", "example_id")


def union_stages(spark: SparkSession, data_dir: str, stage: str = "all") -> DataFrame:
    """Return the examples of one stage (``sft``, ``dpo``, ``rl``) or all stages, numbered in training order."""
    stage_dfs = {
        name: read_table(spark, data_dir, table) for name, table in STAGE_TABLES.items()
    }
    numbered_df = number_rows(
        tables.union_stages(stage_dfs, stage), ["stage_order", "example_id"], start=1
    )
    content_cols = ["split", "messages", "chosen", "rejected", "question", "answer"]
    return numbered_df.select(
        "stage", "example_id", "stage_order", "position", *content_cols
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chats across splits, keeping the first occurrence and adding the occurrence count."""
    return tables.dedup_keep_first(
        read_table(spark, data_dir, "chat_examples"), ["messages"]
    )


def export_ordered_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_shard: int = 2_000,
) -> DataFrame:
    """Write the chats as ordered Parquet and JSON Lines shards, and return the rows read back by split."""
    chats = read_table(spark, data_dir, "chat_examples")
    exported_dfs = []
    with publish(spark, output_dir) as version_dir, cached(
        sort_for_sharding(chats, rows_per_shard)
    ) as sorted_df:
        for file_format in FORMATS:
            path = f"{version_dir}/{file_format}"
            write_shards(sorted_df, path, file_format, rows_per_shard, by_split=True)
            exported_df = load_split(
                spark, path, list_splits(spark, path), chats.schema, file_format
            )
            metadata_cols = {
                "format": lit(file_format),
                "shard": col("_metadata.file_name"),
            }
            exported_dfs.append(exported_df.withColumns(metadata_cols))
    return tables.union_all(exported_dfs).select(
        "format", "example_id", "split", "shard", "messages"
    )


def _with_dataset_label(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(lit(dataset).alias("dataset"), "*")
