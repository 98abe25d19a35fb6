"""Schemas and readers for the input tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunemill.sources.storage import (
    exists,
    iter_file_sizes,
    qualify_path,
    read_json,
    write_json,
)
from tunemill.sources.versions import resolve_folder

MESSAGES_TYPE = "array<struct<role:string,content:string>>"

SCHEMAS = {
    "chat_examples": f"example_id bigint, split string, messages {MESSAGES_TYPE}",
    "preference_pairs": f"example_id bigint, split string, chosen {MESSAGES_TYPE}, rejected {MESSAGES_TYPE}",
    "math_problems": "example_id bigint, split string, question string, answer string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "dataset_lines": (
        "file_name string, line_no bigint, dataset string, config string, split string, line string"
    ),
    "probe_questions": "question_id bigint, stage string, system_prompt string, question string",
    "probe_outputs": (
        "question_id bigint, run_id bigint, phase string, prompt_len int, token_ids array<bigint>"
    ),
    "eval_responses": (
        "response_id bigint, run_id bigint, phase string, example_id bigint, response string, "
        "generated_at timestamp_ntz"
    ),
    "rollouts": (
        "group_id bigint, gen_idx int, run_id bigint, step bigint, example_id bigint, "
        f"completion {MESSAGES_TYPE}, generated_at timestamp_ntz"
    ),
    "token_scores": (
        "group_id bigint, gen_idx int, pos int, run_id bigint, stage string, step bigint, "
        "example_id bigint, segment string, logp double, old_logp double, ref_logp double"
    ),
    "training_runs": (
        "run_id bigint, stage string, model string, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "num_training_samples bigint, num_eval_samples bigint, dpo_beta double"
    ),
    "tokenizer_vocab": "token_id bigint, token string, is_special boolean",
    "model_weights": (
        "model string, prev4_id bigint, prev3_id bigint, prev2_id bigint, prev1_id bigint, "
        "next_id bigint, weight bigint"
    ),
}

# Source table for each type of training example.
DATASET_TABLES = {
    "chats": "chat_examples",
    "pairs": "preference_pairs",
    "math": "math_problems",
}

# Manifest of paths to the tables that a job's output references instead of copying.
LINKS_FILE = "linked_tables.json"

_ROW_GROUP_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path in a plain folder or a versioned job output, following table links."""
    folder = resolve_folder(spark, data_dir)
    links = (
        read_json(spark, f"{folder}/{LINKS_FILE}")
        if exists(spark, f"{folder}/{LINKS_FILE}")
        else {}
    )
    return links.get(name, table_path(folder, name))


def link_tables(spark: SparkSession, folder: str, data_dir: str, *names: str) -> None:
    """Link tables from ``data_dir`` so they can be read from ``folder`` without being copied."""
    links = {
        name: qualify_path(spark, find_table(spark, data_dir, name)) for name in names
    }
    write_json(spark, f"{folder}/{LINKS_FILE}", links)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema from a plain folder or a versioned job output.

    Set ``spread`` before expensive per-row work to increase parallelism; see ``repartition_if_small``.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(find_table(spark, data_dir, name))
    return repartition_if_small(df) if spread else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file-backed table by its first column if it has too few files and row groups to use every core.

    Larger tables are returned unchanged to avoid a shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if (
        0 < len(files) < cores
        and sum(sum(iter_file_sizes(spark, unquote(f))) for f in files)
        < cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(cores, df.columns[0])
    return df


def read_split(
    spark: SparkSession, data_dir: str, name: str, split: str, *, spread: bool = False
) -> DataFrame:
    """Read an example table filtered to one split."""
    return read_table(spark, data_dir, name, spread=spread).filter(
        col("split") == split
    )


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate a table's schema and read it, raising a ValueError that lists all missing or mistyped columns."""
    actual_types = dict(spark.read.parquet(find_table(spark, data_dir, name)).dtypes)
    errors = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError(f"table {name}: {'; '.join(errors)}")
    return read_table(spark, data_dir, name)
