"""Reading and writing ordered shards: files of bounded size whose names sort in row order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tunemill.session import choose_partition_count
from tunemill.sources.storage import UNLIMITED_STRING_LENGTH_OPTIONS, glob

ROWS_PER_SHARD = 500_000

# Maps each shard format to its Spark data source name.
FORMATS = {"parquet": "parquet", "jsonl": "json"}

# Spark file names contain a five-digit task number and a three-digit file number. Names sort in row order only
# if neither exceeds its width, so tasks are sized to write well below 1,000 files each.
_MAX_TASKS = 100_000
_FILES_PER_TASK = 400

# The partition value Spark writes for an empty split name. It is read back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _spark_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {sorted(FORMATS)}"
        )
    return FORMATS[file_format]


def choose_shard_partition_count(
    spark: SparkSession, n_rows: int, rows_per_file: int
) -> int:
    """Return the number of range partitions to use when writing ``n_rows`` rows as shards."""
    min_partitions = math.ceil(n_rows / (rows_per_file * _FILES_PER_TASK))
    if min_partitions > _MAX_TASKS:
        raise ValueError(
            f"{n_rows} rows need too many files of {rows_per_file} rows; use larger shards"
        )
    return max(min_partitions, min(choose_partition_count(spark, n_rows), _MAX_TASKS))


def write_shards(
    sorted_df: DataFrame,
    path: str,
    file_format: str = "parquet",
    rows_per_file: int = ROWS_PER_SHARD,
    by_split: bool = False,
) -> DataFrame:
    """Write pre-sorted rows, such as the output of ``number_rows``, as shards and read them back.

    With ``by_split``, the output is partitioned by ``split``, which must be the leading sort key.
    """
    writer = sorted_df.write.format(_spark_format(file_format)).partitionBy(
        ["split"] if by_split else []
    )
    writer.options(maxRecordsPerFile=rows_per_file, ignoreNullFields=False).save(path)
    return read_shards(
        sorted_df.sparkSession, path, sorted_df.schema, file_format
    ).select(sorted_df.columns)


def export_training_set(
    examples: DataFrame,
    path: str,
    file_format: str = "parquet",
    rows_per_file: int = ROWS_PER_SHARD,
    order_by: str = "example_id",
) -> DataFrame:
    """Write ``examples`` as ordered shards partitioned by split, and read them back."""
    sorted_df = sort_for_sharding(examples, rows_per_file, order_by)
    return write_shards(sorted_df, path, file_format, rows_per_file, by_split=True)


def sort_for_sharding(
    examples: DataFrame, rows_per_file: int, order_by: str = "example_id"
) -> DataFrame:
    """Range-partition and sort examples by split and ``order_by``, with enough partitions for their shards."""
    n_partitions = choose_shard_partition_count(
        examples.sparkSession, examples.count(), rows_per_file
    )
    return examples.repartitionByRange(
        n_partitions, "split", order_by
    ).sortWithinPartitions("split", order_by)


def read_shards(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all shards under ``path`` with an explicit schema."""
    df = (
        spark.read.format(_spark_format(file_format))
        .schema(schema)
        .options(**UNLIMITED_STRING_LENGTH_OPTIONS)
        .load(path)
    )
    return df.fillna("", ["split"]) if "split" in df.columns else df


def list_splits(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the splits stored under ``path``."""
    names = [
        unquote(basename(folder).removeprefix("split="))
        for folder in glob(spark, f"{path}/split=*")
    ]
    return ["" if name == _HIVE_DEFAULT_PARTITION else name for name in names]


def load_split(
    spark: SparkSession,
    path: str,
    split: str | Sequence[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read one or more splits of a sharded dataset. Partition pruning skips the files of other splits."""
    requested_splits = [split] if isinstance(split, str) else list(split)
    available_splits = list_splits(spark, path)
    if unknown_splits := sorted(set(requested_splits) - set(available_splits)):
        raise ValueError(
            f"unknown split {', '.join(unknown_splits)}; {path} holds {available_splits}"
        )
    return read_shards(spark, path, schema, file_format).filter(
        col("split").isin(requested_splits)
    )
