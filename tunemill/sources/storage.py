"""Utilities for small files and work folders on any file system accessible to the cluster."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this option, Spark's JSON parser rejects strings longer than 20 million characters.
UNLIMITED_STRING_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# Folders of the intermediate tables created so far in the innermost ``scratch_tables`` context.
_scratch_paths: ContextVar[list[ManagedWorkFolder] | None] = ContextVar(
    "scratch_paths", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match ``pattern``, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size of each file at or below ``path``, listing files lazily."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        yield listing.next().getLen()


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint the data files at or below ``paths`` by path, size and modification time, without reading them.

    Spark does the listing and aggregation, so this scales to any number of files. Missing paths are ignored.
    """
    existing_paths = [path for path in dict.fromkeys(paths) if exists(spark, path)]
    files_df = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    hashes = xxhash64("path", "length", "modificationTime").cast("decimal(28, 0)")
    n_files, n_bytes, hash_sum = files_df.agg(
        count("*"), F.sum("length"), F.sum(hashes)
    ).first()
    return f"{n_files} files, {n_bytes or 0} bytes, digest {int(hash_sum or 0) % 2**64:016x}"


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write ``content`` to a file. Fails if the file exists, unless ``overwrite`` is set."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, source: str, pattern: str, target: str) -> None:
    """Move files matching ``pattern`` from ``source`` to ``target``, preserving their relative paths."""
    depth = pattern.count("/") + 1
    for path in glob(spark, f"{source}/{pattern}"):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        _, destination = _get_fs_and_path(
            spark, "/".join([target, *path.split("/")[-depth:]])
        )
        if not (
            fs.mkdirs(destination.getParent()) and fs.rename(hadoop_path, destination)
        ):
            raise OSError(f"cannot move {path} to {target}")


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path))


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out: on a cluster, a machine's own temporary folder would be
    invisible to the other machines and lost with its executor.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = _get_local_work_dir()
    return qualify_path(spark, f"{shared_dir}/tunemill/{prefix}-{uuid.uuid4().hex}")


@cache
def _get_local_work_dir() -> str:
    return tempfile.mkdtemp(prefix="tunemill-")


class ManagedWorkFolder:
    """A folder at a ``new_work_path`` that persists until its owner removes it, regardless of ``scratch_tables``."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = new_work_path(spark, prefix)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_work_path`` registered for cleanup by the enclosing ``scratch_tables`` context, if any."""
    folder = ManagedWorkFolder(spark, prefix)
    if (scratch_folders := _scratch_paths.get()) is not None:
        scratch_folders.append(folder)
    return folder.path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit.

    Only folders returned by ``new_scratch_folder`` are deleted. Write any data that must outlive the context to
    an explicit path.
    """
    scratch_folders: list[ManagedWorkFolder] = []
    reset_token = _scratch_paths.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_paths.reset(reset_token)
        for folder in scratch_folders:
            folder.remove()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate its lineage and survive executor loss."""
    path = path or new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_evenly(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> list[DataFrame]:
    """Hash-partition ``df`` by ``keys`` into DataFrames of roughly equal size that can be read independently."""
    return (
        [df]
        if n_partitions == 1
        else materialize_partitions(
            df, pmod(xxhash64(*keys), lit(n_partitions)), n_partitions
        )
    )


def materialize_partitions(
    df: DataFrame, partition_expr: Column, n_partitions: int
) -> list[DataFrame]:
    """Write ``df`` once, partitioned by the 0-based ``partition_expr``, and return one DataFrame per partition."""
    path = new_scratch_folder(df.sparkSession, "parts")
    tagged_df = df.withColumn("part_no", partition_expr)
    tagged_df.write.partitionBy("part_no").parquet(path)
    materialized_df = df.sparkSession.read.schema(tagged_df.schema).parquet(path)
    return [
        materialized_df.filter(col("part_no") == part_no).drop("part_no")
        for part_no in range(n_partitions)
    ]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
