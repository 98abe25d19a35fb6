"""Parquet tables with idempotent writes, stored as a sequence of commits numbered from 0.

Each commit has a manifest that lists, per bucket, the runs of files that make up the table as of that commit.
Compaction is tiered: when a bucket accumulates ``fan_in`` runs at one level, the commit merges them into one run at
the next level. A read therefore opens one manifest and a logarithmic number of runs, and write amplification is
also logarithmic.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, struct, xxhash64
from pyspark.sql.types import IntegralType, StringType, StructType

from tunemill.operators.tables import keep_latest
from tunemill.sources.storage import glob, qualify_path, read_json, write_json
from tunemill.sources.versions import (
    get_current_version,
    publish_once,
    prepare_resumable_folder,
)

FAN_IN = 8
N_BUCKETS = 256

# Each range of 2 ** _KEY_RANGE_BITS consecutive ids maps to one bucket. Ids in the same batch tend to be close
# together, so the batch touches few buckets.
_KEY_RANGE_BITS = 16

# Maps each bucket to its runs, oldest first, as (path relative to the table folder, compaction level).
Manifest = dict[str, list[tuple[str, int]]]


class AppendTable:
    """An append-only table with atomic commits. Each commit number is written only once."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, fan_in: int = FAN_IN
    ):
        if fan_in < 2:
            raise ValueError("at least two runs are needed for a merge")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.schema = schema
        self.fan_in = fan_in

    def next_commit(self) -> int:
        """Return the first unused commit number, using exponential search to avoid listing all commits."""
        upper_bound = next(
            2**power for power in count() if self._version_of(2**power - 1) is None
        )
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda commit: self._version_of(commit) is None,
        )

    def append(self, df: DataFrame, commit: int) -> None:
        """Write ``df`` as commit number ``commit``. This is a no-op if that commit already exists."""

        def write_commit(version: str) -> None:
            manifest = self._manifest(before=commit)
            self._add_runs(df, version, 0, manifest)
            for level in count():
                full_buckets = [
                    runs
                    for runs in manifest.values()
                    if sum(run_level == level for _, run_level in runs) >= self.fan_in
                ]
                if not full_buckets:
                    break
                merged_df = self._read_runs(
                    [runs.pop() for runs in full_buckets for _ in range(self.fan_in)]
                )
                self._add_runs(self._compacted(merged_df), version, level + 1, manifest)
            write_json(self.spark, f"{version}/manifest.json", manifest)

        publish_once(self.spark, self._folder_of(commit), write_commit)

    def read(self) -> DataFrame:
        return self._read_runs(
            run for runs in self._manifest().values() for run in runs
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", lit(0))

    def _add_runs(
        self, df: DataFrame, version: str, level: int, manifest: Manifest
    ) -> None:
        path = f"{version}/level{level}"
        self._in_buckets(df).write.partitionBy("bucket").parquet(path)
        for bucket_path in glob(self.spark, f"{path}/bucket=*"):
            bucket = bucket_path.rpartition("=")[2]
            manifest.setdefault(bucket, []).append(
                (f"{path.removeprefix(self.folder)}/bucket={bucket}", level)
            )

    def _read_runs(self, runs: Iterable[tuple[str, int]]) -> DataFrame:
        if paths := [self.folder + path for path, _ in runs]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        # limit(0) tells the optimizer that the table is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _manifest(self, before: int | None = None) -> Manifest:
        before = self.next_commit() if before is None else before
        if before == 0:
            return {}
        if (version := self._version_of(before - 1)) is None:
            raise ValueError(f"{self.folder} lacks commit {before - 1}")
        return read_json(self.spark, f"{version}/manifest.json")

    def _version_of(self, commit: int) -> str | None:
        return get_current_version(self.spark, self._folder_of(commit))

    def _folder_of(self, commit: int) -> str:
        return f"{self.folder}/{commit:09d}"


class KeyedTable(AppendTable):
    """A table with one current row per key, taken from the latest commit that contains the key.

    Rows are bucketed by key. An upsert writes only the changed rows. Lookups read, and commits compact,
    only the buckets that their keys map to.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = FAN_IN,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(
            spark, f"{folder}/changes", f"{schema}, commit_no bigint", fan_in
        )
        prepare_resumable_folder(spark, folder, keys=list(keys), n_buckets=n_buckets)
        fields = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.columns = fields.fieldNames()
        self._bucket = _compute_bucket_id(
            StructType([fields[key] for key in keys]), n_buckets
        )

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest snapshot or the one ``before`` a commit, optionally filtered to keys in ``matching``."""
        manifest = self._manifest(before)
        if matching is not None and len(manifest) > 1:
            matching_buckets = {
                str(bucket)
                for (bucket,) in matching.select(self._bucket).distinct().collect()
            }
            manifest = {
                bucket: runs
                for bucket, runs in manifest.items()
                if bucket in matching_buckets
            }
        df = self._read_runs(run for runs in manifest.values() for run in runs)
        if matching is not None:
            df = df.join(matching.select(self.keys).distinct(), self.keys, "left_semi")
        if any(len(runs) > 1 for runs in manifest.values()):
            df = self._compacted(df)
        return df.select(self.columns)

    def upsert(self, df: DataFrame, commit: int) -> None:
        """Insert or replace the rows of ``df``, which must have unique keys."""
        self.append(
            df.select(*self.columns, lit(commit).cast("bigint").alias("commit_no")),
            commit,
        )

    def add(self, increments: DataFrame, commit: int) -> None:
        """Add ``increments`` to a table of counters. Only the affected keys are written."""
        counter_columns = [name for name in self.columns if name not in self.keys]
        sum_exprs = [F.sum(name).alias(name) for name in counter_columns]
        batch_totals = increments.groupBy(self.keys).agg(*sum_exprs)
        existing_totals = self.read(matching=batch_totals, before=commit)
        self.upsert(
            batch_totals.unionByName(existing_totals)
            .groupBy(self.keys)
            .agg(*sum_exprs),
            commit,
        )

    def unseen_rows(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Return one row of ``batch_df`` per key not yet in the table. Deduplication starts before the shuffle."""
        existing_df = self.read(matching=batch_df, before=before)
        return batch_df.dropDuplicates(self.keys).join(
            existing_df, self.keys, "left_anti"
        )

    def newer_rows(self, batch_df: DataFrame, revision: str, before: int) -> DataFrame:
        """Return the latest row per key in ``batch_df`` if it is new or has a higher ``revision`` than the existing row.

        The struct column ``replaced`` holds the existing row, and is null for a new key.
        """
        existing_df = self.read(matching=batch_df, before=before)
        existing_df = existing_df.select(
            *self.keys, struct(existing_df.columns).alias("replaced")
        )
        return (
            keep_latest(batch_df, self.keys, revision)
            .join(existing_df, self.keys, "left")
            .filter(
                col("replaced").isNull() | (col(revision) > col("replaced")[revision])
            )
        )

    def merge(self, batch_df: DataFrame, revision: str) -> None:
        """Upsert a batch, keeping the highest ``revision`` per key even if batches are replayed or out of order."""
        commit = self.next_commit()
        self.upsert(self.newer_rows(batch_df, revision, before=commit), commit)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys, "commit_no")

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        # Rebalancing keeps the file count per bucket low, and still splits a bucket that is too large for one task.
        return df.withColumn("bucket", self._bucket).hint("rebalance", "bucket")


def _compute_bucket_id(keys: StructType, n_buckets: int) -> Column:
    """Hash the string keys and the high bits of the integer keys into a bucket id. Other key types are ignored."""
    string_keys = [key.name for key in keys if isinstance(key.dataType, StringType)]
    integer_keys = [
        col(key.name).cast("bigint")
        for key in keys
        if isinstance(key.dataType, IntegralType)
    ]
    key_ranges = (shiftright(key, _KEY_RANGE_BITS) for key in integer_keys)
    return pmod(xxhash64(lit(0), *string_keys, *key_ranges), lit(n_buckets))
