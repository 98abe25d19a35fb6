"""Helpers for reading tables as streams and running checkpointed streaming queries.

Duplicates and late rows must be handled however late they arrive, so state cannot be evicted by a watermark.
It is instead kept in bucketed tables alongside the output, and each batch reads only the buckets it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tunemill.operators.prompts import ground_truths
from tunemill.sources.commits import KeyedTable
from tunemill.sources.storage import cached, new_scratch_folder, scratch_tables
from tunemill.sources.tables import SCHEMAS, read_table
from tunemill.sources.versions import get_input_id, prepare_resumable_folder

MAX_BYTES_PER_BATCH = 2**38

# Called with the micro-batch DataFrame and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


class StreamJob:
    """A streaming job's source, its output and checkpoint ``folder``, and its trigger options.

    Raises ValueError if the input, ``settings`` or files at ``static_paths`` differ from those the folder was
    initialized with. The batch size and trigger interval may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        files_per_batch: int | None,
        poll_seconds: int | None,
        static_paths: Sequence[str] = (),
        **settings: object,
    ):
        self.spark = spark
        self.data_dir = get_input_id(spark, data_dir)
        self.files_per_batch = files_per_batch
        self.folder = prepare_resumable_folder(
            spark, output_dir, static_paths, data_dir=self.data_dir, **settings
        )
        self.trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a file stream, limiting each batch by file count if set, otherwise by size."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # A literal path must be a directory, so use a glob to support single-file tables too.
        return reader.parquet(f"{self.data_dir}/{{{table_name}.parquet}}")

    def keyed_table(self, name: str, schema: str, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    @contextmanager
    def truths(self) -> Iterator[KeyedTable]:
        """Read the math problems once and yield their ground truths as a temporary bucketed lookup table."""
        with scratch_tables(self.spark):
            ground_truth_df = ground_truths(
                read_table(self.spark, self.data_dir, "math_problems")
            )
            folder = new_scratch_folder(self.spark, "truths")
            table = KeyedTable(
                self.spark, folder, ground_truth_df.schema.toDDL(), ["example_id"]
            )
            table.upsert(ground_truth_df, 0)
            yield table

    def for_each_batch(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Resume from the checkpoint and call ``handler`` per batch until caught up or, if polling, until stopped.

        A failed batch is replayed with the same batch ID, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Use a global temp view to process the batch in the caller's session, which has skew join handling enabled.
            view_name = f"batch_{uuid4().hex}"
            with cached(batch_df):
                batch_df.createGlobalTempView(view_name)
                try:
                    handler(self.spark.table(f"global_temp.{view_name}"), batch_id)
                finally:
                    self.spark.catalog.dropGlobalTempView(view_name)

        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
            **self.trigger
        )
        query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def for_first_arrivals(
        self, stream_df: DataFrame, state_table: KeyedTable, handler: BatchHandler
    ) -> None:
        """Like ``for_each_batch``, but deduplicate across batches on the keys of ``state_table``.

        New rows are upserted into ``state_table`` before ``handler`` is called.
        """

        def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            with cached(state_table.unseen_rows(batch_df, before=batch_id)) as new_rows:
                state_table.upsert(new_rows, batch_id)
                handler(new_rows, batch_id)

        self.for_each_batch(stream_df, process_new_rows)
