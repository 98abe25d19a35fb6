"""Streaming jobs that build prompts from raw dataset lines and chats from conversation turns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tunemill.functions.messages import first_role_index
from tunemill.operators.chats import assemble_numbered, explode_numbered
from tunemill.operators.prompts import prepare_math_prompts
from tunemill.sources.json_lines import (
    LAYOUTS,
    LINE_KEY,
    filter_non_blank_lines,
    parse_lines,
)
from tunemill.sources.shards import read_shards
from tunemill.sources.storage import make_folder, move_files
from tunemill.sources.tables import MESSAGES_TYPE
from tunemill.sources.versions import publish_once
from tunemill.streaming.runner import StreamJob


def stream_prepare_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    config: str = "main",
) -> DataFrame:
    """Incrementally parse raw math dataset lines into prompts.

    Prompts are appended under ``lines/status=ok``, partitioned by split. Invalid lines are quarantined with their
    raw text in the other status partitions. Each batch is fully written to a staging folder and then moved into
    place, so every line appears exactly once even if the job is interrupted between the two steps.
    """
    job = StreamJob(
        spark,
        data_dir,
        output_dir,
        files_per_batch,
        poll_seconds,
        job="prepare_prompts",
        config=config,
    )
    path = f"{job.folder}/lines"
    is_valid = col("status") == "ok"
    make_folder(spark, path)

    def build_prompts(lines: DataFrame) -> DataFrame:
        prompts = prepare_math_prompts(parse_lines(lines, LAYOUTS["math"]))
        return prompts.withColumns(
            {
                "prompt": when(is_valid, col("prompt")),
                "line": when(~is_valid, col("line")),
            }
        )

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        write = build_prompts(lines).write.partitionBy("status", "split").parquet
        move_files(
            spark,
            publish_once(spark, f"{job.folder}/staged/{batch_id:09d}", write),
            "status=*/*/part-*",
            path,
        )

    math_lines = job.read("dataset_lines").filter(
        (col("dataset") == "math") & (col("config") == config)
    )
    line_stream = filter_non_blank_lines(math_lines)
    job.for_first_arrivals(
        line_stream,
        job.keyed_table("seen", "file_name string, line_no bigint", LINE_KEY),
        write_batch,
    )
    output_df = read_shards(spark, path, build_prompts(line_stream).schema)
    return output_df.filter(is_valid).select(
        *LINE_KEY, "split", "prompt", "ground_truth"
    )


def stream_assemble_chats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally assemble chats from turns that may arrive out of order. Only changed chats are upserted."""
    job = StreamJob(
        spark, data_dir, output_dir, files_per_batch, poll_seconds, job="assemble_chats"
    )
    chats = job.keyed_table(
        "chats",
        f"example_id bigint, messages {MESSAGES_TYPE}, turns array<bigint>",
        ["example_id"],
    )

    def write_batch(turns: DataFrame, batch_id: int) -> None:
        existing_chats = chats.read(
            matching=turns.withColumnRenamed("conv_id", "example_id"), before=batch_id
        )
        chats.upsert(
            assemble_numbered(turns.unionByName(explode_numbered(existing_chats))),
            batch_id,
        )

    job.for_each_batch(job.read("conversations"), write_batch)
    has_reply = first_role_index(col("messages"), "assistant").isNotNull()
    return chats.read().select("example_id", "messages", has_reply.alias("has_reply"))
