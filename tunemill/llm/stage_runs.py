"""Run a corpus through pipeline stages, checkpointing each stage before the next begins."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemill.llm.tables import read_corpus_table
from tunemill.sources.storage import new_scratch_folder, scratch_tables, write_json
from tunemill.sources.tables import table_path
from tunemill.sources.versions import (
    get_input_id,
    publish_once,
    prepare_resumable_folder,
)

log = logging.getLogger(__name__)

# A stage takes the Spark session, the documents and the input data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

COUNTS_FILE = "counts.json"

# A run can only be resumed if the files of these tables are unchanged.
INPUT_TABLES = ["documents", "labels", "benchmark"]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the named stages to ``documents`` in order and return the final stage's output.

    With an ``output_dir``, each stage writes a subfolder named after it, containing a ``documents`` table and the
    input and output row counts in ``counts.json``. Other jobs can use that folder as their ``data_dir``. A rerun
    resumes after the last completed stage; a folder created with different input files or stages is rejected.
    Without an ``output_dir``, only the final stage's output is retained after the run.
    """
    data_dir = get_input_id(spark, data_dir)
    input_paths = [table_path(data_dir, name) for name in INPUT_TABLES]
    run_dir = prepare_resumable_folder(
        spark,
        output_dir,
        input_paths,
        data_dir=data_dir,
        stages=[name for name, _ in stages],
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    with scratch_tables(spark):
        for stage_number, (name, stage) in enumerate(stages, start=1):
            keep_output = output_dir or stage_number == len(stages)
            docs = _run_or_load_stage(
                stage,
                docs,
                data_dir,
                f"{run_dir}/{name}" if keep_output else new_scratch_folder(spark, name),
            )
    return docs


def _run_or_load_stage(
    stage: Stage, docs: DataFrame, data_dir: str, stage_dir: str
) -> DataFrame:
    spark = docs.sparkSession

    def read_output(version_dir: str) -> DataFrame:
        return spark.read.parquet(table_path(version_dir, "documents"))

    def write_output(version_dir: str) -> None:
        stage(spark, docs, data_dir).write.parquet(table_path(version_dir, "documents"))
        counts = {"rows_in": docs.count(), "rows_out": read_output(version_dir).count()}
        write_json(spark, f"{version_dir}/{COUNTS_FILE}", counts)
        log.info(
            "%s: %d of %d rows kept", stage_dir, counts["rows_out"], counts["rows_in"]
        )

    return read_output(publish_once(spark, stage_dir, write_output))
