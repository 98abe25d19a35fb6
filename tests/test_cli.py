"""Test the command-line interface."""

import logging

import pyarrow.parquet as pq
import pytest

from tunemill import cli


def test_runs_job_with_typed_options(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "padding_overhead",
            awkward_dir,
            "--batch-sizes",
            "2",
            "5",
            "--save-rows",
            f"{tmp_path}/rows",
        ]
    )
    assert sorted(pq.read_table(tmp_path / "rows")["batch_size"].to_pylist()) == [2, 5]


def test_prints_rows_when_not_saving(spark, awkward_dir, capsys):
    cli.main(["split_counts", awkward_dir])
    assert "n_examples" in capsys.readouterr().out
    assert logging.getLogger("tunemill").level == logging.NOTSET
