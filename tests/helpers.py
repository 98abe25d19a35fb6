"""Test helpers for building, reading and comparing small tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemill.sources import versions
from tunemill.sources.tables import SCHEMAS


def make_message(role: str | None, content: str | None) -> dict:
    return {"role": role, "content": content}


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")


def read_rows(
    data_dir: str | Path, name: str, **equality_filters: object
) -> list[dict]:
    """Return the table rows that match the given column values, sorted by the first column."""
    filters = [(column, "=", value) for column, value in equality_filters.items()]
    table = pq.read_table(f"{data_dir}/{name}.parquet", filters=filters or None)
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb_query(data_dir: str | Path, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order: floats within 1e-9, column names and all other values exactly."""

    def sort_rows(rows: DataFrame | list[dict]) -> list[dict]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [repr(v) for v in row.values() if not isinstance(v, float)],
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark):
    """Yield a list that captures the physical plan and input files of each query run inside the block."""
    plans = []

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(
                f"{df._jdf.queryExecution().executedPlan().toString()}\nFiles: {df.inputFiles()}"
            )
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: "parquet json save",
        type(spark.range(0)): "collect count isEmpty toArrow",
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names.split():
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield plans


def count_table_scans(plans: list[str], data_dir: str, table: str) -> int:
    """Count the ``recorded_plans`` that scan a table's files, excluding plans that only list them."""
    scan_plans = (plan for plan in plans if "FileScan binaryFile" not in plan)
    return sum(
        f"{data_dir}/{table}.parquet" in plan.rpartition("Files: ")[2]
        for plan in scan_plans
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(part_of_path: str):
    """Inject and expect a job failure after a matching version is written but before it is marked complete."""
    original_write_bytes = versions.write_bytes

    def write_or_fail(spark, path: str, content: bytes, **kwargs) -> None:
        if part_of_path in path:
            raise RuntimeError("stopped for the test")
        original_write_bytes(spark, path, content, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(versions, "write_bytes", write_or_fail)
        yield
