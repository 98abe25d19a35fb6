"""Creating a Spark session and making this package importable on its executors."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tunemill.sources.storage import new_work_path, write_bytes

MIN_ROWS_PER_TASK = 10_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a Spark session configured for this library's jobs. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tunemill")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Training runs the same query plans on every pass. These settings let it reuse compiled code: the codegen
        # cache fits a whole run, identical stages generate identical classes, and all queries share one class loader.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording the Python call site of every column expression makes plans much slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use Unix domain sockets for Python workers, as loopback TCP has been seen to stall on large Arrow batches.
        # The directory holds only the sockets, whose paths must be short.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, the single setting that controls this library's parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return ``get_shuffle_partitions``, reduced to as few as one partition per core for small inputs."""
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK),
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per application."""
    _add_package_to_context(spark.sparkContext)


@cache
def _add_package_to_context(context: SparkContext) -> None:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    path = f"{new_work_path(spark, 'code')}/{package_dir.name}-workers.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
