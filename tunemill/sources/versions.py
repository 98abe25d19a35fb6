"""Atomic, versioned publishing of job output.

Each run writes a new numbered folder (``v000001``, ``v000002``, ...) and commits it with a completion marker.
Readers use the latest committed version, so a rerun replaces the previous output atomically and an interrupted
run has no visible effect. Cleanup of old versions is left to the owner's retention policy.

For external consumers, a ``CURRENT`` pointer file next to the versions names the one to read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import SparkSession

from tunemill.sources.storage import (
    fingerprint_files,
    glob,
    qualify_path,
    read_json,
    scratch_tables,
    new_work_path,
    write_bytes,
    write_json,
)

VERSION_PATTERN = "v" + "[0-9]" * 6
COMPLETE_MARKER = "_COMPLETE"
POINTER_FILE = "CURRENT"


def parse_version_number(version: str) -> int:
    return int(basename(version).removeprefix("v"))


def get_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version in ``folder``, or None if there is none."""
    markers = glob(spark, f"{folder}/{VERSION_PATTERN}/{COMPLETE_MARKER}")
    return dirname(markers[-1]) if markers else None


def resolve_folder(spark: SparkSession, folder: str) -> str:
    """Return the current version of ``folder``, or ``folder`` itself if it has no committed version."""
    return get_current_version(spark, folder) or folder


def get_input_id(spark: SparkSession, folder: str) -> str:
    """Return a canonical input ID that is the same for equivalent paths and changes with the input's version."""
    return qualify_path(spark, resolve_folder(spark, folder))


@contextmanager
def publish(spark: SparkSession, folder: str | None) -> Iterator[str]:
    """Yield the path of a new version and commit it if the block exits without an error.

    Intermediate tables created in the block are then removed. If ``folder`` is not given, a new one is created
    in the shared work directory. Concurrent writers to the same folder are not supported.
    """
    folder = folder or new_work_path(spark, "output")
    with _new_version(spark, folder) as version:
        yield version
    write_bytes(
        spark,
        f"{folder}/{POINTER_FILE}",
        f"{basename(version)}\n".encode(),
        overwrite=True,
    )


def publish_once(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """Return the current version of a job step's output, calling ``write`` to create it if none exists."""
    version = get_current_version(spark, folder)
    if version is None:
        with _new_version(spark, folder) as version:
            write(version)
    return version


@contextmanager
def _new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    existing_versions = glob(spark, f"{folder}/{VERSION_PATTERN}")
    version = f"{folder}/v{parse_version_number(existing_versions[-1]) + 1 if existing_versions else 1:06d}"
    with scratch_tables(spark):
        yield version
    write_bytes(spark, f"{version}/{COMPLETE_MARKER}", b"")


def prepare_resumable_folder(
    spark: SparkSession,
    folder: str | None,
    input_paths: Sequence[str] = (),
    **settings: object,
) -> str:
    """Return the output folder for a resumable job, defaulting to a new one in the shared work directory.

    Raises ValueError if the folder was initialized with different settings, or if any file at or under
    ``input_paths`` has since been added, removed or rewritten.
    """
    if folder and input_paths:
        settings["input_files"] = fingerprint_files(spark, input_paths)
    folder = folder or new_work_path(spark, "output")
    version = publish_once(
        spark,
        f"{folder}/settings",
        lambda path: write_json(spark, f"{path}/settings.json", settings),
    )
    saved_settings = read_json(spark, f"{version}/settings.json")
    if changed_keys := [
        key
        for key in saved_settings | settings
        if saved_settings.get(key) != settings.get(key)
    ]:
        previous, current = (
            {key: values.get(key) for key in changed_keys}
            for values in (saved_settings, settings)
        )
        raise ValueError(
            f"{folder} was begun with {previous}, not {current}; use a new output folder"
        )
    return folder
