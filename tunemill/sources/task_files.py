"""File system access from Python tasks, which have no Hadoop client.

Paths use the same Hadoop URI schemes as Spark. They are mapped to PyArrow file systems using the endpoints,
credentials and mount tables in the session's Hadoop configuration. If no credentials are configured, PyArrow
uses its default credential chain, such as environment variables and the instance role. HDFS requires ``libhdfs``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow.fs
from pyspark.sql import SparkSession

_HADOOP_SETTINGS_PATTERN = (
    r"^fs\.(defaultFS|viewfs\.mounttable\..*|gs\.project\.id|azure\.(account\.key|sas)\..*|s3a\.(bucket\..*\.)?"
    r"(access\.key|secret\.key|session\.token|assumed\.role\.arn|endpoint|endpoint\.region|connection\.ssl\.enabled))$"
)

# Maps Hadoop S3A config keys to PyArrow S3 options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint.region": "region",
}

# Hadoop paths are not percent-encoded and have no query or fragment.
URI_PATTERN = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/]*))?(.*)$"


@dataclass(frozen=True)
class FileSystemLocation:
    """A ``pyarrow.fs`` class name, a path on that file system, and its options, which may contain credentials."""

    kind: str
    path: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class TaskFileSystem:
    """Resolves paths in tasks using Hadoop ``settings``. Create it with ``of`` and capture it in the task closure."""

    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, *paths: str) -> TaskFileSystem:
        """Create an instance from the session's Hadoop configuration, failing fast on unsupported ``paths``."""
        task_fs = cls(
            dict(
                spark._jsc.hadoopConfiguration().getValByRegex(_HADOOP_SETTINGS_PATTERN)
            )
        )
        for path in paths:
            task_fs.locate(path)
        return task_fs

    def open(self, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the file system for ``path``, cached per worker, and the path within it."""
        location = self.locate(path)
        options = {
            name: value for name, value in location.options.items() if value is not None
        }
        if location.kind == "S3FileSystem" and "region" not in options:
            has_custom_endpoint = "endpoint_override" in options
            options["region"] = (
                "us-east-1"
                if has_custom_endpoint
                else _resolve_s3_region(location.path.partition("/")[0])
            )
        return _create_filesystem(location.kind, **options), location.path

    def locate(self, path: str) -> FileSystemLocation:
        """Translate an absolute path without touching the network. One without a scheme is on ``fs.defaultFS``."""
        scheme, authority, uri_path = re.match(URI_PATTERN, path).groups("")
        if not uri_path.startswith("/") and not authority:
            raise ValueError(f"tasks need an absolute path, not {path!r}")
        if not scheme:
            scheme, authority, _ = re.match(
                URI_PATTERN, self.settings.get("fs.defaultFS", "file:///")
            ).groups("")
        match scheme.lower():
            case "file":
                return FileSystemLocation("LocalFileSystem", uri_path)
            case "hdfs":
                host = f"hdfs://{authority}" if authority else "default"
                return FileSystemLocation(
                    "HadoopFileSystem", uri_path, {"host": host, "port": 0}
                )
            case "s3" | "s3a" | "s3n":
                return FileSystemLocation(
                    "S3FileSystem", authority + uri_path, self._s3_options(authority)
                )
            case "gs":
                project = self.settings.get("fs.gs.project.id")
                return FileSystemLocation(
                    "GcsFileSystem", authority + uri_path, {"project_id": project}
                )
            case "abfs" | "abfss" | "wasb" | "wasbs":
                container, _, host = authority.partition("@")
                return FileSystemLocation(
                    "AzureFileSystem",
                    container + uri_path,
                    self._azure_options(container, host),
                )
            case "viewfs":
                return self.locate(self._mounted(authority or "default", uri_path))
        raise ValueError(
            f"Python tasks cannot reach {path!r}; use a shared mount, HDFS, S3, Azure or Cloud Storage"
        )

    def _s3_options(self, bucket: str) -> dict[str, str | None]:
        def get_setting(name: str) -> str | None:
            return (
                self.settings.get(f"fs.s3a.bucket.{bucket}.{name}")
                or self.settings.get(f"fs.s3a.{name}")
                or None
            )

        protocol, _, endpoint = (get_setting("endpoint") or "").rpartition("://")
        protocol = protocol or (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
        # AWS endpoints are derived from the bucket's region unless a region is configured.
        override = (
            None
            if endpoint.endswith(".amazonaws.com")
            and not get_setting("endpoint.region")
            else endpoint or None
        )
        options = {option: get_setting(name) for name, option in _S3_OPTIONS.items()}
        return options | {"scheme": protocol, "endpoint_override": override}

    def _azure_options(self, container: str, host: str) -> dict[str, str | None]:
        if host.count(".") < 2:
            raise ValueError(
                f"expected container@account.service.domain, not {container}@{host}"
            )
        account, _, domain = host.split(".", 2)
        sas_tokens = (
            self.settings.get(f"fs.azure.sas.{name}.{host}")
            for name in (container, "fixed.token")
        )
        return {
            "account_name": account,
            "account_key": self.settings.get(f"fs.azure.account.key.{host}"),
            "sas_token": next(
                (f"?{token.lstrip('?')}" for token in sas_tokens if token), None
            ),
            "blob_storage_authority": f".blob.{domain}",
            "dfs_storage_authority": f".dfs.{domain}",
        }

    def _mounted(self, mount_table: str, path: str) -> str:
        """Resolve ``path`` against a ViewFS mount table by longest prefix match."""
        prefix = f"fs.viewfs.mounttable.{mount_table}.link"
        parts = path.split("/")
        for depth in range(len(parts), 0, -1):
            if target := self.settings.get(
                f"{prefix}.{'/'.join(parts[:depth])}"
                if depth > 1
                else f"{prefix}Fallback"
            ):
                return "/".join([target.removesuffix("/"), *parts[depth:]])
        raise ValueError(f"mount table {mount_table!r} has no link for {path!r}")


@lru_cache(maxsize=64)
def _create_filesystem(kind: str, **options: object) -> pyarrow.fs.FileSystem:
    return getattr(pyarrow.fs, kind)(**options)


@lru_cache(maxsize=64)
def _resolve_s3_region(bucket: str) -> str:
    return pyarrow.fs.resolve_s3_region(bucket)
