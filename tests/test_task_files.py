"""Tests for resolving Hadoop paths in Python tasks. No network access is needed, and all credentials are fake."""

import pickle

import pytest

from tunemill.sources.storage import qualify_path, read_bytes
from tunemill.sources.task_files import TaskFileSystem

FILES = TaskFileSystem(
    {
        "fs.defaultFS": "hdfs://main:8020",
        "fs.s3a.access.key": "made-up-id",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.bucket.on.site.endpoint": "store.example.org:9000",
        "fs.s3a.bucket.on.site.connection.ssl.enabled": "false",
        "fs.azure.account.key.acct.blob.core.windows.net": "bWFkZSB1cA==",
        "fs.azure.sas.fixed.token.acct.dfs.core.example.org": "sig=made-up",
        "fs.viewfs.mounttable.all.link./data": "s3a://bucket/",
        "fs.viewfs.mounttable.all.link./data/hot": "file:///mnt/hot",
        "fs.viewfs.mounttable.all.linkFallback": "hdfs://other/",
    }
)


def get_filesystem_options(path: str) -> dict:
    """Return the options actually used to construct the PyArrow filesystem for ``path``."""
    return FILES.open(path)[0].__reduce__()[1][0]


@pytest.mark.parametrize(
    ("path", "kind", "within"),
    [
        ("file:/a b/c%20é?#", "local", "/a b/c%20é?#"),
        *(
            (f"{scheme}://bucket/a b/c%20", "s3", "bucket/a b/c%20")
            for scheme in ("s3", "s3a", "s3n", "S3A")
        ),
        ("gs://bucket/x", "gcs", "bucket/x"),
        *(
            (f"{scheme}://box@acct.blob.core.windows.net/x", "abfs", "box/x")
            for scheme in ("wasb", "wasbs")
        ),
        *(
            (f"{scheme}://box@acct.dfs.core.example.org/x", "abfs", "box/x")
            for scheme in ("abfs", "abfss")
        ),
        ("viewfs://all/data/hotel", "s3", "bucket/hotel"),
        ("viewfs://all/data/hot/x", "local", "/mnt/hot/x"),
    ],
)
def test_uri_scheme_resolves_to_matching_filesystem(path, kind, within):
    fs, resolved_path = pickle.loads(pickle.dumps(FILES)).open(path)
    assert (fs.type_name, resolved_path) == (kind, within)


def test_options_resolve_per_bucket_or_account_and_repr_hides_credentials():
    default = get_filesystem_options("s3a://bucket/x")
    on_prem = get_filesystem_options("s3a://on.site/x")
    assert (default["access_key"], default["region"], default["endpoint_override"]) == (
        "made-up-id",
        "eu-west-1",
        "",
    )
    assert (on_prem["scheme"], on_prem["endpoint_override"]) == (
        "http",
        "store.example.org:9000",
    )
    assert (
        get_filesystem_options("wasbs://box@acct.blob.core.windows.net/x")[
            "account_key"
        ]
        == "bWFkZSB1cA=="
    )
    adls = get_filesystem_options("abfss://box@acct.dfs.core.example.org/x")
    assert (adls["sas_token"], adls["dfs_storage_authority"]) == (
        "?sig=made-up",
        ".dfs.core.example.org",
    )
    assert "made-up" not in repr([FILES, FILES.locate("s3a://bucket/x")])


@pytest.mark.parametrize(
    ("path", "host"),
    [
        ("/x", "hdfs://main:8020"),
        ("hdfs:///x", "default"),
        ("viewfs://all/x", "hdfs://other"),
    ],
)
def test_hdfs_paths_resolve_to_expected_host(path, host):
    location = FILES.locate(path)
    assert (location.kind, location.options["host"], location.path) == (
        "HadoopFileSystem",
        host,
        "/x",
    )


@pytest.mark.parametrize(
    "path", ["oss://bucket/x", "relative/x", "viewfs://unknown/x", "wasbs://box/x"]
)
def test_unresolvable_path_fails_fast(spark, path):
    with pytest.raises(ValueError):
        TaskFileSystem.of(spark, path)


def test_spark_reads_task_output_through_session_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tasks.link./shared", tmp_path.as_uri()
    )
    path = qualify_path(spark, "viewfs://tasks/shared/a note")
    task_fs = TaskFileSystem.of(spark, path)

    def write_file(batches):
        fs, resolved_path = task_fs.open(path)
        with fs.open_output_stream(resolved_path) as stream:
            stream.write(b"from a task")
        yield from batches

    spark.range(1, numPartitions=1).mapInArrow(write_file, "id bigint").collect()
    assert read_bytes(spark, path) == b"from a task"
