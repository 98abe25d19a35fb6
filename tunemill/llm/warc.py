"""Write pages to WARC archives and read archives back as a DataFrame of chunks.

In both directions, payloads move between Spark and the files as rows of (record id, chunk number, bytes), so records
of any size are compressed, decompressed and hashed in bounded memory. Archives can be filtered, merged and rewritten
using only these rows, in which case Spark never holds a whole record either.

Paths use Spark's syntax and may point to a shared mount, HDFS, S3, Azure or Cloud Storage; see
``sources.task_files``. Any other scheme is rejected before processing starts.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode_outer,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from tunemill.llm.batches import ddl_to_arrow_schema, rows_to_batches, rows_in
from tunemill.llm.columns import whole_text
from tunemill.llm.warc_format import copy_record, read_chunks, write_record
from tunemill.llm.wide_joins import anti_join_wide
from tunemill.session import ship_package, get_shuffle_partitions
from tunemill.sources.storage import exists, materialize, qualify_path, scratch_tables
from tunemill.sources.task_files import URI_PATTERN, TaskFileSystem

CHUNK_BYTES = 2**20

# The conventional target size of a WARC file.
FILE_BYTES = 10**9

CHUNKS_SCHEMA = (
    "path string, record_no bigint, record_id string, chunk_no bigint, is_last boolean, headers binary, data binary, "
    "bytes_so_far bigint, digest_so_far string, record_type string, page_id bigint, url string, date string, "
    "http_status int, content_type string, refers_to string, stated_digest string"
)
_MANIFEST_SCHEMA = "name string, n_records bigint, n_bytes bigint"

# Exceeds the number of supported schemes, so the check always sees an unsupported scheme if there is one.
_SCHEMES_CHECKED = 32

# Appends one record to an open archive, given its rows in order.
_Appender = Callable[[BinaryIO, Iterator[dict]], None]


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return the archives as ``list_archives`` does.

    The payload is the UTF-8 encoded html, with no size limit. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response and its duplicates as revisits of it.
    All other pages are written as responses.

    Each task attempt writes its own files, and the manifest lists only those from successful attempts, so files
    orphaned by a lost executor are never read. A folder that already has a manifest is rejected.

    Null html is written as an empty payload and a null url as ``about:blank``; other urls are percent-encoded where
    needed. Null ids sort first. Ties on the id are broken by the greatest record id, which is derived from the id,
    url and payload, so duplicate rows produce duplicate records. Empty input produces no archives. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    folder = _prepare_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def append(archive: BinaryIO, rows: Iterator[dict]) -> None:
        first_row = next(rows)
        write_record(
            archive, first_row, date, (row["data"] for row in chain([first_row], rows))
        )

    with scratch_tables(spark):
        chunks = _chunk_rows(_build_records(pages, min_revisit_bytes), chunk_bytes)
        return _write_archives(chunks, ["record_no"], append, folder, file_bytes)


def write_warc_chunks(
    chunks: DataFrame, folder: str, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write rows from ``read_warc_chunks`` to new archives, preserving each record byte for byte.

    Use this to filter, merge or re-split archives with records of any size. The input may have any ordering and
    partitioning: it is shuffled once, and each record's chunks are streamed through a task one at a time. Records are
    validated against their running digests; a missing, null or altered chunk fails the job and reports the record id.

    Duplicate rows are written once, and empty input produces no archives. A revisit is copied even if its response
    is not. Only ``path``, ``record_no``, ``record_id`` and the chunk-level columns are read. Lost executors and
    folders that already have a manifest are handled as in ``write_warc``.
    """
    spark = chunks.sparkSession
    record_keys = ["path", "record_no"]
    sorted_chunks = (
        chunks.select(
            *record_keys,
            "record_id",
            "chunk_no",
            "is_last",
            "headers",
            "data",
            "digest_so_far",
        )
        .repartition(*record_keys)
        .sortWithinPartitions(*record_keys, "chunk_no")
    )

    def append(archive: BinaryIO, rows: Iterator[dict]) -> None:
        copy_record(
            archive,
            (
                next(duplicates)
                for _, duplicates in groupby(rows, itemgetter("chunk_no"))
            ),
        )

    return _write_archives(
        sorted_chunks,
        record_keys,
        append,
        _prepare_output_folder(spark, folder),
        file_bytes,
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folder's manifest with the full ``path`` of each archive."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(_manifest_path(folder))
    return manifest.withColumn(
        "path", concat(lit(f"{qualify_path(spark, folder)}/"), "name")
    )


def read_warc_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the archive at each ``path``, gzipped or not and from any writer, into a DataFrame of chunks.

    Each row has the record's position in its archive and its main fields, a zero-based ``chunk_no``, up to
    ``chunk_bytes`` of payload in ``data``, and the running length and base32 SHA-1 of the payload up to and including
    that chunk. The ``is_last`` row therefore describes the whole payload. The first row also has the raw WARC and HTTP
    ``headers``. An empty payload produces one empty chunk. A corrupt archive fails the job and reports its path.

    Null paths are skipped, duplicate paths are read once, and empty input produces no rows. Other columns are ignored.
    """
    spark = archives.sparkSession
    paths = archives.select("path").dropna()
    ship_package(spark)
    path_per_scheme = paths.groupBy(lower(regexp_extract("path", URI_PATTERN, 1))).agg(
        F.min("path")
    )
    task_fs = TaskFileSystem.of(
        spark, *(path for _, path in path_per_scheme.take(_SCHEMES_CHECKED))
    )
    schema = ddl_to_arrow_schema(CHUNKS_SCHEMA)

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            _read_file(task_fs, row["path"], chunk_bytes) for row in rows_in(batches)
        )
        return rows_to_batches(chunks, schema, "data")

    return (
        paths.repartition(get_shuffle_partitions(spark), "path")
        .distinct()
        .mapInArrow(read_archives, CHUNKS_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` of the data actually read.

    A revisit takes these values from the response it references, along with that response's page id as ``refers_to``;
    all three are null if the response is missing. ``is_intact`` indicates whether the computed digest matches the
    record's declared digest, and is null if none is declared. Duplicate chunks produce duplicate records, and empty
    input produces no rows.
    """
    records = materialize(chunks.filter("is_last").drop("headers", "data"))
    payload = struct("page_id", "bytes_so_far", "digest_so_far")
    is_revisit = col("record_type").eqNullSafe("revisit")
    # Materialize first so the join can split skewed partitions when one response has many revisits.
    originals = materialize(
        records.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.max(payload).alias("payload"))
    )
    revisits = records.filter(is_revisit).join(originals, "refers_to", "left")
    resolved = (
        records.filter(~is_revisit).withColumn("payload", payload).unionByName(revisits)
    )
    return resolved.select(
        "record_id",
        "page_id",
        "url",
        col("payload.bytes_so_far").alias("payload_bytes"),
        col("payload.digest_so_far").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("payload.page_id")).alias("refers_to"),
        (col("payload.digest_so_far") == col("stated_digest")).alias("is_intact"),
    )


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest.parquet"


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    folder = folder if "://" in folder else qualify_path(spark, folder)
    TaskFileSystem.of(spark, folder)
    if exists(spark, _manifest_path(folder)):
        raise ValueError(f"{folder} already holds archives; use a new folder")
    return folder


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign ``record_id`` and ``refers_to`` to each page. Revisits are built from ids and digests, with no payload."""
    records = (
        pages.select(
            col("page_id").cast("bigint"),
            whole_text("url").alias("url"),
            whole_text("html").cast("binary").alias("payload"),
        )
        .withColumns(
            {"payload_bytes": length("payload"), "sha256": sha2("payload", 256)}
        )
        .withColumn(
            "record_id", _name_based_urn(to_json(struct("page_id", "url", "sha256")))
        )
    )
    sha1 = F.sha1("payload")
    metadata = materialize(records.withColumn("sha1", sha1).drop("payload"))
    responses = (
        metadata.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(
            F.max(struct("page_id", "record_id"))["record_id"].alias("refers_to"),
            count("*").alias("n_pages"),
        )
    )
    duplicate_digests = materialize(responses.filter("n_pages > 1").drop("n_pages"))
    revisits = materialize(
        metadata.join(duplicate_digests.hint("merge"), "sha256").filter(
            "refers_to != record_id"
        )
    )
    originals = (
        records
        if revisits.isEmpty()
        else anti_join_wide(records, revisits, "record_id")
    )
    revisit_records = revisits.withColumn("payload", lit(b""))
    return originals.withColumn("sha1", sha1).unionByName(
        revisit_records, allowMissingColumns=True
    )


def _name_based_urn(name: Column) -> Column:
    """Build a version 8 UUID URN from the SHA-256 of a name (RFC 9562)."""
    return regexp_replace(
        sha2(name, 256),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _chunk_rows(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Lazily split payloads into one row per chunk. A record's chunks are consecutive and share a ``record_no``."""
    header_cols = [
        "record_id",
        "page_id",
        "url",
        "payload_bytes",
        "refers_to",
        "sha1",
        "record_no",
    ]
    starts = sequence(lit(1), greatest(length("payload"), lit(1)), lit(chunk_bytes))
    return (
        records.withColumn("record_no", monotonically_increasing_id())
        .select(*header_cols, "payload", explode_outer(starts).alias("start"))
        .select(
            *header_cols,
            substring("payload", col("start"), lit(chunk_bytes)).alias("data"),
        )
    )


def _write_archives(
    chunks: DataFrame, keys: list[str], append: _Appender, folder: str, file_bytes: int
) -> DataFrame:
    """Write each group of consecutive rows with the same ``keys`` as one record, then write the manifest."""
    ship_package(chunks.sparkSession)
    task_fs = TaskFileSystem.of(chunks.sparkSession)
    schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (rows for _, rows in groupby(rows_in(batches), itemgetter(*keys)))
        return rows_to_batches(
            _write_files(records, append, *task_fs.open(folder), file_bytes),
            schema,
            "name",
        )

    chunks.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        _manifest_path(folder)
    )
    return list_archives(chunks.sparkSession, folder)


def _write_files(
    records: Iterator[Iterator[dict]],
    append: _Appender,
    fs: FileSystem,
    path: str,
    file_bytes: int,
) -> Iterator[dict]:
    for first_record in records:
        fs.create_dir(path)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=CHUNK_BYTES
        ) as archive:
            for rows in chain([first_record], records):
                append(archive, rows)
                n_records += 1
                if archive.tell() >= file_bytes:
                    break
            n_bytes = archive.tell()
        yield {"name": name, "n_records": n_records, "n_bytes": n_bytes}


def _read_file(task_fs: TaskFileSystem, uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = task_fs.open(uri)
    try:
        with fs.open_input_stream(path, compression="detect") as stream:
            for chunk in read_chunks(
                io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
            ):
                yield chunk | {"path": uri}
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read archive {uri}: {error}") from error
