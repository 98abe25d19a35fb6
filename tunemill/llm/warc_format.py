"""Read and write WARC 1.1 records (ISO 28500) as streams of bounded chunks, without buffering whole payloads."""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters allowed unescaped in a URI, in addition to letters and digits (RFC 3986).
URI_PUNCTUATION = "-._~:/?#[]@!$&'()*+,;=%"

# A longer header block means the file is not a valid archive.
MAX_HEADER_BYTES = 16 * 2**20

_RECORD_END = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS


class _HeaderBlock(NamedTuple):
    """A parsed header block: the first line, the fields keyed by lowercase name, and the raw bytes."""

    first_line: str
    fields: dict[str, str]
    raw: bytes


_NO_HEADERS = _HeaderBlock("", {}, b"")


def write_record(
    archive: BinaryIO, record: dict, date: str, chunks: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member. If ``refers_to`` is set, it is a revisit with no payload."""
    is_revisit = record["refers_to"] is not None
    http_headers = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": record["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(record['sha1'])).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    _write_member(archive, _header_block("WARC/1.1", fields) + http_headers, chunks)


def copy_record(archive: BinaryIO, rows: Iterator[dict]) -> None:
    """Append a record from its ``read_chunks`` rows, verifying each chunk against its running digest."""
    first_row = next(rows)

    def iter_verified_chunks() -> Iterator[bytes]:
        digest = hashlib.sha1()
        for chunk_no, row in enumerate(chain([first_row], rows)):
            data = row["data"] or b""
            digest.update(data)
            if (row["chunk_no"], row["digest_so_far"]) != (
                chunk_no,
                b32encode(digest.digest()).decode(),
            ):
                raise ValueError(
                    f"chunk {chunk_no} of record {first_row['record_id']} is missing or altered"
                )
            yield data
        if not row["is_last"] or not first_row["headers"]:
            raise ValueError(
                f"record {first_row['record_id']} lacks its headers or its last chunk"
            )

    _write_member(archive, first_row["headers"] or b"", iter_verified_chunks())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield each record's payload as one or more chunks, with the running payload length and digest."""
    for record_no in count():
        version, fields, raw = _read_header_block(archive, MAX_HEADER_BYTES)
        if not raw:
            return
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(
                f"expected a WARC record with a length, found {version[:40]!r}"
            )
        payload_bytes = int(fields["content-length"])
        http_headers = _NO_HEADERS
        if payload_bytes and fields.get("content-type", "").startswith(
            "application/http"
        ):
            http_headers = _read_header_block(
                archive, min(payload_bytes, MAX_HEADER_BYTES)
            )
            payload_bytes -= len(http_headers.raw)
        status = http_headers.first_line.partition(" ")[2][:3]
        algorithm, _, stated_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        record = {
            "record_no": record_no,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "http_status": int(status) if status.isdecimal() else None,
            "content_type": (http_headers.fields if http_headers.raw else fields).get(
                "content-type"
            ),
            "refers_to": fields.get("warc-refers-to"),
            "stated_digest": stated_digest if algorithm.lower() == "sha1" else None,
        }
        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_bytes - bytes_read)
            data = archive.read(read_size)
            digest.update(data)
            bytes_read += len(data)
            is_last = bytes_read == payload_bytes
            if (
                len(data) < read_size
                or is_last
                and archive.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(
                    f"record {record['record_id']} does not have its stated length"
                )
            progress = {
                "bytes_so_far": bytes_read,
                "digest_so_far": b32encode(digest.digest()).decode(),
            }
            headers = None if chunk_no else raw + http_headers.raw
            yield record | {
                "chunk_no": chunk_no,
                "is_last": is_last,
                "headers": headers,
                "data": data,
            } | progress
            if is_last:
                break


def _write_member(archive: BinaryIO, headers: bytes, chunks: Iterable[bytes]) -> None:
    compressor = zlib.compressobj(wbits=_GZIP)
    for data in chain([headers], chunks, [_RECORD_END]):
        archive.write(compressor.compress(data))
    archive.write(compressor.flush())


def _header_block(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _read_header_block(archive: BinaryIO, limit: int) -> _HeaderBlock:
    """Parse headers up to and including the next blank line. Return an empty block at EOF."""
    first_line = archive.readline(limit)
    fields = {}
    name = None
    raw = bytearray(first_line)
    while line := archive.readline(limit - len(raw)):
        raw += line
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return _HeaderBlock(first_line.decode(errors="replace").strip(), fields, bytes(raw))
