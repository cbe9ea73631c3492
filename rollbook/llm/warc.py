"""Read and serialize WARC records (ISO 28500) and verify their digests."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.archive_files import Segments, read_archives, read_up_to
from rollbook.llm.batches import BATCH_BYTES

HTTP_RESPONSE = "application/http; msgtype=response"

# Columns that map directly to a WARC header field.
_WARC_FIELD_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = (
    f"file STRING, {', '.join(f'{name} STRING' for name in _WARC_FIELD_BY_COLUMN)}, http_headers STRING, "
    "payload_bytes BIGINT, payload_digest STRING, is_intact BOOLEAN"
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_VERSION_LINE = re.compile(rb"WARC/[0-9.]+\s*")
_LENGTH = re.compile("[0-9]{1,18}")
_BASE32_SHA1 = re.compile("[A-Za-z2-7]{32}")


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the WARC files under ``path``, one row per record. With no files, the result is empty.

    ``payload_digest`` is the payload's hex SHA-1. Revisit records have no payload and report their
    declared digest instead. ``is_intact`` is true if the block matches its declared length and
    SHA-1. Missing fields are null. A record without a valid length is not intact and extends to the
    next WARC version line. Bytes that are outside any record or fail to decompress become the
    payload of a row with null header fields. A file that does not start with a WARC record raises
    an error that includes the file name.
    """
    return read_archives(
        spark, path, _parse_records, _RECORD_SCHEMA + ", payload BINARY" * with_payload
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and length and omitting None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the trailing blank line) and payload."""
    blank_line = _BLANK_LINE.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def _parse_records(file: str, stretches: Segments) -> Iterator[dict]:
    for index, segment in enumerate(stretches):
        if isinstance(segment, bytes):
            yield _build_record(file, {}, segment)
            continue
        unparsed, is_at_record = _read_until_next_record(segment, BATCH_BYTES)
        if index == 0 and unparsed.strip():
            raise ValueError(f"{file}: no WARC record starts at byte 0")
        while unparsed or is_at_record:
            if unparsed.strip():
                yield _build_record(file, {}, unparsed)
            fields = _read_header_fields(segment) if is_at_record else {}
            if is_at_record and _declared_length(fields) is None:
                unparsed, (block, is_at_record) = b"", _read_until_next_record(
                    segment, math.inf
                )
                yield _build_record(file, fields, block.removesuffix(b"\r\n\r\n"))
                continue
            if is_at_record:
                yield _build_record(
                    file, fields, read_up_to(segment, _declared_length(fields))
                )
            unparsed, is_at_record = _read_until_next_record(segment, BATCH_BYTES)


def _read_until_next_record(stream: BinaryIO, max_bytes: float) -> tuple[bytes, bool]:
    """Return the bytes read before the next WARC version line, and whether that line was found."""
    buffer = bytearray()
    while len(buffer) < max_bytes and (line := stream.readline(BATCH_BYTES)):
        if _VERSION_LINE.fullmatch(line):
            return bytes(buffer), True
        buffer += line
    return bytes(buffer), False


def _build_record(file: str, fields: Mapping[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = split_http(block) if is_http else (b"", block)
    if fields.get("warc-type") == "revisit":
        payload_digest = _declared_sha1(fields, "warc-payload-digest")
    else:
        payload_digest = hashlib.sha1(payload).hexdigest()
    block_digest = _declared_sha1(fields, "warc-block-digest")
    return {
        "file": file,
        **{column: fields.get(name) for column, name in _WARC_FIELD_BY_COLUMN.items()},
        "http_headers": headers.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": payload_digest,
        "is_intact": len(block) == _declared_length(fields)
        and block_digest in (None, hashlib.sha1(block).hexdigest()),
        "payload": payload,
    }


def _declared_length(fields: Mapping[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if _LENGTH.fullmatch(raw_length) else None


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _declared_sha1(fields: Mapping[str, str], name: str) -> str | None:
    algorithm, _, value = fields.get(name, "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    is_base32 = _BASE32_SHA1.fullmatch(value)
    return base64.b32decode(value, casefold=True).hex() if is_base32 else value.lower()
