"""Convert legacy ARC web archives, versions 1 and 2, to WARC."""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.archive_files import (
    Segments,
    compress_gzip_member,
    read_archives,
    read_up_to,
    write_archives,
)
from rollbook.llm.batches import BATCH_BYTES, make_row_udf
from rollbook.llm.warc import HTTP_RESPONSE, format_digest, serialize_record, split_http
from rollbook.operators.joins import join_group_totals
from rollbook.sources.workspace import stage

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Record header patterns by ARC version. Old crawlers left spaces in URLs and content types.
_LEADING_FIELDS = rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]++|-) (?P<date>\d{8,17}+) "
_HEADER_PATTERNS = {
    1: re.compile(rb"(?>%b)(?P<type>.*?) (?P<length>\d{1,18})\r?\n" % _LEADING_FIELDS),
    2: re.compile(
        rb"(?>%b)(?P<type>.*?) (?P<result>\d+|-) (?P<checksum>\S+) (?P<location>\S+) "
        rb"(?P<offset>\d+|-) (?P<filename>\S+) (?P<length>\d{1,18})\r?\n"
        % _LEADING_FIELDS
    ),
}
_PRINTABLE = string.punctuation + " "
_INDEX_COLUMNS = (
    "file STRING, offset BIGINT, arc_version INT, record_id STRING, record_type STRING, "
    "target_uri STRING, date STRING, ip_address STRING, content_type STRING, http_headers STRING, "
    "payload_bytes BIGINT, payload_digest BINARY, header_line STRING, problem STRING"
)


def index_arc(spark: SparkSession, source: str) -> DataFrame:
    """Index the ARC files under a path: one row of WARC metadata per record, without payloads.

    ``offset`` is in uncompressed bytes. ``problem`` is null unless the record is corrupt.
    """
    return read_archives(spark, source, _parse_records, _INDEX_COLUMNS)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    precedence: Column | None = None,
) -> None:
    """Convert the ARC files under ``source`` to WARC files in a new directory.

    A file's version block becomes ``warcinfo``, an HTTP or DNS response ``response``, and other
    content ``resource``. Record ids are derived from the file path and record offset, so they are
    stable across task retries and distinct for duplicate records.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    one with the highest ``precedence`` keeps its payload and the others become ``revisit`` records.
    ``precedence`` is a column expression over ``index_arc`` that by default favours the earliest
    capture. Ties go to the highest record id.

    No data is dropped. Each record keeps its ``ARC-Header-Line``, unparseable bytes go into a
    ``metadata`` record, a record shorter than its declared length is marked truncated, and an
    invalid date becomes ``UNKNOWN_DATE``. A gzip member that fails to decompress is copied verbatim
    into a ``metadata`` record, and reading resumes at the next member. Empty and very large
    payloads are preserved, and empty input produces no records.

    Duplicates are detected using only the index. Payloads are shuffled at most once, compressed and
    partitioned by record id, and not at all if Spark can broadcast the revisit ids.
    """
    if precedence is None:
        precedence = -F.regexp_replace("date", r"\D", "").cast("long")
    revisits = stage(
        _find_revisits(index_arc(spark, source), min_revisit_bytes, precedence),
        "revisits",
    )
    converted = read_archives(
        spark, source, _convert_records, "record_id STRING, member BINARY"
    )
    full_members = converted.join(
        revisits.select("record_id"), "record_id", "left_anti"
    ).select("member")
    revisit_udf = make_row_udf(_build_revisit_member, "BINARY")
    revisit_members = revisits.select(
        revisit_udf("http_headers", F.struct("*")).alias("member")
    )
    write_archives(full_members.union(revisit_members), target, ".warc.gz")


def _find_revisits(index: DataFrame, min_bytes: int, precedence: Column) -> DataFrame:
    responses = index.where(
        (F.col("content_type") == HTTP_RESPONSE)
        & (F.col("payload_bytes") >= min_bytes)
        & F.isnull("problem")
    ).withColumn("precedence", precedence)
    responses = stage(responses.drop("file"), "responses")
    aggregates = {
        "original": "max(struct(precedence, record_id, target_uri, date))",
        "n": "count(*)",
    }
    duplicates = join_group_totals(
        responses, ["payload_digest"], aggregates, "n > 1", scatter_by="record_id"
    )
    return duplicates.where("record_id != original.record_id")


def _parse_records(file: str, stretches: Segments) -> Iterator[dict]:
    """Parse records by declared length, resuming at the next header line after corrupt data."""
    version, offset = None, 0
    for segment in stretches:
        if isinstance(segment, bytes):
            yield _build_corrupt_record(file, offset, segment, "broken compression")
            offset += len(segment)
            continue
        unparsed = bytearray()
        while line := segment.readline(BATCH_BYTES):
            if version is None or line.startswith(b"filedesc:"):
                version = _detect_version(line)
            header = version and _HEADER_PATTERNS[version].fullmatch(line)
            if unparsed and (header or len(unparsed) >= BATCH_BYTES):
                yield _build_corrupt_record(
                    file, offset - len(unparsed), bytes(unparsed), "not a record"
                )
                unparsed.clear()
            if header:
                block = read_up_to(segment, int(header["length"]))
                yield _build_record(file, offset, version, header, block)
                offset += len(block)
            elif unparsed or not line.isspace():
                unparsed += line
            offset += len(line)
        if unparsed:
            yield _build_corrupt_record(
                file, offset - len(unparsed), bytes(unparsed), "not a record"
            )


def _detect_version(line: bytes) -> int | None:
    """Detect the ARC version from the first header line, even if the version block is missing."""
    return next(
        (version for version in (2, 1) if _HEADER_PATTERNS[version].fullmatch(line)),
        None,
    )


def _build_record(
    file: str, offset: int, version: int, header: re.Match, block: bytes
) -> dict:
    uri = quote(header["url"], safe=string.punctuation)
    content_type = quote(header["type"], safe=_PRINTABLE)
    http_headers, payload = b"", block
    if uri.startswith("filedesc:"):
        record_type, uri = "warcinfo", None
    elif block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = HTTP_RESPONSE
        http_headers, payload = split_http(block)
    else:
        record_type = "response" if uri.startswith("dns:") else "resource"
    return {
        **_build_record_locator(file, offset),
        "arc_version": version,
        "record_type": record_type,
        "target_uri": uri,
        "date": _format_warc_date(header["date"].decode()),
        "ip_address": (
            None if header["ip"] in (b"-", b"0", b"0.0.0.0") else header["ip"].decode()
        ),
        "content_type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
        "http_headers": http_headers.decode("latin-1"),
        "payload_bytes": len(payload),
        "payload_digest": None if uri is None else hashlib.sha1(payload).digest(),
        "header_line": quote(header[0].rstrip(), safe=_PRINTABLE),
        "problem": "truncated" if len(block) < int(header["length"]) else None,
        "block": block,
    }


def _build_corrupt_record(file: str, offset: int, block: bytes, problem: str) -> dict:
    return {
        **_build_record_locator(file, offset),
        "record_type": "metadata",
        "target_uri": file,
        "date": UNKNOWN_DATE,
        "content_type": "application/octet-stream",
        "payload_bytes": len(block),
        "problem": problem,
        "block": block,
    }


def _build_record_locator(file: str, offset: int) -> dict:
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{offset}")
    return {"file": file, "offset": offset, "record_id": f"<{record_id.urn}>"}


def _format_warc_date(digits: str) -> str:
    """Format an ARC date (UTC) as ISO 8601. Some crawlers omitted seconds or added milliseconds."""
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return UNKNOWN_DATE


def _build_warc_headers(record: dict) -> dict:
    digest = record.get("payload_digest")
    return {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-IP-Address": record.get("ip_address"),
        "WARC-Payload-Digest": digest and format_digest(digest),
        "WARC-Truncated": "unspecified" if record["problem"] == "truncated" else None,
        "ARC-Header-Line": record.get("header_line"),
        "ARC-Problem": record["problem"],
        "Content-Type": record["content_type"],
    }


def _convert_records(file: str, stretches: Segments) -> Iterator[dict]:
    for record in _parse_records(file, stretches):
        warc_bytes = serialize_record(_build_warc_headers(record), record["block"])
        yield {
            "record_id": record["record_id"],
            "member": compress_gzip_member(warc_bytes),
        }


def _build_revisit_member(http_headers: str, record: dict) -> bytes:
    warc_headers = {
        **_build_warc_headers(record),
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record["original"]["record_id"],
        "WARC-Refers-To-Target-URI": record["original"]["target_uri"],
        "WARC-Refers-To-Date": record["original"]["date"],
    }
    return compress_gzip_member(
        serialize_record(warc_headers, http_headers.encode("latin-1"))
    )
