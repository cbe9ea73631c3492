"""Tests for ARC to WARC conversion, using synthetic archives, some deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import repeat

import pytest

from rollbook.llm.arc import UNKNOWN_DATE, _parse_records, convert_arc, index_arc
from rollbook.llm.archive_files import _open_chunk_stream, _iter_segments
from rollbook.llm.warc import read_warc, serialize_record
from tests.support import assert_rows, collect_rows, override_settings

HTTP = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"


def make_arc_record(
    url, block, date="19990102030405", kind="text/html", version=1, ip="192.0.2.1"
):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} {ip} {date} {kind}{v2_fields} {len(block)}\n".encode() + block + b"\n"
    )


def make_version_block(version):
    block = f"{version} 0 Tests\nURL IP-address Archive-date\n".encode()
    return make_arc_record(
        "filedesc://crawl.arc", block, kind="text/plain", version=version, ip="0.0.0.0"
    )


def reference_parse_warc(data):
    """Yield each record's header fields and content block, using only the WARC grammar."""
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        yield fields, data[:length]
        data = data[length + 4 :]


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_captures(stream):
    return _parse_records("crawl.arc.gz", _iter_segments("crawl.arc.gz", stream))


@pytest.fixture
def convert(spark, tmp_path):
    def run(*files):
        (tmp_path / "arc").mkdir()
        for index, content in enumerate(files):
            (tmp_path / "arc" / f"{index}.arc").write_bytes(content)
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
        return read_warc(spark, str(tmp_path / "warc"))

    return run


def test_converts_arc_v1_and_v2_to_typed_records(spark, convert, tmp_path):
    embedded_record = make_arc_record("http://inner.example/", b"only a payload")
    v1_file = make_version_block(1) + make_arc_record(
        "http://a.example/two words", HTTP + embedded_record
    )
    v1_file += make_arc_record(
        "dns:a.example", b"192.0.2.1", "199901020304", "text/dns", ip="-"
    )
    v2_records = [
        make_version_block(2),
        make_arc_record(
            "ftp://b.example/f", b"\0\xff", "19990102030405678", "no-type", 2
        ),
        make_arc_record(
            "http://b.example/", b"", "19991340000000", "text/html; charset=x", 2
        ),
    ]
    records = convert(v1_file, b"".join(map(gzip.compress, v2_records)))

    date = "1999-01-02T03:04:05Z"
    address = "192.0.2.1"
    assert_rows(
        records.where("record_type != 'warcinfo'"),
        "record_type target_uri date ip_address payload",
        [
            (
                "response",
                "http://a.example/two%20words",
                date,
                address,
                embedded_record,
            ),
            ("response", "dns:a.example", "1999-01-02T03:04:00Z", None, b"192.0.2.1"),
            ("resource", "ftp://b.example/f", date, address, b"\0\xff"),
            ("resource", "http://b.example/", UNKNOWN_DATE, address, b""),
        ],
    )
    index = index_arc(spark, str(tmp_path / "arc"))
    assert_rows(index, "arc_version problem", [(1, None)] * 3 + [(2, None)] * 3)
    ids = collect_rows(records.where("is_intact"), "record_id")
    assert len(ids) == 6 and ids == collect_rows(index, "record_id")


def test_deduplicates_large_payloads_keeping_earliest(convert):
    large, small = b"x" * 1000, b"x" * 999
    days = {"late": "03", "early": "01", "tied": "01"}
    captures = [
        make_arc_record(f"http://{host}/", HTTP + large, f"199901{day}000000")
        for host, day in days.items()
    ]
    rows = convert(
        b"".join([*captures, *[make_arc_record("http://small/", HTTP + small)] * 2])
    ).collect()

    (original,) = (row for row in rows if row.payload == large)
    assert original.record_id == max(
        row.record_id for row in rows if "-01T" in row.date
    )
    revisits = [row for row in rows if row.record_type == "revisit"]
    expected = (
        original.record_id,
        hashlib.sha1(large).hexdigest(),
        HTTP.decode("latin-1"),
        b"",
    )
    actual = [
        (row.refers_to, row.payload_digest, row.http_headers, row.payload)
        for row in revisits
    ]
    assert actual == [expected] * 2
    assert len({row.record_id for row in rows if row.payload == small}) == 2


def test_preserves_corrupt_data_and_continues_parsing(convert):
    valid = make_arc_record("http://a.example/", b"good")
    truncated = b"http://cut/ - 19990102030405 text/html 99999999999\nabc"
    compressed = gzip.compress(valid)
    records = convert(
        valid + b"stray\nbytes\n" + valid + truncated, compressed + compressed[:10]
    )
    assert_rows(
        records,
        "record_type truncated payload",
        [("resource", None, b"good")] * 3
        + [("metadata", None, b"stray\nbytes\n"), ("metadata", None, compressed[:10])]
        + [("resource", "unspecified", b"abc")],
    )


def test_writes_one_gzip_member_per_record_regardless_of_size(convert, tmp_path):
    large_payload = bytes(range(256)) * 70_000
    records = convert(
        make_arc_record("http://a/", HTTP + large_payload)
        + make_arc_record("http://b/", HTTP)
    )
    digests = [(hashlib.sha1(payload).hexdigest(),) for payload in (large_payload, b"")]
    assert_rows(records, "payload_digest", digests)

    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    boundaries = [member[:10] + member[-4:] for member in members if member]
    assert boundaries == [b"WARC/1.1\r\n\r\n\r\n"] * 2


def test_empty_input_produces_no_records(convert):
    assert convert().collect() == []


def test_non_warc_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("hello")
    with pytest.raises(Exception, match="notes.txt: no WARC record starts at byte 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_reference_parser_finds_all_captures_for_every_input_format(spark, tmp_path):
    rng, expected_payloads = random.Random(2), {}
    payloads = [
        b"",
        b"\n",
        b"\r\n\r\nWARC/1.1\r\n",
        *(rng.randbytes(3000) for _ in range(5)),
    ]
    encoders = {
        "plain [1].arc": b"".join,
        "members.arc.gz": lambda records: b"".join(map(gzip.compress, records))
        + bytes(99),
        "whole.gz": lambda records: gzip.compress(b"".join(records)),
        "no extension": lambda records: b"".join(records)[:-1],
    }
    (tmp_path / "arc").mkdir()
    for index, (name, encode) in enumerate(encoders.items()):
        pages = {
            f"http://a.example/{index}/{n}": rng.choice(payloads) for n in range(30)
        }
        records = [
            make_arc_record(url, HTTP + page, version=1 + index % 2)
            for url, page in pages.items()
        ]
        (tmp_path / "arc" / name).write_bytes(encode(records))
        expected_payloads |= pages

    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    with override_settings(
        spark, {**small_batch_settings, "spark.sql.files.maxPartitionBytes": 999}
    ):
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    compressed = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    parsed = list(reference_parse_warc(gzip.decompress(compressed)))
    blocks = {fields["WARC-Record-ID"]: block for fields, block in parsed}
    for fields, block in parsed:
        payload = expected_payloads.pop(fields["WARC-Target-URI"])
        assert (
            blocks[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
            == HTTP + payload
        )
        assert fields["WARC-Payload-Digest"] == sha1(payload)
        assert fields["WARC-Block-Digest"] == sha1(block)
    assert (
        not expected_payloads
        and sum(len(block) > 3000 for block in blocks.values()) == 5
    )


@pytest.mark.parametrize("spoiled", [0, 3])
def test_corrupt_byte_affects_at_most_its_own_gzip_member(spoiled):
    blocks = [f"page {n} ".encode() * 9 for n in range(100)]
    members = [
        gzip.compress(make_arc_record("http://a/", block, version=2))
        for block in blocks
    ]
    start = sum(map(len, members[:spoiled]))
    for position in range(start, start + len(members[spoiled])):
        archive = bytearray(b"".join(members))
        archive[position] ^= 0x14
        captures = list(parse_captures(io.BufferedReader(io.BytesIO(archive))))
        corrupt_member = (
            archive[start : start + len(members[spoiled])]
            if captures[spoiled]["problem"]
            else None
        )
        expected = [
            *blocks[:spoiled],
            corrupt_member or blocks[spoiled],
            *blocks[spoiled + 1 :],
        ]
        assert [capture["block"] for capture in captures] == expected
        assert captures[-1]["arc_version"] == 2


def test_recovers_leading_records_from_truncated_single_member_gzip():
    rng = random.Random(3)
    compressed = gzip.compress(
        b"".join(make_arc_record("http://a/", rng.randbytes(900)) for _ in range(20))
    )
    captures = parse_captures(io.BufferedReader(io.BytesIO(compressed[:-500])))
    problems = Counter(capture["problem"] for capture in captures)
    assert problems == {None: 19, "truncated": 1, "broken compression": 1}


def test_peak_memory_is_bounded_for_large_files():
    chunk = (
        gzip.compress(make_arc_record("http://a/", random.Random(4).randbytes(100_000)))
        * 10
    )
    tracemalloc.start()
    n_captures = sum(
        1 for _ in parse_captures(_open_chunk_stream(repeat(("crawl", chunk), 200)))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_captures == 2000 and peak_bytes < 2_000_000


def test_flags_corrupt_warc_records_and_resumes_at_next_record(spark, tmp_path):
    valid = serialize_record({"WARC-Type": "resource"}, b"good")
    missing_length = valid.replace(b"Content-Length: 4\r\n", b"")
    invalid_digest = valid.replace(b"sha1:", b"sha1:?")
    members = [
        gzip.compress(data)
        for data in (missing_length, valid + b"stray\n", invalid_digest, valid)
    ]
    corrupt_member = members[-1][:-8] + bytes(8)
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*members[:3], corrupt_member, members[3]])
    )

    expected = [
        ("resource", is_intact, b"good") for is_intact in (False, True, False, True)
    ]
    expected += [(None, False, b"\r\n\r\nstray\n"), (None, False, corrupt_member)]
    assert_rows(
        read_warc(spark, str(tmp_path)), "record_type is_intact payload", expected
    )
