"""Read and write web archives through Spark, so that any file system it supports can be used."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from posixpath import splitext
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.batches import BATCH_BYTES, to_record_batches
from rollbook.sources.files import Folder, escape_glob_path

COMPRESSION_LEVEL = 3

# A decompressed file: streams of valid content, interleaved with bytes that failed to decompress.
Segments = Iterator[BinaryIO | bytes]

# The start of a gzip member header: magic number, method, flags, mtime and extra flags.
_GZIP_HEADER_PATTERN = re.compile(
    rb"\x1f\x8b\x08[\x00-\x1f].{4}[\x00\x02\x04]", re.DOTALL
)
_GZIP_HEADER_MATCH_BYTES = 9
# A member is buffered until its checksum is verified, unless it exceeds this size.
_MAX_BUFFER_BYTES = 32 << 20
_CHUNK_BYTES = 16 << 10
_RENAME_THREADS = 16
# The same config key in unshaded Hadoop and in the shaded build bundled with Spark.
_PASSTHROUGH_EXTENSION_KEYS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[str, Segments], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Read each plain or gzipped file under a path into rows using ``parse(file_path, segments)``.

    Length-prefixed records must be read sequentially, so each file is read by a single task. Files
    are streamed in chunks of a few megabytes, so memory use depends on the largest record rather
    than the file size. Only files without an extension are loaded fully into memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, chunks in groupby(
            _reassemble_byte_ranges(batches), itemgetter(0)
        ):
            yield from to_record_batches(
                parse(file_path, _iter_segments(file_path, _open_chunk_stream(chunks))),
                arrow_schema,
            )

    def get_extension(file_path: str) -> str:
        return splitext(file_path)[1]

    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    by_extension = groupby(
        sorted(listing.inputFiles(), key=get_extension), get_extension
    )
    scans = [
        _read_raw_lines(spark, list(files), extension)
        for extension, files in by_extension
    ]
    lines = reduce(DataFrame.union, scans or [_read_raw_lines(spark, [], "")])
    return lines.mapInArrow(parse_files, schema)


def _read_raw_lines(spark: SparkSession, files: list[str], extension: str) -> DataFrame:
    """Read raw file bytes split on line feeds, which are frequent even in compressed data.

    The passthrough codec prevents Spark from decompressing files or splitting them across tasks.
    """
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        **dict.fromkeys(_PASSTHROUGH_EXTENSION_KEYS, extension or ".gz"),
    }
    paths = list(map(escape_glob_path, files))
    lines = spark.read.options(**passthrough_options).text(
        paths, wholetext=not extension, lineSep="\n"
    )
    return lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "BINARY(value) AS line"
    )


def _reassemble_byte_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Rejoin each batch's lines by file, using the file size to detect a trailing newline."""
    file_path, n_remaining = None, 0
    for paths, sizes, lines in (batch.columns for batch in batches):
        offsets = [0, *pc.run_end_encode(paths).run_ends.to_pylist()]
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        for start, data in zip(offsets, joined.to_pylist(), strict=False):
            if paths[start].as_py() != file_path:
                file_path = paths[start].as_py()
                n_remaining = sizes[start].as_py()
            n_remaining -= len(data) + 1
            yield file_path, data + b"\n" * (n_remaining >= 0)


def _iter_segments(file_path: str, raw_stream: io.BufferedReader) -> Segments:
    first_member = _GZIP_HEADER_PATTERN.search(raw_stream.peek())
    if not first_member or (first_member.start() and not file_path.endswith(".gz")):
        yield raw_stream
        return
    for is_valid, chunks in groupby(_iter_gzip_members(raw_stream), itemgetter(0)):
        stream = _open_chunk_stream(chunks)
        if is_valid:
            yield stream
        else:
            yield from iter(partial(stream.read, BATCH_BYTES), b"")


def _iter_gzip_members(raw_stream: BinaryIO) -> Iterator[tuple[bool, bytes]]:
    """Yield ``(True, content)`` for valid gzip members and ``(False, raw_bytes)`` for corrupt ones.

    The raw bytes extend to the next member. Decompression may overrun into later members before it
    fails, so the search for the next header begins just after the corrupt member's start. If the
    file ends mid-member, the content decompressed so far is kept.
    """
    compressed = bytearray()

    def fill_buffer(n_bytes: int) -> bool:
        if len(compressed) < n_bytes:
            compressed.extend(raw_stream.read(n_bytes - len(compressed) + _CHUNK_BYTES))
        return len(compressed) >= n_bytes

    while fill_buffer(1):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        content = bytearray()
        n_consumed = 0
        try:
            while not decompressor.eof and fill_buffer(n_consumed + 1):
                if len(content) >= _MAX_BUFFER_BYTES:
                    yield True, content
                    del compressed[:n_consumed]
                    content, n_consumed = bytearray(), 0
                chunk = compressed[n_consumed : n_consumed + _CHUNK_BYTES]
                content += decompressor.decompress(chunk)
                n_consumed += len(chunk) - len(decompressor.unused_data)
        except zlib.error:
            content.clear()
        if decompressor.eof:
            yield True, content
        else:
            has_more = fill_buffer(n_consumed + _CHUNK_BYTES)
            if next_member := _GZIP_HEADER_PATTERN.search(compressed, 1):
                n_consumed = next_member.start()
            else:
                n_consumed = len(compressed) - has_more * _GZIP_HEADER_MATCH_BYTES
                if content:
                    yield True, content
            # Some writers pad a file with zeros.
            if any(corrupt_bytes := compressed[:n_consumed]):
                yield False, corrupt_bytes
        del compressed[:n_consumed]


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._parts = filter(None, chunks)
        self._left = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._left or memoryview(next(self._parts, b""))
        data, self._left = remaining[: len(buffer)], remaining[len(buffer) :]
        buffer[: len(data)] = data
        return len(data)


def _open_chunk_stream(
    keyed_chunks: Iterator[tuple[object, bytes]],
) -> io.BufferedReader:
    return io.BufferedReader(
        _ChunkStream(chunk for _, chunk in keyed_chunks), 4 * _CHUNK_BYTES
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, to avoid over-allocating if the stream is shorter."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def compress_gzip_member(record: bytes, level: int = COMPRESSION_LEVEL) -> bytes:
    """Compress a record as its own gzip member, as archive tools expect.

    The result always ends in a zero byte. A member ends with its uncompressed size, whose last byte
    is zero below 16 MiB. Larger members are followed by an empty member, which readers skip.
    """
    member = gzip.compress(record, level, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def write_archives(members: DataFrame, target: str, suffix: str) -> None:
    """Write the ``member`` column to a new directory, one file per task.

    Values must come from ``compress_gzip_member``. Spark's text writer commits files safely across
    task retries but always appends a line separator, so each member's trailing zero byte is
    stripped and written back as that separator.
    """
    lines = members.selectExpr(
        "CAST(substring(member, 1, length(member) - 1) AS STRING)"
    )
    lines.write.text(target, compression="none", lineSep="\0")
    folder = Folder(members.sparkSession, target)
    names = folder.glob("part-*.txt")
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(
                folder.rename,
                names,
                (name.removesuffix(".txt") + suffix for name in names),
            )
        )
