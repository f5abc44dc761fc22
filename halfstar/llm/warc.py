"""Read and write WARC files (ISO 28500) as DataFrames with one binary ``record`` per row."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract

from halfstar.llm import blobs
from halfstar.llm.stretches import SegmentBuffer, iter_segments
from halfstar.session import get_shuffle_partitions
from halfstar.sources.storage import list_files
from halfstar.workers import to_record_batches, map_batches

# Spark and Arrow values must be under 2 GiB. This limit leaves room for the record headers.
MAX_BLOCK_BYTES = (2 << 30) - (16 << 20)

_MAX_HEAD_BYTES = 8 << 20
_GZIP_LEVEL = 4
_RECORD_START = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_HEAD_END = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length: ([0-9]+)\r\n")
# A valid block is followed by line endings, then the next record or the end of the input.
_BLOCK_END = re.compile(rb"[\r\n]{0,8}(?:WARC/|\Z)")
_BLOCK_END_BYTES = 16
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record": pa.binary(),
        "problem": pa.string(),
    }
)
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string()), ("kind", pa.string()), ("n_records", pa.int64())]
)

_Converter = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Message(NamedTuple):
    """A parsed WARC record or HTTP message: start line, headers and body."""

    first_line: str
    headers: list[tuple[str, str]]
    by_lower_name: dict[str, str]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Split headers from body at the first blank line. Unfolds headers and accepts bare LF."""
        end = match.end() if (match := _HEAD_END.search(data)) else len(data)
        first_line, headers = _parse_head(data[:end])
        by_lower_name = {name.lower(): value for name, value in reversed(headers)}
        return cls(first_line, headers, by_lower_name, data[end:])

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching ``name``, ignoring case."""
        return self.by_lower_name.get(name.lower())


def parse_record(data: bytes) -> Message:
    """Parse a WARC record with its block as the body. Raise ValueError if invalid or truncated."""
    record = Message.parse(data)
    length = _block_length(record)
    if len(record.body) < length:
        raise ValueError("the record is shorter than its Content-Length")
    return record._replace(body=record.body[:length])


def build_record(headers: dict[str, str | int | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting headers set to None and adding Content-Length."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    head = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def digest(content: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(labelled_digest: str | None, content: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm unsupported."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    value = value.rstrip("=").lower()
    return (
        value == actual.hex()
        or value == base64.b32encode(actual).decode().rstrip("=").lower()
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write each ``record`` as a gzip member to a ``*.warc.<kind>.gz`` file for its ``kind``.

    Rows with a null in either column are skipped. The output files are listed in a manifest, and
    the write fails if the folder already contains one.
    """
    convert_to_warc(records.select("kind", "record").dropna(), iter, folder)


def convert_to_warc(df: DataFrame, convert: _Converter, folder: str) -> None:
    """Like `write_warc`, but apply ``convert`` to the batches of ``df`` inside the write tasks.

    This avoids a JVM round trip for the records and a second Python worker per task.
    """
    files = map_batches(
        df, _write_files, _MANIFEST_SCHEMA, convert=convert, folder=folder
    )
    blobs.write_manifest(files, folder)


def read_written_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_warc`, with the same schema as `read_warc`."""
    files = blobs.read_manifest(spark, folder)
    return _read(files.select(lit(folder).alias("folder"), "file"), MAX_BLOCK_BYTES)


def read_warc(
    spark: SparkSession, path: str, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Read a WARC file or directory into ``file``, ``offset``, ``record`` and ``problem`` columns.

    Files may be uncompressed or gzipped and of any size; each is streamed by one task. The offset
    is the position of the record, or of its gzip member, in the file. Corrupt records or members,
    unparsed bytes between records, and blocks larger than ``max_block_bytes`` each produce a row
    with a null record and an error in ``problem``; adjacent corrupt regions may share a row.
    Reading resumes at the next valid record. ``max_block_bytes`` also limits memory usage when a
    Content-Length is incorrect.
    """
    listing = list_files(spark, path)
    folder, name = (regexp_extract("path", "(?s)(.*)/(.*)", group) for group in (1, 2))
    return _read(
        listing.select(folder.alias("folder"), name.alias("file")), max_block_bytes
    )


def scan_records(
    file: BinaryIO, max_block_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[tuple[int, bytes | None, str | None]]:
    """Yield ``(offset, record, problem)`` tuples from an open file, as described in `read_warc`."""
    for segment in iter_segments(file, _RECORD_START):
        yield from _report_unparsed_bytes(segment, segment.skip_to(_RECORD_START))
        while segment.data:
            offset = segment.offset_of(0)
            record = None
            problem = None
            try:
                size = _read_record_size(segment, max_block_bytes)
                record = b"".join([memoryview(segment.data)[:size], b"\r\n\r\n"])
            except ValueError as error:
                # An incorrect length may span valid records, so resume scanning at the next byte.
                size, problem = 1, str(error)
            last_member_offset = segment.offset_of(size - 1)
            segment.drop(size)
            skipped_offset = segment.skip_to(_RECORD_START)
            if not segment.ended_in(last_member_offset):
                yield offset, record, problem
            yield from _report_unparsed_bytes(
                segment, skipped_offset if record else None
            )
        if segment.damage:
            yield segment.damage.offset, None, str(segment.damage)


def _report_unparsed_bytes(
    segment: SegmentBuffer, offset: int | None
) -> Iterator[tuple[int, None, str]]:
    if offset is not None and not segment.ended_in(offset):
        yield offset, None, "the bytes here are not a record"


def _read_record_size(segment: SegmentBuffer, max_block_bytes: int) -> int:
    """Buffer the segment's first record and return the combined size of its headers and block."""
    data = segment.data
    while not (head_end := _HEAD_END.search(data, 0, _MAX_HEAD_BYTES)):
        if len(data) >= _MAX_HEAD_BYTES or not segment.fill(len(data) + 1):
            raise ValueError("the record's headers do not end")
    head = bytes(data[: head_end.end()])
    nested_start = _RECORD_START.search(head, 1)
    if nested_start and b"\nwarc-type:" in head[nested_start.start() :].lower():
        raise ValueError("the record's headers break off")
    length_match = _CONTENT_LENGTH_PATTERN.search(head)
    length = (
        int(length_match[1]) if length_match else _block_length(Message.parse(head))
    )
    if length > max_block_bytes:
        raise ValueError(
            f"the record states {length} bytes, and the limit is {max_block_bytes}"
        )
    size = len(head) + length
    segment.fill(size + _BLOCK_END_BYTES)
    ends_at_boundary = len(data) >= size and _BLOCK_END.match(data, size)
    if _RECORD_START.search(data, len(head), size):
        # The block either contains nested records or is truncated and overlaps the next ones.
        block_digest = Message.parse(head).get("WARC-Block-Digest")
        is_complete = (
            ends_at_boundary
            and digest_matches(block_digest, data[len(head) : size]) is not False
        )
    else:
        is_complete = ends_at_boundary or data.startswith(b"\r\n\r\n", size)
    if not is_complete:
        raise ValueError("the record does not end where its Content-Length says")
    return size


def _read(files: DataFrame, max_block_bytes: int) -> DataFrame:
    repartitioned = files.repartition(get_shuffle_partitions(files.sparkSession))
    return map_batches(
        repartitioned, _read_files, _RECORDS_SCHEMA, max_block_bytes=max_block_bytes
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], max_block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with blobs.open_file(row["folder"], row["file"]) as file:
            results = scan_records(io.BufferedReader(file, 1 << 20), max_block_bytes)
            yield from to_record_batches(
                ((row["file"], *result) for result in results), _RECORDS_SCHEMA
            )


def _write_files(
    batches: Iterable[pa.RecordBatch], convert: _Converter, folder: str
) -> Iterator[pa.RecordBatch]:
    files, n_records = {}, {}
    for batch in convert(batches):
        for kind, record in zip(batch["kind"].to_pylist(), batch["record"].to_pylist()):
            if kind not in files:
                files[kind], n_records[kind] = (
                    blobs.create_task_file(folder, f".warc.{kind}.gz"),
                    0,
                )
            files[kind][1].write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
            n_records[kind] += 1
    for kind, (name, stream) in files.items():
        stream.close()
        yield pa.record_batch([[name], [kind], [n_records[kind]]], _MANIFEST_SCHEMA)


def _parse_head(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    first_line, *lines = head.decode(errors="replace").split("\n")
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return first_line.strip(), headers


def _block_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not (
        record.first_line.startswith("WARC/") and length.isascii() and length.isdigit()
    ):
        raise ValueError("the record lacks a WARC version or a Content-Length")
    return int(length)
