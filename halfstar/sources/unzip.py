"""Zip archive extraction code that runs in Python workers."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from halfstar.sources.storage import resolve_file_system
from halfstar.workers import to_record_batch, to_record_batches

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

# Members are streamed in blocks of whole lines, so memory does not grow with their size.
_BLOCK_CHARACTERS = 1 << 18

# Raised by zipfile and its decompressors on corrupt, encrypted or unsupported input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Block(NamedTuple):
    """Consecutive newline-joined lines of one member, or an error message if ``member`` is None."""

    archive_id: int
    file_name: str
    member: str | None = None
    block_no: int | None = None
    text: str | None = None


BLOCK_SCHEMA = pa.schema(
    zip(Block._fields, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()))
)
SHARD_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "file_name": pa.string(),
        "location": pa.string(),
        "share": pa.int32(),
        "n_shares": pa.int32(),
    }
)
COUNT_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("digest", pa.string()),
        ("status", pa.string()),
        ("n_rating_lines", pa.int64()),
        ("n_movie_lines", pa.int64()),
    ]
)


class StorageReadError(Exception):
    """A storage read failed. This does not imply a corrupt archive, so it fails the task."""


class _ArchiveShard(NamedTuple):
    """An archive, or one of its ``n_shares`` shards, with members assigned round-robin."""

    archive_id: int
    file_name: str
    zip_bytes: bytes | None
    location: str | None = None
    share: int = 0
    n_shares: int = 1

    def open(self) -> BinaryIO:
        if self.location is None:
            return io.BytesIO(self.zip_bytes or b"")
        file_system, path = resolve_file_system(self.location)
        return _StoredFile(file_system.open_input_file(path), 1 << 20)


class _StoredFile(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        # zipfile seeks before the start of a short file and expects OSError, as from a local file.
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(error) from error

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageReadError(error) from error


def share_out(
    batches: Iterable[pa.RecordBatch], n_tasks: int
) -> Iterator[pa.RecordBatch]:
    """Split each archive file into one shard per member, up to ``n_tasks`` shards."""

    def build_shards(archive: _ArchiveShard) -> list[tuple]:
        with archive.open() as file:
            try:
                n_shards = min(len(_select_members(zipfile.ZipFile(file))), n_tasks)
            except _CORRUPT_ARCHIVE_ERRORS:
                n_shards = 1
        return [
            (*archive[:2], archive.location, shard, n_shards)
            for shard in range(n_shards)
        ]

    return to_record_batches(
        chain.from_iterable(map(build_shards, _iter_archives(batches))), SHARD_SCHEMA
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract archives into `Block` rows, emitting them as they are decompressed.

    Checksums are verified at the end of a member, so blocks are valid only if no error row follows.
    """
    return to_record_batches(
        chain.from_iterable(map(_blocks, _iter_archives(batches))), BLOCK_SCHEMA
    )


def count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the digest, status and line counts of each archive."""
    for batch in batches:
        yield to_record_batch(
            [_audit_archive(archive) for archive in _iter_archives([batch])],
            COUNT_SCHEMA,
        )


def _blocks(archive: _ArchiveShard) -> Iterator[Block]:
    with archive.open() as file:
        try:
            for member, block_no, text in _iter_member_blocks(
                file, archive.share, archive.n_shares
            ):
                if text is not None:
                    yield Block(*archive[:2], member, block_no, text)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield Block(*archive[:2], text=f"{type(error).__name__}: {error}")


def _audit_archive(archive: _ArchiveShard) -> tuple:
    with archive.open() as file:
        is_null = archive.zip_bytes is None and archive.location is None
        digest = None if is_null else hashlib.file_digest(file, "sha256").hexdigest()
        counts = Counter()
        try:
            for member, _, text in _iter_member_blocks(file):
                counts[member] += 0 if text is None else text.count("\n") + 1
        except _CORRUPT_ARCHIVE_ERRORS:
            return archive.archive_id, digest, "unreadable", None, None
    status = (
        "ok" if RATINGS_MEMBER in counts and MOVIES_MEMBER in counts else "incomplete"
    )
    return (
        archive.archive_id,
        digest,
        status,
        counts[RATINGS_MEMBER],
        counts[MOVIES_MEMBER],
    )


def _select_members(archive: zipfile.ZipFile) -> list[tuple[str, zipfile.ZipInfo]]:
    """Return the base name and entry of each ratings or movies member, in archive order."""
    members = (
        (entry.filename.rpartition("/")[2], entry) for entry in archive.infolist()
    )
    return [
        (name, entry)
        for name, entry in members
        if name in (RATINGS_MEMBER, MOVIES_MEMBER)
    ]


def _iter_member_blocks(
    file: BinaryIO, shard: int = 0, n_shards: int = 1
) -> Iterator[tuple[str, int, str | None]]:
    """Yield (base name, block number, text). The text of each member's first block is None."""
    with zipfile.ZipFile(file) as archive:
        for position, (member, entry) in list(enumerate(_select_members(archive)))[
            shard::n_shards
        ]:
            block_numbers = count(position << 32)
            yield member, next(block_numbers), None
            # The wrapper turns CRLF and CR into LF, and invalid bytes into U+FFFD.
            with io.TextIOWrapper(
                archive.open(entry), "utf-8", errors="replace"
            ) as reader:
                while block := reader.read(_BLOCK_CHARACTERS):
                    yield member, next(block_numbers), (
                        block + reader.readline()
                    ).removesuffix("\n")


def _iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[_ArchiveShard]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield _ArchiveShard(
                **{name: value.as_py() for name, value in zip(batch.column_names, row)}
            )
