"""Read an uncompressed or gzipped file as segments of content, split at corrupt gzip members."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import suppress
from operator import itemgetter
from typing import BinaryIO

_GZIP = zlib.MAX_WBITS | 16
# A gzip member starts with two magic bytes and the code of the deflate method.
_MEMBER_START = b"\x1f\x8b\x08"
# Deflate's maximum ratio is about 1000:1, so this also bounds the decompressed size of each read.
_READ_BYTES = 1 << 14
# A member's content is buffered until its checksum is verified, up to this size.
_MAX_BUFFER_BYTES = 1 << 20
_MAX_SYNC_MARKER_BYTES = 32
_NOT_BLANK = re.compile(rb"\S")

# (offset, content) pairs, where offset is the file position of the chunk or of its gzip member.
_Chunks = Iterator[tuple[int, bytes]]


class CorruptMemberError(Exception):
    """The gzip member at ``offset`` is corrupt. Reading can continue at ``resume``, if not None."""

    def __init__(self, problem: str, offset: int, resume_offset: int | None) -> None:
        super().__init__(problem)
        self.offset, self.resume = offset, resume_offset


class SegmentBuffer:
    """A sliding buffer, ``data``, over a segment ending at EOF or at the error in ``damage``."""

    def __init__(self, chunks: _Chunks, is_plain: bool = False) -> None:
        self.data, self.damage = bytearray(), None
        self._pieces, self._is_plain = chunks, is_plain
        self._n_dropped, self._origins = 0, []

    def fill(self, size: int) -> bool:
        """Buffer at least ``size`` bytes in ``data``. Return False if the segment ends first."""
        try:
            while len(self.data) < size and (chunk := next(self._pieces, None)):
                self._origins.append((self._n_dropped + len(self.data), chunk[0]))
                self.data += chunk[1]
        except CorruptMemberError as error:
            self.damage = error
        return len(self.data) >= size

    def drop(self, size: int) -> None:
        del self.data[:size]
        self._n_dropped += size
        del self._origins[: self._piece_at(0)]

    def offset_of(self, index: int) -> int:
        """Return the file offset of ``data[index]``, or of its gzip member if compressed."""
        if self._is_plain:
            return self._n_dropped + index
        return self._origins[self._piece_at(index)][1]

    def skip_to(self, sync_marker: re.Pattern) -> int | None:
        """Skip to the next sync marker. Return the first skipped non-blank byte's offset, if any."""
        skipped_offset, has_more = None, True
        while True:
            match = sync_marker.search(self.data)
            end = (
                match.start()
                if match
                else max(len(self.data) - has_more * _MAX_SYNC_MARKER_BYTES, 0)
            )
            if skipped_offset is None and (
                non_blank := _NOT_BLANK.search(self.data, 0, end)
            ):
                skipped_offset = self.offset_of(non_blank.start())
            self.drop(end)
            if match or not has_more:
                return skipped_offset
            has_more = self.fill(len(self.data) + 1)

    def ended_in(self, offset: int) -> bool:
        """Return whether the segment is exhausted and ended in a corrupt member at ``offset``."""
        return (
            not self.data and self.damage is not None and self.damage.offset == offset
        )

    def _piece_at(self, index: int) -> int:
        return (
            bisect_right(self._origins, self._n_dropped + index, key=itemgetter(0)) - 1
        )


def iter_segments(file: BinaryIO, sync_marker: re.Pattern) -> Iterator[SegmentBuffer]:
    """Yield the segments of a file. Each must be fully consumed before requesting the next.

    After a corrupt member, reading resumes at the next member with a ``sync_marker`` near its
    start. Such a member also identifies a file as gzipped when its first bytes are corrupt.
    """
    header = file.read(_MAX_SYNC_MARKER_BYTES)
    if not header.startswith(_MEMBER_START):
        if sync_marker.search(header) or _find_member(file, 0, sync_marker) is None:
            yield SegmentBuffer(_read_chunks(file, 0), is_plain=True)
            return
    offset = 0
    while offset is not None:
        yield (segment := SegmentBuffer(_inflate(file, offset, sync_marker)))
        offset = segment.damage and segment.damage.resume


def _read_chunks(file: BinaryIO, offset: int, overlap: int = 0) -> _Chunks:
    while True:
        file.seek(offset)
        yield offset, (chunk := file.read(_READ_BYTES))
        if len(chunk) < _READ_BYTES:
            return
        offset += _READ_BYTES - overlap


def _inflate(file: BinaryIO, start: int, sync_marker: re.Pattern) -> _Chunks:
    decompressor = None
    buffer = bytearray()
    problem = "the gzip member is cut off"
    try:
        for offset, data in _read_chunks(file, start):
            end = offset + len(data)
            while data:
                if decompressor is None:
                    decompressor, start = zlib.decompressobj(_GZIP), end - len(data)
                buffer += decompressor.decompress(data)
                if decompressor.eof or len(buffer) > _MAX_BUFFER_BYTES:
                    yield start, buffer
                    buffer = bytearray()
                data, decompressor = decompressor.unused_data, (
                    None if decompressor.eof else decompressor
                )
    except zlib.error as error:
        problem = f"the gzip member is damaged: {error}"
    if decompressor is not None:
        resume_offset = _find_member(file, start + 1, sync_marker)
        if resume_offset is None:
            # The file may be a single member whose content is valid up to the corruption.
            yield start, buffer
        raise CorruptMemberError(problem, start, resume_offset)


def _find_member(file: BinaryIO, start: int, sync_marker: re.Pattern) -> int | None:
    for offset, data in _read_chunks(file, start, overlap=len(_MEMBER_START) - 1):
        for candidate in re.finditer(re.escape(_MEMBER_START), data):
            member_offset, first_chunk = next(
                _read_chunks(file, offset + candidate.start())
            )
            with suppress(zlib.error):
                if sync_marker.search(
                    zlib.decompressobj(_GZIP).decompress(first_chunk)
                ):
                    return member_offset
    return None
