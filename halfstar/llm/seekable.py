"""The Zstandard seekable format: independent frames, then a table of their sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from halfstar.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


class DamagedFile(OSError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class SeekableWriter:
    """Appends compressed frames to a stream. Call `finish` to write the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream, self._entries = stream, []
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def add_note(self, metadata: bytes) -> None:
        """Write metadata as a skippable frame, which standard decoders omit from the content."""
        self._append(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, self._compressor.compress(metadata)
            ),
            b"",
        )

    def finish(self) -> None:
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )


class SeekableReader:
    """Reads byte ranges of the decompressed content, fetching only the frames that contain them."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        compressed_sizes, decompressed_sizes, self._checksums = _read_seek_table(file).T
        self._file_offsets = lengths_to_offsets(compressed_sizes)
        self._content_offsets = lengths_to_offsets(decompressed_sizes)
        self._latest = (-1, b"")

    def read(self, start: int, end: int) -> bytes:
        first_frame = np.searchsorted(self._content_offsets, start, "right") - 1
        frame_indices = range(first_frame, np.searchsorted(self._content_offsets, end))
        base_offset = self._content_offsets[first_frame]
        return b"".join(map(self._content, frame_indices))[
            start - base_offset : end - base_offset
        ]

    def last_note(self) -> bytes:
        return _decompress(
            self._frame(len(self._checksums) - 1)[struct.calcsize(_HEADER_FORMAT) :]
        )

    def _content(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = _decompress(self._frame(frame_index))
            expected_size = (
                self._content_offsets[frame_index + 1]
                - self._content_offsets[frame_index]
            )
            if (
                len(content) != expected_size
                or _checksum(content) != self._checksums[frame_index]
            ):
                raise DamagedFile(
                    f"Frame {frame_index} does not match its entry in the seek table."
                )
            self._latest = (frame_index, content)
        return self._latest[1]

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._file_offsets[frame_index : frame_index + 2].tolist()
        return self._file.read_at(end - start, start)


def _read_seek_table(file: pa.NativeFile) -> np.ndarray:
    footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
    if footer_offset >= 0:
        footer = file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        n_frames, descriptor, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_offset = footer_offset - n_frames * struct.calcsize(_ENTRY_FORMAT)
        if (magic, descriptor) == (_FOOTER_MAGIC, _HAS_CHECKSUMS) and table_offset >= 0:
            entries = file.read_at(footer_offset - table_offset, table_offset)
            table = np.frombuffer(entries, "<u4").reshape(-1, 3)
            if table[:, 0].sum() + struct.calcsize(_HEADER_FORMAT) == table_offset:
                return table
    raise DamagedFile("The file does not end in a seek table that describes it.")


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER_FORMAT, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise DamagedFile(f"A frame cannot be decompressed: {error}") from error
