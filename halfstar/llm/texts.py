"""Batches of texts as flat byte arrays, so that tasks handle words and lines without a loop."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_binary,
    slice_by_size,
    concat_ranges,
    find_true_runs,
    unpack_binary,
)
from halfstar.workers import pickle_by_value

# How much text one NumPy step takes: little enough for its arrays to stay in the CPU's caches.
SLICE_BYTES = 1 << 19

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """A table with 1 for each byte that a regular expression matches, and 0 for the others."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


class Spans(NamedTuple):
    """Non-empty stretches of ``data``, such as words. ``offsets`` deals them out to the texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def values(self) -> pa.Array:
        """The spans as a column of binary values."""
        with_gaps = np.column_stack([self.starts, self.ends]).ravel()
        with_gaps = pack_binary(self.data, np.append(with_gaps, len(self.data)))
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span, taken eight bytes at a time."""
        n_pieces = (self.ends - self.starts + 7) >> 3
        at = np.repeat(self.starts, n_pieces) + 8 * concat_ranges(0, n_pieces)
        n_left = np.repeat(self.ends, n_pieces) - at
        pieces = keep_leading_bytes(sliding_uint64_windows(self.data)[at], n_left)
        return np.add.reduceat(
            mix64(mix64(pieces) + n_left.view(np.uint64)),
            lengths_to_offsets(n_pieces)[:-1],
        )


class TextBuffer:
    """The UTF-8 bytes of some texts in one array, with a line feed added after each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        nothing, line_feed = pa.array([b"", b"\n"], pa.large_binary())
        present = texts.cast(pa.large_binary()).fill_null(nothing)
        closed = pc.binary_join_element_wise(present, nothing, line_feed)
        self.data, self.offsets = unpack_binary(closed, np.uint8)

    def flags(self, members: bytes) -> np.ndarray:
        """Which bytes are in a `byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(members), bool)

    def spans(self, members: bytes = NOT_SPACE) -> Spans:
        """The maximal runs of a `byte_class` that lacks the line feed; by default the words."""
        starts, ends = find_true_runs(self.flags(members))
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_leading_bytes(numbers: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    """Numbers from `eight_bytes`, with all but their first ``n`` bytes cleared."""
    return numbers & _LOW_BYTES[np.minimum(n, 8)]


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut a column into slices of whole texts, of at most ``limit`` bytes or of a single text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut into the `text_slices` of their column ``text``."""
    return (
        batch[part]
        for batch in batches
        for part in iter_text_slices(batch["text"], limit)
    )


def split_at_word_boundaries(
    texts: pa.Array, members: bytes = NOT_SPACE, limit: int = SLICE_BYTES
) -> tuple[pa.Array, np.ndarray]:
    """Texts as binary pieces of about ``limit`` bytes at most, and each text's offset among them.

    No run of ``members`` is cut apart. Every text has a piece, so a null one becomes empty.
    """
    data, offsets = unpack_binary(
        texts.cast(pa.large_binary()).fill_null(b""), np.uint8
    )
    cuts, n_pieces = [], np.ones(len(texts), np.int64)
    for text in np.flatnonzero(np.diff(offsets) > limit):
        gap = re.compile(
            b"[%s]" % re.escape(bytes(b for b in range(256) if not members[b]))
        )
        at, end = offsets[text : text + 2]
        while found := gap.search(data, at + limit, end):
            cuts.append(at := found.start())
            n_pieces[text] += 1
    return pack_binary(
        data, np.sort(np.append(offsets, np.array(cuts, np.int64)))
    ), lengths_to_offsets(n_pieces)


def map_words(
    texts: pa.Array, members: bytes, function: Callable[[Spans], object]
) -> tuple[list, np.ndarray]:
    """What ``function`` makes of each slice of the words of some texts, and the words' offsets.

    Words are runs of ``members``, with A-Z lower-cased. Even a very long text takes little memory.
    """
    pieces, firsts = split_at_word_boundaries(texts, members)
    results, counts = [], []
    for part in iter_text_slices(pieces):
        words = TextBuffer(pc.ascii_lower(pieces[part].view(pa.string()))).spans(
            members
        )
        results.append(function(words))
        counts.append(np.diff(words.offsets))
    return results, lengths_to_offsets(np.concatenate(counts))[firsts]


def map_texts(
    text: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    limit: int = SLICE_BYTES,
) -> Column:
    """A column that ``function`` computes from slices of the column ``text``."""

    def by_slice(texts: pa.Array) -> pa.Array:
        results = [function(texts[part]) for part in iter_text_slices(texts, limit)]
        return pa.chunked_array(results, result_type).combine_chunks()

    return arrow_udf(pickle_by_value(by_slice), from_arrow_type(result_type))(
        text.cast("string")
    )
