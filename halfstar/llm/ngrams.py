"""Sparse counts of hashed character n-grams. This runs in Python workers.

Text is lowercased and every run of non-letters becomes one space, so case, digits and markup do
not affect the counts. Long texts are counted in chunks to limit memory use, with the same result.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm import arrays
from halfstar.llm.texts import TextBuffer

# Bytes processed at a time: either a slice of whole texts or a chunk of a single text.
CHUNK_BYTES = 1 << 17

_SPACE = ord(" ")


def sparse_counts(
    texts: pa.Array, max_n: int, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return each text's n-gram counts in compressed sparse row form: buckets, counts, offsets."""
    if len(texts) == 1:
        counts, _ = total_counts(texts, max_n, n_buckets)
        buckets = np.flatnonzero(counts)
        return buckets, counts[buckets].astype(float), np.array([0, len(buckets)])
    ngrams = _hash_ngrams(*_normalize_texts(texts), max_n, n_buckets)
    key_dtype = np.min_scalar_type(len(texts) * n_buckets)
    keys = np.concatenate(
        [(row * n_buckets + bucket).astype(key_dtype) for row, bucket in ngrams]
    )
    keys.sort()
    run_starts = np.flatnonzero(arrays.run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts].astype(np.int64)
    row_starts = np.arange(len(texts) + 1) * n_buckets
    offsets = keys.searchsorted(row_starts)
    return (
        keys - np.repeat(row_starts[:-1], np.diff(offsets)),
        counts.astype(float),
        offsets,
    )


def total_counts(texts: pa.Array, max_n: int, n_buckets: int) -> tuple[np.ndarray, int]:
    """Return the bucket counts summed over all texts and the number of texts with a letter."""

    def count_ngrams(
        code_points: np.ndarray, offsets: np.ndarray | None = None
    ) -> np.ndarray:
        offsets = np.array([0, len(code_points)]) if offsets is None else offsets
        ngrams = _hash_ngrams(code_points, offsets, max_n, n_buckets)
        return np.bincount(
            np.concatenate([buckets for _, buckets in ngrams]), minlength=n_buckets
        )

    if len(texts) > 1:
        code_points, offsets = _normalize_texts(texts)
        return count_ngrams(code_points, offsets), np.count_nonzero(np.diff(offsets))
    counts = np.zeros(n_buckets, np.int64)
    overlap = np.empty(0, np.uint32)
    for code_points in _normalize_text_chunks(texts):
        # Chunks overlap so that no n-gram is split. Subtract the overlap to avoid double counting.
        code_points = np.append(overlap, code_points)
        counts += count_ngrams(code_points) - count_ngrams(overlap)
        overlap = code_points[-max_n:]
    return counts, int(counts.any())


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-terminated words, plus per-text offsets."""
    lower = TextBuffer(pc.utf8_lower(texts))
    code_points, keep_mask = _replace_non_letters(lower.data.tobytes().decode())
    offsets = arrays.lengths_to_offsets(
        arrays.row_sums(lower.data & 0xC0 != 0x80, lower.offsets)
    )
    return code_points[keep_mask], arrays.lengths_to_offsets(
        arrays.row_sums(keep_mask, offsets)
    )


def _normalize_text_chunks(text: pa.Array) -> Iterator[np.ndarray]:
    data, _ = arrays.unpack_binary(text.drop_null(), np.uint8)
    chunks = (
        data[i : i + CHUNK_BYTES].tobytes() for i in range(0, len(data), CHUNK_BYTES)
    )
    in_word = False
    for chunk in codecs.iterdecode(chunks, "utf-8"):
        code_points, keep_mask = _replace_non_letters(
            pc.utf8_lower(chunk).as_py(), in_word
        )
        in_word = code_points[-1] != _SPACE
        yield code_points[keep_mask]
    yield np.full(int(in_word), _SPACE, np.uint32)


def _replace_non_letters(
    text: str, in_word: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points with non-letters replaced by spaces, and a mask of those to keep.

    The mask selects each letter and each character that directly follows a letter.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype="<u4").view("<U1")
    )[code_points]
    return np.where(is_letter, code_points, _SPACE), is_letter | np.append(
        in_word, is_letter[:-1]
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, max_n: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to ``max_n``, yield the row index and hash bucket of every n-gram."""
    row_indices = arrays.offsets_to_row_indices(offsets)
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for shift in range(max_n):
        hashes = (hashes[:-1] + code_points[shift:]) * arrays.GOLDEN_RATIO_64
        in_same_text = row_indices[shift:] == row_indices[: len(hashes)]
        buckets = (hashes[in_same_text] >> 32) * np.uint64(n_buckets) >> 32
        yield row_indices[shift:][in_same_text], buckets.view(np.int64)
