"""Represent documents as sets of word shingles, ordered by ascending document frequency."""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm import arrays
from halfstar.llm.blocks import KeyOccurrences, TotalsLookup, with_key_totals
from halfstar.llm.overlap_bounds import parity_bitmap
from halfstar.llm.texts import TextBuffer, iter_text_slices

_SETS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("digest", pa.binary()),
        ("tokens", pa.list_(pa.int64())),
        ("bitmap", pa.list_(pa.int64())),
    ]
)
# A token packs a shingle's document frequency, on a log scale with this many steps per doubling,
# above this many bits of its hash. Sorting tokens thus puts rare shingles first in every document.
_STEPS_PER_DOUBLING = 3
_HASH_BITS = 56


def build_shingle_sets(
    docs: DataFrame, n_words: int, threshold: Fraction, width: int
) -> DataFrame:
    """Return each document's ``doc_id`` and its shingle set's ``size``, ``digest`` and ``tokens``.

    Frequencies are counted over all documents. Shingles unique to one document sort first and
    cannot match, so they are omitted from ``tokens``. A document with too many unique shingles to
    reach ``threshold`` with any other has null tokens and a null digest. The remaining documents
    also get the `parity_bitmap` of their tokens, ``width`` 64-bit words long.
    """
    build_table = partial(
        _build_sets_table, n_words=n_words, threshold=threshold, width=width
    )
    return with_key_totals(
        docs, partial(_extract_shingle_keys, n_words=n_words), build_table, _SETS_SCHEMA
    )


def _extract_shingle_keys(block: pa.Table, n_words: int) -> KeyOccurrences:
    hashes, _ = _hash_distinct_shingles(block["text"], n_words)
    return KeyOccurrences(
        hashes, np.ones(len(hashes), np.uint8), np.zeros(len(hashes), np.uint8)
    )


def _build_sets_table(
    block: pa.Table,
    look_up: TotalsLookup,
    n_words: int,
    threshold: Fraction,
    width: int,
) -> pa.Table:
    hashes, offsets = _hash_distinct_shingles(block["text"], n_words)
    doc_freqs = look_up(hashes).counts
    sizes = np.diff(offsets)
    n_shared = arrays.row_sums(doc_freqs > 1, offsets)
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    digests, tokens, bitmaps = ([None] * len(sizes) for _ in range(3))
    for i in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[i], offsets[i + 1])
        freq_buckets = (
            np.log2(doc_freqs[doc_slice]) * _STEPS_PER_DOUBLING + 0.5
        ).astype(np.int64)
        sorted_tokens = np.sort(
            freq_buckets << _HASH_BITS
            | (hashes[doc_slice] >> 64 - _HASH_BITS).view(np.int64)
        )
        digests[i], tokens[i] = (
            hashlib.sha256(hashes[doc_slice]).digest(),
            sorted_tokens[-n_shared[i] :],
        )
        bitmaps[i] = parity_bitmap(tokens[i], width)
    return pa.table(
        [block["doc_id"], sizes, digests, tokens, bitmaps], schema=_SETS_SCHEMA
    )


def _hash_distinct_shingles(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    hash_batches, sizes = [], []
    for text_slice in iter_text_slices(texts):
        hashes, offsets = _hash_shingles(texts[text_slice], n_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = arrays.run_start_mask(hashes) | arrays.run_start_mask(
            arrays.offsets_to_row_indices(offsets)
        )
        hash_batches.append(hashes[is_first])
        sizes.append(arrays.row_sums(is_first, offsets))
    return np.concatenate(hash_batches), arrays.lengths_to_offsets(
        np.concatenate(sizes)
    )


def _hash_shingles(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer(pc.ascii_lower(texts)).spans()
    lengths = np.diff(words.offsets)
    # Pad texts shorter than one shingle with blank words.
    padded_offsets = arrays.lengths_to_offsets(np.maximum(lengths, n_words))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[arrays.concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
    shingles = arrays.hash_ngrams(hashes, n_words)[
        arrays.concat_ranges(padded_offsets[:-1], n_shingles)
    ]
    return shingles, arrays.lengths_to_offsets(n_shingles)
