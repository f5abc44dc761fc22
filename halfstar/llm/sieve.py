"""A Bloom filter of bounded size, built on the cluster and probed in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    pack_binary,
    unpack_binary,
)
from halfstar.session import Setting
from halfstar.workers import map_batches, pickle_by_value

# Maximum Bloom filter size. Exceeding its key capacity only raises the false positive rate.
BLOOM_FILTER_BYTES = Setting("spark.halfstar.sieveBytes", 64 << 20)

# Together, these give a false positive rate of about six in a million.
_BYTES_PER_KEY = 4
_N_PROBES = 8
# All bits of a key fall in one 2^19-bit segment, so each segment can be built by a single task.
_SEGMENT_BITS = 19
_SEGMENT_BYTES = 1 << _SEGMENT_BITS - 3
_KEYS_PER_BATCH = 1 << 16
_SEGMENT_HASHES_SCHEMA = pa.schema({"segment": pa.int64(), "hashes": pa.binary()})


class SegmentedBloomFilter(NamedTuple):
    """A Bloom filter with one row of bytes per segment. The segment count is a power of two."""

    segments: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes in the filter, including rare false positives."""
        batch_starts = range(0, len(hashes) + 1, _KEYS_PER_BATCH)
        return np.concatenate(
            [
                start + self._sift(hashes[start : start + _KEYS_PER_BATCH])
                for start in batch_starts
            ]
        )

    def _sift(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        bitmap = self.segments.ravel()
        segment_starts = (hashes & len(self.segments) - 1).view(
            np.int64
        ) * _SEGMENT_BYTES
        for _ in range(_N_PROBES):
            hashes, bit_indices = _next_probe(hashes)
            hits = np.flatnonzero(
                bitmap[segment_starts + (bit_indices >> 3)]
                >> (bit_indices & 7).astype(np.uint8)
                & 1
            )
            indices = indices[hits]
            hashes = hashes[hits]
            segment_starts = segment_starts[hits]
        return indices


def build_bloom_filter(keys: DataFrame, n_keys: int) -> SegmentedBloomFilter:
    """Build a filter over all columns of ``keys``, sized for about ``n_keys`` values.

    The values must be well-mixed 64-bit hashes.
    """
    target_segments = 1 << (n_keys * _BYTES_PER_KEY // _SEGMENT_BYTES).bit_length()
    max_segments = max(BLOOM_FILTER_BYTES.get(keys.sparkSession) // _SEGMENT_BYTES, 1)
    segments = np.zeros(
        (min(target_segments, 1 << max_segments.bit_length() - 1), _SEGMENT_BYTES),
        np.uint8,
    )
    segment_keys = map_batches(
        keys, _group_keys_by_segment, _SEGMENT_HASHES_SCHEMA, n_segments=len(segments)
    )
    bitmaps = segment_keys.groupBy("segment").applyInArrow(
        pickle_by_value(_build_segment_bitmaps), "segment BIGINT, bits BINARY"
    )
    for segment_index, bitmap in bitmaps.collect():
        segments[segment_index] = np.frombuffer(bitmap, np.uint8)
    return SegmentedBloomFilter(segments)


def _group_keys_by_segment(
    batches: Iterable[pa.RecordBatch], n_segments: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch's keys and pack them into one row per segment."""
    for batch in batches:
        hashes = np.sort(
            np.concatenate([column.to_numpy() for column in batch.columns])
        )
        hashes = hashes[run_start_mask(hashes)]
        hashes = hashes[np.argsort(hashes % n_segments)]
        segment_starts = np.flatnonzero(run_start_mask(hashes % n_segments))
        packed = pack_binary(hashes, np.append(segment_starts, len(hashes)))
        yield pa.record_batch(
            [hashes[segment_starts] % n_segments, packed], _SEGMENT_HASHES_SCHEMA
        )


def _build_segment_bitmaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_set = np.zeros(8 * _SEGMENT_BYTES, bool)
    for batch in batches:
        hashes, _ = unpack_binary(batch["hashes"], np.uint64)
        for _ in range(_N_PROBES):
            hashes, bit_indices = _next_probe(hashes)
            is_set[bit_indices] = True
    packed = np.packbits(is_set, bitorder="little").tobytes()
    yield pa.record_batch({"segment": batch["segment"][:1], "bits": [packed]})


def _next_probe(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes * GOLDEN_RATIO_64
    return hashes, (hashes >> 64 - _SEGMENT_BITS).view(np.int64)
