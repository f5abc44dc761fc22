"""Corpus-wide duplicate detection for high-cardinality keys (about one key per word).

Documents are hash-partitioned into blocks that fit in memory. Each block pre-aggregates its key
counts and shuffles them (see `parcels`) to as many buckets as there are blocks. Each bucket sums
the counts and returns totals only for keys that occur more than once. A block emits each key once
regardless of its frequency, so hot keys do not skew the buckets.

Keys are counted by *cell*: the bucket id plus 32 more bits of the key's hash. The few keys that
collide in a cell are counted together, so counts may be overestimated but never underestimated.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.arrays import run_start_mask, mix64, unpack_binary
from halfstar.llm.parcels import (
    ShuffleRoute,
    get_block_id,
    parcel_schema,
    get_peer_ids,
    plan_route,
)
from halfstar.session import Setting, get_shuffle_partitions
from halfstar.workers import pickle_by_value

# Target text size per block. A task needs roughly 20 times this much memory.
BLOCK_BYTES = Setting("spark.halfstar.textBlockBytes", 8 << 20)

_COUNTS = parcel_schema("keys", "counts", "places")
_TOTALS = parcel_schema("keys", "counts", "homes")
_ROW_OVERHEAD_BYTES = 16


class KeyOccurrences(NamedTuple):
    """Key occurrences in one block, each with its hash, weight and 32-bit position in the block."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray


class KeyTotals(NamedTuple):
    """Each key's cell, corpus-wide count and first occurrence, as the lowest (block, position)."""

    cells: np.ndarray
    counts: np.ndarray
    homes: np.ndarray


TotalsLookup = Callable[[np.ndarray], KeyTotals]


def with_key_totals(
    docs: DataFrame,
    extract_keys: Callable[[pa.Table], KeyOccurrences],
    process_block: Callable[[pa.Table, TotalsLookup], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Count keys across all ``docs``, then process each block with the global totals of its keys.

    Both callbacks receive the same blocks, sorted by ``doc_id``, which must be unique.
    ``process_block`` also receives a function that maps hashes to their `KeyTotals`, and returns a
    table matching ``schema``. The texts are shuffled only once.
    """
    spark = docs.sparkSession
    row_bytes = zeroifnull(octet_length("text")) + _ROW_OVERHEAD_BYTES
    n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    n_tasks = min(
        get_shuffle_partitions(spark), math.ceil(32 * n_bytes / BLOCK_BYTES.get(spark))
    )
    n_blocks = n_tasks * math.ceil(n_bytes / n_tasks / BLOCK_BYTES.get(spark))
    route = plan_route(spark, n_blocks, n_tasks)

    def count_block(block: pa.Table) -> pa.Table:
        return _count_block_keys(
            get_block_id(block), extract_keys(block.sort_by("doc_id")), n_blocks, route
        )

    def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
        return _aggregate_bucket(partial_counts, route)

    def apply_totals(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return process_block(
            block.sort_by("doc_id"),
            lambda keys: _lookup_totals(keys, duplicates, n_blocks),
        )

    block_docs = docs.withColumn(
        "block", pmod(xxhash64("doc_id"), n_blocks).cast("int")
    )
    counts = route.by_block(block_docs).applyInArrow(
        pickle_by_value(count_block), _COUNTS
    )
    totals = route.deliver(counts).applyInArrow(
        pickle_by_value(aggregate_bucket), _TOTALS
    )
    cogrouped = route.by_block(block_docs).cogroup(route.deliver(totals))
    return cogrouped.applyInArrow(
        pickle_by_value(apply_totals), from_arrow_schema(schema)
    )


def _hash_to_cells(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(n_blocks << 32)).view(np.int64)


def _count_block_keys(
    block_id: int, keys: KeyOccurrences, n_blocks: int, route: ShuffleRoute
) -> pa.Table:
    cells = _hash_to_cells(keys.hashes, n_blocks)
    order = np.argsort(cells)
    run_starts = np.flatnonzero(run_start_mask(cells[order]))
    cells = cells[order[run_starts]]
    fields = {
        "keys": cells.astype(np.uint32),
        "counts": np.add.reduceat(keys.counts[order], run_starts, dtype=np.uint32),
        "places": np.minimum.reduceat(keys.places[order], run_starts).astype(np.uint32),
    }
    return route.post(block_id, cells >> 32, fields)


def _aggregate_bucket(partial_counts: pa.Table, route: ShuffleRoute) -> pa.Table:
    keys, counts, positions = (
        unpack_binary(partial_counts[c], np.uint32)[0]
        for c in ("keys", "counts", "places")
    )
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate = ~(is_run_start & np.roll(is_run_start, -1)) | (counts[order] > 1)
    order = order[is_duplicate]
    is_run_start = is_run_start[is_duplicate]

    source_blocks = get_peer_ids(partial_counts)[order].astype(np.int64)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    fields = {
        "keys": keys[order],
        "counts": np.add.reduceat(counts[order], run_starts, dtype=np.int64)[run_ids],
        "homes": np.minimum.reduceat(
            source_blocks << 32 | positions[order], run_starts
        )[run_ids],
    }
    return route.post(get_block_id(partial_counts), source_blocks, fields)


def _lookup_totals(
    hashes: np.ndarray, duplicates: pa.Table, n_blocks: int
) -> KeyTotals:
    duplicate_cells = (
        get_peer_ids(duplicates).astype(np.int64) << 32
        | unpack_binary(duplicates["keys"], np.uint32)[0]
    )
    counts, first_locations = (
        unpack_binary(duplicates[name], np.int64)[0] for name in ("counts", "homes")
    )
    cells = _hash_to_cells(hashes, n_blocks)
    indices = pc.index_in(cells, pa.array(duplicate_cells)).fill_null(-1).to_numpy()
    return KeyTotals(
        cells, np.append(counts, 1)[indices], np.append(first_locations, -1)[indices]
    )
