"""Shuffle narrow rows as compressed Arrow batches (*bundles*), for steps that already use NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from halfstar.session import BLOCK_ROWS, shared_settings, choose_partition_count
from halfstar.workers import map_batches

Batches = Iterable[pa.RecordBatch]

_BUNDLES_SCHEMA = pa.schema({"route": pa.int32(), "bundle": pa.binary()})


def limit_batches_by_rows(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits the session's Arrow batches by rows instead of bytes.

    Spark otherwise checks the byte size after every row, which costs more than sending a narrow row.
    """
    return shared_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}
    )


def shuffle_bundles(
    df: DataFrame,
    partition_id: Column,
    n_partitions: int,
    combine: Callable | None = None,
) -> DataFrame:
    """Shuffle rows to their ``partition_id`` as bundles, to be read with `deserialize_bundles`.

    ``combine`` is an optional map-side combiner. It must preserve the ``route`` column.
    """
    routed = df.withColumn("route", partition_id.cast("int"))
    block_rows = BLOCK_ROWS.get(df.sparkSession)
    bundles = map_batches(
        routed, _build_bundles, _BUNDLES_SCHEMA, n_rows=block_rows / 2, combine=combine
    )
    return bundles.repartitionById(n_partitions, "route")


def shuffle_bundles_by_key(
    df: DataFrame, key: str, n_rows: int, combine: Callable | None = None
) -> DataFrame:
    """Hash-partition ``n_rows`` rows by ``key`` as bundles, with about one block per partition."""
    n_partitions = choose_partition_count(df.sparkSession, n_rows)
    return shuffle_bundles(
        df, pmod(xxhash64(key), lit(n_partitions)), n_partitions, combine
    )


def serialize_bundle(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_threads": False}
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_bundles(batches: Batches) -> Batches:
    """Yield the record batches serialized in the ``bundle`` column."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for bundle in batch["bundle"]:
            yield from pa.ipc.open_stream(bundle.as_py(), options=options)


def coalesce_batches(batches: Batches, n_rows: float = math.inf) -> Batches:
    """Merge batches until they reach ``n_rows`` (all into one by default), skipping empty output."""
    pending, n_pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending_rows += batch.num_rows
        if n_pending_rows >= max(n_rows, 1):
            chunk = _concat_batches(pending)
            pending = []
            n_pending_rows = 0
            yield chunk
    if n_pending_rows:
        chunk, pending = _concat_batches(pending), []
        yield chunk


def split_by(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (value, rows) groups for a column of small non-negative integers, keeping row order."""
    values = batch[column].to_numpy()
    counts = np.bincount(values)
    order = np.argsort(values.astype(np.min_scalar_type(len(counts))), kind="stable")
    for value, indices in enumerate(np.split(order, counts.cumsum()[:-1])):
        if len(indices):
            yield value, batch.take(indices)


def _concat_batches(batches: Batches) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return batch


def _build_bundles(
    batches: Batches, n_rows: float, combine: Callable | None
) -> Batches:
    for batch in coalesce_batches(batches, n_rows):
        for partition_id, partition_rows in split_by(
            combine(batch) if combine else batch, "route"
        ):
            yield pa.record_batch(
                [[partition_id], [serialize_bundle(partition_rows)]],
                schema=_BUNDLES_SCHEMA,
            )
