"""Helpers for running NumPy and Arrow code in Spark tasks when built-in expressions fall short."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.session import choose_partition_count

_BATCH_BYTES = 8 << 20


def pickle_by_value(function: Callable) -> Callable:
    """Enable pickling ``function`` by value, so executors do not need this library installed.

    Any library objects it references are pickled too. A referenced module is pickled in full, so it
    must not contain locks.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function


def group_round_robin(
    rows: DataFrame, group_id: Column, n_groups: int, n_rows: int = 0
) -> GroupedData:
    """Group by a numeric id, partitioning round-robin because hashing few keys causes skew.

    If ``n_rows`` is given, use enough partitions for each task to sort about one block of rows.
    """
    n_partitions = min(n_groups, choose_partition_count(rows.sparkSession, n_rows))
    keyed_rows = rows.withColumns(
        {"_task": (group_id % n_partitions).cast("int"), "_group": group_id}
    )
    return keyed_rows.repartitionById(n_partitions, "_task").groupBy("_task", "_group")


def map_batches(
    rows: DataFrame, function: Callable, schema: pa.Schema, **arguments
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It must yield batches of ``schema``."""
    return rows.mapInArrow(
        partial(pickle_by_value(function), **arguments), from_arrow_schema(schema)
    )


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows of Python values to an Arrow record batch."""
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing when the estimated size reaches ``_BATCH_BYTES``."""
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += sum(
            len(value) if isinstance(value, (str, bytes)) else 32 for value in row
        )
        if estimated_bytes >= _BATCH_BYTES:
            yield to_record_batch(buffer, schema)
            buffer, estimated_bytes = [], 0
    yield to_record_batch(buffer, schema)
