"""Shared streaming sources and helpers for running a query over all available input."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from halfstar.functions.ratings import is_valid_rating
from halfstar.session import run_concurrently, create_literal_df, settings
from halfstar.sources.outputs import Output, read_from_snapshots
from halfstar.sources.scratch import temporary_tables
from halfstar.sources.tables import stream_table

# State retains every id to catch late duplicates, so default to RocksDB, which spills to disk.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


class MicroBatch(NamedTuple):
    """A cached micro-batch of ``n`` rows. Its ``tag`` is stable across replays."""

    rows: DataFrame
    n: int
    tag: str


def stream_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed events that have a valid rating, including duplicates."""
    return stream_table(spark, data_dir, "rating_feed").where(is_valid_rating())


def stream_deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `stream_valid_events` by ``event_id``.

    There is no watermark, because an event or its duplicate may arrive arbitrarily late. The state
    stores only the ids and is partitioned by them.
    """
    return stream_valid_events(spark, data_dir).dropDuplicates(["event_id"])


def append_to_files(output: Output, **streams: DataFrame) -> list[DataFrame]:
    """Append each stream to a Parquet file sink of the same name and return the sinks' contents."""

    def append_to_sink(name: str, stream: DataFrame) -> DataFrame:
        path = f"{output.path}/{name}"
        _process_available_input(
            stream.writeStream.format("parquet").option("path", path), output, name
        )
        return output.spark.read.schema(stream.schema).parquet(path)

    return run_concurrently(
        output.spark, *(partial(append_to_sink, *item) for item in streams.items())
    )


def for_each_batch(
    stream: DataFrame, output: Output, name: str, handler: Callable[[MicroBatch], None]
) -> None:
    """Pass the new and updated rows of each micro-batch to ``handler``.

    The handler must publish under ``name`` and be idempotent, as batches can be replayed. If no
    input has ever arrived, it is called with an empty batch so that its tables exist.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates the whole batch, committing its state even if a replay is then skipped.
        try:
            with temporary_tables():
                handler(
                    MicroBatch(
                        batch_df, batch_df.persist().count(), f"batch-{batch_id}"
                    )
                )
        finally:
            batch_df.unpersist()

    _process_available_input(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        name,
    )
    if output.latest(name) is None:
        handler(
            MicroBatch(
                create_literal_df(output.spark, [], stream.schema.toDDL()), 0, "empty"
            )
        )


def append_once(
    output: Output, name: str, tag: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Append a batch to the log ``name`` unless it is already there, and return its rows."""
    return output.publish_once(name, tag, lambda: {"rows": build_df()})["rows"]


def read_log(output: Output, name: str) -> DataFrame:
    """Read all rows that `append_once` has written to the log ``name``."""
    return read_from_snapshots(output.snapshots(name), "rows")


def _process_available_input(
    writer: DataStreamWriter, output: Output, name: str
) -> None:
    """Process all available input, checkpointing progress and state under ``output``."""
    checkpoint = f"{output.path}/checkpoints/{name}"
    with _query_start_lock:
        state_conf = {
            key: output.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_OPTIONS.items()
        }
        # A query copies the session's settings when it starts.
        with settings(output.spark, state_conf):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            )
    try:
        query.awaitTermination()
    finally:
        query.stop()
