"""SparkSession setup, library configuration and session utilities."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Setting(NamedTuple):
    """An integer session setting. Settings affect execution only, never results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum table size for a broadcast join, in uncompressed bytes.
BROADCAST_BYTES = Setting("spark.halfstar.broadcastBytes", 64 << 20)
# Skew threshold: keys with at least this many rows are spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.halfstar.hotKeyRows", 100_000)
# Approximate number of rows held in memory by one NumPy operation, sort or aggregation.
BLOCK_ROWS = Setting("spark.halfstar.blockRows", 2_000_000)
# Minimum estimated input size at which a split partitions its staged rows for partition pruning.
ZONE_FOLDER_BYTES = Setting("spark.halfstar.zoneFolderBytes", 64 << 20)
# Approximate input size per streaming micro-batch.
STREAM_BATCH_BYTES = Setting("spark.halfstar.streamBatchBytes", 8 << 30)

# Options that are fixed at session startup.
_STARTUP_OPTIONS = {
    # Recording a Python call site for every Column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same stages many times, so cache generated classes to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
_DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Rating rows are narrow enough that 1 MiB of Parquet justifies its own task.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}

# Per shared setting: the number of active contexts, and the ExitStack that restores its value.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_restore_stacks: dict[tuple[SparkSession, str], ExitStack] = {}
_lock = threading.Lock()


def build_session(
    cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on ``cores`` local threads if given, otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName("halfstar").config(map=_STARTUP_OPTIONS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    spark = builder.config(map=dict(options or {})).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_OPTIONS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shared_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Apply `settings` with thread-safe reference counting, restoring each on its last exit."""
    with _lock:
        for key, value in values.items():
            _ref_counts[spark, key] += 1
            if _ref_counts[spark, key] == 1:
                _restore_stacks[spark, key] = ExitStack()
                _restore_stacks[spark, key].enter_context(settings(spark, {key: value}))
    try:
        yield
    finally:
        with _lock:
            for key in values:
                _ref_counts[spark, key] -= 1
                if _ref_counts[spark, key] == 0:
                    del _ref_counts[spark, key]
                    _restore_stacks.pop((spark, key)).close()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, raised if needed to target `BLOCK_ROWS` rows each."""
    return max(get_shuffle_partitions(spark), -(-n_rows // BLOCK_ROWS.get(spark)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is not an upper bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def materialize_as_literal(df: DataFrame) -> DataFrame:
    """Collect ``df`` into a literal DataFrame. Its size must have a small, fixed bound."""
    return create_literal_df(df.sparkSession, df.collect(), df.schema.toDDL())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]
