"""Intermediate tables staged in the cluster's shared checkpoint directory.

A staged table truncates lineage, survives executor loss and supports column pruning on read.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.session import shared_settings
from halfstar.sources import files

# These two settings have no per-write option. Setting them session-wide is safe for other jobs.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Concurrent writers let a task write a few partitions without sorting by the partition columns.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_OBSERVATION_SECONDS = 30

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")
_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    with _lock:
        scratch_root = _get_scratch_root(spark)
        run_key = (spark.sparkContext.applicationId, scratch_root)
        if run_key not in _run_folders:
            run_dir = f"{scratch_root}/halfstar-{uuid.uuid4().hex}"
            files.create_temporary_folder(spark, run_dir)
            _run_folders[run_key] = run_dir
    return f"{_run_folders[run_key]}/{uuid.uuid4().hex}"


def stage(rows: DataFrame, *, bulky: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table and return a DataFrame that reads it.

    Set ``bulky`` for steps that move roughly as much data as the full input. It enables zstd
    compression and cleans up shuffle files as soon as the table is written.
    ``by`` lists low-cardinality partition columns, enabling partition pruning on later reads.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with shared_settings(
        spark,
        (_SHUFFLE_CLEANUP_OPTIONS if bulky else {})
        | (_CONCURRENT_WRITER_OPTIONS if by else {}),
    ):
        rows.write.partitionBy(*by).parquet(path, compression="zstd" if bulky else None)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    _temporary_tables.get([]).append(staged_df)
    return staged_df


def stage_observed(
    rows: DataFrame,
    aggregates: Sequence[Column],
    *,
    bulky: bool = False,
    by: Sequence[str] = (),
    without: Sequence[str] = (),
) -> tuple[DataFrame, list]:
    """Run `stage` on ``rows``, collecting small aggregates as observed metrics during the write.

    Metrics arrive in a listener event. If a busy driver drops it, a second scan recomputes them.
    Spark evaluates observed expressions without codegen, so precompute expensive ones as columns;
    columns listed in ``without`` are dropped before the write.
    """
    if not aggregates:
        return stage(rows.drop(*without), bulky=bulky, by=by), []
    metrics = [aggregate.alias(f"_{i}") for i, aggregate in enumerate(aggregates)]
    observed_df = rows.observe(observation := Observation(), *metrics)
    staged_df = stage(observed_df.drop(*without), bulky=bulky, by=by)
    values = []
    listener = threading.Thread(
        target=lambda: values.extend(observation.get.values()), daemon=True
    )
    listener.start()
    listener.join(_OBSERVATION_SECONDS)
    return staged_df, list(
        values or (rows if without else staged_df).agg(*metrics).first()
    )


def get_staged_path(staged_df: DataFrame) -> str:
    """Return the fully qualified path that tasks can use to read a staged table's files."""
    return files.qualify_path(staged_df.sparkSession, _staged_paths[staged_df])


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `stage`. Other DataFrames are ignored."""
    for df in tables:
        if path := _staged_paths.pop(df, None):
            fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


def restage(rows: DataFrame, *superseded: DataFrame) -> DataFrame:
    """Stage ``rows``, then release the ``superseded`` tables, which must have no other readers."""
    staged_df = stage(rows)
    release(*superseded)
    return staged_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables staged inside a ``with`` block and release them on exit."""
    token = _temporary_tables.set(tables := [])
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        release(*tables)


def stage_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_df`` and release any intermediate tables it staged."""
    with temporary_tables():
        staged_df = stage(build_df())
        _temporary_tables.get().remove(staged_df)
    _temporary_tables.get([]).append(staged_df)
    return staged_df
