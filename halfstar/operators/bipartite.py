"""Repeated per-user and per-movie aggregation of ratings without a shuffle per aggregation.

Users and movies are hashed into *blocks*, and their tables are staged partitioned by block. The
ratings are shuffled once into *tiles*, one per (user block, movie block) pair. To aggregate a
block, a task scans its tiles and reads the opposite axis's table one block at a time. Hot keys
go into a dedicated final block, whose tiles are split across several tasks to mitigate skew.

Each block scans the opposite table once, which is only efficient when the tiles are dense. For
sparse tiles, each aggregation falls back to a join and shuffle, keeping the cost linear at scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_type

from halfstar.operators.bundles import (
    Batches,
    shuffle_bundles,
    coalesce_batches,
    limit_batches_by_rows,
    serialize_bundle,
    split_by,
    deserialize_bundles,
)
from halfstar.operators.joins import RepeatedLookup, hot_key_predicate
from halfstar.session import BLOCK_ROWS, run_concurrently, get_shuffle_partitions
from halfstar.sources.scratch import release, stage, get_staged_path
from halfstar.sources.storage import resolve_file_system
from halfstar.workers import map_batches

# Maps each table from `stage_blocks` to the columns to read.
ColumnsByTable = Mapping[DataFrame, Sequence[str]]

_OPPOSITE_KEY = {"user_id": "movie_id", "movie_id": "user_id"}
_TILES_SCHEMA = pa.schema(
    {"user_block": pa.int32(), "movie_block": pa.int32(), "bundle": pa.binary()}
)
_PARTIAL_SUMS_SCHEMA = pa.schema({"sums": pa.binary()})

# Approximate memory footprint of one key's sums, measured in rows.
_ROWS_PER_KEY = 4
# Add blocks for parallelism only while each tile holds at least this fraction of BLOCK_ROWS.
_MIN_TILE_FRACTION = 1 / 32
# Above this many table rows read per rating, a join is cheaper than tiling.
_MOST_READS_PER_RATING = 16


class Axis(NamedTuple):
    """Users or movies partitioned into ``n_blocks`` regular blocks, plus one for any hot keys."""

    table: DataFrame
    n_keys: int
    block: Column
    n_blocks: int
    has_hot: bool


class SumSpec(NamedTuple):
    """The terms to sum per key, with the output column ``names`` and data type (``kind``).

    ``terms(get_rating_column, get_own_column)`` yields one array per sum, or None for a count.
    Both arguments map a column name to an array with one value per rating: the first reads from
    the ratings or the opposite axis, the second from the grouping key's own tables.
    ``finish`` optionally converts the final sums (one row per term) into one row per output name.
    """

    terms: Callable
    names: Sequence[str]
    finish: Callable | None = None
    kind: pa.DataType = pa.float64()


def stage_blocks(rows: DataFrame) -> DataFrame:
    """Stage a table with one row per axis key, partitioned by the axis's ``block`` column."""
    return stage(rows, bulky=True, by=["block"])


def stage_axes(
    ratings: DataFrame, n_ratings: int, **axis_tables: tuple[DataFrame, int]
) -> dict[str, Axis]:
    """Partition the user and movie tables into blocks and stage them.

    Pass ``user_id`` and ``movie_id`` as (table, row count) pairs. Each table must have one row
    per id in ``ratings``. Null ids are dropped.
    """
    spark = ratings.sparkSession
    block_rows = BLOCK_ROWS.get(spark)
    parallelism = min(
        _n_cores(ratings), int(math.sqrt(n_ratings / block_rows / _MIN_TILE_FRACTION))
    )

    def stage_axis(key: str) -> Axis:
        table, n_keys = axis_tables[key]
        n_blocks = max(1, parallelism, math.ceil(n_keys * _ROWS_PER_KEY / block_rows))
        block = pmod(F.hash(_as_id(key)), lit(n_blocks))
        is_hot = hot_key_predicate(ratings, [key])
        if is_hot is not None:
            block = when(is_hot, n_blocks).otherwise(block)
        rows = table.dropna(subset=key).withColumns({key: _as_id(key), "block": block})
        rows = rows.repartitionById(n_blocks + 1, "block").sortWithinPartitions(
            "block", key
        )
        return Axis(stage_blocks(rows), n_keys, block, n_blocks, is_hot is not None)

    return dict(
        zip(
            _OPPOSITE_KEY,
            run_concurrently(
                spark, lambda: stage_axis("user_id"), lambda: stage_axis("movie_id")
            ),
        )
    )


class Links(AbstractContextManager):
    """User-movie edges prepared for repeated `add_up` calls. Use as a context manager."""

    def __init__(
        self, rows: DataFrame, axes: Mapping[str, Axis], n_ratings: int
    ) -> None:
        """``n_ratings`` is the rating count that was used to size the axes."""
        self._rows = rows.dropna(subset=list(_OPPOSITE_KEY))
        self._axes = axes
        self._n_shares = _n_cores(rows)
        self._held = ExitStack()
        n_reads = (
            sum(
                axes[key].n_blocks * axes[other_key].n_keys
                for key, other_key in _OPPOSITE_KEY.items()
            )
            / 2
        )
        self._tiles = (
            self._stage_tiles()
            if n_reads <= _MOST_READS_PER_RATING * n_ratings
            else None
        )
        self._lookups = {
            key: self._held.enter_context(RepeatedLookup(self._rows, key, axis.n_keys))
            for key, axis in axes.items()
        }

    def __exit__(self, *_: object) -> None:
        self._held.close()

    def add_up(
        self,
        key: str,
        spec: SumSpec,
        other_columns: ColumnsByTable,
        own_columns: ColumnsByTable | None = None,
        only: str = "",
    ) -> DataFrame:
        """Aggregate edges by ``key``, returning its ``own_columns``, ``spec`` sums and ``block``.

        ``other_columns`` are read from the opposite axis. ``only`` optionally names a boolean
        column to filter on; keys with no matching rows get sums of 0.
        """
        axis = self._axes[key]
        own_columns = own_columns or {axis.table: []}
        column_types = {
            name: to_arrow_type(t.schema[name].dataType)
            for t in own_columns
            for name in own_columns[t]
        }
        column_types |= dict.fromkeys(spec.names, spec.kind)
        step = _AggregationStep(
            key=key,
            own=[
                (get_staged_path(table), names) for table, names in own_columns.items()
            ],
            others=[
                (get_staged_path(table), names)
                for table, names in other_columns.items()
            ],
            tiles=self._tiles,
            n_blocks={name: side.n_blocks for name, side in self._axes.items()},
            n_shares=self._n_shares,
            sums=spec,
            only=only,
            schema=pa.schema({key: pa.int64(), **column_types, "block": pa.int32()}),
        )
        joined = None if self._tiles else self._joined(key, other_columns)

        def map_tasks(
            func: Callable, first_task: int, n_tasks: int, schema: pa.Schema
        ) -> DataFrame:
            if joined is None:
                tasks = self._rows.sparkSession.range(
                    first_task, first_task + n_tasks, 1, n_tasks
                )
                return map_batches(tasks.toDF("task"), func, schema, step=step)
            tasks = joined.where(
                col("task").between(first_task, first_task + n_tasks - 1)
            )
            return map_batches(
                tasks.repartitionById(n_tasks, "task"), func, schema, step=step
            )

        regular_sums = map_tasks(
            _aggregate_regular_blocks, 0, axis.n_blocks, step.schema
        )
        if not axis.has_hot:
            return regular_sums
        # A single partition is safe: there is one row per shard and a bounded number of hot keys.
        partial_sums = map_tasks(
            _compute_hot_partial_sums,
            axis.n_blocks,
            self._n_shares,
            _PARTIAL_SUMS_SCHEMA,
        ).repartition(1)
        return regular_sums.union(
            map_batches(partial_sums, _merge_hot_partial_sums, step.schema, step=step)
        )

    def _task(self, key: str, n_shards: int) -> Column:
        """Return each row's task id: its block number, plus a salt for hot keys."""
        axis = self._axes[key]
        salt_hash = F.hash(spark_partition_id(), _OPPOSITE_KEY[key])
        salt = pmod(salt_hash, lit(n_shards))
        return axis.block + when(axis.block == axis.n_blocks, salt).otherwise(0)

    def _stage_tiles(self) -> str:
        users = self._axes["user_id"]
        movies = self._axes["movie_id"]
        rows = self._rows.withColumn("movie_block", movies.block)
        n_shards = max(self._n_shares, users.n_blocks)
        n_tasks = users.n_blocks + users.has_hot * n_shards
        tiles = map_batches(
            shuffle_bundles(rows, self._task("user_id", n_shards), n_tasks),
            _split_into_tiles,
            _TILES_SCHEMA,
            paths={
                key: get_staged_path(axis.table) for key, axis in self._axes.items()
            },
            hot_block=users.n_blocks,
            n_rows=BLOCK_ROWS.get(rows.sparkSession),
        )
        with limit_batches_by_rows(rows.sparkSession):
            tiles = stage(tiles, bulky=True, by=["user_block", "movie_block"])
        self._held.callback(release, tiles)
        return get_staged_path(tiles)

    def _joined(self, key: str, other_columns: ColumnsByTable) -> DataFrame:
        rows, other_key = self._rows, _OPPOSITE_KEY[key]
        if tables := [
            table.select(other_key, *names) for table, names in other_columns.items()
        ]:
            rows = self._lookups[other_key](
                reduce(lambda left, right: left.join(right, other_key), tables)
            )
        return rows.withColumn("task", self._task(key, self._n_shares))


def _as_id(key: str) -> Column:
    return col(key).cast("long")


def _n_cores(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


class _AggregationStep(NamedTuple):
    """Task parameters for one `Links.add_up` call. Tables are referenced by path."""

    key: str
    own: list
    others: list
    tiles: str | None
    n_blocks: dict[str, int]
    n_shares: int
    sums: SumSpec
    only: str
    schema: pa.Schema


def _aggregate_regular_blocks(batches: Batches, step: _AggregationStep) -> Batches:
    for block, own_columns, sums in _task_sums(batches, step):
        yield from _build_result_batches(step, block, own_columns, sums)


def _compute_hot_partial_sums(batches: Batches, step: _AggregationStep) -> Batches:
    for *_, sums in _task_sums(batches, step):
        yield pa.record_batch([[sums.tobytes()]], schema=_PARTIAL_SUMS_SCHEMA)


def _merge_hot_partial_sums(batches: Batches, step: _AggregationStep) -> Batches:
    partial_sums = (
        np.frombuffer(payload.as_py()) for batch in batches for payload in batch["sums"]
    )
    if (first := next(partial_sums, None)) is not None:
        own_columns = _read_block(step.own, step.key, block := step.n_blocks[step.key])
        yield from _build_result_batches(
            step,
            block,
            own_columns,
            sum(partial_sums, first).reshape(-1, len(own_columns[step.key])),
        )


def _build_result_batches(
    step: _AggregationStep, block: int, own_columns: dict, sums: np.ndarray
) -> Batches:
    for start in range(0, sums.shape[1], batch_size := 4096):
        batch_sums = sums[:, start : start + batch_size]
        columns = [
            column[start : start + batch_size] for column in own_columns.values()
        ]
        columns += list(
            step.sums.finish(batch_sums) if step.sums.finish else batch_sums
        )
        columns += [np.full(batch_sums.shape[1], block, np.int32)]
        yield pa.record_batch(columns, names=step.schema.names).cast(step.schema)


def _task_sums(
    batches: Batches, step: _AggregationStep
) -> Iterator[tuple[int, dict, np.ndarray]]:
    """Yield each task's id, its block's columns, and an array of sums with one row per term."""
    n_terms = len(list(step.sums.terms(lambda _: np.empty(0), lambda _: np.empty(0))))
    for task_id, task_batches in groupby(
        batches, lambda batch: batch["task"][0].as_py()
    ):
        own_columns = _read_block(
            step.own, step.key, min(task_id, step.n_blocks[step.key])
        )
        if not own_columns:
            continue
        ids = own_columns[step.key]
        joined_batches = (
            _placed(_filter_by_flag(rows, step.only), step.key, ids)
            for rows in task_batches
        )
        rating_batches = (
            _read_tile_rows(step, task_id) if step.tiles else joined_batches
        )
        sums = np.zeros((n_terms, len(ids)))
        for rows in coalesce_batches(rating_batches, len(ids) / 2):
            indices = rows[step.key].to_numpy().astype(np.intp)
            columns = {
                name: np.asarray(rows[name], np.float64) for name in rows.schema.names
            }
            terms = step.sums.terms(
                columns.get, lambda name: own_columns[name][indices].astype(np.float64)
            )
            for total, term in zip(sums, terms):
                total += np.bincount(indices, term, len(ids))
        yield task_id, own_columns, sums


def _read_tile_rows(step: _AggregationStep, task_id: int) -> Batches:
    """Yield the rows of a task's tiles, enriched with columns from the opposite axis."""
    other_key = _OPPOSITE_KEY[step.key]
    block = min(task_id, step.n_blocks[step.key])
    for other_block in range(step.n_blocks[other_key] + 1):
        block_ids = {step.key: block, other_key: other_block}
        files = _list_data_files(
            step.tiles,
            f"user_block={block_ids['user_id']}/movie_block={block_ids['movie_id']}",
        )
        if block == step.n_blocks[step.key]:
            files = files[(task_id + other_block) % step.n_shares :: step.n_shares]
        columns = _read_block(step.others, other_key, other_block) if files else {}
        columns.pop(other_key, None)
        for file in _open_parquet_files(step.tiles, files):
            for rows in deserialize_bundles(
                file.iter_batches(1, columns=["bundle"], use_threads=False)
            ):
                rows = _filter_by_flag(rows, step.only)
                indices = rows[other_key].to_numpy().astype(np.intp)
                rows = rows.drop_columns(other_key)
                for name, values in columns.items():
                    rows = rows.append_column(name, pa.array(values[indices]))
                yield rows


def _split_into_tiles(
    batches: Batches, paths: Mapping[str, str], hot_block: int, n_rows: int
) -> Batches:
    """Split a user block's rows into tiles, replacing ids with block-local indices."""

    def encode_ids(rows: pa.RecordBatch, key: str, block: int) -> pa.RecordBatch:
        rows = rows.take(np.argsort(rows[key].to_numpy()))
        return _placed(rows, key, _read_block([(paths[key], [])], key, block)[key])

    for chunk in coalesce_batches(deserialize_bundles(batches), n_rows):
        user_block = min(chunk["route"][0].as_py(), hot_block)
        chunk = encode_ids(chunk.drop_columns("route"), "user_id", user_block)
        for movie_block, rows in split_by(chunk, "movie_block"):
            tile = serialize_bundle(
                encode_ids(rows.drop_columns("movie_block"), "movie_id", movie_block)
            )
            yield pa.record_batch(
                [[user_block], [movie_block], [tile]], schema=_TILES_SCHEMA
            )


def _filter_by_flag(rows: pa.RecordBatch, only: str) -> pa.RecordBatch:
    return rows.drop_columns(only).filter(rows[only]) if only else rows


def _placed(rows: pa.RecordBatch, key: str, sorted_ids: np.ndarray) -> pa.RecordBatch:
    indices = np.searchsorted(sorted_ids, rows[key].to_numpy()).astype(np.int32)
    return rows.drop_columns(key).append_column(key, pa.array(indices))


def _read_block(
    tables: Sequence[tuple[str, Sequence[str]]], key: str, block: int
) -> dict:
    """Read a block's ``key`` and requested columns, sorted by key. Return {} if it is empty."""
    columns = {}
    for path, names in tables:
        files = _open_parquet_files(path, _list_data_files(path, f"block={block}"))
        if parts := [file.read([key, *names], use_threads=False) for file in files]:
            rows = pa.concat_tables(parts)
            ids = rows[key].to_numpy()
            if (ids[1:] < ids[:-1]).any():
                rows = rows.take(np.argsort(ids))
            columns |= {name: rows[name].to_numpy() for name in (key, *names)}
    return columns


def _list_data_files(table_path: str, partition_dir: str) -> list[str]:
    """List the Parquet files in a staged table's partition. Empty partitions have no directory."""
    filesystem, path = resolve_file_system(table_path)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        raise FileNotFoundError(
            f"This executor cannot reach the checkpoint folder: {table_path}"
        )
    entries = filesystem.get_file_info(
        fs.FileSelector(f"{path}/{partition_dir}", allow_not_found=True)
    )
    return sorted(entry.path for entry in entries if entry.extension == "parquet")


def _open_parquet_files(
    table_path: str, files: Sequence[str]
) -> Iterator[pq.ParquetFile]:
    filesystem, _ = resolve_file_system(table_path)
    for path in files:
        with filesystem.open_input_file(path) as source:
            yield pq.ParquetFile(source)
