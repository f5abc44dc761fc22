"""Executor-side access to raw files in shared storage (file, hdfs, s3 or gs URIs)."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from halfstar.session import create_literal_df, get_shuffle_partitions
from halfstar.sources import files
from halfstar.sources.scratch import stage
from halfstar.workers import to_record_batch, map_batches

_LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("length", pa.int64()),
        ("modificationTime", pa.int64()),
    ]
)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark-style (not percent-encoded) location."""
    if not re.match(r"\w+:", location):
        return fs.LocalFileSystem(), os.path.abspath(location)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` for a file or all files under a directory.

    Listing runs on the executors, one directory level at a time. Unlike Spark's readers, it
    includes empty files and files whose names start with '_' or '.'.
    """
    pending_dirs = create_literal_df(
        spark, [(files.qualify_path(spark, path),)], "path STRING"
    )
    listings = []
    while n_dirs := pending_dirs.count():
        repartitioned = pending_dirs.repartition(
            min(n_dirs, get_shuffle_partitions(spark))
        )
        listings.append(stage(map_batches(repartitioned, _entries, _LISTING_SCHEMA)))
        pending_dirs = listings[-1].where("is_folder").select("path")
    return reduce(DataFrame.union, listings).where("NOT is_folder").drop("is_folder")


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location in batch["path"].to_pylist():
            filesystem, path = resolve_file_system(location)
            if (file_info := filesystem.get_file_info(path)).is_file:
                entries = {location: file_info}
            else:
                children = filesystem.get_file_info(fs.FileSelector(path))
                entries = {f"{location}/{entry.base_name}": entry for entry in children}
            rows = [
                (
                    entry_path,
                    entry.type == fs.FileType.Directory,
                    entry.size,
                    entry.mtime_ns,
                )
                for entry_path, entry in entries.items()
            ]
            yield to_record_batch(rows, _LISTING_SCHEMA)
