"""Job outputs as versioned Parquet snapshots: ``<output>/<name>/v<number>[-<tag>]/<table>``.

A snapshot is committed by a marker file written after all of its tables, so readers never see a
partial write. A rerun supersedes a result by publishing the next version. Nothing is overwritten
or deleted. Only one job may write to a given name at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import new_scratch_path

Tables = Mapping[str, DataFrame]

_COMMIT_MARKER = "_PUBLISHED"
_SNAPSHOT_FOLDER_PATTERN = re.compile(r"v(?P<number>\d{8})(?:-(?P<tag>[\w.-]+))?")


@dataclass(frozen=True)
class Snapshot:
    """A set of tables published together. Use ``snapshot[name]`` to read one."""

    spark: SparkSession
    path: str
    number: int
    tag: str | None
    schemas: Mapping[str, StructType] = field(default_factory=dict, compare=False)

    def __getitem__(self, table: str) -> DataFrame:
        return read_from_snapshots([self], table)


def read_from_snapshots(snapshots: Iterable[Snapshot], table: str) -> DataFrame:
    """Read ``table`` from all the given snapshots in a single scan."""
    first, *others = snapshots
    reader = first.spark.read
    if table in first.schemas:
        reader = reader.schema(first.schemas[table])
    return reader.parquet(
        *(f"{snapshot.path}/{table}" for snapshot in (first, *others))
    )


class Output:
    """A job's output directory of versioned snapshots. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark)

    def publish(self, name: str, tables: Tables, tag: str | None = None) -> Snapshot:
        """Write and commit ``tables`` as the next snapshot of ``name``."""
        last_attempt = next(self._attempts(name), None)
        version = int(last_attempt["number"]) + 1 if last_attempt else 1
        dir_name = f"v{version:08d}" if tag is None else f"v{version:08d}-{tag}"
        if not _SNAPSHOT_FOLDER_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A tag may hold only letters, digits, '.', '_' and '-': {tag!r}"
            )
        path = f"{self.path}/{name}/{dir_name}"
        writes = [
            partial(df.write.parquet, f"{path}/{table}") for table, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        files.create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")
        schemas = {table: df.schema for table, df in tables.items()}
        return Snapshot(self.spark, path, version, tag, schemas)

    def publish_once(
        self, name: str, tag: str, build_tables: Callable[[], Tables]
    ) -> Snapshot:
        """Return the latest snapshot if it has ``tag``; otherwise build and publish a new one."""
        latest = self.latest(name)
        if latest is not None and latest.tag == tag:
            return latest
        return self.publish(name, build_tables(), tag)

    def snapshots(self, name: str) -> Iterator[Snapshot]:
        """Yield the committed snapshots of ``name``, newest first."""
        for attempt in self._attempts(name):
            path = f"{self.path}/{name}/{attempt.string}"
            if files.is_file(self.spark, f"{path}/{_COMMIT_MARKER}"):
                yield Snapshot(self.spark, path, int(attempt["number"]), attempt["tag"])

    def latest(self, name: str) -> Snapshot | None:
        return next(self.snapshots(name), None)

    def __getitem__(self, name: str) -> Snapshot:
        latest = self.latest(name)
        if latest is None:
            raise FileNotFoundError(
                f"Nothing has been published under {self.path}/{name}"
            )
        return latest

    def _attempts(self, name: str) -> Iterator[re.Match]:
        """Return a regex match for each snapshot directory, committed or not, newest first."""
        dir_names = reversed(files.list_names(self.spark, f"{self.path}/{name}"))
        return filter(None, map(_SNAPSHOT_FOLDER_PATTERN.fullmatch, dir_names))
