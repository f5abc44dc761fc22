"""Binary files that tasks write and read in shared storage.

Each task attempt writes uniquely named files and returns their names. Spark keeps the output of
only one attempt per task, so the resulting manifest lists exactly the committed files. Partial
files left by a lost executor never appear in the manifest and are never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.storage import resolve_file_system

_MANIFEST = "manifest"


def create_task_file(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a unique file for the current task attempt and return its name and output stream."""
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    fs, path = resolve_file_system(directory)
    fs.create_dir(path)
    return name, fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = resolve_file_system(directory)
    return fs.open_input_file(f"{path}/{name}")


def write_manifest(manifest: DataFrame, directory: str) -> None:
    """Run the tasks that write to ``directory`` and commit their manifest. Fails if one exists."""
    manifest.write.parquet(f"{directory}/{_MANIFEST}")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{_MANIFEST}")
