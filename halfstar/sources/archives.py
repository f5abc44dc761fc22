"""Read zipped exports with ``ratings.dat`` and ``movies.dat`` at the root or in a subdirectory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    when,
)

from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_place
from halfstar.session import get_shuffle_partitions
from halfstar.sources import files, unzip
from halfstar.sources.scratch import stage, stage_observed
from halfstar.sources.storage import list_files
from halfstar.sources.tables import SCHEMAS, is_table_path
from halfstar.workers import map_batches

# Numbers in paths are zero-padded to this width for natural sorting.
_SORT_PAD_WIDTH = 30


class UnpackResult(NamedTuple):
    """Lines extracted from readable archives, plus unreadable archives with a failure ``reason``.

    Lines have ``archive_id``, ``file_name``, ``block_no``, ``line_no`` and ``line_text``. Within
    an archive, sorting by ``block_no`` and ``line_no`` restores the original order.
    """

    rating_lines: DataFrame
    movie_lines: DataFrame
    unreadable: DataFrame


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives from a Parquet table (as ``zip_bytes``) or a directory (as ``location``).

    A table supplies its own ``archive_id`` values. In a directory, every file is treated as an
    archive regardless of name or size, and ids follow the natural sort order of the paths, so
    ``export-10.zip`` counts as a later export than ``export-9.zip``.
    """
    if is_table_path(path):
        archives = spark.read.schema(SCHEMAS["rating_archives"]).parquet(path)
        return archives.withColumn("location", lit(None).cast("string"))
    listing = list_files(spark, path).withColumn(
        "sort_key", _natural_sort_key(col("path"))
    )
    numbered_archives = with_place(listing, ["sort_key", "path"]).select(
        col("place").alias("archive_id"),
        substring_index("path", "/", -1).alias("file_name"),
        lit(None).cast("binary").alias("zip_bytes"),
        col("path").alias("location"),
    )
    return numbered_archives.repartition(get_shuffle_partitions(spark), "archive_id")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short digest of file metadata to detect changes to the archives under ``path``."""
    if is_table_path(path):
        return files.fingerprint(spark, path)
    return files.listing_digest(list_files(spark, path))


def unpack(archives: DataFrame) -> UnpackResult:
    """Extract all archives once. A corrupt archive yields no lines and never fails the job.

    Members of an archive file are decompressed by separate tasks; an archive stored in a table
    row is decompressed without shuffling it. Each member is emitted as blocks of lines that are
    repartitioned evenly, so even a single very large member is parsed across the whole cluster.
    """
    blocks = map_batches(
        _split_into_shards(archives), unzip.unpack_blocks, unzip.BLOCK_SCHEMA
    )
    blocks = blocks.repartition("archive_id", "block_no")
    blocks, (n_errors,) = stage_observed(blocks, [count_if(isnull("member"))])
    errors = blocks.where("member IS NULL")
    if n_errors:
        corrupt_ids = errors.select("archive_id")
        blocks = lookup(
            blocks, corrupt_ids, "archive_id", "left_anti", max_rows=n_errors
        )

    def explode_lines(member: str) -> DataFrame:
        line_cols = posexplode(split("text", r"\n")).alias("line_no", "line_text")
        member_blocks = blocks.where(col("member") == member)
        return member_blocks.select("archive_id", "file_name", "block_no", line_cols)

    unreadable = errors.groupBy("archive_id", "file_name").agg(
        F.min("text").alias("reason")
    )
    return UnpackResult(
        explode_lines(unzip.RATINGS_MEMBER),
        explode_lines(unzip.MOVIES_MEMBER),
        unreadable,
    )


def audit(archives: DataFrame) -> DataFrame:
    """Return each archive's ``status``, line counts and, for duplicates, the ``copy_of`` id."""
    stats = stage(map_batches(archives, unzip.count_lines, unzip.COUNT_SCHEMA))
    originals = stats.groupBy("digest").agg(F.min("archive_id").alias("original"))
    copy_of = when(col("original") < col("archive_id"), col("original"))
    return lookup(stats, originals, "digest").select(
        "archive_id",
        "status",
        "n_rating_lines",
        "n_movie_lines",
        copy_of.alias("copy_of"),
    )


def _split_into_shards(archives: DataFrame) -> DataFrame:
    """Return one row per shard of each archive's members, with the shard index in ``share``."""
    n_tasks = get_shuffle_partitions(archives.sparkSession)
    inline_archives = archives.where("location IS NULL").selectExpr(
        "*", "0 AS share", "1 AS n_shares"
    )
    file_archives = archives.where("location IS NOT NULL")
    shards = map_batches(
        file_archives, unzip.share_out, unzip.SHARD_SCHEMA, n_tasks=n_tasks
    )
    repartitioned = shards.repartitionById(
        n_tasks, pmod(F.hash("archive_id"), n_tasks) + col("share")
    )
    return inline_archives.unionByName(repartitioned, allowMissingColumns=True)


def _natural_sort_key(path: Column) -> Column:
    padded = regexp_replace(path, "[0-9]+", "0" * _SORT_PAD_WIDTH + "$0")
    return regexp_replace(padded, f"0*([0-9]{{{_SORT_PAD_WIDTH},}})", "$1")
