"""Ingestion jobs for delimited text files and zip archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import archives, lines
from halfstar.sources.outputs import Output
from halfstar.sources.tables import table_path


def load_rating_files(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Write valid rating lines under ``path`` to a typed table and quarantine invalid lines."""
    raw_lines = lines.read_rating_text(spark, path)
    tables = {
        "ratings": lines.parse_ratings(raw_lines),
        "quarantined_lines": lines.get_rejected_lines(raw_lines),
    }
    return Output(spark, output).publish("loaded_lines", tables)["ratings"]


def load_movie_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse each catalogue line under ``path`` into ``movie_id``, ``title`` and ``genres``."""
    return lines.parse_movies(lines.read_movie_text(spark, path))


def load_archive_files(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Ingest ratings from the archives under ``path``, quarantining invalid archives and lines."""
    unpacked = archives.unpack(archives.read_archives(spark, path))
    tables = {
        "ratings": lines.parse_ratings(unpacked.rating_lines),
        "quarantined_lines": lines.get_rejected_lines(unpacked.rating_lines),
        "quarantined_archives": unpacked.unreadable,
    }
    return Output(spark, output).publish("loaded_archives", tables)["ratings"]


def read_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw rating lines into a typed table, quarantining invalid lines."""
    return load_rating_files(spark, table_path(data_dir, "rating_lines"), output)


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalogue line into exactly three fields without dropping any lines."""
    return load_movie_files(spark, table_path(data_dir, "movie_lines"))


def read_archive_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load ratings from all input archives, quarantining invalid archives and lines."""
    return load_archive_files(spark, table_path(data_dir, "rating_archives"), output)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rating lines with their rejection reasons so they can be fixed upstream."""
    return lines.get_rejected_lines(
        lines.read_rating_text(spark, table_path(data_dir, "rating_lines"))
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archive for corruption, missing members and duplicate delivery before loading."""
    return archives.audit(
        archives.read_archives(spark, table_path(data_dir, "rating_archives"))
    )
