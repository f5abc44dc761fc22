"""Source Parquet tables, each stored as a file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.catalogue import extract_release_year
from halfstar.functions.ratings import is_valid_rating
from halfstar.session import STREAM_BATCH_BYTES
from halfstar.sources import files

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
_RATING_FIELDS = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"

SCHEMAS = {
    "ratings": _RATING_FIELDS,
    "probe_ratings": _RATING_FIELDS,
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_feed": f"event_id BIGINT, {_RATING_FIELDS}, logged_at TIMESTAMP_NTZ",
    "score_requests": (
        "request_id BIGINT, user_id BIGINT, movie_id BIGINT, requested_at TIMESTAMP_NTZ"
    ),
    "movie_edits": (
        "edit_id BIGINT, movie_id BIGINT, edit_kind STRING, title STRING, genres STRING, "
        "edited_at TIMESTAMP_NTZ"
    ),
    "rating_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "movie_lines": "line_id BIGINT, line_text STRING",
    "rating_archives": "archive_id BIGINT, file_name STRING, zip_bytes BINARY",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def is_table_path(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw text or zip files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without filtering."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating history, dropping missing and out-of-range ratings. Duplicates are kept."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout set used for model evaluation, dropping invalid ratings."""
    return read_table(spark, data_dir, "probe_ratings").where(is_valid_rating())


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating feed as a batch, dropping invalid ratings and duplicate events."""
    return (
        read_table(spark, data_dir, "rating_feed").where(is_valid_rating()).distinct()
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalogue, adding the release year extracted from each title."""
    return read_table(spark, data_dir, "movies").withColumn(
        "movie_year", extract_release_year()
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a streaming file source."""
    path = table_path(data_dir, table)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so pass a single file as a glob.
        path = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES.get(spark)).parquet(
        path
    )
