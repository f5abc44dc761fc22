"""Parse headerless text lines: ``user_id::movie_id::rating::ts`` and ``movie_id::title::genres``.

These files have no quoting or escaping, so they are split with expressions rather than read as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    trim,
    when,
)

from halfstar.functions.catalogue import extract_release_year
from halfstar.operators.merge import newest_rows
from halfstar.sources.tables import SCHEMAS, is_table_path

DELIMITER = "::"

# Field patterns, excluding surrounding spaces. Eighteen digits always fit in a BIGINT.
_ID_PATTERN = "[0-9]{1,18}+"
_DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
_VALID_RATING_PATTERN = r"0*(?:[0-4](?:\.[0-9]++)?|5(?:\.0++)?)"
_TIMESTAMP_PATTERN = f"(?:{_ID_PATTERN}|NA)?"


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Read rating lines and their source positions from a Parquet table or text files."""
    return _read_lines(spark, path, "rating_lines")


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue lines and their source positions from a Parquet table or text files."""
    return _read_lines(spark, path, "movie_lines")


def parse_ratings(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse valid lines into typed rating columns, preceded by ``passthrough_cols``."""
    # Valid lines contain colons only in delimiters, and a single-character split avoids a regex.
    tokens = split("line_text", ":")
    return lines.where(_is_valid_rating_line()).select(
        *passthrough_cols,
        get(tokens, 0).try_cast("long").alias("user_id"),
        get(tokens, 2).try_cast("long").alias("movie_id"),
        get(tokens, 4).try_cast("double").alias("rating"),
        get(tokens, 6).try_cast("long").alias("ts"),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines `parse_ratings` rejects, with the first failed check as ``reason``."""
    fields = split("line_text", DELIMITER)
    reason = (
        when(coalesce(trim("line_text"), lit("")) == "", "blank")
        .when(size(fields) != 4, "field_count")
        .when(~_matches_field_patterns(get(fields, 0), _ID_PATTERN), "user_id")
        .when(~_matches_field_patterns(get(fields, 1), _ID_PATTERN), "movie_id")
        .when(~_matches_field_patterns(get(fields, 2), _DECIMAL_PATTERN), "rating")
        .when(
            ~_matches_field_patterns(get(fields, 2), _VALID_RATING_PATTERN),
            "rating_range",
        )
        .otherwise("ts")
    )
    return lines.where(~_is_valid_rating_line()).withColumn("reason", reason)


def parse_movies(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split each line on its first two delimiters; any others remain in ``genres``.

    A missing title or genres field becomes an empty string, and a non-numeric id becomes null.
    """
    fields = split(coalesce("line_text", lit("")), DELIMITER, 3)
    movie_id = get(fields, 0)
    return lines.select(
        *passthrough_cols,
        when(
            _matches_field_patterns(movie_id, _ID_PATTERN), movie_id.try_cast("long")
        ).alias("movie_id"),
        coalesce(get(fields, 1), lit("")).alias("title"),
        coalesce(get(fields, 2), lit("")).alias("genres"),
    )


def catalogue_from_lines(lines: DataFrame) -> DataFrame:
    """Return each movie's latest entry, by source position columns, with its release year."""
    order_cols = lines.drop("line_text").columns
    entries = parse_movies(lines, *order_cols).where("movie_id IS NOT NULL")
    latest = newest_rows(entries, ["movie_id"], order_cols)
    return latest.select(
        "movie_id", "title", "genres", extract_release_year().alias("movie_year")
    )


def _read_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``line_text``, preceded by the source position columns that define line order.

    For text files these are ``file_path``, ``block_start`` (the byte offset of the input split)
    and ``serial`` (a sequence number that increments by one per line within that split).
    """
    if is_table_path(path):
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    lines = spark.read.schema("line_text STRING").text(path, recursiveFileLookup=True)
    return lines.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        "line_text",
    )


def _is_valid_rating_line() -> Column:
    line = col("line_text")
    return line.isNotNull() & _matches_field_patterns(
        line, _ID_PATTERN, _ID_PATTERN, _VALID_RATING_PATTERN, _TIMESTAMP_PATTERN
    )


def _matches_field_patterns(text: Column, *patterns: str) -> Column:
    return text.rlike(
        r"\A" + DELIMITER.join(f" *+{pattern} *+" for pattern in patterns) + r"\z"
    )
