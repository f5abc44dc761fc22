"""Data profiling for ratings: enrichment, row counts, missing values and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
)

from halfstar.operators.profile import count_defects, enrich, profile_enriched
from halfstar.operators.ranking import global_top_k
from halfstar.session import materialize_as_literal
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_catalogue, read_ratings, read_table

PREVIEW_ROWS = 6


def movie_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year from the end of its title."""
    return read_catalogue(spark, data_dir).select("movie_id", "title", "movie_year")


def enrich_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all ratings, including invalid ones, with the movie title, genres and release year."""
    enriched = enrich(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )
    return Output(spark, output).publish("enriched", {"ratings": enriched})["ratings"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, column types and missing values of the enriched ratings."""
    return profile_enriched(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six enriched ratings using a deterministic sort order."""
    sort_order = [
        asc_nulls_last(name) for name in ("user_id", "movie_id", "ts", "rating")
    ]
    first_rows = materialize_as_literal(
        global_top_k(read_table(spark, data_dir, "ratings"), sort_order, PREVIEW_ROWS)
    )
    movie_ids = [row.movie_id for row in first_rows.collect()]
    movies = read_catalogue(spark, data_dir).where(col("movie_id").isin(movie_ids))
    preview = first_rows.join(broadcast(movies), "movie_id", "left")
    return preview.select(*first_rows.columns, "title", "genres", "movie_year")


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the rating history that would distort a model."""
    return count_defects(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall counts, the rating range, and the global mean used to centre every model."""
    return read_ratings(spark, data_dir).agg(
        count("*").alias("n"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
