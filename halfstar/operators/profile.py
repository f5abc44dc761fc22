"""Rating enrichment, column profiling and data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnan,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from halfstar.functions.ratings import is_valid_rating
from halfstar.operators.aggregates import aggregate_rows, sums
from halfstar.operators.joins import lookup


def enrich(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join the catalogue's columns to the ratings; they are null for unmatched movies."""
    catalogue_cols = catalogue.drop("movie_id").columns
    return lookup(ratings, catalogue, "movie_id").select(
        *ratings.columns, *catalogue_cols
    )


def profile_columns(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row per column with its data type and its count of nulls and NaNs.

    ``weight`` names a column holding the number of rows that each input row represents.
    """
    row_weight = lit(1) if weight is None else col(weight)
    column_stats = [
        {
            "column_name": lit(field.name),
            "data_type": lit(field.dataType.simpleString()),
            "n_rows": zeroifnull(F.sum(row_weight)),
            "n_missing": zeroifnull(F.sum(when(_is_missing(rows, field), row_weight))),
        }
        for field in rows.schema
        if field.name != weight
    ]
    return aggregate_rows(rows, column_stats).withColumn(
        "any_missing", col("n_missing") > 0
    )


def profile_enriched(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Profile the output of `enrich`, joining only one row per movie and missing-value pattern."""
    non_key_fields = [field for field in ratings.schema if field.name != "movie_id"]
    patterns = ratings.groupBy(
        "movie_id", *(_is_missing(ratings, field) for field in non_key_fields)
    ).agg(
        count("*").alias("n"),
        *(F.max(field.name).alias(field.name) for field in non_key_fields),
    )
    enriched = patterns.join(catalogue, "movie_id", "left")
    columns = [*ratings.columns, *catalogue.drop("movie_id").columns]
    return profile_columns(enriched.select(*columns, "n"), weight="n")


def count_defects(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per ``defect`` type, with the count and ``share`` of affected ratings.

    Counts are rolled up from distinct rows to user-movie pairs to movies before the catalogue join.
    """
    is_missing = _is_missing(ratings, ratings.schema["rating"])
    row_defects = {
        "missing_rating": is_missing,
        "off_scale_rating": ~is_missing & ~is_valid_rating(),
        "missing_ts": isnull("ts"),
    }
    distinct = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(
        count("*").alias("n")
    )
    pairs = distinct.groupBy("user_id", "movie_id").agg(
        *sums("n"),
        *_defect_count_exprs(row_defects),
        _duplicate_count().alias("repeated_row"),
    )
    count_cols = ["n", *row_defects, "repeated_row"]
    movies = pairs.groupBy("movie_id").agg(
        *sums(*count_cols), _duplicate_count().alias("repeated_pair")
    )

    year_flags = catalogue.select("movie_id", isnull("movie_year").alias("lacks_year"))
    movie_defects = {
        "unlisted_movie": isnull("lacks_year"),
        "no_year": col("lacks_year"),
    }
    totals = movies.join(year_flags, "movie_id", "left").agg(
        *sums(*count_cols, "repeated_pair"), *_defect_count_exprs(movie_defects)
    )
    defects = totals.unpivot("n", None, "defect", "n_rows")
    return defects.select("defect", "n_rows", try_divide("n_rows", "n").alias("share"))


def _is_missing(rows: DataFrame, field: StructField) -> Column:
    value = rows[field.name]
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return value.isNull() | isnan(value) if is_float else value.isNull()


def _defect_count_exprs(defects: dict[str, Column]) -> list[Column]:
    n = col("n")
    return [
        zeroifnull(F.sum(when(cond, n))).alias(name) for name, cond in defects.items()
    ]


def _duplicate_count() -> Column:
    return F.sum(col("n") - 1)
