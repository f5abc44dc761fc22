"""Modelling datasets and feature screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.history import with_point_in_time_features
from halfstar.models.selection import Design
from halfstar.operators.cores import MIN_DEGREE, dense_core
from halfstar.operators.screening import screen_variables
from halfstar.operators.splits import holdout_split
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import temporary_tables
from halfstar.sources.tables import read_catalogue, read_ratings


def variable_screening(
    spark: SparkSession, data_dir: str, *, design: Design = Design()
) -> DataFrame:
    """Report explained variance and unmatched validation row counts per candidate feature."""
    holdout = holdout_split(read_ratings(spark, data_dir), design.draws[0])
    return screen_variables(*holdout, read_catalogue(spark, data_dir))


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each rating with point-in-time features for its movie, user and release year."""
    with temporary_tables():
        features = with_point_in_time_features(
            read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
        )
        return Output(spark, output).publish("point_in_time", {"features": features})[
            "features"
        ]


def dense_core_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_partners: int = MIN_DEGREE,
) -> DataFrame:
    """Write the ratings in the k-core of the user-movie graph, where k is ``min_partners``."""
    with temporary_tables():
        core = dense_core(read_ratings(spark, data_dir), min_partners)
        return Output(spark, output).publish("dense_core", {"ratings": core})["ratings"]
