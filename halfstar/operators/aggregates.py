"""Aggregation helpers shared by multiple reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, struct, zeroifnull


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the rating count ``n`` and sum ``total`` per key. Both are additive across groups."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and replacing a null sum with 0."""
    return [zeroifnull(F.sum(name)).alias(name) for name in columns]


def aggregate_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per name-to-aggregate mapping in a single pass, even if ``df`` is empty."""
    structs = [
        struct(*(agg.alias(name) for name, agg in spec.items())) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("results")).select(inline("results"))
