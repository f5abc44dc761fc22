"""Exact box-plot statistics for a small number of arbitrarily large groups."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, when

from halfstar.functions.ratings import MAX_RATING, MIN_RATING
from halfstar.operators.quantiles import quantiles
from halfstar.session import create_literal_df
from halfstar.sources.scratch import stage

# A rating is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


class BoxPlots(NamedTuple):
    """``boxes`` holds each group's quartiles, whiskers and outlier count.

    ``outliers`` holds each group's outlier ``rating`` values with their ``side`` and count ``n``.
    """

    boxes: DataFrame
    outliers: DataFrame


def box_plots(ratings: DataFrame, weight: str | None = None) -> BoxPlots:
    """Compute box-plot statistics of ``rating`` for each integer ``group``.

    Whiskers extend to the most extreme non-outlier ratings, but never end inside the box.
    ``weight`` optionally names a column with the number of ratings each row represents.
    """
    frequencies = ratings.groupBy("group", col("rating").alias("value"))
    frequencies = stage(frequencies.agg(F.sum(weight or lit(1)).alias("weight")))
    quartiles = quantiles(frequencies, (0.25, 0.5, 0.75), (MIN_RATING, MAX_RATING))
    quartiles_df = create_literal_df(
        ratings.sparkSession,
        [(group, *result.values) for group, result in quartiles.items()],
        "group INT, q1 DOUBLE, median DOUBLE, q3 DOUBLE",
    )

    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    outlier_margin = IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - outlier_margin, q3 + outlier_margin)
    with_quartiles = frequencies.join(broadcast(quartiles_df), "group")
    box_stats = with_quartiles.groupBy(*quartiles_df.columns).agg(
        least(q1, F.min(when(is_inlier, value))).alias("whisker_lo"),
        greatest(q3, F.max(when(is_inlier, value))).alias("whisker_hi"),
        F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("n_outliers"),
    )
    side_expr = "if(value < q1, 'low', 'high') AS side"
    return BoxPlots(
        box_stats.select(
            "group", "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_outliers"
        ),
        with_quartiles.where(~is_inlier).selectExpr(
            "group", "value AS rating", side_expr, "weight AS n"
        ),
    )
