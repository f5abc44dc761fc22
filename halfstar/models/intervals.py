"""Prediction intervals calibrated on held-out errors (split conformal prediction)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    least,
    length,
    lit,
    when,
    zeroifnull,
)

from halfstar.functions.ratings import MAX_RATING, MIN_RATING, activity_bucket
from halfstar.models.effects import EffectModel
from halfstar.operators.quantiles import order_statistics

COVERAGE = Fraction(9, 10)

_SCALE_RANGE = MAX_RATING - MIN_RATING
_N_BANDS = 64


def predict_with_intervals(
    model: EffectModel,
    df: DataFrame,
    held_out: DataFrame,
    coverage: Fraction = COVERAGE,
) -> DataFrame:
    """Add ``band``, ``prediction``, ``margin``, ``lo`` and ``hi`` to every row.

    Errors are larger for users or movies with few ratings, so each support band has its own margin:
    the ``coverage`` quantile of its held-out absolute errors. If a band has too few held-out
    ratings to calibrate, its intervals span the whole rating scale.
    """
    errors = model.predict_with_fallback(held_out).where(col("prediction").isNotNull())
    errors = errors.select(
        _support_band(), F.abs(col("rating") - col("prediction")), lit(1)
    )

    def conformal_ranks(_: int, n: int) -> list[int]:
        rank = math.ceil(coverage * (n + 1))
        return [rank] if rank <= n else []

    _, quantiles = order_statistics(
        errors.toDF("group", "value", "weight"), conformal_ranks, (0.0, _SCALE_RANGE)
    )
    margin_by_band = {band_id: span.low for (band_id, _), span in quantiles.items()}
    margins = lit(
        [margin_by_band.get(band_id, _SCALE_RANGE) for band_id in range(_N_BANDS)]
    )

    prediction = col("prediction")
    margin = get(margins, _support_band())
    return model.predict_with_fallback(df).select(
        *df.columns,
        activity_bucket(_support()).alias("band"),
        prediction,
        margin.alias("margin"),
        greatest(lit(MIN_RATING), prediction - margin).alias("lo"),
        least(lit(MAX_RATING), prediction + margin).alias("hi"),
    )


def _support() -> Column:
    return least(zeroifnull("user_n"), zeroifnull("movie_n"))


def _support_band() -> Column:
    return when(_support() > 0, length(F.bin(_support()))).otherwise(0)
