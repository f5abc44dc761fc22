"""Approximate aggregates that trade a bounded error for small, mergeable state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from halfstar.operators.joins import lookup

# Minimum share of all ratings for a movie to be a heavy hitter.
HEAVY_HITTER_SHARE = 0.004

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in an estimated count is under 0.03% of all ratings.
_TRACKED_MOVIES = 10_000


def raters_by_release_period(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and ``approx_users`` per ``grain``: 'year', 'decade' and 'all'.

    HyperLogLog sketches are built once per release year and merged for the coarser grains.
    """
    years = catalogue.selectExpr("movie_id", "BIGINT(movie_year) AS year")
    sketches = (
        lookup(ratings, years, "movie_id")
        .groupBy("year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", _HLL_PRECISION).alias("users"),
        )
    )
    grains = "stack(3, 'year', year, 'decade', year - year % 10, 'all', NULL) AS (grain, group_id)"
    approx_users = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.selectExpr(grains, "n", "users")
        .groupBy("grain", "group_id")
        .agg(F.sum("n").alias("n"), approx_users.alias("approx_users"))
    )


def percentile_curves(groups: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of the groups' ``mean_rating`` and ``n``, per ``dimension``."""
    probabilities = lit([pct / 100 for pct in range(1, 100)])
    curves = groups.groupBy("dimension").agg(
        percentile_approx("mean_rating", probabilities, _PERCENTILE_ACCURACY).alias(
            "means"
        ),
        percentile_approx("n", probabilities, _PERCENTILE_ACCURACY).alias("counts"),
    )
    return curves.select("*", posexplode("means")).selectExpr(
        "dimension",
        "pos + 1 AS pct",
        "col AS approx_mean",
        "counts[pos] AS approx_count",
    )


def find_heavy_hitter_movies(
    ratings: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return movies whose estimated count ``approx_n`` is at least ``min_share`` of all ratings."""
    # At most 1 / min_share movies can qualify. Request twice as many to allow for estimation error.
    top_k_expr = (
        f"approx_top_k(movie_id, {math.ceil(2 / min_share)}, {_TRACKED_MOVIES}) AS most"
    )
    estimates = ratings.selectExpr("count(*) AS n", top_k_expr).select(
        "n", inline("most")
    )
    heavy_hitters = estimates.where(col("count") >= min_share * col("n"))
    return heavy_hitters.selectExpr("item AS movie_id", "count AS approx_n")
