"""Content-based estimation of a movie's mean rating from its genres and release year.

The estimate is the global mean plus one effect per categorical feature (the ``traits`` column):
each genre name and the release decade. Effects are stored in a DataFrame, so the number of
features is not limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lit,
    size,
    sort_array,
    try_divide,
)

from halfstar.functions.catalogue import parse_genres
from halfstar.functions.ratings import MAX_RATING, MIN_RATING, clamp_to_scale
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.operators.aggregates import sums
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import restage, stage

# Regularization strength, equivalent to the weight of this many frequently rated movies.
_RIDGE_PENALTY = 20.0
_NUM_ITERATIONS = 5
# The iteration converges for any step size below 2.
_STEP_SIZE = 1.5


def estimate_from_content(movie_means: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add an ``estimate`` column to the catalogue using ridge regression on genres and decade.

    Args:
        movie_means: a materialized table with ``n`` and ``mean_rating`` per rated ``movie_id``.
            Movies are weighted by the reliability of their mean. The weight saturates so that a
            few very popular movies do not dominate the fit.
    """
    # Genre names never contain '|', so a decade feature cannot collide with a genre.
    decade = concat_ws("|", lit("|decade"), floor(col("movie_year") / 10))
    features = sort_array(array_append(coalesce(parse_genres(), array()), decade))
    movie_features = catalogue.withColumn("traits", features)

    weight = col("n") / (col("n") + DEFAULT_PENALTY)
    weighted_means = movie_means.withColumns(
        {"weight": weight, "total": weight * col("mean_rating")}
    )
    feature_groups = movie_features.join(weighted_means, "movie_id", "left").groupBy(
        "traits"
    )
    feature_groups = stage(
        feature_groups.agg(*sums("weight", "total"), lit(0.0).alias("fitted"))
    )
    mean = feature_groups.agg(try_divide(F.sum("total"), F.sum("weight"))).first()[0]
    if mean is None:
        return catalogue.withColumn("estimate", lit((MIN_RATING + MAX_RATING) / 2))

    estimate = clamp_to_scale(mean + col("fitted")).alias("estimate")
    estimates = _fit_feature_effects(feature_groups, mean).select("traits", estimate)
    return lookup(movie_features, estimates, "traits").select(
        *catalogue.columns, "estimate"
    )


def _fit_feature_effects(feature_groups: DataFrame, mean: float) -> DataFrame:
    """Fit the feature effects and set ``fitted`` to their sum for each ``traits`` combination.

    Each iteration updates all effects simultaneously, so updates are scaled down by the number of
    features that share a group's residual.
    """
    weight = col("weight")
    feature = explode("traits").alias("trait")
    effects = feature_groups.select(feature, lit(0.0).alias("effect")).limit(0)
    for _ in range(_NUM_ITERATIONS):
        error = (col("total") - weight * (mean + col("fitted"))).alias("error")
        gradients = feature_groups.select(
            feature, error, (weight * size("traits")).alias("inertia")
        )
        gradients = gradients.unionByName(effects, allowMissingColumns=True).groupBy(
            "trait"
        )
        step = (col("error") - _RIDGE_PENALTY * col("effect")) / (
            col("inertia") + _RIDGE_PENALTY
        )
        updated_effect = (col("effect") + _STEP_SIZE * step).alias("effect")
        gradients = gradients.agg(*sums("error", "inertia", "effect"))
        effects = restage(gradients.select("trait", updated_effect), effects)

        contributions = lookup(feature_groups.select("*", feature), effects, "trait")
        fitted = contributions.groupBy("traits", "weight", "total").agg(
            F.sum("effect").alias("fitted")
        )
        feature_groups = restage(fitted, feature_groups)
    return feature_groups
