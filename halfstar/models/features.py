"""Ridge regression of the additive model's residuals on content, activity and genre preferences."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sign, when, zeroifnull

from halfstar.functions.catalogue import serialize_genres
from halfstar.functions.ratings import clamp_to_scale, number
from halfstar.models.content import estimate_from_content
from halfstar.models.effects import EffectModel
from halfstar.models.tastes import (
    genre_count,
    sum_genre_preferences,
    user_genre_preferences,
)
from halfstar.operators.joins import cluster_by, lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import release, stage

# The regression's inputs. ``content`` is the movie's estimate from genres and year, minus the mean.
# ``*_doubt`` is the shrinkage factor: 1 with no other ratings, approaching 0 as their count grows.
FEATURES = (
    "1D",
    "movie_effect",
    "movie_effect * movie_doubt",
    "user_effect",
    "user_effect * user_doubt",
    "ln(1 + movie_n)",
    "ln(1 + user_n)",
    "content",
    "content * movie_doubt",
    "liking",
    "liking / greatest(n_genres, 1)",
)

# L2 penalty on every coefficient. It keeps a fit on little data close to the additive model.
_RIDGE_PENALTY = 10.0


def predict_from_features(
    model: EffectModel, ratings: DataFrame, catalogue: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the ``baseline`` and corrected ``prediction`` for each distinct scorable pair.

    ``model`` is the movie-and-user model fitted on ``ratings``. Training features are computed
    leave-one-out, excluding each pair's own ratings, to avoid overfitting from target leakage.
    """
    if model.penalty <= 0 or model.years is not None:
        raise ValueError(
            "The features need a movie-and-user model with a positive penalty."
        )
    pair_aggs = count("*").alias("own_n"), avg("rating").alias("own_rating")
    pair_keys = ["user_id", "movie_id"]
    by_pair = cluster_by(ratings.select(*pair_keys, "rating"), pair_keys).groupBy(
        pair_keys
    )
    train_pairs, enriched_model = run_concurrently(
        ratings.sparkSession,
        lambda: stage(by_pair.agg(*pair_aggs), bulky=True),
        lambda: _with_content(model, catalogue),
    )
    preferences = _compute_genre_preferences(enriched_model, train_pairs)
    correction = _fit_ridge(
        _with_feature_inputs(enriched_model, preferences, train_pairs),
        target="own_rating - baseline",
    )
    release(train_pairs)

    scoring_pairs = pairs.selectExpr(
        "user_id", "movie_id", "0 AS own_n", "0D AS own_rating"
    ).distinct()
    prediction = clamp_to_scale(col("baseline") + correction).alias("prediction")
    return _with_feature_inputs(enriched_model, preferences, scoring_pairs).select(
        "user_id", "movie_id", "baseline", prediction
    )


def _with_content(model: EffectModel, catalogue: DataFrame) -> EffectModel:
    """Add ``content`` and the serialized ``genres`` to the model's movie table."""
    mu, n = number(model.summary.mu), col("n")
    means = model.movies.withColumn(
        "mean_rating", mu + col("effect") * (n + model.penalty) / n
    )
    movies = model.movies.join(
        estimate_from_content(means, catalogue), "movie_id", "left"
    ).select(
        *model.movies.columns,
        zeroifnull(col("estimate") - mu).alias("content"),
        serialize_genres().alias("genres"),
    )
    return replace(model, movies=stage(movies))


def _compute_genre_preferences(model: EffectModel, train_pairs: DataFrame) -> DataFrame:
    """Count and sum the residuals after movie effects, per user and genre.

    Each movie counts once per user, so repeat ratings do not inflate the preference for its genres.
    """
    joined = lookup(
        train_pairs, model.movies, "movie_id", max_rows=model.summary.n_movies
    )
    residual = col("own_rating") - number(model.summary.mu) - col("effect")
    return stage(user_genre_preferences(joined, residual, like=train_pairs), bulky=True)


def _with_feature_inputs(
    model: EffectModel, preferences: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add the input columns for `FEATURES`, excluding each pair's own ``own_n`` ratings."""
    mu = number(model.summary.mu)
    penalty = model.penalty
    own_n = col("own_n")
    movie_residual = when(own_n > 0, col("own_rating") - mu).otherwise(0.0)
    user_residual = when(own_n > 0, movie_residual - col("movie_effect")).otherwise(0.0)

    leave_one_out = {"own_for_user": user_residual}
    for side, residual in (("movie", movie_residual), ("user", user_residual)):
        n, effect = col(f"{side}_n"), col(f"{side}_effect")
        weight = n - own_n + penalty
        leave_one_out[f"{side}_n"] = n - own_n
        leave_one_out[f"{side}_effect"] = (
            effect * (n + penalty) - own_n * residual
        ) / weight
        leave_one_out[f"{side}_doubt"] = penalty / weight

    def score_genre(genre_stats: Column) -> Column:
        n = genre_stats["n"] - sign(own_n)
        return (genre_stats["total"] - col("own_for_user") - n * col("user_effect")) / (
            n + penalty
        )

    joined = lookup(
        model.predict_seen(pairs),
        preferences,
        "user_id",
        max_rows=model.n_users,
        like=pairs,
    )
    return joined.withColumns(leave_one_out).withColumns(
        {
            "liking": sum_genre_preferences(score_genre),
            "n_genres": genre_count(),
            "baseline": mu + col("movie_effect") + col("user_effect"),
        }
    )


def _fit_ridge(examples: DataFrame, target: str) -> Column:
    """Regress ``target`` on `FEATURES` in one aggregation and return the prediction expression."""
    inputs = examples.selectExpr(
        *(f"{expr} AS x{i}" for i, expr in enumerate((*FEATURES, target)))
    )
    upper = np.triu_indices(len(FEATURES) + 1)
    products = (f"zeroifnull(sum(x{i} * x{j})) AS x{i}_x{j}" for i, j in zip(*upper))
    sums = stage(inputs.selectExpr(*products), bulky=True).first()
    moments = np.zeros((len(FEATURES) + 1,) * 2)
    moments[upper] = moments.T[upper] = sums
    weights = np.linalg.solve(
        moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), moments[:-1, -1]
    )
    return sum(
        F.expr(expr) * weight for expr, weight in zip(FEATURES, weights.tolist())
    )
