"""Evaluate whether adding effects to the additive model reduces held-out error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    ifnull,
    lit,
    sqrt,
    zeroifnull,
)

from halfstar.functions.catalogue import serialize_genres
from halfstar.functions.dates import period_number
from halfstar.functions.ratings import number, rmse
from halfstar.models.effects import EffectModel, join_years
from halfstar.models.tastes import (
    genre_count,
    sum_genre_preferences,
    user_genre_preferences,
)
from halfstar.operators.aggregates import aggregate_rows
from halfstar.operators.joins import lookup, salted_join
from halfstar.sources.scratch import stage

# Period lengths for time effects: a week, a month and a year.
PERIOD_DAYS = (7, 30, 365)

# Sentinel period for ratings without a timestamp, larger than any real period number.
_UNDATED_PERIOD = 2**62


def evaluate_genre_preferences(
    model: EffectModel, train: DataFrame, test: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compare test RMSE with and without the user's mean preference for the movie's genres."""
    genres = catalogue.select("movie_id", serialize_genres().alias("genres"))
    model = replace(model, movies=stage(model.movies.join(genres, "movie_id", "left")))
    # The user effect is constant across a user's ratings, so subtract it after aggregation.
    joined = lookup(
        train, model.movies, "movie_id", "inner", max_rows=model.summary.n_movies
    )
    residual = col("rating") - number(model.summary.mu) - col("effect")
    if model.years is not None:
        joined = join_years(
            joined, model.years.selectExpr("movie_year", "effect AS year_effect")
        )
        residual -= col("year_effect")

    def compute_preference(stats: Column) -> Column:
        return (stats["total"] - stats["n"] * col("user_effect")) / (
            stats["n"] + model.penalty
        )

    test_residuals = model.residuals(test).select(
        "user_id", "genres", "user_effect", "residual"
    )
    preferences = user_genre_preferences(joined, residual, like=train)
    scored = salted_join(test_residuals, preferences, ["user_id"], "left", like=test)
    scored = scored.withColumn(
        "liking",
        sum_genre_preferences(compute_preference) / greatest(genre_count(), lit(1)),
    )

    errors = {"base": col("residual"), "genre": col("residual") - col("liking")}
    metrics = [
        {"model": lit(name), "n": count("*"), "rmse": sqrt(avg(error * error))}
        for name, error in errors.items()
    ]
    return aggregate_rows(scored, metrics)


def evaluate_time_effects(
    model: EffectModel,
    train: DataFrame,
    test: DataFrame,
    period_days: Sequence[int] = PERIOD_DAYS,
) -> DataFrame:
    """Compare test RMSE with and without a per-period effect for each length in ``period_days``."""
    periods = {
        f"period_{days}": ifnull(period_number(days), lit(_UNDATED_PERIOD))
        for days in period_days
    }
    residuals = model.residuals(train).withColumns(periods)
    residuals = residuals.unpivot("residual", list(periods), "length", "period")
    effects = stage(model.next_effect(residuals, ["length", "period"]))
    n_periods = effects.count()

    test = test.withColumns(periods)
    scored = model.predict_seen(test)
    for name in periods:
        period_effects = effects.where(col("length") == name)
        lookup_df = period_effects.selectExpr(
            f"period AS {name}", f"effect AS {name}_effect"
        )
        scored = lookup(scored, lookup_df, name, max_rows=n_periods, like=test)
    metrics = [
        {
            "period_days": lit(days),
            "n": count("*"),
            "rmse_base": rmse("raw_prediction"),
            "rmse_time": rmse(
                col("raw_prediction") + zeroifnull(f"period_{days}_effect")
            ),
        }
        for days in period_days
    ]
    return aggregate_rows(scored, metrics)
