"""Tuning curves: holdout RMSE as a function of the regularization penalty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.sweep import (
    Sweep,
    select_best_penalties,
    mark_best,
    separate_penalty_surface,
    sweep_effects,
    sweep_movies,
)
from halfstar.models.validation import cross_validate
from halfstar.sources.tables import read_catalogue, read_probe, read_ratings

# Grid values for tuning the movie and user penalties separately: 0, 1, ..., 10.
SEPARATE_PENALTIES = tuple(map(float, range(11)))


def tune_movie_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning curve for the model with movie effects only."""
    sweep = sweep_movies(read_ratings(spark, data_dir), read_probe(spark, data_dir))
    return mark_best(sweep.curve({"rmse": sweep.prediction("movie")}))


def tune_movie_user_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie-and-user model's tuning curves, with and without range adjustment."""
    sweep = sweep_effects(read_ratings(spark, data_dir), read_probe(spark, data_dir))
    return _build_raw_and_adjusted_curves(sweep, "user")


def tune_full_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie, user and year model's tuning curves, with and without range adjustment."""
    return _build_raw_and_adjusted_curves(_run_full_sweep(spark, data_dir), "year")


def best_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best penalty for each of the five regularized models from a single sweep."""
    sweep = _run_full_sweep(spark, data_dir)
    models = sweep.regularized_models()
    return select_best_penalties(sweep.curve(models), list(models))


def tune_separate_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over separate penalties for movie and user effects."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    sweep = sweep_effects(ratings, probe, penalties=SEPARATE_PENALTIES)
    rmse_grid = separate_penalty_surface(sweep, SEPARATE_PENALTIES)
    return mark_best(rmse_grid, ["movie_penalty", "user_penalty"])


def kfold_penalty_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty with five-fold cross-validation instead of a single holdout set."""
    return mark_best(cross_validate(read_ratings(spark, data_dir)))


def _run_full_sweep(spark: SparkSession, data_dir: str) -> Sweep:
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return sweep_effects(ratings, probe, read_catalogue(spark, data_dir))


def _build_raw_and_adjusted_curves(sweep: Sweep, last_effect: str) -> DataFrame:
    prediction = sweep.prediction(last_effect)
    return sweep.curve(
        {"rmse": prediction, "rmse_adjusted": sweep.summary.adjust(prediction)}
    )
