"""Probe set evaluation and error analysis for models trained on the rating history."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from halfstar.functions.ratings import (
    MAX_RATING,
    MIN_RATING,
    activity_bucket,
    number,
    rmse,
)
from halfstar.models.effects import DEFAULT_PENALTY, fit_effects
from halfstar.models.extensions import evaluate_genre_preferences, evaluate_time_effects
from halfstar.models.sweep import sweep_effects, sweep_movies
from halfstar.models.validation import backtest
from halfstar.operators.aggregates import aggregate_rows
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_catalogue,
    read_probe,
    read_ratings,
)

NO_PENALTY = 0.0
COMPARED_PENALTIES = (NO_PENALTY, DEFAULT_PENALTY)


def unregularized_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for the four unregularized models, from the global mean to all three effects."""
    model = fit_effects(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir), NO_PENALTY
    )
    mu = number(model.summary.mu)
    predictions = {
        "mean": mu,
        "movie": mu + col("movie_effect"),
        "movie_user": mu + col("movie_effect") + col("user_effect"),
        "movie_user_year": col("raw_prediction"),
    }
    scores = [
        {"model": lit(name), "n": count("*"), "rmse": rmse(prediction)}
        for name, prediction in predictions.items()
    ]
    return aggregate_rows(model.predict_seen(read_probe(spark, data_dir)), scores)


def regularized_movie_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out RMSE of the movie effects model with and without regularization."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    sweep = sweep_movies(ratings, probe, COMPARED_PENALTIES)
    return sweep.rows.agg(
        count("*").alias("n"),
        rmse(sweep.prediction("movie", DEFAULT_PENALTY)).alias("rmse"),
        rmse(sweep.prediction("movie", NO_PENALTY)).alias("rmse_plain"),
    )


def probe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized model's raw and range-adjusted predictions for scorable probe rows."""
    model = fit_effects(read_ratings(spark, data_dir), read_catalogue(spark, data_dir))
    scored = model.predict_seen(read_probe(spark, data_dir))
    return scored.select(*RATING_COLUMNS, "raw_prediction", "prediction")


def range_adjustment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range predictions and compare RMSE before and after range adjustment."""
    raw = col("raw_prediction")
    side = (
        when(raw > MAX_RATING, "above")
        .when(raw < MIN_RATING, "below")
        .otherwise("inside")
    )
    return (
        probe_predictions(spark, data_dir)
        .groupBy(side.alias("range_side"))
        .agg(
            count("*").alias("n"),
            avg(raw).alias("mean_raw"),
            rmse(raw).alias("rmse_raw"),
            rmse("prediction").alias("rmse_adjusted"),
        )
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star prediction buckets."""
    bucket = floor(col("prediction") * 2 + 0.5) / 2
    return (
        probe_predictions(spark, data_dir)
        .groupBy(bucket.alias("stars"))
        .agg(
            count("*").alias("n"),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            rmse("prediction").alias("rmse"),
        )
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization by user or movie rating count, including zero."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    sweep = sweep_effects(
        ratings, probe, penalties=COMPARED_PENALTIES, keep_unseen=True
    )
    unpivot_expr = "stack(2, 'user', user_n, 'movie', movie_n) AS (dimension, support)"
    return (
        sweep.rows.selectExpr("*", unpivot_expr)
        .groupBy("dimension", activity_bucket(col("support")).alias("band"))
        .agg(
            count("*").alias("n"),
            rmse(sweep.prediction("user", NO_PENALTY)).alias("rmse_plain"),
            rmse(sweep.prediction("user", DEFAULT_PENALTY)).alias("rmse_shrunk"),
        )
    )


def model_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard error of paired squared-error gains between successive models."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    sweep = sweep_effects(
        ratings, probe, read_catalogue(spark, data_dir), COMPARED_PENALTIES
    )
    regularized = sweep.prediction("year", DEFAULT_PENALTY)
    predictions = [
        col("mu"),
        *(
            sweep.prediction(last_effect, NO_PENALTY)
            for last_effect in ("movie", "user", "year")
        ),
        regularized,
        sweep.summary.adjust(regularized),
    ]
    squared_errors = [(prediction - col("rating")) ** 2 for prediction in predictions]
    gains = [
        {
            "step": lit(step),
            "n": count("*"),
            "mean_gain": avg(before - after),
            "std_error": try_divide(stddev_samp(before - after), sqrt(count("*"))),
        }
        for step, (before, after) in enumerate(pairwise(squared_errors), start=2)
    ]
    return aggregate_rows(sweep.rows, gains)


def genre_effect_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether user genre preferences, which the final model omits, reduce RMSE."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return evaluate_genre_preferences(
        fit_effects(ratings), ratings, probe, read_catalogue(spark, data_dir)
    )


def time_effect_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether rating time effects, which the final model omits, reduce RMSE."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return evaluate_time_effects(fit_effects(ratings), ratings, probe)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, scoring each year with a model trained on earlier years."""
    return backtest(read_ratings(spark, data_dir))
