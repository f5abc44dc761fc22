"""Latent factor, feature and content-based models. Probe ratings are never used for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, zeroifnull

from halfstar.models.content import estimate_from_content
from halfstar.models.effects import fit_effects
from halfstar.models.factor_search import recommend_by_factors
from halfstar.models.factors import fit_factors
from halfstar.models.features import predict_from_features
from halfstar.operators.aggregates import rating_totals
from halfstar.sources.scratch import stage
from halfstar.sources.tables import read_catalogue, read_probe, read_ratings


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a latent factor model and return its probe predictions alongside the baseline."""
    ratings = read_ratings(spark, data_dir)
    effect_model = fit_effects(ratings)
    return fit_factors(ratings, effect_model).predict(
        effect_model.baselines(read_probe(spark, data_dir))
    )


def factor_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated movies, ranked by the factor model."""
    ratings = read_ratings(spark, data_dir)
    return recommend_by_factors(fit_factors(ratings, fit_effects(ratings)), ratings)


def feature_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probe ratings with a regression on genres, year, activity and genre preferences."""
    ratings = read_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return predict_from_features(fit_effects(ratings), ratings, catalogue, probe)


def new_movie_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalogue movie's mean rating from its genres and year, even if unrated."""
    ratings = read_ratings(spark, data_dir)
    probe = read_probe(spark, data_dir)
    train_means = stage(
        rating_totals(ratings, "movie_id").withColumn("mean_rating", expr("total / n"))
    )
    probe_means = probe.groupBy("movie_id").agg(avg("rating").alias("probe_mean"))
    return (
        estimate_from_content(train_means, read_catalogue(spark, data_dir))
        .join(train_means, "movie_id", "left")
        .join(probe_means, "movie_id", "left")
        .select("movie_id", zeroifnull("n").alias("n"), "probe_mean", "estimate")
    )
