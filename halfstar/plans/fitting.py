"""Effects fitted on the full rating history, and their distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.converged import fit_jointly
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    centre_movies,
    fit_from_movie_residuals,
    fit_effects,
    movie_totals,
)
from halfstar.operators.components import rating_components
from halfstar.operators.histograms import fixed_count, histogram, round_width
from halfstar.sources.tables import read_catalogue, read_ratings


def build_effect_tables(train: DataFrame, catalogue: DataFrame) -> dict[str, DataFrame]:
    """Build histograms of the unpenalized effects and shrunk movie effects fitted on ``train``."""
    residuals = centre_movies(movie_totals(train), catalogue)
    return {
        "effect_histograms": _build_effect_histograms(
            fit_from_movie_residuals(train, residuals, 0).effects()
        ),
        "shrunk_effect_histogram": _build_shrunk_effect_histogram(
            residuals.shrunk(DEFAULT_PENALTY)
        ),
    }


def plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unpenalized movie, user and year effects, each on the previous step's residuals."""
    ratings = read_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    return fit_effects(ratings, catalogue, penalty=0).effects()


def shrunk_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the serving model's movie, user and year effects with the default penalty."""
    return fit_effects(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    ).effects()


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the unpenalized movie, user and year effects."""
    return _build_effect_histograms(plain_effects(spark, data_dir))


def shrunk_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count, residual sum, and effect before and after shrinkage."""
    movies = centre_movies(movie_totals(read_ratings(spark, data_dir))).shrunk(
        DEFAULT_PENALTY
    )
    return movies.selectExpr(
        "movie_id", "n", "residual_sum", "residual_sum / n AS plain_effect", "effect"
    )


def shrunk_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the shrunk movie effects with a rounded bin width."""
    return _build_shrunk_effect_histogram(shrunk_movie_effects(spark, data_dir))


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly until convergence, so fitting order does not matter."""
    return fit_jointly(read_ratings(spark, data_dir)).effects()


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph.

    Effects are only comparable within a component.
    """
    return rating_components(read_ratings(spark, data_dir))


def _build_effect_histograms(effects: DataFrame) -> DataFrame:
    bins = histogram(effects, "effect", fixed_count(), by="dimension")
    return bins.withColumnRenamed("n", "n_groups")


def _build_shrunk_effect_histogram(movies: DataFrame) -> DataFrame:
    return histogram(movies, "effect", round_width).withColumnRenamed("n", "n_movies")
