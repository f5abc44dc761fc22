"""The additive rating model: ``mu + movie effect + user effect + release-year effect``.

The effects are fitted once, in that order. Each is the sum of the residuals from the preceding
effects, divided by the group's rating count plus a regularization penalty. The penalty shrinks
movies and users with few ratings towards the mean; a penalty of 0 gives unregularized group means.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, isnull, lit

from halfstar.functions.ratings import (
    number,
    replace_out_of_range,
    regularized_mean,
    cold_start_label,
)
from halfstar.models.user_blocks import user_effects
from halfstar.operators.bipartite import Axis, stage_axes
from halfstar.operators.bundles import limit_batches_by_rows
from halfstar.operators.joins import counted_lookup, fits_broadcast, lookup, semi_join
from halfstar.session import create_literal_df, materialize_as_literal
from halfstar.sources.outputs import Snapshot
from halfstar.sources.scratch import stage, stage_observed

DEFAULT_PENALTY = 3.0

_PARAMETERS_SCHEMA = (
    "n_ratings BIGINT, n_movies BIGINT, mu DOUBLE, lowest DOUBLE, highest DOUBLE, "
    "n_users BIGINT, penalty DOUBLE, has_years BOOLEAN"
)
_SUMMARY_EXPRS = (
    "zeroifnull(sum(n))",
    "count(*)",
    "sum(total) / sum(n)",
    "min(lowest)",
    "max(highest)",
)


class TrainingSummary(NamedTuple):
    """Summary statistics of a training set. The last three fields are None if it is empty."""

    n_ratings: int
    n_movies: int
    mu: float | None
    lowest: float | None
    highest: float | None

    def adjust(self, prediction: Column) -> Column:
        """Replace a prediction outside the rating scale with the min or max training rating."""
        return replace_out_of_range(prediction, self.lowest, self.highest)


class MovieResiduals(NamedTuple):
    """Per-movie ``n`` and ``residual_sum``, sufficient to compute effects for any penalty."""

    summary: TrainingSummary
    movies: DataFrame

    def shrunk(self, penalty: float) -> DataFrame:
        """Return the movies with an ``effect`` column regularized by ``penalty``."""
        check_penalty(penalty)
        return self.movies.withColumn(
            "effect", col("residual_sum") / (col("n") + penalty)
        )


class MovieTotals(NamedTuple):
    """Staged `movie_totals`, which can be centred on any mean without rescanning the ratings."""

    summary: TrainingSummary
    movies: DataFrame

    def centred(self, mu: float | None = None) -> MovieResiduals:
        summary = self.summary if mu is None else self.summary._replace(mu=mu)
        residual_sum = col("total") - col("n") * number(summary.mu)
        movies = self.movies.withColumn("residual_sum", residual_sum)
        return MovieResiduals(summary, movies.drop("total", "lowest", "highest"))


def check_penalty(penalty: float) -> None:
    if not 0 <= penalty < float("inf"):
        raise ValueError(f"A penalty must be finite and not negative: {penalty}")


def movie_totals(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ratings per movie into ``n``, ``total``, ``lowest`` and ``highest``.

    A null rating makes ``total`` NaN.
    """
    return ratings.groupBy("movie_id", *extra_keys).agg(
        count("*").alias("n"),
        F.sum(coalesce("rating", lit(float("nan")))).alias("total"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )


def merge_movie_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the `movie_totals` aggregates of two sets of ratings."""
    return (
        left.unionByName(right)
        .groupBy("movie_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def centre_movies(
    totals: DataFrame, catalogue: DataFrame | None = None, mu: float | None = None
) -> MovieResiduals:
    """Centre `movie_totals` on ``mu``, which defaults to the global mean."""
    return summarise_movies(totals, catalogue).centred(mu)


def summarise_movies(
    totals: DataFrame, catalogue: DataFrame | None = None
) -> MovieTotals:
    """Stage `movie_totals` and collect summary statistics during the write.

    If a catalogue is given, also add ``movie_year``. Joining it here, once per movie, avoids an
    extra join in every later pass over the ratings.
    """
    if catalogue is not None:
        totals = totals.join(
            catalogue.select("movie_id", "movie_year"), "movie_id", "left"
        )
    totals, metrics = stage_observed(totals, [F.expr(expr) for expr in _SUMMARY_EXPRS])
    summary = TrainingSummary(*metrics)
    if summary.mu is not None and math.isnan(summary.mu):
        raise ValueError(
            "The training set holds null or NaN ratings; filter it by is_counted()."
        )
    return MovieTotals(summary, totals)


@dataclass(frozen=True)
class EffectModel:
    """A fitted additive model. Each table has a key, a rating count ``n`` and an ``effect``.

    ``years`` is None for a model without release years. Otherwise ``movies`` also has
    ``movie_year``, and the movies without a year share an effect under a null year.
    """

    summary: TrainingSummary
    penalty: float
    n_users: int
    movies: DataFrame
    users: DataFrame
    years: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``raw_prediction``, ``prediction`` (adjusted to the rating scale) and ``unseen``.

        Predictions are null for cold-start rows, where ``unseen`` names the unknown key.
        """
        scored = self._with_effects(df, "left")
        cold_start = cold_start_label(isnull("user_effect"), isnull("movie_effect"))
        return self._with_predictions(scored.withColumn("unseen", cold_start))

    def predict_seen(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but keep only the rows whose user and movie both occur in training."""
        return self._with_predictions(self._with_effects(df, "inner"))

    def predict_with_fallback(self, df: DataFrame) -> DataFrame:
        """Like `predict`, but default missing effects to 0 so that every row gets a prediction."""
        return self._with_predictions(
            self._with_effects(df, "left").fillna(0.0, self._effects)
        )

    def baselines(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs the model can score, with raw predictions as ``baseline``."""
        scored = self.predict_seen(pairs.select("user_id", "movie_id").distinct())
        return scored.selectExpr("user_id", "movie_id", "raw_prediction AS baseline")

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Return the ratings the model can score, with the raw prediction's ``residual``."""
        residual = col("rating") - col("raw_prediction")
        return self.predict_seen(ratings).withColumn("residual", residual)

    def next_effect(self, residuals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit an additional effect on `residuals` grouped by ``keys``, with the model's penalty."""
        effect = regularized_mean("residual", self.penalty)
        return residuals.groupBy(*keys).agg(
            count("*").alias("n"), effect.alias("effect")
        )

    def with_unrated_movies(self, catalogue: DataFrame) -> EffectModel:
        """Add unrated catalogue movies so that they receive their release-year effect."""
        movie_years = catalogue.select("movie_id", "movie_year")
        unrated = movie_years.join(self.movies, "movie_id", "left_anti")
        movies = stage(self.movies.unionByName(unrated, allowMissingColumns=True))
        return replace(
            self, movies=movies, summary=self.summary._replace(n_movies=movies.count())
        )

    def narrowed_to(self, batch: DataFrame, n_rows: int) -> EffectModel:
        """Prune the effect tables to a small batch's keys to avoid shuffling unused effects."""

        def prune(table: DataFrame, key: str, row_count: int) -> tuple[DataFrame, int]:
            if row_count <= n_rows or fits_broadcast(table, row_count):
                return table, row_count
            return semi_join(table, batch, [key], n_rows), n_rows

        movies, n_movies = prune(self.movies, "movie_id", self.summary.n_movies)
        users, n_users = prune(self.users, "user_id", self.n_users)
        summary = self.summary._replace(n_movies=n_movies)
        return replace(
            self, summary=summary, n_users=n_users, movies=movies, users=users
        )

    def axes(self, train: DataFrame) -> dict[str, Axis]:
        """Partition the user and movie effects into blocks to warm-start another fit."""
        users = (self.users, self.n_users)
        movies = (self.movies, self.summary.n_movies)
        return stage_axes(train, self.summary.n_ratings, user_id=users, movie_id=movies)

    def effects(self) -> DataFrame:
        """Union all effects into one table: ``dimension``, ``group_id``, ``n`` and ``effect``."""
        tables = [("movie", "movie_id", self.movies), ("user", "user_id", self.users)]
        if self.years is not None:
            tables.append(("year", "movie_year", self.years))
        effect_dfs = (
            table.selectExpr(
                f"'{name}' AS dimension", f"BIGINT({key}) AS group_id", "n", "effect"
            )
            for name, key, table in tables
        )
        return reduce(DataFrame.unionByName, effect_dfs).where("n > 0")

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables to publish so that `load` can restore the model."""
        values = (*self.summary, self.n_users, self.penalty, self.years is not None)
        tables = {
            "parameters": create_literal_df(
                self.movies.sparkSession, [values], _PARAMETERS_SCHEMA
            ),
            "movie_effects": self.movies,
            "user_effects": self.users,
        }
        return tables if self.years is None else {**tables, "year_effects": self.years}

    @classmethod
    def load(cls, snapshot: Snapshot) -> EffectModel:
        *summary, n_users, penalty, has_years = snapshot["parameters"].first()
        return cls(
            summary=TrainingSummary(*summary),
            penalty=penalty,
            n_users=n_users,
            movies=snapshot["movie_effects"],
            users=snapshot["user_effects"],
            years=snapshot["year_effects"] if has_years else None,
        )

    @property
    def _effects(self) -> list[str]:
        return ["movie_effect", "user_effect"] + (
            [] if self.years is None else ["year_effect"]
        )

    def _with_effects(self, df: DataFrame, how: str) -> DataFrame:
        movies = self.movies.withColumnsRenamed(
            {"n": "movie_n", "effect": "movie_effect"}
        )
        users = self.users.withColumnsRenamed({"n": "user_n", "effect": "user_effect"})
        scored = df if self.years is None else df.drop("movie_year")
        scored = lookup(
            scored, movies, "movie_id", how, max_rows=self.summary.n_movies, like=df
        )
        scored = lookup(scored, users, "user_id", how, max_rows=self.n_users, like=df)
        if self.years is None:
            return scored
        years = self.years.withColumnsRenamed({"n": "year_n", "effect": "year_effect"})
        return join_years(scored, years)

    def _with_predictions(self, df: DataFrame) -> DataFrame:
        raw = sum(map(col, self._effects), number(self.summary.mu))
        adjusted = self.summary.adjust(col("raw_prediction"))
        return df.withColumn("raw_prediction", raw).withColumn("prediction", adjusted)


def join_years(df: DataFrame, years: DataFrame, *extra_keys: str) -> DataFrame:
    """Left join a lookup table on ``movie_year`` and ``extra_keys`` using null-safe equality.

    The table is always broadcast: years have four digits, so it has at most 10,001 rows per
    combination of the low-cardinality ``extra_keys``.
    """
    key_aliases = {name: f"_{name}" for name in ("movie_year", *extra_keys)}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    years = broadcast(years.withColumnsRenamed(key_aliases))
    return df.join(years, join_condition, "left").drop(*key_aliases.values())


def fit_effects(
    train: DataFrame,
    catalogue: DataFrame | None = None,
    penalty: float = DEFAULT_PENALTY,
    mu: float | None = None,
) -> EffectModel:
    """Fit movie and user effects, plus year effects if a catalogue provides ``movie_year``.

    Pass ``mu`` to centre the model on a value other than the mean of ``train``.
    """
    check_penalty(penalty)
    return fit_from_movie_residuals(
        train, centre_movies(movie_totals(train), catalogue, mu), penalty
    )


def fit_from_movie_residuals(
    train: DataFrame, residuals: MovieResiduals, penalty: float
) -> EffectModel:
    """Fit the model from precomputed per-movie residual sums over ``train``."""
    movies = residuals.shrunk(penalty).drop("residual_sum")
    summary = residuals.summary
    if "movie_year" not in movies.columns:
        return fit_users(train, summary, movies, penalty)
    if not fits_broadcast(movies, summary.n_movies):
        return _fit_users_and_years(train, residuals, penalty)
    model = fit_users(train, summary, movies, penalty)
    return replace(
        model,
        years=materialize_as_literal(
            model.next_effect(model.residuals(train), ["movie_year"])
        ),
    )


def fit_users(
    train: DataFrame, summary: TrainingSummary, movies: DataFrame, penalty: float
) -> EffectModel:
    """Fit user effects on the residuals from the given movie effects."""
    movie_effects = movies.drop("movie_year")
    rating_residuals = _subtract_movie_effects(train, summary, movie_effects)
    if fits_broadcast(movie_effects, summary.n_movies):
        effect = regularized_mean("left_over", penalty).alias("effect")
        users = rating_residuals.groupBy("user_id").agg(count("*").alias("n"), effect)
    else:
        rating_residuals = rating_residuals.withColumn("movie_year", lit(0))
        users = (
            user_effects(rating_residuals, summary.n_ratings, penalty)
            .where("n > 0")
            .drop("movie_year")
        )
    with limit_batches_by_rows(train.sparkSession):
        users, (n_users,) = stage_observed(users, [count("*")], bulky=True)
    return EffectModel(summary, float(penalty), n_users, movies, users)


def _fit_users_and_years(
    train: DataFrame, residuals: MovieResiduals, penalty: float
) -> EffectModel:
    """Fit user and year effects in one pass when the movie table is too large to broadcast.

    A year's residual sum is the sum of its movies' residuals minus the user effect of each rating.
    Computing the user term only requires each user's rating count per year, and there are few years.
    """
    summary = residuals.summary
    movies = residuals.shrunk(penalty)
    n = F.sum("n")
    rating_residuals = _subtract_movie_effects(
        train, summary, movies.drop("residual_sum"), "movie_year"
    )
    fitted = user_effects(rating_residuals, summary.n_ratings, penalty)
    with limit_batches_by_rows(train.sparkSession):
        fitted, (n_users,) = stage_observed(fitted, [count("n")], bulky=True)
    partial_sums = movies.selectExpr(
        "movie_year", "n", "residual_sum - n * effect AS left_over"
    )
    partial_sums = partial_sums.union(
        fitted.where("n IS NULL").selectExpr("movie_year", "0L", "-effect")
    )
    effect = (F.sum("left_over") / (n + float(penalty))).alias("effect")
    years = materialize_as_literal(
        partial_sums.groupBy("movie_year").agg(n.alias("n"), effect)
    )
    tables = (
        movies.drop("residual_sum"),
        fitted.where("n > 0").drop("movie_year"),
        years,
    )
    return EffectModel(summary, float(penalty), n_users, *tables)


def _subtract_movie_effects(
    train: DataFrame, summary: TrainingSummary, movies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each rating's residual (``left_over``) after subtracting the mean and movie effect."""
    ratings = train.drop(*extra_columns) if extra_columns else train
    joined = counted_lookup(
        ratings, movies, "movie_id", count="n", max_rows=summary.n_movies
    )
    residual = col("rating") - number(summary.mu) - col("effect")
    return joined.select("user_id", *extra_columns, residual.alias("left_over"))
