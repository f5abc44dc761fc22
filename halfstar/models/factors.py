"""A latent-factor model: ``mu + user bias + movie bias + user factors . movie factors``.

The model is fitted by variational alternating least squares (Lim and Teh, 2007). Each user and
movie stores both the mean and the variance of its factors, so updates can down-weight uncertain
factors. This matters when most users have few ratings, and it shrinks unneeded factors to zero.

Each side's normal equations are aggregated over `Links`, so the ratings are shuffled once for all
iterations, and even a skewed movie with a third of all ratings is never processed by a single task.

A blend weight between 0 and 1 is also learned, by scoring a trial fit on a 10% holdout of the
pairs. The final fit uses all ratings and is blended with the additive baseline by that weight, so
the model falls back smoothly to the baseline as the data becomes too sparse for factors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.ratings import clamp_to_scale, number
from halfstar.models.effects import EffectModel
from halfstar.operators.bipartite import Axis, Links, SumSpec, stage_blocks
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import release, temporary_tables

# One in this many pairs is held out from the trial fit.
_HOLDOUT_MODULUS = 10
# Mean of the exponential prior on the blend weight.
_PRIOR_WEIGHT = 0.1
# Rounding to half stars alone adds about this much variance.
_MIN_NOISE_VARIANCE = 0.02
# Every iteration writes both factor tables. A table with more keys than this is stored in single
# precision to halve the write volume. Sums and solutions are always computed in double precision.
_MOST_KEYS_IN_DOUBLES = 500_000


class FactorSettings(NamedTuple):
    """ALS settings. ``noise_share`` is the noise fraction of the baseline's residual variance."""

    rank: int = 6
    trial_iterations: int = 4
    iterations: int = 2
    factor_variance: float = 0.25
    noise_share: float = 0.8
    seed: int = 1


class FactorTable(NamedTuple):
    """Parameters for ``n`` users or movies: ``key``, ``bias`` and the factor columns ``f1..``."""

    key: str
    n: int
    table: DataFrame


@dataclass(frozen=True)
class FactorModel:
    """A fitted factor model. ``weight`` is the blend weight, already applied to the factors."""

    mu: float | None
    rank: int
    users: FactorTable
    movies: FactorTable
    weight: float = 1.0

    @property
    def factor_columns(self) -> list[str]:
        return _numbered_names("f", self.rank)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` to the rows whose user and movie occur in training."""
        prediction = clamp_to_scale(col("by_biases") + col("by_taste")).alias(
            "prediction"
        )
        return self.explain(rows).select(*rows.columns, prediction)

    def explain(self, rows: DataFrame) -> DataFrame:
        """Like `predict`, but add the bias term ``by_biases`` and the factor term ``by_taste``."""
        scored = rows
        for prefix, side in (("movie", self.movies), ("user", self.users)):
            columns = (
                f"{name} AS {prefix}_{name}" for name in ("bias", *self.factor_columns)
            )
            table = side.table.selectExpr(side.key, *columns)
            scored = lookup(
                scored, table, side.key, "inner", max_rows=side.n, like=rows
            )
        bias_term = number(self.mu) + col("user_bias") + col("movie_bias")
        factor_term = expr(
            " + ".join(f"user_{name} * movie_{name}" for name in self.factor_columns)
        )
        return scored.withColumns({"by_biases": bias_term, "by_taste": factor_term})


def fit_factors(
    ratings: DataFrame,
    effects: EffectModel,
    settings: FactorSettings = FactorSettings(),
) -> FactorModel:
    """Fit biases and factors, initialized from movie and user ``effects`` of the same ratings."""
    sizes = (settings.rank, settings.trial_iterations, settings.iterations)
    if min(*sizes, settings.factor_variance, effects.penalty) <= 0:
        raise ValueError(
            "The rank, the iterations, the variance and the penalty must be positive."
        )
    mu = effects.summary.mu
    n_ratings = effects.summary.n_ratings
    rank = settings.rank
    is_train = pmod(xxhash64("user_id", "movie_id"), lit(_HOLDOUT_MODULUS)) != 0
    centred = col("rating") - number(mu)
    rows = ratings.select(
        "user_id", "movie_id", centred.alias("centred"), is_train.alias("is_kept")
    )
    holdout_pairs = rows.where("NOT is_kept").groupBy("user_id", "movie_id")
    holdout_pairs = holdout_pairs.agg(avg("centred").alias("centred"))

    axes = effects.axes(ratings)
    with Links(rows, axes, n_ratings) as links:
        run_als = partial(
            _run_als,
            links,
            axes,
            _estimate_prior(links, axes, effects.penalty, settings),
        )
        initial_movies = stage_blocks(
            _init_movie_factors(axes["movie_id"].table, settings)
        )
        users, movies = run_als(
            initial_movies, settings.trial_iterations, only="is_kept"
        )
        with temporary_tables(), Links(holdout_pairs, axes, n_ratings) as held_out:
            baseline = _fit_baseline(links, effects.penalty)
            weight = _estimate_blend_weight(held_out, (users, movies), baseline, rank)
        release(users)
        users, movies = run_als(movies, settings.iterations, carried=("effect",))
    release(*(axis.table for axis in axes.values()))
    users = FactorTable(
        "user_id", effects.n_users, _shrink_to_baseline(users, "user_id", weight, rank)
    )
    movies = FactorTable(
        "movie_id",
        effects.summary.n_movies,
        _shrink_to_baseline(movies, "movie_id", weight, rank),
    )
    return FactorModel(mu, rank, users, movies, weight)


def _run_als(
    links: Links,
    axes: Mapping[str, Axis],
    prior: _Prior,
    movies: DataFrame,
    times: int,
    only: str = "",
    carried: tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Alternately update the user and movie factors for ``times`` iterations.

    Each update solves one ridge regression per key on an intercept and the other side's factors.
    The final tables also include the ``carried`` columns from their axis table.
    """
    rank = len(prior.penalties) - 1
    param_cols = ["bias", *_numbered_names("f", rank), *_numbered_names("v", rank)]
    ridge = SumSpec(
        partial(_normal_equation_terms, rank=rank),
        param_cols,
        partial(_solve_normal_equations, **prior._asdict()),
    )

    def update_factors(key: str, fixed_factors: DataFrame, is_last: bool) -> DataFrame:
        dtype = (
            pa.float64() if axes[key].n_keys <= _MOST_KEYS_IN_DOUBLES else pa.float32()
        )
        spec = ridge._replace(kind=dtype)
        axis_cols = {axes[key].table: carried if is_last else ()}
        return stage_blocks(
            links.add_up(key, spec, {fixed_factors: param_cols}, axis_cols, only)
        )

    for remaining in reversed(range(times)):
        users = update_factors("user_id", movies, not remaining)
        release(movies)
        movies = update_factors("movie_id", users, not remaining)
        if remaining:
            release(users)
    return users, movies


class _Prior(NamedTuple):
    """The rating noise variance and the L2 penalties (bias first, then one per factor)."""

    noise: float
    penalties: list[float]


def _estimate_prior(
    links: Links, axes: Mapping[str, Axis], penalty: float, settings: FactorSettings
) -> _Prior:
    def squared_error_terms(rated: Callable, user_col: Callable) -> tuple:
        return None, (rated("centred") - rated("effect") - user_col("effect")) ** 2

    movies, users = ({axes[key].table: ["effect"]} for key in ("movie_id", "user_id"))
    errors = links.add_up(
        "user_id", SumSpec(squared_error_terms, ["n", "squares"]), movies, users
    )
    mse = errors.selectExpr("sum(squares) / sum(n)").first()[0]
    noise = max(settings.noise_share * (mse or 0.0), _MIN_NOISE_VARIANCE)
    return _Prior(noise, [penalty] + [noise / settings.factor_variance] * settings.rank)


def _init_movie_factors(movies: DataFrame, settings: FactorSettings) -> DataFrame:
    """Initialize biases from the movie effects, and factors in [-0.5, 0.5] by hashing the id."""
    means = [
        f"xxhash64({settings.seed}, {i}, movie_id) / pow(2, 64) AS {name}"
        for i, name in enumerate(_numbered_names("f", settings.rank))
    ]
    variances = [f"0D AS {name}" for name in _numbered_names("v", settings.rank)]
    return movies.selectExpr("movie_id", "effect AS bias", *means, *variances, "block")


def _fit_baseline(links: Links, penalty: float) -> tuple[DataFrame, DataFrame]:
    """Fit additive user and movie effects on the training split; null for keys absent from it."""
    effect = when(col("n") > 0, col("total") / (col("n") + penalty)).alias("rival")

    def fit_side(key: str, residual_fn: Callable, other_side: Mapping) -> DataFrame:
        spec = SumSpec(lambda rated, _: (None, residual_fn(rated)), ["n", "total"])
        totals = links.add_up(key, spec, other_side, only="is_kept")
        return stage_blocks(totals.select(key, effect, "block"))

    movies = fit_side("movie_id", lambda rated: rated("centred"), {})
    users = fit_side(
        "user_id", lambda rated: rated("centred") - rated("rival"), {movies: ["rival"]}
    )
    return users, movies


def _estimate_blend_weight(
    held_out: Links,
    trial: tuple[DataFrame, ...],
    baseline: tuple[DataFrame, ...],
    rank: int,
) -> float:
    """Return the posterior mean weight for blending the trial fit with the baseline."""
    factor_cols = _numbered_names("f", rank)

    def moment_terms(rated: Callable, user_col: Callable) -> Iterator[np.ndarray]:
        baseline_pred = rated("rival") + user_col("rival")
        trial_pred = (
            rated("bias")
            + user_col("bias")
            + sum(rated(name) * user_col(name) for name in factor_cols)
        )
        residual = rated("centred") - baseline_pred
        delta = trial_pred - baseline_pred
        # Pairs that the baseline cannot score are NaN and contribute zero to the sums.
        return map(
            np.nan_to_num,
            (
                delta * residual,
                delta * delta,
                residual * residual,
                1.0 * np.isfinite(residual),
            ),
        )

    users, movies = (
        {a: ["bias", *factor_cols], b: ["rival"]} for a, b in zip(trial, baseline)
    )
    spec = SumSpec(moment_terms, ["agreement", "spread", "squares", "n"])
    scored = held_out.add_up("user_id", spec, movies, users)
    moments = (
        F.sum("agreement"),
        F.sum("spread"),
        try_divide(F.sum("squares"), F.sum("n")),
    )
    cross_sum, delta_sq_sum, noise = scored.agg(*map(zeroifnull, moments)).first()

    weights = np.linspace(0, 1, 1001)[1:]
    log_likelihood = (weights * cross_sum - weights**2 * delta_sq_sum / 2) / max(
        noise, _MIN_NOISE_VARIANCE
    )
    log_posterior = log_likelihood - weights / _PRIOR_WEIGHT
    return float(
        np.average(weights, weights=np.exp(log_posterior - log_posterior.max()))
    )


def _shrink_to_baseline(
    side: DataFrame, key: str, weight: float, rank: int
) -> DataFrame:
    """Shrink the biases towards the additive effects, and the factor products towards zero."""
    bias = weight * col("bias") + (1 - weight) * col("effect")
    factors = (
        (weight**0.5 * col(name)).alias(name) for name in _numbered_names("f", rank)
    )
    return side.select(key, bias.alias("bias"), *factors)


def _normal_equation_terms(
    rated: Callable, _: Callable, rank: int
) -> Iterator[np.ndarray | None]:
    """Yield per-rating normal equation terms: the upper triangle, then the right-hand side."""
    means = [rated(name) for name in _numbered_names("f", rank)]
    target = rated("centred") - rated("bias")
    yield from (None, *means)
    for i, mean in enumerate(means, start=1):
        yield mean * mean + rated(f"v{i}")
        yield from (mean * other_mean for other_mean in means[i:])
    yield target
    yield from (mean * target for mean in means)


def _solve_normal_equations(
    sums: np.ndarray, penalties: list[float], noise: float
) -> np.ndarray:
    """Solve for the bias, means and variances per column of summed `_normal_equation_terms`."""
    size = len(penalties)
    upper = np.triu_indices(size)
    matrix = np.empty((size, size, sums.shape[1]))
    matrix[upper] = matrix[upper[::-1]] = sums[:-size]
    matrix += np.diag(penalties)[:, :, None]
    # Batched Gauss-Jordan inversion. The matrices are positive definite, so no pivoting is needed.
    for i in range(size):
        column = matrix[:, i].copy()
        matrix[:, i], matrix[i, i] = 0, 1
        matrix[i] /= column[i]
        for j in (*range(i), *range(i + 1, size)):
            matrix[j] -= column[j] * matrix[i]
    means = np.einsum("ijn,jn->in", matrix, sums[-size:])
    return np.vstack([means, noise * np.einsum("iin->in", matrix)[1:]])


def _numbered_names(prefix: str, rank: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(1, rank + 1)]
