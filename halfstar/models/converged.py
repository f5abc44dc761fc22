"""Fit movie and user effects jointly, so the result does not depend on fitting order.

Given the movie effects, the optimal user effects are regularized means. Substituting them leaves a
linear system in the movie effects, which is solved by preconditioned conjugate gradient. Each
iteration scans the ratings twice, as in alternating least squares, but far fewer iterations are
needed. The ratings are shuffled once and reused across iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.models.effects import DEFAULT_PENALTY, EffectModel, fit_effects, fit_users
from halfstar.operators.bipartite import Links, SumSpec, stage_blocks
from halfstar.sources.scratch import release, stage_result

# The fit has converged once refitting any single effect would change it by at most this much.
TOLERANCE = 0.0009

_MAX_ITERATIONS = 500


def fit_jointly(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY, tolerance: float = TOLERANCE
) -> EffectModel:
    """Minimize the squared error plus ``penalty`` times the sum of all squared effects."""
    if penalty <= 0:
        raise ValueError(
            "The joint fit has a unique answer only with a positive penalty."
        )
    initial_model = fit_effects(ratings, penalty=penalty)
    movies = stage_result(
        lambda: _solve_movie_effects(ratings, initial_model, tolerance)
    )
    return fit_users(ratings, initial_model.summary, movies, penalty)


def _solve_movie_effects(
    ratings: DataFrame, initial_model: EffectModel, tolerance: float
) -> DataFrame:
    axes, penalty = initial_model.axes(ratings), initial_model.penalty
    user_effect_spec = SumSpec(lambda get_column, _: [get_column("effect")], ["raters"])
    direction_spec = SumSpec(
        lambda get_column, _: [None, get_column("direction")], ["n", "shift"]
    )
    user_adjustment = (col("shift") / (col("n") + penalty)).alias("effect")
    with Links(
        ratings.select("user_id", "movie_id"), axes, initial_model.summary.n_ratings
    ) as links:

        def add_user_effect_sums(movies: DataFrame, users: DataFrame) -> DataFrame:
            """Add ``raters``: the sum of the users' ``effect`` over each movie's ratings."""
            passthrough_columns = {movies: movies.drop("movie_id", "block").columns}
            return stage_blocks(
                links.add_up(
                    "movie_id",
                    user_effect_spec,
                    {users: ["effect"]},
                    passthrough_columns,
                )
            )

        def apply_system_matrix(movies: DataFrame) -> DataFrame:
            """Add ``response``: the product of the reduced system matrix and ``direction``."""
            nonlocal staged_movies
            movies = stage_blocks(movies)
            release(staged_movies)
            direction_sums = links.add_up(
                "user_id", direction_spec, {movies: ["direction"]}
            )
            users = stage_blocks(
                direction_sums.select("user_id", user_adjustment, "block")
            )
            staged_movies = add_user_effect_sums(movies, users)
            release(movies, users)
            matvec = (col("n") + penalty) * col("direction") - col("raters")
            return staged_movies.withColumn("response", matvec).drop("raters")

        # Movie gradients were zero before the users were fitted, so only user effects contribute.
        staged_movies = add_user_effect_sums(
            axes["movie_id"].table, axes["user_id"].table
        )
        movies = staged_movies.withColumn("pull", -col("raters")).drop("raters")
        movies = _run_conjugate_gradient(
            movies, apply_system_matrix, penalty, tolerance
        )
    return movies.select(initial_model.movies.columns)


def _run_conjugate_gradient(
    movies: DataFrame,
    apply_system_matrix: Callable[[DataFrame], DataFrame],
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Update ``effect`` until convergence. ``pull`` holds the residual (negative loss gradient)."""
    residual = col("pull")
    direction = col("direction")
    matvec = col("response")
    preconditioned = residual / (col("n") + penalty)
    movies = movies.withColumn("direction", lit(0.0))
    previous_rho = math.inf
    for _ in range(_MAX_ITERATIONS):
        max_update, rho = movies.agg(
            F.max(F.abs(preconditioned)), F.sum(residual * preconditioned)
        ).first()
        if max_update is None or max_update <= tolerance:
            return movies
        movies = movies.withColumn(
            "direction", preconditioned + rho / previous_rho * direction
        )
        movies = apply_system_matrix(movies)
        step_size = rho / movies.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "pull": residual - step_size * matvec,
        }
        movies = movies.withColumns(updates).drop("response")
        previous_rho = rho
    raise RuntimeError(f"The effects did not settle within {_MAX_ITERATIONS} steps.")
