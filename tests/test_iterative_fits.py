"""Iterative fits partition the ratings once and produce the same model for every data layout."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from halfstar.models import factors
from halfstar.models.converged import fit_jointly
from halfstar.models.effects import fit_effects
from halfstar.session import BLOCK_ROWS, create_literal_df, settings
from tests.support import LARGE_SCALE_CONF, get_physical_plan, tuples

N_USERS, N_MOVIES = 120, 60


@pytest.fixture(scope="module")
def rows():
    """Generate skewed ratings with a hot user, a hot movie, and many duplicates of that pair."""
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, (N_USERS, N_MOVIES), (900, 2))
    user_ids, movie_ids = (pairs * (rng.random((900, 2)) > 0.3)).T
    user_ids[:N_USERS], movie_ids[:N_MOVIES] = range(N_USERS), range(N_MOVIES)
    return (
        user_ids,
        movie_ids,
        (2 + (user_ids + movie_ids) % 2 * 2 + rng.normal(0, 0.5, 900)).clip(0, 5),
    )


@pytest.fixture
def ratings(spark, rows):
    values = zip(*(column.tolist() for column in rows))
    return create_literal_df(
        spark, values, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_plans


@pytest.mark.parametrize("layout", ["tiles", "single_precision", "joins"])
def test_factors_match_per_key_ridge_regression(
    spark, rows, ratings, plans, monkeypatch, layout
):
    user_ids, movie_ids, rating_values = rows
    config = factors.FactorSettings(rank=2, trial_iterations=1, iterations=1)
    effects = fit_effects(ratings)
    centred = rating_values - rating_values.mean()
    user_effects, movie_effects = (
        np.array(tuples(df))[:, -1] for df in (effects.users, effects.movies)
    )
    noise = config.noise_share * np.mean(
        (centred - user_effects[user_ids] - movie_effects[movie_ids]) ** 2
    )
    ridge = np.diag([effects.penalty, *[noise / config.factor_variance] * 2])
    train_mask = np.ravel(
        ratings.selectExpr("pmod(xxhash64(user_id, movie_id), 10) != 0").collect()
    )

    def refit(keys, fixed_params, mask):
        for key_mask in ((keys == key) & mask for key in range(keys.max() + 1)):
            features = np.column_stack(
                [np.ones(key_mask.sum()), fixed_params[key_mask, 1:3]]
            )
            covariance = np.diag([0, *fixed_params[key_mask, 3:].sum(axis=0)])
            inverse = np.linalg.inv(features.T @ features + covariance + ridge)
            means = (
                inverse @ features.T @ (centred[key_mask] - fixed_params[key_mask, 0])
            )
            yield [*means, *noise * np.diag(inverse)[1:]]

    initial_factors = (f"xxhash64(1, {i}, movie_id) / pow(2, 64)" for i in range(2))
    initial_factors = effects.movies.selectExpr(
        "movie_id", "effect", *initial_factors, "0", "0"
    )
    movies = np.array(tuples(initial_factors))[:, 1:]
    for mask in (train_mask, True):
        users = np.array([*refit(user_ids, movies[movie_ids], mask)])
        movies = np.array([*refit(movie_ids, users[user_ids], mask)])

    if layout == "single_precision":
        monkeypatch.setattr(factors, "_MOST_KEYS_IN_DOUBLES", 0)
    if layout == "joins":
        monkeypatch.setattr("halfstar.operators.bipartite._MOST_READS_PER_RATING", 0)
    plans.clear()
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": 2}):
        model = factors.fit_factors(ratings, effects, config)
    assert any("Join" in plan for plan in plans) == (layout == "joins")
    for actual, reference, effect in (
        (model.users, users, user_effects),
        (model.movies, movies, movie_effects),
    ):
        bias = model.weight * reference[:, 0] + (1 - model.weight) * effect
        expected = np.column_stack(
            [range(actual.n), bias, model.weight**0.5 * reference[:, 1:3]]
        )
        tolerance = 1e-6 if layout == "single_precision" else 1e-11
        np.testing.assert_allclose(tuples(actual.table), expected, 0, tolerance)


def test_joint_fit_iterations_do_not_shuffle_ratings(spark, rows, ratings, plans):
    user_ids, movie_ids, rating_values = rows
    with settings(
        spark,
        {**LARGE_SCALE_CONF, BLOCK_ROWS.key: 400, "spark.sql.shuffle.partitions": 2},
    ):
        model = fit_jointly(ratings)
    # Only the initial and final fits of the user effects join the ratings.
    assert len([plan for plan in plans if "Join" in plan]) == 2
    user_effects, movie_effects = (
        np.array(tuples(df))[:, -1] for df in (model.users, model.movies)
    )
    for keys, actual, fixed in (
        (user_ids, user_effects, movie_effects[movie_ids]),
        (movie_ids, movie_effects, user_effects[user_ids]),
    ):
        refitted = np.bincount(keys, rating_values - rating_values.mean() - fixed) / (
            np.bincount(keys) + 3
        )
        np.testing.assert_allclose(actual, refitted, 0, 0.001)
