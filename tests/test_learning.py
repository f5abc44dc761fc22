"""Test the learned models for held-out accuracy, edge-case coverage and exact recommendations."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.models import factor_search
from halfstar.models.content import estimate_from_content
from halfstar.models.effects import fit_effects
from halfstar.models.factor_search import recommend_by_factors
from halfstar.models.factors import FactorModel, FactorTable, fit_factors
from halfstar.plans import learning
from halfstar.plans.sql_parts import (
    CATALOGUE_SUBQUERY,
    PROBE_CTE,
    TRAIN_CTE,
    effects,
    build_query,
    rmse,
    score_known_rows_sql,
)
from halfstar.session import create_literal_df
from tests.support import assert_same_table, run_sql, sample_dir, tuples

PREDICTORS = [learning.factor_model_predictions, learning.feature_model_predictions]


def fetch_one_row(sql: str, data_dir: str, actual: pa.Table) -> tuple:
    return tuple(
        run_sql(build_query(TRAIN_CTE, PROBE_CTE, sql), data_dir, found=actual)
        .to_pylist()[0]
        .values()
    )


@pytest.mark.parametrize(("job", "ceiling"), list(zip(PREDICTORS, (0.97, 1.0))))
def test_model_beats_baseline_on_held_out_ratings(spark, job, ceiling):
    data_dir = sample_dir("sf0.01")
    model_rmse, baseline_rmse = fetch_one_row(
        f"SELECT {rmse('prediction')}, {rmse('baseline')} FROM found NATURAL JOIN probe",
        data_dir,
        job(spark, data_dir).toArrow(),
    )
    assert model_rmse < ceiling * baseline_rmse


@pytest.mark.parametrize("job", PREDICTORS)
def test_every_scorable_pair_gets_prediction_within_rating_range(spark, data_dir, job):
    actual = job(spark, data_dir).toArrow()
    pairs_sql = f"SELECT DISTINCT user_id, movie_id, by_user AS baseline FROM {score_known_rows_sql('probe')}"
    expected = run_sql(
        build_query(TRAIN_CTE, PROBE_CTE, effects(), pairs_sql), data_dir
    )
    assert_same_table(actual.drop_columns("prediction"), expected)
    assert all(0 <= prediction <= 5 for prediction in actual["prediction"].to_pylist())


def test_factor_weight_shrinks_smoothly_as_interaction_signal_weakens(spark):
    rng, weights = np.random.default_rng(8), []
    user_ids, movie_ids = rng.integers(0, (200, 50), (4000, 2)).T
    interaction = np.where((user_ids + movie_ids) % 2, 1, -1)
    for strength in (0, 0.25, 1):
        rating_values = (
            3 + strength * interaction + rng.normal(0, 0.7, len(user_ids))
        ).clip(0, 5)
        rows = zip(user_ids.tolist(), movie_ids.tolist(), rating_values.tolist())
        ratings = create_literal_df(
            spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
        )
        model = fit_factors(ratings, fit_effects(ratings))
        assert model.users.table.where("f1 = 0").isEmpty()
        weights.append(model.weight)
    assert (
        0 < weights[0] < 0.2
        and weights[0] < weights[1] < weights[2]
        and weights[2] > 0.9
    )


def test_content_model_distinguishes_high_cardinality_genres_and_outlier_years(spark):
    movies = [(n, f"Genre {n % 1500}", 2000) for n in range(6000)]
    movies += [(6000 + n, None, (1066, 1850)[n % 2]) for n in range(100)]
    catalogue = create_literal_df(
        spark, movies, "movie_id BIGINT, genres STRING, movie_year INT"
    )
    means = catalogue.selectExpr(
        "movie_id", "100 AS n", "2D + 2 * (movie_id % 2) AS mean_rating"
    )
    estimates = (
        estimate_from_content(means, catalogue).select("movie_id", "estimate").collect()
    )
    assert all(
        estimate > 3.1 if movie_id % 2 else estimate < 2.9
        for movie_id, estimate in estimates
    )


def test_movies_with_equal_genres_and_year_get_equal_estimates(spark, data_dir):
    actual = learning.new_movie_estimates(spark, data_dir).toArrow()
    stats_sql = """SELECT movie_id, (SELECT count(*) FROM train WHERE movie_id = m.movie_id) AS n,
                      (SELECT avg(rating) FROM probe WHERE movie_id = m.movie_id) AS probe_mean
               FROM movies m"""
    assert_same_table(
        actual.drop_columns("estimate"),
        run_sql(build_query(TRAIN_CTE, PROBE_CTE, stats_sql), data_dir),
    )
    assert all(0 <= estimate <= 5 for estimate in actual["estimate"].to_pylist())
    n_groups, n_group_estimates = fetch_one_row(
        f"""SELECT count(DISTINCT (genres, movie_year)),
                   count(DISTINCT (genres, movie_year, estimate))
            FROM found NATURAL JOIN {CATALOGUE_SUBQUERY}""",
        data_dir,
        actual,
    )
    assert n_groups == n_group_estimates


def test_estimates_beat_constant_baseline_including_for_unrated_movies(spark):
    data_dir = sample_dir("sf0.1")
    estimates = (
        learning.new_movie_estimates(spark, data_dir).toArrow().to_pandas().dropna()
    )
    for movies in (estimates, estimates[estimates.n == 0]):
        assert (
            (movies.estimate - movies.probe_mean) ** 2
        ).mean() < movies.probe_mean.var(ddof=0)


def test_every_user_gets_full_list_of_unrated_movies(spark, data_dir):
    actual = learning.factor_model_recommendations(spark, data_dir).toArrow()
    ranks_sql = """SELECT user_id, unnest(range(1, 1 + least(10, n_unrated)))::INTEGER AS place
                FROM (SELECT user_id, (SELECT count(DISTINCT movie_id) FROM train)
                                      - count(DISTINCT movie_id) AS n_unrated
                      FROM train GROUP BY 1)"""
    assert_same_table(
        actual.select(["user_id", "place"]),
        run_sql(build_query(TRAIN_CTE, ranks_sql), data_dir),
    )
    assert fetch_one_row(
        "SELECT count(*) FROM found NATURAL JOIN train", data_dir, actual
    ) == (0,)


def test_paged_search_matches_brute_force_scoring(spark, either_route):
    rng = np.random.default_rng(4)
    users = rng.normal(size=(60, 3)) * rng.random((60, 1)) ** 2
    movies = rng.normal(size=(300, 3)) * 0.4
    users[0], movies[7] = 0, movies[movies[:, 0].argmax()]
    rated = rng.random((60, 300)) < rng.random((60, 1)) ** 3
    rated[1], rated[2, 3:] = True, True

    def make_factor_table(key, vectors):
        rows = [(index, *vector) for index, vector in enumerate(vectors.tolist())]
        schema = f"{key} BIGINT, bias DOUBLE, f1 DOUBLE, f2 DOUBLE"
        return FactorTable(key, len(rows), create_literal_df(spark, rows, schema))

    model = FactorModel(
        3.0,
        2,
        make_factor_table("user_id", users),
        make_factor_table("movie_id", movies),
    )
    ratings = create_literal_df(
        spark, np.argwhere(rated).tolist(), "user_id BIGINT, movie_id BIGINT"
    )
    actual = tuples(recommend_by_factors(model, ratings, k=5, page_size=16))

    scores = 3 + users[:, :1] + movies[:, 0] + users[:, 1:] @ movies[:, 1:].T
    expected = []
    for user, row in enumerate(scores):
        top_movies = [
            movie for movie in np.argsort(-row, kind="stable") if not rated[user, movie]
        ][:5]
        expected += [
            (user, rank, movie) for rank, movie in enumerate(top_movies, start=1)
        ]
    assert [row[:3] for row in actual] == expected
    predictions = [scores[user, movie].clip(0, 5) for user, _, movie in expected]
    assert [row[3] for row in actual] == pytest.approx(predictions)


def test_pages_per_user_stay_bounded_as_catalogue_grows_tenfold(spark, monkeypatch):
    original_best = factor_search._PageSearch.best
    page_counts = []

    def best_spy(search, requests, n_requests, pages):
        page_counts.append(n_requests)
        return original_best(search, requests, n_requests, pages)

    monkeypatch.setattr(factor_search._PageSearch, "best", best_spy)
    for scale in ("sf0.01", "sf0.1"):
        page_counts.clear()
        learning.factor_model_recommendations(spark, sample_dir(scale))
        assert sum(page_counts) < 1.1 * page_counts[0]
