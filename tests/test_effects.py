"""Test the additive model against hand-computed values and its defining equations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.functions.catalogue import extract_release_year
from halfstar.functions.ratings import replace_out_of_range, rmse
from halfstar.models.converged import fit_jointly
from halfstar.models.effects import EffectModel, fit_effects
from halfstar.models.sweep import mark_best, sweep_effects
from halfstar.plans.fitting import converged_effects
from halfstar.session import HOT_KEY_ROWS, create_literal_df, settings
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_ratings
from tests.support import get_physical_plan, tuples

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
TRAIN_ROWS = [
    *((1, 10, 5.0), (1, 20, 4.0), (1, 30, 3.0), (2, 10, 4.0)),
    *((2, 20, 2.0), (3, 10, 4.5), (3, 30, 1.0), (3, 40, 0.5)),
]
TEST_ROWS = [(1, 40, 1.5), (2, 30, 2.0), (3, 20, 3.0)]
MOVIE_YEARS = [(10, 1995), (20, 1995), (30, 2001), (40, None), (50, 2001)]


@pytest.fixture(scope="module")
def train(spark):
    return create_literal_df(spark, TRAIN_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    return create_literal_df(spark, MOVIE_YEARS, "movie_id BIGINT, movie_year INT")


@pytest.fixture(scope="module")
def model(train, catalogue):
    return fit_effects(train, catalogue, penalty=1)


def collect_predictions(scored_df):
    return [
        row[-1] for row in tuples(scored_df.select("user_id", "movie_id", "prediction"))
    ]


def test_effects_are_fitted_sequentially_on_residuals(spark, model):
    def get_effects(dimension):
        effects_df = model.effects().where(col("dimension") == dimension)
        return dict(effects_df.select("group_id", "effect").collect())

    assert get_effects("movie") == pytest.approx(
        {10: 9 / 8, 20: 0, 30: -2 / 3, 40: -5 / 4}
    )
    assert get_effects("user") == pytest.approx({1: 61 / 96, 2: -3 / 8, 3: -53 / 96})
    assert get_effects("year") == pytest.approx(
        {1995: 37 / 192, 2001: -1 / 4, None: -67 / 192}
    )
    scored_df = model.predict(create_literal_df(spark, TEST_ROWS, SCHEMA))
    assert collect_predictions(scored_df) == pytest.approx(
        [391 / 192, 41 / 24, 169 / 64]
    )


def test_sweep_rmse_matches_individual_fits(spark, train, catalogue):
    sweep = sweep_effects(
        train, create_literal_df(spark, TEST_ROWS, SCHEMA), catalogue, [0.0, 1.0]
    )
    curve = tuples(sweep.curve({"rmse": sweep.prediction("year")}))
    assert [row[-1] for row in curve] == pytest.approx([0.610404, 0.409067], abs=1e-6)


@pytest.mark.parametrize("hot_key_rows", [100_000, 4])
def test_large_penalty_sweep_uses_codegen_and_matches_individual_fits(
    spark, train, catalogue, hot_key_rows, capsys
):
    test_rows = [*TEST_ROWS, (9, 10, 3.0), (1, 50, 2.0)]
    penalties = [i / 50 for i in range(1000)]

    def compute_reference_rmse(penalty):
        effects, years = Counter(), dict(MOVIE_YEARS)

        def residual(user, movie, rating):
            return (
                rating
                - 3
                - sum(effects[key] for key in enumerate([movie, user, years[movie]]))
            )

        for step in range(3):
            residuals = defaultdict(list)
            for user, movie, rating in TRAIN_ROWS:
                residuals[step, [movie, user, years[movie]][step]].append(
                    residual(user, movie, rating)
                )
            effects.update(
                {
                    key: sum(values) / (len(values) + penalty)
                    for key, values in residuals.items()
                }
            )
        return np.sqrt(np.mean([residual(*row) ** 2 for row in test_rows]))

    with settings(
        spark, {HOT_KEY_ROWS.key: hot_key_rows, "spark.sql.codegen.fallback": "false"}
    ):
        sweep = sweep_effects(
            train,
            create_literal_df(spark, test_rows, SCHEMA),
            catalogue,
            penalties,
            True,
        )
        curve_df = sweep.curve({"rmse": sweep.prediction("year")})
        assert tuples(curve_df) == [
            (p, 5, pytest.approx(compute_reference_rmse(p), 1e-12)) for p in penalties
        ]
    assert ") HashAggregate" in get_physical_plan(
        curve_df
    ) and "- HashAggregate" not in get_physical_plan(curve_df)
    curve_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_explicit_mean_overrides_training_mean(train):
    movies_df = fit_effects(train, penalty=1, mu=2.0).movies
    assert movies_df.where("movie_id = 10").first().effect == 15 / 8


def test_rmse_is_null_when_any_row_cannot_be_scored(spark, model):
    scored_df = model.predict(
        create_literal_df(spark, [*TEST_ROWS, (9, 10, 3.0)], SCHEMA)
    )
    assert tuple(scored_df.agg(rmse("prediction"), F.max("unseen")).first()) == (
        None,
        "user",
    )


def test_fallback_prediction_uses_available_effects(spark, model, catalogue):
    unseen_df = create_literal_df(
        spark, [(2, 50, None), (9, 99, None), (None, None, None)], SCHEMA
    )
    scored_df = model.with_unrated_movies(catalogue).predict_with_fallback(unseen_df)
    assert collect_predictions(scored_df) == pytest.approx(
        [3 - 3 / 8 - 1 / 4, 3 - 67 / 192, 3 - 67 / 192]
    )


def test_model_save_and_load_round_trip(spark, model, train, tmp_path):
    Output(spark, str(tmp_path)).publish("model", model.tables())
    loaded = EffectModel.load(Output(spark, str(tmp_path))["model"])
    assert (loaded.summary, loaded.penalty) == (model.summary, model.penalty)
    assert tuples(loaded.predict(train)) == tuples(model.predict(train))


@pytest.mark.parametrize("rating", [None, float("nan")])
def test_fit_rejects_null_or_nan_ratings(spark, rating):
    with pytest.raises(ValueError, match="null or NaN"):
        fit_effects(create_literal_df(spark, [*TRAIN_ROWS, (1, 10, rating)], SCHEMA))


def test_fit_rejects_negative_penalty(train):
    with pytest.raises(ValueError, match="penalty"):
        fit_effects(train, penalty=-1)


def test_replace_out_of_range_does_not_clamp_in_range_predictions(spark):
    expected = {-0.1: 0.5, 0.0: 0.0, 0.2: 0.2, 4.8: 4.8, 5.0: 5.0, 5.1: 4.5, None: None}
    raw_df = create_literal_df(spark, [(value,) for value in expected], "raw DOUBLE")
    replaced_df = raw_df.select("raw", replace_out_of_range(col("raw"), 0.5, 4.5))
    assert dict(replaced_df.collect()) == expected


def test_mark_best_ignores_null_rmse_and_breaks_ties_by_smallest_penalty(spark):
    points = [(1.0, 0.5), (0.0, None), (0.25, 0.5), (2.0, 0.5 - 1e-15)]
    curve_df = create_literal_df(spark, points, "penalty DOUBLE, rmse DOUBLE")
    assert tuples(mark_best(curve_df).where("is_best").select("penalty")) == [(0.25,)]


def test_release_year_is_extracted_by_position(spark):
    expected = {
        "Café (2001)": 2001,
        "2010 (Sequel) (1984)": 1984,
        "Ox [1984]": 1984,
        "1975🎞": 1975,
    }
    expected |= dict.fromkeys(
        ["No Year", "300", "1984", "Ox 1984", "Pad (1999) ", "(２０１８)", None]
    )
    titles_df = create_literal_df(
        spark, [(title,) for title in expected], "title STRING"
    )
    assert dict(titles_df.select("title", extract_release_year()).collect()) == expected


def test_converged_effects_are_stable_when_refitted(spark, data_dir):
    effects = (
        converged_effects(spark, data_dir).toArrow().to_pandas().set_index("group_id")
    )
    ratings = read_ratings(spark, data_dir).toArrow().to_pandas()
    for dim, fixed_dim in (("movie", "user"), ("user", "movie")):
        offsets = ratings[f"{fixed_dim}_id"].map(
            effects[effects.dimension == fixed_dim].effect
        )
        groups = (ratings.rating - ratings.rating.mean() - offsets).groupby(
            ratings[f"{dim}_id"]
        )
        actual = effects[effects.dimension == dim].sort_index()
        assert actual.n.to_dict() == groups.count().to_dict()
        np.testing.assert_allclose(
            actual.effect, groups.sum() / (groups.count() + 3), 0, 0.001
        )


def test_joint_fit_matches_closed_form_ridge_solution(train):
    groups = [10, 20, 30, 40, 1, 2, 3]
    design = np.array(
        [[group in row[:2] for group in groups] for row in TRAIN_ROWS], float
    )
    centred = np.array([row[2] for row in TRAIN_ROWS]) - 3
    expected = np.linalg.solve(
        design.T @ design + 3 * np.eye(len(groups)), design.T @ centred
    )
    actual = tuples(fit_jointly(train, tolerance=1e-9).effects())
    assert [row[-1] for row in actual] == pytest.approx(expected, abs=1e-8)
