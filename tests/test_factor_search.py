"""The factor search ranks only the top of the catalogue and still returns exact results."""

import numpy as np

from halfstar.models import factor_search
from halfstar.models.factors import FactorModel, FactorTable
from halfstar.session import create_literal_df
from tests.support import tuples


def test_recommendations_are_exact_without_ranking_full_catalogue(spark, monkeypatch):
    rng = np.random.default_rng(6)
    # Multiples of 1/8 multiply without rounding error, which produces many exact score ties.
    users = rng.integers(-3, 4, (700, 3)) / 8
    movies = np.round(rng.normal(size=(6000, 3)) * (6, 8, 8)) / 8
    scores = movies[:, 0] + users[:, 1:] @ movies[:, 1:].T
    rated = (scores > 2) & (rng.random(scores.shape) < 0.3)

    def make_factor_table(key, vectors):
        rows = [(index, *vector) for index, vector in enumerate(vectors.tolist())]
        schema = f"{key} BIGINT, bias DOUBLE, f1 DOUBLE, f2 DOUBLE"
        return FactorTable(key, len(rows), create_literal_df(spark, rows, schema))

    with_place = factor_search.with_place
    ranked_row_counts = []

    def with_place_spy(df, *args, **kwargs):
        ranked_row_counts.append(df.count())
        return with_place(df, *args, **kwargs)

    monkeypatch.setattr(factor_search, "with_place", with_place_spy)
    monkeypatch.setattr(factor_search, "_USERS_PER_SHARD", 50)
    monkeypatch.setattr(factor_search, "_USERS_PER_PRODUCT", 16)
    model = FactorModel(
        3.0,
        2,
        make_factor_table("user_id", users),
        make_factor_table("movie_id", movies),
    )
    ratings = create_literal_df(
        spark, np.argwhere(rated).tolist(), "user_id BIGINT, movie_id BIGINT"
    )
    actual = tuples(factor_search.recommend_by_factors(model, ratings, page_size=300))

    top_movies = np.argsort(np.where(rated, np.inf, -scores), axis=1, kind="stable")[
        :, :10
    ]
    expected = [
        (user, rank + 1, movie) for (user, rank), movie in np.ndenumerate(top_movies)
    ]
    assert [row[:3] for row in actual] == expected
    assert sum(ranked_row_counts) < factor_search._N_NORM_BUCKETS * len(movies) / 2
