import random
from collections import Counter
from itertools import product

import pytest

from halfstar.models.history import with_point_in_time_features
from halfstar.operators import cores
from halfstar.operators.screening import DIMENSIONS, screen_variables
from halfstar.session import BLOCK_ROWS, create_literal_df, settings
from tests.support import LARGE_SCALE_CONF, RATING_SCHEMA, tuples

PAIR_SCHEMA = "user_id BIGINT, movie_id BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING, movie_year INT"


def compute_reference_k_core(pairs, k):
    user_degrees, movie_degrees = (
        Counter(pair[side] for pair in set(pairs)) for side in (0, 1)
    )
    remaining = [
        (user, movie)
        for user, movie in pairs
        if min(user_degrees[user], movie_degrees[movie]) >= k
    ]
    return (
        sorted(remaining)
        if remaining == pairs
        else compute_reference_k_core(remaining, k)
    )


def test_multi_block_k_core_matches_reference_implementation(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(150), int(200 * rng.random() ** 3)) for _ in range(800)]
    pairs += [(500, 0)] * 400
    with settings(spark, {**LARGE_SCALE_CONF, BLOCK_ROWS.key: 150}):
        actual = tuples(
            cores.dense_core(create_literal_df(spark, pairs, PAIR_SCHEMA), 3)
        )
    assert actual == compute_reference_k_core(pairs, 3) and 0 < len(actual) < 700


def test_k_core_prunes_long_chain_in_one_iteration(spark, monkeypatch):
    chain = [(i, i + step) for i in range(3000) for step in range(5)]
    clique = [*product(range(-5, 0), repeat=2)]
    original_map_batches = cores.map_batches
    calls = []

    def spy_map_batches(*args, **kwargs):
        calls.append(args)
        return original_map_batches(*args, **kwargs)

    monkeypatch.setattr(cores, "map_batches", spy_map_batches)
    assert (
        tuples(cores.dense_core(create_literal_df(spark, chain + clique, PAIR_SCHEMA)))
        == clique
    )
    assert len(calls) == 1
    assert tuples(cores.dense_core(create_literal_df(spark, chain, PAIR_SCHEMA))) == []


def test_point_in_time_features_exclude_equal_and_null_timestamps(spark):
    rows = [
        (1, 10, 5.0, None),
        (1, 10, 1.0, -1),
        (2, 20, 3.0, -1),
        *[(1, 20, 4.0, 0)] * 2,
    ]
    catalogue = create_literal_df(spark, [(10, None, None, 1999)], MOVIE_SCHEMA)
    actual = tuples(
        with_point_in_time_features(
            create_literal_df(spark, rows, RATING_SCHEMA), catalogue
        )
    )
    no_history = (None, 0, None, 0, None, 0, None)
    with_history = (2.0, 1, 2.25, 1, 1.75, 1, 2.25)
    assert Counter(actual) == Counter(
        (*row, *(with_history if row[3] == 0 else no_history)) for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, 10, 4.0, -1), (1, 10, 4.0, -604_800)]])
def test_screening_returns_null_metrics_for_empty_or_constant_ratings(spark, rows):
    dev_df, validation_df = (
        create_literal_df(spark, r, RATING_SCHEMA) for r in (rows, [(1, 10, 1.0, 0)])
    )
    result_df = screen_variables(
        dev_df, validation_df, create_literal_df(spark, [], MOVIE_SCHEMA)
    )
    assert tuples(result_df) == [
        (name, len(rows), len(rows) // 2, None, None, name == "week" or not rows)
        for name in sorted(DIMENSIONS)
    ]
