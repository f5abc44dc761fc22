"""Check connected components, audience overlaps and similarities against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from halfstar.operators.components import connected_components, rating_components
from halfstar.plans.fitting import rating_graph_components
from halfstar.session import create_literal_df
from halfstar.sources.tables import read_ratings
from tests.support import tuples

EDGE_SCHEMA = "user_id BIGINT, movie_id BIGINT"


def read_edges(spark, data_dir):
    return tuples(read_ratings(spark, data_dir).select("user_id", "movie_id"))


def compute_reference_components(edges):
    components = {}
    for user, movie in edges:
        endpoints = ("user", user), ("movie", movie)
        user_component, movie_component = (
            components.setdefault(node, {node}) for node in endpoints
        )
        if user_component is not movie_component:
            merged = user_component | movie_component
            components.update(dict.fromkeys(merged, merged))
    rows = []
    for component in {
        id(component): component for component in components.values()
    }.values():
        movies = {node_id for node_type, node_id in component if node_type == "movie"}
        n_ratings = sum(movie in movies for _, movie in edges)
        rows.append((min(movies), len(component) - len(movies), len(movies), n_ratings))
    return sorted(rows)


def compute_reference_overlaps(edges):
    audiences = defaultdict(set)
    for user, movie in edges:
        audiences[movie].add(user)
    popular_movies = sorted(
        movie for movie, users in audiences.items() if len(users) >= 20
    )
    overlaps = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in combinations(popular_movies, 2)
    }
    return {pair: jaccard for pair, jaccard in overlaps.items() if jaccard >= 0.5}


def assert_high_recall(pairs, edges):
    expected = compute_reference_overlaps(edges)
    actual = tuples(pairs)
    assert all(expected[a, b] == jaccard for a, b, jaccard in actual)
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected)


def test_components_match_reference_implementation(spark, data_dir):
    expected = compute_reference_components(read_edges(spark, data_dir))
    assert tuples(rating_graph_components(spark, data_dir)) == expected


def test_long_chain_is_one_component_and_user_and_movie_ids_do_not_collide(
    spark, either_route
):
    edges = [(n, n + offset) for n in range(400) for offset in (0, 1)] + [
        (400, 1000),
        (1000, 2000),
    ]
    actual = rating_components(create_literal_df(spark, edges, EDGE_SCHEMA))
    assert tuples(actual) == [(0, 400, 401, 800), (1000, 1, 1, 1), (2000, 1, 1, 1)]


def test_component_label_is_min_reachable_node_id(spark, either_route):
    edges = [(n + 3, n) for n in range(-300, 600)] + [(0, 3), (9999, 9999)]
    actual = connected_components(create_literal_df(spark, edges, "a BIGINT, b BIGINT"))
    assert tuples(actual) == [(n, n % 3 - 300) for n in range(-300, 603)]


def test_components_ignore_duplicate_reversed_and_null_edges(spark):
    edges = [(2, 1), (1, 2), (2, 3), (4, 4), (5, None), (None, None)] * 3
    actual = connected_components(create_literal_df(spark, edges, "a BIGINT, b BIGINT"))
    assert sorted(map(tuple, actual.collect())) == [(1, 1), (2, 1), (3, 1)]
