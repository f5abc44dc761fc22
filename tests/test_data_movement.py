"""Tests for how jobs shuffle and join the ratings when broadcasts are disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.models.effects import fit_effects
from halfstar.models.recommend import diff_recommendations
from halfstar.operators import cores, joins
from halfstar.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    learning,
    maintenance,
    maintenance_sql,
)
from halfstar.session import (
    BLOCK_ROWS,
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    create_literal_df,
    settings,
)
from halfstar.sources.tables import read_catalogue, read_ratings
from tests import support

NO_BROADCAST_CONF = {BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Provide a function that runs a job without broadcasts and returns its physical plans as text.

    If reference SQL is given, the job's result is also checked against it.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        plans.append(support.get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(job, sql=None, data_dir=awkward_dir):
        with settings(spark, NO_BROADCAST_CONF):
            result_df = job(spark, str(data_dir))
            plans.append(support.get_physical_plan(result_df))
            if sql:
                support.assert_matches_sql(result_df, sql, data_dir)
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return run_job


def test_shuffled_lookup_partition_count_scales_with_row_count(spark):
    lookup_df = spark.range(500).toDF("key")
    with settings(
        spark, {**NO_BROADCAST_CONF, HOT_KEY_ROWS.key: 100, BLOCK_ROWS.key: 100}
    ):
        for n_rows in (1000, 2000):
            df = spark.range(n_rows).selectExpr("id % 500 AS key")
            assert (
                joins.lookup(df, lookup_df, "key").rdd.getNumPartitions()
                == n_rows / 100
            )


def test_point_in_time_features_avoid_timestamp_join_and_handle_ties_and_extremes(
    spark, plans_of, tmp_path
):
    timestamps = [7] * 200 + [*range(-100, 100), None, -(2**63), 2**63 - 2, 2**63 - 1]
    rows = [
        (n % 2 * n % 9, n % 3 * n % 11, n % 50 / 10, ts)
        for n, ts in enumerate(timestamps)
    ]
    support.append_rows(tmp_path, "ratings", rows)
    support.append_rows(
        tmp_path, "movies", [(n, f"Movie (199{n % 2})", None) for n in range(8)]
    )
    job = datasets.point_in_time_features
    sql = datasets_sql.POINT_IN_TIME_FEATURES_SQL
    with settings(spark, {HOT_KEY_ROWS.key: 60}):
        assert not re.search(r"Join .*\bts#", plans_of(job, sql, tmp_path))


def test_feature_model_does_not_shuffle_ratings_exploded_by_genre(plans_of):
    plans = plans_of(learning.feature_model_predictions)
    assert not re.search(r"Exchange .*user_id#.*genre#", plans)


def test_genre_summary_counts_users_without_genre_user_shuffle(plans_of):
    plans = plans_of(
        exploration.genre_rating_summary, exploration_sql.GENRE_RATING_SUMMARY_SQL
    )
    assert not re.search(r"Exchange .*genre#.*user_id#", plans)


def test_recommendation_diff_compares_one_row_per_user(spark):
    schema = "user_id BIGINT, place INT, movie_id BIGINT"
    old_df = create_literal_df(
        spark, [(1, 1, 5), (1, 2, 6), (1, 3, 7), (2, 1, 5)], schema
    )
    new_df = create_literal_df(spark, [(1, 1, 5), (1, 2, 7), (3, 1, 6)], schema)
    changes_df = diff_recommendations(old_df, new_df)
    assert not re.search(r"Exchange .*place#", support.get_physical_plan(changes_df))
    assert support.tuples(changes_df) == [
        (1, 2, 6, 7, "update"),
        (1, 3, 7, None, "delete"),
        (2, 1, 5, None, "delete"),
        (3, 1, None, 6, "insert"),
    ]


def test_k_core_skips_block_peeling_when_pruning_converges_quickly(spark, monkeypatch):
    core = [(user, movie) for user in range(3) for movie in range(3)]
    periphery = [(user, 0) for user in range(10, 20)] + [(20, 9), (21, 9), (21, 0)]
    ratings_df = create_literal_df(
        spark, core + periphery, "user_id BIGINT, movie_id BIGINT"
    )
    monkeypatch.delattr(cores, "_peel")
    with settings(spark, NO_BROADCAST_CONF):
        assert support.tuples(cores.dense_core(ratings_df, 2)) == core


def test_genre_effect_gain_does_not_shuffle_by_genre(plans_of):
    plans = plans_of(evaluation.genre_effect_gain, evaluation_sql.GENRE_EFFECT_GAIN_SQL)
    assert not re.search(r"Exchange .*genre#", plans)


def test_fit_with_year_effects_joins_ratings_once(spark, awkward_dir, monkeypatch):
    tables = read_ratings(spark, awkward_dir), read_catalogue(spark, awkward_dir)
    expected = fit_effects(*tables).effects().toArrow()
    original_join = joins.salted_join
    join_keys = []

    def spy_join(df, lookup_df, on, *args, **kwargs):
        join_keys.append(on)
        return original_join(df, lookup_df, on, *args, **kwargs)

    monkeypatch.setattr(joins, "salted_join", spy_join)
    with settings(spark, support.LARGE_SCALE_CONF):
        support.assert_same_table(fit_effects(*tables).effects().toArrow(), expected)
    assert join_keys == [["movie_id"]]


def test_bulk_upsert_merges_in_one_pass_without_join(plans_of):
    plans = plans_of(
        maintenance.upsert_latest_ratings, maintenance_sql.UPSERT_LATEST_RATINGS_SQL
    )
    assert "Join" not in plans


def test_backtest_joins_ratings_once(plans_of):
    plans = plans_of(evaluation.yearly_backtest, evaluation_sql.YEARLY_BACKTEST_SQL)
    assert plans.count("Join") == 1
