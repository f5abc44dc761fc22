"""Test fits and sweeps when ratings exceed the block size and movies exceed the broadcast threshold."""

import re

import pytest
from halfstar.models.effects import fit_effects
from halfstar.models.sweep import penalty_grid, sweep_effects
from halfstar.operators import joins
from halfstar.session import BLOCK_ROWS, BROADCAST_BYTES, HOT_KEY_ROWS, settings
from halfstar.sources.tables import read_catalogue, read_probe, read_ratings
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_table,
    get_physical_plan,
)

# Of the 300 movies, only the few most-rated ones fit under this broadcast threshold.
LOW_BROADCAST_THRESHOLD_CONF = {
    BROADCAST_BYTES.key: 2000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("long_tail"))
    rows = [
        (n % 97 if n % 3 else 0, n % 7 if n % 4 else n // 4 % 300, n * n % 11 / 2, n)
        for n in range(2400)
    ]
    append_rows(data_dir, "ratings", rows[::2])
    append_rows(data_dir, "ratings", rows[1::2])
    append_rows(
        data_dir,
        "probe_ratings",
        [(n % 101, n * 7 % 320, n % 10 / 2, 0) for n in range(400)],
    )
    append_rows(
        data_dir, "movies", [(n, f"Movie (199{n % 5})", None) for n in range(2, 310)]
    )
    return [
        read(spark, data_dir) for read in (read_ratings, read_probe, read_catalogue)
    ]


@pytest.mark.parametrize("has_years", [True, False])
def test_fit_shuffles_per_user_sums_instead_of_ratings(
    spark, tables, monkeypatch, has_years
):
    ratings, _, catalogue = tables
    fit_args = (ratings, catalogue if has_years else None)
    expected = fit_effects(*fit_args).effects().toArrow()
    plans = []
    writer_cls = type(ratings.write)
    original_parquet = type(ratings.write).parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    with settings(spark, {**LOW_BROADCAST_THRESHOLD_CONF, BLOCK_ROWS.key: 500}):
        assert_same_table(fit_effects(*fit_args).effects().toArrow(), expected)
    assert not re.search(r"Exchange .*user_id#", "\n".join(plans))


@pytest.mark.parametrize(
    ("last", "keep_unseen", "hot_key_rows"),
    [("4", False, 100_000), ("20", True, 500), ("20", False, 100_000)],
)
def test_sweep_shuffles_by_user_once(spark, tables, last, keep_unseen, hot_key_rows):
    def compute_curve():
        sweep = sweep_effects(*tables, penalty_grid("0", last, "0.4"), keep_unseen)
        return sweep.curve(sweep.regularized_models())

    expected = compute_curve().toArrow()
    with settings(spark, {BLOCK_ROWS.key: 500, HOT_KEY_ROWS.key: hot_key_rows}):
        assert_same_table((actual := compute_curve()).toArrow(), expected)
    assert len(re.findall(r"- Exchange .*REPARTITION", get_physical_plan(actual))) == 1


def test_fit_does_not_shuffle_ratings_of_popular_movies(spark, tables, monkeypatch):
    ratings, _, catalogue = tables
    expected = fit_effects(ratings, catalogue).effects().toArrow()
    monkeypatch.delattr(joins, "salted_join")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_same_table(fit_effects(ratings, catalogue).effects().toArrow(), expected)


def test_sweep_does_not_shuffle_ratings_of_popular_movies(spark, tables, monkeypatch):
    def compute_curve():
        sweep = sweep_effects(*tables, [0.0, 3.0], keep_unseen=True)
        return sweep.curve({"rmse": sweep.prediction("year")}).toArrow()

    expected = compute_curve()
    original_join = joins.salted_join
    joined_row_counts = []

    def salted_join_spy(df, *args, **kwargs):
        joined_row_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    with settings(spark, {**LOW_BROADCAST_THRESHOLD_CONF, BLOCK_ROWS.key: 500}):
        assert_same_table(compute_curve(), expected)
    assert set(joined_row_counts) == {tables[1].count()}
