"""Check model selection on synthetic ratings with known effects against independently computed values."""

import pytest

from halfstar.plans.training import model_leaderboard
from halfstar.sources.outputs import Output
from halfstar.sources.tables import table_path
from tests.support import sample_dir

# Synthetic movies and ratings, derived from the sample part, lineitem and orders tables.
MOVIES_SQL = """
    SELECT p_partkey AS movie_id,
           p_name || ' (' || STRING(2008 - floor(p_size * p_size / 27)) || ')' AS title,
           p_type AS genres
    FROM {part}"""
RATINGS_SQL = """
    SELECT user_id, movie_id,
           least(10, greatest(1, 7 + noise + if(p_size > 35, 1, 0)
                                 + if(movie_id % 23 = 1, -5, movie_id % 5 - 2)
                                 + if(user_id % 19 = 1, -5, user_id % 5 - 2))) / 2 AS rating,
           ts
    FROM (SELECT floor(o_custkey * (l_orderkey % 20 + 1) / 20) AS user_id,
                 BIGINT(floor(l_partkey * l_quantity * l_quantity / 2500)) AS movie_id,
                 (l_orderkey + l_suppkey + l_linenumber) % 7 - 3 AS noise,
                 800000000 + l_orderkey * 2000 + l_linenumber AS ts
          FROM {lineitem} JOIN {orders} ON l_orderkey = o_orderkey)
    JOIN {part} ON p_partkey = movie_id"""


def test_leaderboard_matches_reference_rmse_and_penalties(spark, tmp_path):
    tables = {
        name: spark.read.parquet(table_path(sample_dir("sf0.01"), name))
        for name in ("part", "lineitem", "orders")
    }
    spark.sql(MOVIES_SQL, **tables).write.parquet(table_path(str(tmp_path), "movies"))
    spark.sql(RATINGS_SQL, **tables).write.parquet(table_path(str(tmp_path), "ratings"))
    output = Output(spark, str(tmp_path / "out"))

    scores = model_leaderboard(spark, str(tmp_path), output.path).collect()

    assert [row.n for row in scores] == [10_763] * 6 + [5_992]
    assert [row.penalty for row in scores] == [None] * 4 + [2.0, 1.75, 1.75]
    expected_rmse = [
        1.372235,
        1.173091,
        0.936698,
        0.936440,
        0.925440,
        0.923285,
        0.911617,
    ]
    assert [row.rmse for row in scores] == pytest.approx(expected_rmse, abs=1e-6)
    assert output["tuning"]["curves"].count() == 41
