"""DuckDB SQL equivalents of the sampling and splitting jobs."""

from halfstar.plans.sql_parts import (
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    PROBE_CTE,
    TRAIN_CTE,
    build_query,
    unseen_key_sql,
)

STRATIFIED_SAMPLE_SQL = build_query(
    HOLDOUT_CTES,
    "SELECT user_id, movie_id, rating, ts, stratum FROM outer_draw WHERE drawn",
)

HOLDOUT_SPLIT_SQL = build_query(
    HOLDOUT_CTES,
    "SELECT *, 'dev' AS subset FROM dev UNION ALL SELECT *, 'validation' FROM validation",
)

TRAIN_TEST_SPLIT_SQL = build_query(
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    "SELECT * FROM inner_split WHERE subset <> 'dropped'",
)

_UNSEEN_KEY_EXPR = unseen_key_sql(
    "user_id NOT IN (SELECT user_id FROM train)",
    "movie_id NOT IN (SELECT movie_id FROM train)",
)
UNSEEN_KEY_ROWS_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    f"SELECT * FROM (SELECT *, {_UNSEEN_KEY_EXPR} AS unseen FROM probe) WHERE unseen NOT NULL",
)

SPLIT_BALANCE_SQL = build_query(
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    """SELECT subset, rating, count(*) AS n, count(DISTINCT user_id) AS n_users,
              count(DISTINCT movie_id) AS n_movies,
              count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share,
              sum(count(*)) OVER (PARTITION BY rating) / sum(count(*)) OVER () AS overall_share
       FROM (SELECT * FROM inner_split UNION ALL SELECT *, 'validation' FROM validation)
       GROUP BY subset, rating""",
)
