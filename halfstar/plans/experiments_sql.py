"""DuckDB reference queries for experiments, ablation, and model retraining and promotion."""

from halfstar.plans.sql_parts import (
    EVENTS_CTE,
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    PENALTY_GRID,
    range_adjusted_sql,
    valid_ratings_sql,
    effects,
    build_query,
    rmse,
    score_known_rows_sql,
    score_all_rows_sql,
)
from halfstar.plans.training_sql import leaderboard

_DESIGNS = ((1,), (2,), (3, 5, 4, "SELECT range * 2 / 5 FROM range(51)"))
_ALL_RUNS_SQL = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({leaderboard(*design)})"
    for run_no, design in enumerate(_DESIGNS, start=1)
)

RUN_EXPERIMENTS_SQL = f"""
    SELECT run_no, step, penalty, n, rmse,
           step < 7 AND rmse IS NOT NULL
           AND row_number() OVER (PARTITION BY run_no ORDER BY step = 7, round(rmse, 9), step) = 1
               AS is_best
    FROM ({_ALL_RUNS_SQL})"""

_ABLATION_PREDICTIONS = (
    "by_movie",
    "by_movie",
    "by_user",
    range_adjusted_sql("by_user"),
    "by_year",
    range_adjusted_sql("by_year"),
)
MODEL_ABLATION_SQL = build_query(
    HOLDOUT_CTES,
    INNER_SPLIT_CTES,
    "train AS (SELECT * FROM inner_split WHERE subset = 'train')",
    "test AS (SELECT * FROM inner_split WHERE subset = 'test')",
    effects(PENALTY_GRID),
    f"""points AS (
        SELECT unnest(['movie_fixed', 'movie', 'movie_user', 'movie_user_adjusted', 'full',
                       'full_adjusted']) AS model,
               penalty, count(rating) AS n, unnest([{", ".join(map(rmse, _ABLATION_PREDICTIONS))}]) AS rmse
        FROM penalties LEFT JOIN {score_known_rows_sql("test")} USING (penalty) GROUP BY penalty)""",
    """best AS (
        SELECT * FROM points WHERE model <> 'movie_fixed' OR penalty = 3
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(rmse, 12), penalty) = 1)""",
    """SELECT model, CASE WHEN n > 0 OR model = 'movie_fixed' THEN penalty END AS penalty, n, rmse,
              rmse - (SELECT rmse FROM best WHERE model = 'full_adjusted') AS rmse_gap
       FROM best""",
)


def _train_cte_before(cutoff_date: str) -> str:
    return f"""train AS (
        SELECT user_id, movie_id, rating FROM {valid_ratings_sql("ratings")}
        UNION ALL SELECT user_id, movie_id, rating FROM events WHERE logged_at < '{cutoff_date}')"""


def _evaluation_sql(model_name: str, *model_ctes: str) -> str:
    return build_query(
        *model_ctes,
        f"""SELECT '{model_name}' AS model, (SELECT penalty FROM penalties) AS penalty,
                   (SELECT count(*) FROM train) AS n_train, count(*) AS n,
                   {rmse("prediction")} AS rmse
            FROM {score_all_rows_sql("events")} WHERE logged_at >= '2025-02-19'""",
    )


_TUNED_PARAMS_SQL = build_query(
    _train_cte_before("2025-02-12"),
    effects(PENALTY_GRID),
    f"""SELECT mu, coalesce((SELECT penalty FROM {score_all_rows_sql("events")}
                             WHERE logged_at >= '2025-02-12' AND logged_at < '2025-02-19'
                             GROUP BY penalty HAVING count(prediction) > 0
                             ORDER BY round({rmse("prediction")}, 12), penalty LIMIT 1), 3) AS best
        FROM overall""",
)
_REFIT_CTES = effects(
    "SELECT best FROM tuned", mu="coalesce((SELECT mu FROM tuned), avg(rating))"
)

RETRAIN_AND_PROMOTE_SQL = build_query(
    EVENTS_CTE,
    f"tuned AS MATERIALIZED ({_TUNED_PARAMS_SQL})",
    f"served_now AS MATERIALIZED ({_evaluation_sql('current', _train_cte_before('-infinity'), effects())})",
    f"candidate AS MATERIALIZED ({_evaluation_sql('candidate', _train_cte_before('2025-02-19'), _REFIT_CTES)})",
    """SELECT *, model = (SELECT if(round(c.rmse, 9) < round(s.rmse, 9), c.model, s.model)
                          FROM candidate c, served_now s) AS is_served
       FROM (FROM served_now UNION ALL FROM candidate)""",
)
