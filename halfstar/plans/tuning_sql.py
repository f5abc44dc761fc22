"""DuckDB SQL for the tuning curves, refitting the model for each penalty."""

from halfstar.plans.sql_parts import (
    PENALTY_GRID,
    PROBE_CTE,
    TRAIN_CTE,
    range_adjusted_sql,
    valid_ratings_sql,
    effects,
    build_query,
    rmse,
    score_known_rows_sql,
)

_TUNING_CURVE_CTES = f"""{TRAIN_CTE}, {PROBE_CTE}, {effects(PENALTY_GRID)},
    curves AS (
        SELECT penalty, count(rating) AS n, {rmse("by_movie")} AS movie,
               {rmse("by_user")} AS movie_user, {rmse(range_adjusted_sql("by_user"))} AS movie_user_adjusted,
               {rmse("by_year")} AS "full", {rmse(range_adjusted_sql("by_year"))} AS full_adjusted
        FROM penalties LEFT JOIN {score_known_rows_sql("probe")} USING (penalty) GROUP BY penalty)"""


def _is_best_sql(penalty_cols: str = "penalty") -> str:
    is_top_rank = (
        f"row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, {penalty_cols}) = 1"
    )
    return f"rmse IS NOT NULL AND {is_top_rank} AS is_best"


TUNE_MOVIE_PENALTY_SQL = build_query(
    _TUNING_CURVE_CTES,
    f"SELECT *, {_is_best_sql()} FROM (SELECT penalty, n, movie AS rmse FROM curves)",
)

TUNE_MOVIE_USER_PENALTY_SQL = build_query(
    _TUNING_CURVE_CTES,
    "SELECT penalty, n, movie_user AS rmse, movie_user_adjusted AS rmse_adjusted FROM curves",
)

TUNE_FULL_PENALTY_SQL = build_query(
    _TUNING_CURVE_CTES,
    'SELECT penalty, n, "full" AS rmse, full_adjusted AS rmse_adjusted FROM curves',
)

BEST_PENALTIES_SQL = build_query(
    _TUNING_CURVE_CTES,
    """SELECT model, CASE WHEN rmse IS NOT NULL THEN penalty END AS penalty, rmse
       FROM curves UNPIVOT INCLUDE NULLS (
           rmse FOR model IN (movie, movie_user, movie_user_adjusted, "full", full_adjusted))
       QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(rmse, 12), penalty) = 1""",
)

TUNE_SEPARATE_PENALTIES_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    effects("SELECT * FROM range(11)"),
    f"""surface AS (
        SELECT m.penalty AS movie_penalty, u.penalty AS user_penalty, count(rating) AS n,
               {rmse("by_movie + b_user * (user_n + m.penalty) / (user_n + u.penalty)")} AS rmse
        FROM penalties m LEFT JOIN {score_known_rows_sql("probe")} s ON m.penalty = s.penalty, penalties u
        GROUP BY 1, 2)""",
    f"SELECT *, {_is_best_sql('movie_penalty, user_penalty')} FROM surface",
)

_FOLD_INDEX_EXPR = "((user_id::HUGEINT + movie_id) % 5 + 5) % 5"
_FOLD_PREDICTIONS_SQL = " UNION ALL ".join(
    "SELECT * FROM ({})".format(
        build_query(
            f"train AS (SELECT * FROM {valid_ratings_sql('ratings')} WHERE {_FOLD_INDEX_EXPR} <> {fold})",
            f"tested AS (SELECT * FROM {valid_ratings_sql('ratings')} WHERE {_FOLD_INDEX_EXPR} = {fold})",
            effects(PENALTY_GRID),
            f"SELECT penalty, rating, by_user FROM {score_known_rows_sql('tested')}",
        )
    )
    for fold in range(5)
)
KFOLD_PENALTY_CURVE_SQL = build_query(
    f"""curve AS (
        SELECT penalty, count(rating) AS n, {rmse("by_user")} AS rmse
        FROM ({PENALTY_GRID}) t(penalty) LEFT JOIN ({_FOLD_PREDICTIONS_SQL}) USING (penalty)
        GROUP BY penalty)""",
    f"SELECT *, {_is_best_sql()} FROM curve",
)
