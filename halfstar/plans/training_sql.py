"""DuckDB SQL queries for model selection, final model training and validation."""

from halfstar.plans.sql_parts import (
    ALL_EFFECTS_SUBQUERY,
    PENALTY_GRID,
    range_adjusted_sql,
    effects,
    holdout_ctes,
    inner_split_ctes,
    build_query,
    rmse,
    score_known_rows_sql,
)

_STEP_PREDICTIONS = (
    "mu",
    "by_movie",
    "by_user",
    "by_year",
    "by_year",
    range_adjusted_sql("by_year"),
)
_TRAIN_MEAN = "coalesce((SELECT avg(rating) FROM inner_split WHERE subset = 'train'), avg(rating))"


def _tuning_curves_sql(penalty_query: str) -> str:
    return build_query(
        "train AS (SELECT * FROM inner_split WHERE subset = 'train')",
        "test AS (SELECT * FROM inner_split WHERE subset = 'test')",
        effects(penalty_query),
        f"""SELECT unnest([1, 2, 3, 4, 5, 6]) AS step, penalty, count(rating) AS n,
                   unnest([{", ".join(map(rmse, _STEP_PREDICTIONS))}]) AS rmse
            FROM penalties LEFT JOIN {score_known_rows_sql("test")} USING (penalty) GROUP BY penalty""",
    )


def _final_model_ctes(
    seed: int = 1,
    outer_divisor: int = 10,
    inner_divisor: int = 5,
    penalty_query: str = PENALTY_GRID,
) -> str:
    return f"""{holdout_ctes(outer_divisor, seed)}, {inner_split_ctes(inner_divisor, seed)},
    compared AS MATERIALIZED (
        SELECT * FROM ({_tuning_curves_sql(penalty_query)}) WHERE step > 4 OR penalty = 0
        QUALIFY row_number() OVER (PARTITION BY step ORDER BY round(rmse, 12), penalty) = 1),
    train AS (SELECT * FROM dev),
    {effects("SELECT penalty FROM compared WHERE step = 6", mu=_TRAIN_MEAN)},
    validated AS (
        SELECT user_id, movie_id, rating, ts, by_year AS raw_prediction,
               {range_adjusted_sql("by_year")} AS prediction
        FROM {score_known_rows_sql("validation")})"""


def leaderboard(*design_args: int | str) -> str:
    """Build the leaderboard query from a seed, outer and inner divisors, and a penalty query.

    A divisor of n samples 1/n of the rows for that split.
    """
    return build_query(
        _final_model_ctes(*design_args),
        f"""SELECT step,
                   ['Overall mean', 'Movie effects', 'Movie and user effects',
                    'Movie, user and year effects', 'Shrunk effects',
                    'Shrunk effects, kept on the scale', 'Final model on the validation set'
                   ][step] AS method,
                   CASE WHEN step > 4 THEN penalty END AS penalty, n, rmse
            FROM (SELECT * FROM compared
                  UNION ALL
                  SELECT 7, (SELECT penalty FROM penalties), count(*), {rmse("prediction")}
                  FROM validated)""",
    )


MODEL_LEADERBOARD_SQL = leaderboard()

TRAIN_FINAL_MODEL_SQL = build_query(
    _final_model_ctes(),
    f"SELECT dimension, group_id, n, effect, mu, penalty FROM {ALL_EFFECTS_SUBQUERY}, overall, penalties",
)

FINAL_VALIDATION_SQL = build_query(_final_model_ctes(), "SELECT * FROM validated")
