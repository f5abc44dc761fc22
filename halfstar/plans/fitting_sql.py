"""DuckDB SQL queries for the fitted effects and their distributions."""

from halfstar.plans.sql_parts import (
    ALL_EFFECTS_SUBQUERY,
    THIRTY_BIN_WIDTH,
    TRAIN_CTE,
    histogram_sql,
    effects,
    build_query,
)

PLAIN_EFFECTS_SQL = build_query(
    TRAIN_CTE, effects("SELECT 0"), f"SELECT * FROM {ALL_EFFECTS_SUBQUERY}"
)

SHRUNK_EFFECTS_SQL = build_query(
    TRAIN_CTE, effects(), f"SELECT * FROM {ALL_EFFECTS_SUBQUERY}"
)

EFFECT_HISTOGRAMS_SQL = build_query(
    TRAIN_CTE,
    effects("SELECT 0"),
    f"""SELECT dimension, bin_no, lo, hi, height AS n_groups
        FROM {histogram_sql(f"SELECT dimension, effect FROM {ALL_EFFECTS_SUBQUERY}", THIRTY_BIN_WIDTH)}""",
)

SHRUNK_MOVIE_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    """SELECT movie_id, count(*) AS n,
              sum(rating - (SELECT avg(rating) FROM train)) AS residual_sum,
              residual_sum / n AS plain_effect, residual_sum / (n + 3) AS effect
       FROM train GROUP BY movie_id""",
)

_RAW_BIN_WIDTH = "((max(x) - min(x)) / ceil(log2(count(*)) + 1))"
_BIN_WIDTH_MAGNITUDE = f"pow(10, floor(log10({_RAW_BIN_WIDTH})))"
_ROUNDED_BIN_WIDTH = f"""
    CASE WHEN max(x) - min(x) <= 1e-12 THEN 0.1
         WHEN {_RAW_BIN_WIDTH} / {_BIN_WIDTH_MAGNITUDE} < 1.4 THEN {_BIN_WIDTH_MAGNITUDE}
         WHEN {_RAW_BIN_WIDTH} / {_BIN_WIDTH_MAGNITUDE} < 2.8 THEN 2 * {_BIN_WIDTH_MAGNITUDE}
         WHEN {_RAW_BIN_WIDTH} / {_BIN_WIDTH_MAGNITUDE} < 7 THEN 5 * {_BIN_WIDTH_MAGNITUDE}
         ELSE 10 * {_BIN_WIDTH_MAGNITUDE} END"""
SHRUNK_EFFECT_HISTOGRAM_SQL = build_query(
    TRAIN_CTE,
    effects(),
    f"""SELECT bin_no, lo, hi, height AS n_movies
        FROM {histogram_sql("SELECT 'movie', b_movie FROM movie_effects", _ROUNDED_BIN_WIDTH, shift=0)}""",
)
