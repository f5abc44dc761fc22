"""DuckDB reference queries for the evaluation reports."""

from halfstar.plans.sql_parts import (
    GENRES_CTE,
    VALID_TIMESTAMP_FILTER,
    PROBE_CTE,
    RATED_AT,
    TRAIN_CTE,
    range_adjusted_sql,
    log2_bucket_sql,
    valid_ratings_sql,
    effects,
    build_query,
    rmse,
    score_known_rows_sql,
)

_SHRUNK_MODEL_CTES = f"""{TRAIN_CTE}, {PROBE_CTE}, {effects()},
    tested AS MATERIALIZED (
        SELECT *, {range_adjusted_sql("by_year")} AS prediction, row_number() OVER () AS row_no
        FROM {score_known_rows_sql("probe")})"""

PLAIN_MODEL_SCORES_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    effects("SELECT 0"),
    f"""SELECT unnest(['mean', 'movie', 'movie_user', 'movie_user_year']) AS model, count(*) AS n,
               unnest([{rmse("mu")}, {rmse("by_movie")}, {rmse("by_user")}, {rmse("by_year")}])
                   AS rmse
        FROM {score_known_rows_sql("probe")}""",
)

SHRUNK_MOVIE_SCORE_SQL = build_query(
    _SHRUNK_MODEL_CTES,
    f"""SELECT count(*) AS n, {rmse("by_movie")} AS rmse, {rmse("movie_mean")} AS rmse_plain
        FROM tested
        JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY 1) USING (movie_id)""",
)

PROBE_PREDICTIONS_SQL = build_query(
    _SHRUNK_MODEL_CTES,
    "SELECT user_id, movie_id, rating, ts, by_year AS raw_prediction, prediction FROM tested",
)

RANGE_ADJUSTMENT_IMPACT_SQL = build_query(
    _SHRUNK_MODEL_CTES,
    f"""SELECT CASE WHEN by_year > 5 THEN 'above' WHEN by_year < 0 THEN 'below' ELSE 'inside' END
                   AS range_side,
               count(*) AS n, avg(by_year) AS mean_raw, {rmse("by_year")} AS rmse_raw,
               {rmse("prediction")} AS rmse_adjusted
        FROM tested GROUP BY 1""",
)

PREDICTION_CALIBRATION_SQL = build_query(
    _SHRUNK_MODEL_CTES,
    f"""SELECT floor(2 * prediction + 0.5) / 2 AS stars, count(*) AS n,
               avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
               {rmse("prediction")} AS rmse
        FROM tested GROUP BY 1""",
)

ERROR_BY_SUPPORT_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    effects("VALUES (0), (3)"),
    f"""errors AS (
        SELECT penalty, unnest(['user', 'movie']) AS dimension,
               unnest([{log2_bucket_sql("user_n")}, {log2_bucket_sql("movie_n")}]) AS band,
               pow(mu + coalesce(b_movie, 0) + coalesce(b_user, 0) - rating, 2) AS squared
        FROM (SELECT * FROM probe, penalties, overall)
        LEFT JOIN movie_effects USING (penalty, movie_id)
        LEFT JOIN user_effects USING (penalty, user_id))""",
    """SELECT dimension, band, count(*) FILTER (penalty = 0) AS n,
              sqrt(avg(squared) FILTER (penalty = 0)) AS rmse_plain,
              sqrt(avg(squared) FILTER (penalty = 3)) AS rmse_shrunk
       FROM errors GROUP BY 1, 2""",
)

MODEL_GAIN_SIGNIFICANCE_SQL = build_query(
    TRAIN_CTE,
    f"""probe AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM {valid_ratings_sql("probe_ratings")})""",
    effects("VALUES (0), (3)"),
    f"""steps AS (
        SELECT p.rating, [p.mu, p.by_movie, p.by_user, p.by_year, s.by_year,
                          {range_adjusted_sql("s.by_year")}] AS predictions
        FROM {score_known_rows_sql("probe")} p JOIN {score_known_rows_sql("probe")} s USING (row_no)
        WHERE p.penalty = 0 AND s.penalty = 3)""",
    """gains AS (
        SELECT step,
               pow(predictions[step - 1] - rating, 2) - pow(predictions[step] - rating, 2) AS gain
        FROM range(2, 7) t(step) LEFT JOIN steps ON true)""",
    """SELECT step::INTEGER AS step, count(gain) AS n, avg(gain) AS mean_gain,
              stddev_samp(gain) / sqrt(count(gain)) AS std_error
       FROM gains GROUP BY 1""",
)

GENRE_EFFECT_GAIN_SQL = build_query(
    _SHRUNK_MODEL_CTES,
    GENRES_CTE,
    f"""likings AS (
        SELECT user_id, genre, sum(rating - by_user) / (count(*) + 3) AS liking
        FROM {score_known_rows_sql("train")} JOIN genres USING (movie_id) GROUP BY 1, 2)""",
    """liked AS (
        SELECT row_no, rating, by_user, avg(coalesce(liking, 0)) AS liking
        FROM tested LEFT JOIN genres USING (movie_id) LEFT JOIN likings USING (user_id, genre)
        GROUP BY 1, 2, 3)""",
    f"""SELECT unnest(['base', 'genre']) AS model, count(*) AS n,
               unnest([{rmse("by_user")}, {rmse("by_user + liking")}]) AS rmse
        FROM liked""",
)

_PERIOD_INDEX_EXPR = "floor(ts / (86400 * period_days))"
TIME_EFFECT_GAIN_SQL = build_query(
    _SHRUNK_MODEL_CTES,
    "lengths(period_days) AS (VALUES (7), (30), (365))",
    f"""periods AS (
        SELECT period_days AS days, {_PERIOD_INDEX_EXPR} AS period,
               sum(rating - by_user) / (count(*) + 3) AS b_time
        FROM {score_known_rows_sql("train")}, lengths GROUP BY 1, 2)""",
    f"""SELECT period_days, count(rating) AS n, {rmse("by_user")} AS rmse_base,
               {rmse("by_user + coalesce(b_time, 0)")} AS rmse_time
        FROM lengths LEFT JOIN tested ON true
        LEFT JOIN periods ON days = period_days AND period IS NOT DISTINCT FROM {_PERIOD_INDEX_EXPR}
        GROUP BY 1""",
)

YEARLY_BACKTEST_SQL = build_query(
    f"""dated AS (
        SELECT *, year({RATED_AT}) AS year FROM {valid_ratings_sql("ratings")} WHERE {VALID_TIMESTAMP_FILTER})""",
    """past AS (
        SELECT test_year, user_id, movie_id, rating
        FROM dated JOIN (SELECT DISTINCT year AS test_year FROM dated) ON year < test_year)""",
    "means AS (SELECT test_year, count(*) AS n_train, avg(rating) AS mu FROM past GROUP BY 1)",
    """movie_effects AS (
        SELECT test_year, movie_id, sum(rating - mu) / (count(*) + 3) AS b_movie
        FROM past NATURAL JOIN means GROUP BY 1, 2)""",
    """user_effects AS (
        SELECT test_year, user_id, sum(rating - mu - b_movie) / (count(*) + 3) AS b_user
        FROM past NATURAL JOIN means NATURAL JOIN movie_effects GROUP BY 1, 2)""",
    f"""SELECT test_year::INTEGER AS test_year, n_train, count(b_movie + b_user) AS n_scored,
               count(*) - n_scored AS n_unseen, {rmse("mu + b_movie + b_user")} AS rmse
        FROM (SELECT year AS test_year, user_id, movie_id, rating FROM dated) NATURAL JOIN means
        NATURAL LEFT JOIN movie_effects NATURAL LEFT JOIN user_effects
        GROUP BY 1, 2""",
)
