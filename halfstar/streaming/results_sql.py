"""DuckDB SQL for the expected result of each streaming job once all input has been processed."""

from halfstar.plans.sql_parts import (
    CATALOGUE_SUBQUERY,
    LINE_VALIDATION_CTES,
    EVENTS_CTE,
    VALID_TIMESTAMP_FILTER,
    RATED_AT,
    TRAIN_CTE,
    range_adjusted_sql,
    effects,
    build_query,
    rmse,
)

INGESTED_LINES_SQL = build_query(
    LINE_VALIDATION_CTES,
    """SELECT * FROM (
           SELECT file_name, count(*) - count(reason) AS n_loaded, count(reason) AS n_quarantined
           FROM checked_lines GROUP BY 1)
       LEFT JOIN (
           SELECT file_name, avg(rating) AS mean_rating, max(ts) AS max_ts
           FROM good_lines GROUP BY 1)
       USING (file_name)""",
)

LATEST_RATINGS_SQL = build_query(
    EVENTS_CTE,
    """SELECT user_id, movie_id, event_id, rating, ts FROM events
       QUALIFY row_number() OVER (
           PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1""",
)

MOVIE_EFFECTS_SQL = build_query(
    EVENTS_CTE,
    """SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
              sum(rating - (SELECT avg(rating) FROM events)) / (count(*) + 3) AS effect
       FROM events GROUP BY 1""",
)

WEEKLY_MOST_RATED_SQL = build_query(
    EVENTS_CTE,
    f"""SELECT week_start,
               (row_number() OVER (PARTITION BY week_start ORDER BY n DESC, movie_id))::INTEGER
                   AS place,
               movie_id, n, mean_rating
        FROM (SELECT date_trunc('week', {RATED_AT})::DATE AS week_start, movie_id, count(*) AS n,
                     avg(rating) AS mean_rating
              FROM events WHERE {VALID_TIMESTAMP_FILTER} GROUP BY 1, 2)
        QUALIFY place <= 10""",
)

SERVED_ANSWERS_SQL = build_query(
    TRAIN_CTE,
    effects(),
    f"""requests AS (
        SELECT DISTINCT request_id, user_id, movie_id, coalesce(movie_year, -1) AS year_key
        FROM score_requests LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id))""",
    f"""SELECT request_id, user_id, movie_id,
               {range_adjusted_sql("mu + coalesce(b_movie, 0) + coalesce(b_user, 0) + coalesce(b_year, 0)")}
                   AS prediction
        FROM requests LEFT JOIN year_effects USING (year_key) LEFT JOIN user_effects USING (user_id)
        LEFT JOIN movie_effects USING (movie_id), overall""",
)

DAILY_ERROR_SQL = build_query(
    TRAIN_CTE,
    EVENTS_CTE,
    effects(),
    f"""SELECT logged_at::DATE AS log_date, count(prediction) AS n_scored,
               count(*) - n_scored AS n_unseen, avg(prediction - rating) AS bias,
               {rmse("prediction")} AS rmse
        FROM (SELECT logged_at, rating, {range_adjusted_sql("mu + b_movie + b_user")} AS prediction
              FROM events LEFT JOIN movie_effects USING (movie_id)
              LEFT JOIN user_effects USING (user_id), overall)
        GROUP BY 1""",
)

REQUEST_OUTCOMES_SQL = build_query(
    EVENTS_CTE,
    """SELECT request_id, user_id, movie_id, event_id, rating
       FROM score_requests JOIN events USING (user_id, movie_id)
       WHERE logged_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at, event_id) = 1""",
)
