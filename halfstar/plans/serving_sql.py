"""Brute-force DuckDB SQL queries for predictions, recommendations and rankings."""

from halfstar.plans.sql_parts import (
    GENRES_CTE,
    PROBE_CTE,
    TRAIN_CTE,
    range_adjusted_sql,
    log2_bucket_sql,
    effects,
    build_query,
    score_known_rows_sql,
    score_all_rows_sql,
    recommendation_ctes,
    unseen_key_sql,
)

BATCH_SCORE_REQUESTS_SQL = build_query(
    TRAIN_CTE,
    effects(),
    f"""SELECT request_id, user_id, movie_id,
               {range_adjusted_sql("mu + b_movie + b_user + b_year")} AS prediction,
               {unseen_key_sql("b_user IS NULL", "b_movie IS NULL")} AS unseen
        FROM (SELECT DISTINCT * FROM score_requests) LEFT JOIN movie_effects USING (movie_id)
        LEFT JOIN user_effects USING (user_id) LEFT JOIN year_effects USING (year_key), overall""",
)


def _with_support_bucket(table: str) -> str:
    support = "least(coalesce(user_n, 0), coalesce(movie_n, 0))"
    return f"""(SELECT s.*, {log2_bucket_sql(support)} AS band FROM {score_all_rows_sql(table)} s
                LEFT JOIN user_effects USING (user_id) LEFT JOIN movie_effects USING (movie_id))"""


PREDICTION_INTERVALS_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    effects(),
    f"""margins AS (
        SELECT band, list_sort(list(abs(rating - prediction)))[(9 * count(*) + 18) // 10] AS found
        FROM {_with_support_bucket("probe")} GROUP BY band)""",
    f"""SELECT request_id, band, prediction, coalesce(found, 5) AS margin,
               greatest(0, prediction - margin) AS lo, least(5, prediction + margin) AS hi
        FROM {_with_support_bucket("(SELECT DISTINCT * FROM score_requests)")} LEFT JOIN margins USING (band)""",
)

_RECOMMENDATION_CTES = recommendation_ctes()

RECOMMEND_TOP_MOVIES_SQL = build_query(_RECOMMENDATION_CTES, "SELECT * FROM lists")

RECOMMENDATION_HIT_RATE_SQL = build_query(
    _RECOMMENDATION_CTES,
    PROBE_CTE,
    "cutoffs(k) AS (VALUES (1), (5), (10))",
    """liked AS (
        SELECT user_id, movie_id FROM probe WHERE rating >= 4
        EXCEPT SELECT user_id, movie_id FROM train)""",
    """judged AS (
        SELECT k, user_id, count(*) AS n_liked, count(*) FILTER (place <= k) AS hits
        FROM liked LEFT JOIN lists USING (user_id, movie_id), cutoffs
        WHERE user_id IN (SELECT user_id FROM lists) GROUP BY 1, 2)""",
    """SELECT k, count(user_id) AS n_users, avg((hits > 0)::DOUBLE) AS hit_rate,
              avg(hits / k) AS mean_precision, avg(hits / n_liked) AS mean_recall
       FROM cutoffs LEFT JOIN judged USING (k) GROUP BY k""",
)

TOP_MOVIES_BY_GENRE_SQL = build_query(
    TRAIN_CTE,
    GENRES_CTE,
    effects(),
    """SELECT genre,
              (row_number() OVER (PARTITION BY genre
                                  ORDER BY round(mu + b_movie, 9) DESC, movie_id))::INTEGER
                  AS place,
              movie_id, title, movie_n AS n, mu + b_movie AS score
       FROM movie_effects JOIN genres USING (movie_id) JOIN movies USING (movie_id), overall
       QUALIFY place <= 10""",
)

_NEAREST_NEIGHBOUR_CTES = f"""{TRAIN_CTE}, {effects()},
    residuals AS MATERIALIZED (
        SELECT user_id, movie_id, avg(rating - by_user) AS residual
        FROM {score_known_rows_sql("train")} GROUP BY 1, 2),
    normed AS MATERIALIZED (
        SELECT *, sqrt(sum(residual * residual) OVER (PARTITION BY movie_id)) AS norm
        FROM residuals QUALIFY norm > 1e-12),
    cosines AS (
        SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
               sum(a.residual * b.residual) / (min(a.norm) * min(b.norm)) AS similarity
        FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY 1, 2 HAVING n_common >= 5 AND similarity > 0),
    nearest AS (
        SELECT movie_id,
               (row_number() OVER (PARTITION BY movie_id
                                   ORDER BY round(similarity, 9) DESC, other_movie_id))::INTEGER
                   AS place,
               other_movie_id, n_common, similarity
        FROM cosines QUALIFY place <= 10)"""

SIMILAR_MOVIES_SQL = build_query(_NEAREST_NEIGHBOUR_CTES, "SELECT * FROM nearest")

NEIGHBOUR_PREDICTIONS_SQL = build_query(
    _NEAREST_NEIGHBOUR_CTES,
    PROBE_CTE,
    f"""SELECT p.user_id, p.movie_id, count(residual)::INTEGER AS n_neighbours, by_user AS baseline,
               by_user + coalesce(sum(similarity * residual)
                                  / (1 + sum(similarity) FILTER (residual IS NOT NULL)), 0)
                   AS prediction
        FROM (SELECT DISTINCT user_id, movie_id, by_user FROM {score_known_rows_sql("probe")}) p
        LEFT JOIN nearest n ON n.movie_id = p.movie_id
        LEFT JOIN residuals r ON r.user_id = p.user_id AND r.movie_id = n.other_movie_id
        GROUP BY p.user_id, p.movie_id, by_user""",
)
