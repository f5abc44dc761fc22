"""DuckDB SQL equivalents of the profiling reports."""

from halfstar.plans.sql_parts import CATALOGUE_SUBQUERY, valid_ratings_sql, build_query

_ENRICHED_CTE = f"""enriched AS (
    SELECT user_id, movie_id, rating, ts, title, genres, movie_year
    FROM ratings LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id))"""

MOVIE_RELEASE_YEAR_SQL = f"SELECT movie_id, title, movie_year FROM {CATALOGUE_SUBQUERY}"

ENRICH_RATINGS_SQL = build_query(_ENRICHED_CTE, "SELECT * FROM enriched")

COLUMN_PROFILE_SQL = build_query(
    _ENRICHED_CTE,
    """profile AS (
        SELECT unnest(['user_id', 'movie_id', 'rating', 'ts', 'title', 'genres', 'movie_year'])
                   AS column_name,
               unnest(['bigint', 'bigint', 'double', 'bigint', 'string', 'string', 'int'])
                   AS data_type,
               count(*) AS n_rows,
               count(*) - unnest([count(user_id), count(movie_id),
                                  count(*) FILTER (NOT isnan(rating)), count(ts), count(title),
                                  count(genres), count(movie_year)]) AS n_missing
        FROM enriched)""",
    "SELECT *, n_missing > 0 AS any_missing FROM profile",
)

PREVIEW_RATINGS_SQL = build_query(
    _ENRICHED_CTE,
    """SELECT (row_number() OVER (ORDER BY user_id, movie_id, ts NULLS LAST, rating NULLS LAST))
                  ::INTEGER AS place, *
       FROM enriched QUALIFY place <= 6""",
)

RATING_QUALITY_AUDIT_SQL = build_query(
    f"""defects(defect, n_rows) AS (
        SELECT 'missing_rating', count(*) FILTER (rating IS NULL OR isnan(rating)) FROM ratings
        UNION ALL SELECT 'off_scale_rating', count(*) FROM ratings
                  WHERE NOT isnan(rating) AND (rating < 0 OR rating > 5)
        UNION ALL SELECT 'missing_ts', count(*) FROM ratings WHERE ts IS NULL
        UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
        UNION ALL SELECT 'no_year', count(*) FROM ratings JOIN {CATALOGUE_SUBQUERY} USING (movie_id)
                  WHERE movie_year IS NULL
        UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
                  FROM ratings
        UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id))
                  FROM ratings)""",
    "SELECT *, n_rows / (SELECT nullif(count(*), 0) FROM ratings) AS share FROM defects",
)

RATING_SUMMARY_SQL = f"""
    SELECT count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
    FROM {valid_ratings_sql("ratings")}"""
