"""DuckDB SQL queries for rating upserts, catalogue merges and recommendation diffs."""

from halfstar.plans.sql_parts import (
    EVENTS_CTE,
    TRAIN_CTE,
    build_query,
    recommendation_ctes,
    release_year_sql,
)

UPSERT_LATEST_RATINGS_SQL = build_query(
    TRAIN_CTE,
    EVENTS_CTE,
    """offered AS (
        SELECT user_id, movie_id, rating, ts, NULL::BIGINT AS event_id, false AS from_feed
        FROM train
        UNION ALL SELECT user_id, movie_id, rating, ts, event_id, true FROM events)""",
    """SELECT user_id, movie_id, rating, ts,
              CASE WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
                   WHEN from_feed THEN 'updated' ELSE 'kept' END AS outcome
       FROM offered
       QUALIFY row_number() OVER (
           PARTITION BY user_id, movie_id
           ORDER BY ts DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC) = 1""",
)

_LATEST_EDITS_CTE = """deciding AS (
    SELECT * FROM movie_edits WHERE edit_kind IN ('put', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)"""

MERGE_MOVIE_EDITS_SQL = build_query(
    _LATEST_EDITS_CTE,
    f"""SELECT movie_id, title, genres, {release_year_sql("title")} AS movie_year, edit_id
        FROM (SELECT movie_id, title, genres, edit_id FROM deciding WHERE edit_kind = 'put'
              UNION ALL SELECT *, NULL FROM movies ANTI JOIN deciding USING (movie_id))""",
)

_NOT_REMOVED_FILTER = (
    "movie_id NOT IN (SELECT movie_id FROM deciding WHERE edit_kind = 'remove')"
)

REPUBLISH_RECOMMENDATIONS_SQL = build_query(
    _LATEST_EDITS_CTE,
    f"merged_ratings AS MATERIALIZED ({UPSERT_LATEST_RATINGS_SQL})",
    f"merged_movies AS MATERIALIZED ({MERGE_MOVIE_EDITS_SQL})",
    f"earlier AS ({build_query(recommendation_ctes(), 'FROM lists')})",
    f"""later AS (
        WITH ratings AS (FROM merged_ratings), movies AS (SELECT movie_id, title FROM merged_movies)
        FROM ({build_query(recommendation_ctes(_NOT_REMOVED_FILTER), "FROM lists")}))""",
    """SELECT user_id, place, earlier.movie_id AS old_movie_id, later.movie_id AS new_movie_id,
              CASE WHEN old_movie_id IS NULL THEN 'insert'
                   WHEN new_movie_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind
       FROM earlier FULL JOIN later USING (user_id, place)
       WHERE old_movie_id IS DISTINCT FROM new_movie_id""",
)
