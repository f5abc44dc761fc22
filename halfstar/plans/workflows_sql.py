"""DuckDB SQL for preparing the development and validation sets."""

from halfstar.plans.sql_parts import (
    LINE_VALIDATION_CTES,
    MOVIE_ENTRIES_CTE,
    stratified_sample_ctes,
    build_query,
    release_year_sql,
)

PREPARE_DATASETS_SQL = build_query(
    LINE_VALIDATION_CTES,
    MOVIE_ENTRIES_CTE,
    stratified_sample_ctes("good_lines", "outer", 10),
    """listed AS (
        SELECT * FROM movie_entries QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))""",
    f"""SELECT user_id, movie_id, rating, ts, title, genres, {release_year_sql("title")} AS movie_year,
               CASE WHEN drawn AND covered THEN 'validation' ELSE 'dev' END AS subset
        FROM outer_draw LEFT JOIN listed USING (movie_id)""",
)
