"""DuckDB SQL equivalents of the line ingestion jobs."""

from halfstar.plans.sql_parts import (
    LINE_VALIDATION_CTES,
    MOVIE_ENTRIES_CTE,
    build_query,
)

READ_RATING_LINES_SQL = build_query(
    LINE_VALIDATION_CTES, "SELECT user_id, movie_id, rating, ts FROM good_lines"
)

READ_MOVIE_LINES_SQL = build_query(
    MOVIE_ENTRIES_CTE, "SELECT movie_id, title, genres FROM movie_entries"
)

REJECTED_RATING_LINES_SQL = build_query(
    LINE_VALIDATION_CTES,
    "SELECT line_id, file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL",
)
