"""DuckDB reference queries for the modelling datasets and feature screening."""

from halfstar.plans.sql_parts import (
    CATALOGUE_SUBQUERY,
    GENRES_CTE,
    HOLDOUT_CTES,
    TRAIN_CTE,
    build_query,
)

_CANDIDATES = {
    "user": "user_id",
    "movie": "movie_id",
    "year": "movie_year",
    "title": "title",
    "genres": "genres",
    "genre_count": "coalesce(n_genres, 0)",
    "week": "floor(ts / 604800)",
}
_GROUPS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dimension, count(dev_rating) AS size, avg(dev_rating) AS mean,
               count(*) AS n_rows
        FROM enriched GROUP BY {key}"""
    for name, key in _CANDIDATES.items()
)

VARIABLE_SCREENING_SQL = build_query(
    HOLDOUT_CTES,
    GENRES_CTE,
    f"""enriched AS (
        FROM (SELECT *, rating AS dev_rating FROM dev UNION ALL SELECT *, NULL FROM validation)
        LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id)
        LEFT JOIN (SELECT movie_id, count(*) n_genres FROM genres GROUP BY 1) USING (movie_id))""",
    """overall AS (
        SELECT count(*) AS n, avg(rating) AS mu,
               if(count(DISTINCT rating) > 1, n * var_pop(rating), NULL) AS squares
        FROM dev)""",
    f"""SELECT dimension, n, count(mean) AS n_groups,
               sum(size * (mean - mu) ** 2) / squares AS explained,
               1 - (1 - explained) * (n - 1) / nullif(n - n_groups, 0) AS explained_adjusted,
               sum(if(size = 0, n_rows, 0))::BIGINT AS n_unmatched
        FROM unnest({list(_CANDIDATES)}) t(dimension) LEFT JOIN ({_GROUPS}) USING (dimension),
             overall
        GROUP BY dimension, n, squares""",
)

_PRECEDING_WINDOW = "ORDER BY ts NULLS FIRST RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"
_SHRUNK_MEANS = ", ".join(
    f"""count(timed) OVER (PARTITION BY {key} {_PRECEDING_WINDOW}) AS {name}_n,
        (coalesce(sum(timed) OVER (PARTITION BY {key} {_PRECEDING_WINDOW}), 0) + 3 * mu) / ({name}_n + 3)
            AS {name}_mean"""
    for name, key in (
        ("movie", "movie_id"),
        ("user", "user_id"),
        ("year", "movie_year"),
    )
)

POINT_IN_TIME_FEATURES_SQL = build_query(
    TRAIN_CTE,
    f"""SELECT user_id, movie_id, rating, ts, avg(timed) OVER ({_PRECEDING_WINDOW}) AS mu, {_SHRUNK_MEANS}
        FROM (SELECT *, if(ts IS NULL, NULL, rating) AS timed FROM train)
        LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id)""",
)

DENSE_CORE_RATINGS_SQL = build_query(
    TRAIN_CTE,
    """peeled AS (
        SELECT DISTINCT user_id, movie_id, false AS is_settled FROM train
        UNION ALL
        SELECT user_id, movie_id, bool_and(stays) OVER ()
        FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                        AND count(*) OVER (PARTITION BY movie_id) >= 5 AS stays
              FROM peeled WHERE NOT is_settled)
        QUALIFY stays)""",
    "SELECT * FROM train SEMI JOIN (FROM peeled WHERE is_settled) USING (user_id, movie_id)",
)
