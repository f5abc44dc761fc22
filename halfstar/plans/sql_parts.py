"""Shared common table expressions (CTEs) used to build each job's DuckDB query.

The definitions favour clarity and are not optimized for scale.
"""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from a sequence of CTEs followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def valid_ratings_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE NOT isnan(rating) AND rating BETWEEN 0 AND 5)"


def release_year_sql(title: str) -> str:
    return f"TRY_CAST(regexp_extract({title}, '(?s)([0-9]{{4}}).$', 1) AS INTEGER)"


def rmse(prediction: str) -> str:
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def range_adjusted_sql(prediction: str) -> str:
    return f"""(CASE WHEN {prediction} > 5 THEN (SELECT highest FROM overall)
                     WHEN {prediction} < 0 THEN (SELECT lowest FROM overall)
                     ELSE {prediction} END)"""


def log2_bucket_sql(count: str) -> str:
    return (
        f"(CASE WHEN {count} > 0 THEN pow(2, floor(log2({count}))) ELSE 0 END)::BIGINT"
    )


def unseen_key_sql(user_unseen: str, movie_unseen: str) -> str:
    return f"""CASE WHEN {user_unseen} AND {movie_unseen} THEN 'both'
                    WHEN {user_unseen} THEN 'user' WHEN {movie_unseen} THEN 'movie' END"""


TRAIN_CTE = f"train AS {valid_ratings_sql('ratings')}"
PROBE_CTE = f"probe AS {valid_ratings_sql('probe_ratings')}"
EVENTS_CTE = f"events AS (SELECT DISTINCT * FROM {valid_ratings_sql('rating_feed')})"
CATALOGUE_SUBQUERY = (
    f"(SELECT *, {release_year_sql('title')} AS movie_year FROM movies)"
)
GENRES_CTE = """genres AS (
    SELECT DISTINCT movie_id, regexp_replace(piece, '^ +| +$', '', 'g') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre <> '')"""
VALID_TIMESTAMP_FILTER = "ts >= 0 AND ts < epoch(TIMESTAMP '2100-01-01')"
RATED_AT = f"make_timestamp(CASE WHEN {VALID_TIMESTAMP_FILTER} THEN ts END * 1000000)"
PENALTY_GRID = "SELECT range / 4 FROM range(41)"


def effects(penalty_query: str = "SELECT 3", mu: str = "avg(rating)") -> str:
    """Build CTEs that fit the additive model on ``train`` for each penalty in ``penalty_query``."""
    return f"""
    penalties AS (SELECT value::DOUBLE AS penalty FROM ({penalty_query}) t(value)),
    overall AS (SELECT {mu} AS mu, min(rating) AS lowest, max(rating) AS highest FROM train),
    centred AS (
        SELECT user_id, movie_id, coalesce(movie_year, -1) AS year_key, penalty, rating - mu AS gap
        FROM train LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id), overall, penalties),
    movie_effects AS (
        SELECT penalty, movie_id, year_key, count(*) AS movie_n,
               sum(gap) / (count(*) + penalty) AS b_movie
        FROM centred GROUP BY 1, 2, 3),
    user_effects AS (
        SELECT penalty, user_id, count(*) AS user_n,
               sum(gap - b_movie) / (count(*) + penalty) AS b_user
        FROM centred NATURAL JOIN movie_effects GROUP BY 1, 2),
    year_effects AS (
        SELECT penalty, year_key, count(*) AS year_n,
               sum(gap - b_movie - b_user) / (count(*) + penalty) AS b_year
        FROM centred NATURAL JOIN movie_effects NATURAL JOIN user_effects GROUP BY 1, 2)"""


def score_known_rows_sql(table: str) -> str:
    """Build a subquery scoring rows with fitted `effects`, with a prediction after each effect."""
    return f"""(
        SELECT *, mu + b_movie AS by_movie, by_movie + b_user AS by_user,
               by_user + b_year AS by_year
        FROM {table} JOIN movie_effects USING (movie_id) JOIN user_effects USING (penalty, user_id)
             JOIN year_effects USING (penalty, year_key), overall)"""


def score_all_rows_sql(table: str) -> str:
    """Build a subquery scoring all rows of ``table`` per penalty. Missing effects default to 0."""
    raw_prediction = (
        "mu + coalesce(b_movie, 0) + coalesce(b_user, 0) + coalesce(b_year, 0)"
    )
    return f"""(
        SELECT asked.*, {range_adjusted_sql(raw_prediction)} AS prediction
        FROM (SELECT t.*, penalty, coalesce(movie_year, -1) AS year_key
              FROM {table} t LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id), penalties) asked
        LEFT JOIN year_effects USING (penalty, year_key)
        LEFT JOIN user_effects USING (penalty, user_id)
        LEFT JOIN movie_effects USING (penalty, movie_id), overall)"""


def recommendation_ctes(candidate_filter: str = "true") -> str:
    """Build CTEs that compute each user's top ten recommendations as ``lists``.

    For a user with n ratings, the top n + 10 candidates are enough to find ten unrated movies.
    """
    return f"""{TRAIN_CTE}, {effects()},
    chart AS (
        SELECT movie_id, b_movie + b_year AS score,
               row_number() OVER (ORDER BY round(b_movie + b_year, 9) DESC, movie_id) AS position
        FROM movie_effects JOIN year_effects USING (year_key) WHERE {candidate_filter}),
    lists AS (
        SELECT user_id,
               (row_number() OVER (PARTITION BY user_id ORDER BY position))::INTEGER AS place,
               movie_id, {range_adjusted_sql("mu + score + b_user")} AS prediction
        FROM (SELECT *, unnest(range(1, user_n + 11)) AS position FROM user_effects, overall)
        JOIN chart USING (position) ANTI JOIN train USING (user_id, movie_id)
        QUALIFY place <= 10)"""


ALL_EFFECTS_SUBQUERY = """(
    SELECT 'movie' AS dimension, movie_id AS group_id, movie_n AS n, b_movie AS effect
    FROM movie_effects
    UNION ALL SELECT 'user', user_id, user_n, b_user FROM user_effects
    UNION ALL SELECT 'year', nullif(year_key, -1), year_n, b_year FROM year_effects)"""

GROUP_SUMMARY_CTES = f"""
    grouped_ratings AS (
        SELECT 'user' AS dimension, user_id AS group_id, rating FROM train
        UNION ALL SELECT 'movie', movie_id, rating FROM train
        UNION ALL SELECT 'year', movie_year, rating
                  FROM train LEFT JOIN {CATALOGUE_SUBQUERY} USING (movie_id)),
    groups AS (
        SELECT dimension, group_id, count(*) AS n, avg(rating) AS mean_rating
        FROM grouped_ratings GROUP BY ALL)"""


def histogram_sql(values_query: str, width: str, shift: float = 0.5) -> str:
    """Build a histogram subquery with right-closed bins.

    ``values_query`` selects (dimension, x), and ``width`` is an aggregate expression over x.
    """
    return f"""(
        SELECT dimension, bin_no, (bin_no - {shift}) * w AS lo, (bin_no - {shift} + 1) * w AS hi,
               count(*) AS height
        FROM (SELECT *, greatest(ceil(round(x / w + {shift}, 9)) - 1,
                                 floor(round(smallest / w + {shift}, 9)))::BIGINT AS bin_no
              FROM ({values_query}) t(dimension, x)
              JOIN (SELECT dimension, ({width})::DOUBLE AS w, min(x) AS smallest
                    FROM ({values_query}) t(dimension, x) GROUP BY 1) USING (dimension))
        GROUP BY dimension, bin_no, w)"""


THIRTY_BIN_WIDTH = (
    "CASE WHEN max(x) - min(x) <= 1e-12 THEN 0.1 ELSE (max(x) - min(x)) / 29 END"
)


def stratified_sample_ctes(
    table: str, name: str, sample_divisor: int, seed: int = 1
) -> str:
    """Build CTEs for ``<name>_draw``: ``table`` with ``stratum``, ``drawn`` and ``covered`` added."""
    return f"""
    {name}_breaks AS (
        SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS breaks
        FROM {table}),
    {name}_ranked AS MATERIALIZED (
        SELECT *, row_number() OVER (
                      PARTITION BY stratum
                      ORDER BY md5(concat_ws(':', '{seed}:{name}', user_id, movie_id, ts,
                                             floor(2 * rating)::BIGINT)), rating
                  ) <= ceil(count(*) OVER (PARTITION BY stratum) / {sample_divisor}) AS drawn
        FROM (SELECT user_id, movie_id, rating, ts,
                     greatest(1, len([b FOR b IN breaks IF b < rating]))::INTEGER AS stratum
              FROM {table}, {name}_breaks)),
    {name}_draw AS MATERIALIZED (
        SELECT *, user_id IN (SELECT user_id FROM {name}_ranked WHERE NOT drawn)
                  AND movie_id IN (SELECT movie_id FROM {name}_ranked WHERE NOT drawn) AS covered
        FROM {name}_ranked)"""


def holdout_ctes(sample_divisor: int = 10, seed: int = 1) -> str:
    return f"""
    history AS {valid_ratings_sql("ratings")},
    {stratified_sample_ctes("history", "outer", sample_divisor, seed)},
    dev AS (SELECT user_id, movie_id, rating, ts FROM outer_draw WHERE NOT (drawn AND covered)),
    validation AS (SELECT user_id, movie_id, rating, ts FROM outer_draw WHERE drawn AND covered)"""


def inner_split_ctes(sample_divisor: int = 5, seed: int = 1) -> str:
    return f"""
    {stratified_sample_ctes("dev", "inner", sample_divisor, seed)},
    inner_split AS (
        SELECT user_id, movie_id, rating, ts,
               CASE WHEN NOT drawn THEN 'train' WHEN covered THEN 'test' ELSE 'dropped'
               END AS subset
        FROM inner_draw)"""


HOLDOUT_CTES = holdout_ctes()
INNER_SPLIT_CTES = inner_split_ctes()

LINE_VALIDATION_CTES = r"""
    cut_lines AS (
        SELECT *, [regexp_replace(f, '^ +| +$', '', 'g') FOR f IN string_split(line_text, '::')]
                  AS f
        FROM rating_lines),
    checked_lines AS (
        SELECT *, CASE WHEN line_text IS NULL OR regexp_full_match(line_text, ' *') THEN 'blank'
                       WHEN len(f) <> 4 THEN 'field_count'
                       WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
                       WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
                       WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN 'rating'
                       WHEN coalesce(TRY_CAST(f[3] AS DOUBLE) > 5, true) THEN 'rating_range'
                       WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}|NA|') THEN 'ts' END AS reason
        FROM cut_lines),
    good_lines AS (
        SELECT file_name, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
               TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
        FROM checked_lines WHERE reason IS NULL)"""

MOVIE_ENTRIES_CTE = """
    movie_entries AS (
        SELECT line_id,
               CASE WHEN regexp_full_match(f[1], ' *[0-9]{1,18} *') THEN TRY_CAST(f[1] AS BIGINT)
               END AS movie_id,
               coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
        FROM (SELECT line_id, string_split(coalesce(line_text, ''), '::') AS f FROM movie_lines))"""
