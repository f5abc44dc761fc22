"""DuckDB reference queries for the exploration reports."""

from halfstar.plans.sql_parts import (
    GENRES_CTE,
    GROUP_SUMMARY_CTES,
    HOLDOUT_CTES,
    VALID_TIMESTAMP_FILTER,
    RATED_AT,
    THIRTY_BIN_WIDTH,
    TRAIN_CTE,
    log2_bucket_sql,
    histogram_sql,
    build_query,
)

_GLOBAL_MEAN_EXPR = "(SELECT avg(rating) FROM train)"
_COHORTS_CTE = """cohorts AS (
    SELECT dimension, cohort,
           (row_number() OVER (PARTITION BY dimension, cohort
                               ORDER BY n * direction, group_id NULLS LAST))::INTEGER AS place,
           group_id, n, mean_rating
    FROM groups, (VALUES ('least', 1), ('most', -1)) t(cohort, direction)
    QUALIFY place <= 10)"""

EXPLORATION_REPORT_SQL = build_query(
    HOLDOUT_CTES,
    "train AS (SELECT * FROM dev)",
    GROUP_SUMMARY_CTES,
    _COHORTS_CTE,
    f"""SELECT * FROM (
            SELECT dimension, count(*) AS n_groups, min(n) AS min_count, max(n) AS max_count,
                   min(mean_rating) AS min_mean, max(mean_rating) AS max_mean,
                   {_GLOBAL_MEAN_EXPR} AS overall_mean
            FROM groups GROUP BY dimension)
        JOIN (
            SELECT dimension, avg(gap) FILTER (cohort = 'least') AS least_gap,
                   avg(gap) FILTER (cohort = 'most') AS most_gap
            FROM (SELECT *, abs(mean_rating - {_GLOBAL_MEAN_EXPR}) AS gap FROM cohorts) GROUP BY dimension)
        USING (dimension)""",
)

MEAN_CURVES_SQL = build_query(
    TRAIN_CTE,
    GROUP_SUMMARY_CTES,
    """SELECT *, row_number() OVER (PARTITION BY dimension
                                    ORDER BY round(mean_rating, 9), group_id NULLS LAST) AS place
       FROM groups""",
)

ACTIVITY_HISTOGRAMS_SQL = build_query(
    TRAIN_CTE,
    GROUP_SUMMARY_CTES,
    f"""SELECT dimension, bin_no, lo::BIGINT AS lo, hi::BIGINT AS hi, height AS n_groups
        FROM {histogram_sql("SELECT dimension, n FROM groups WHERE dimension <> 'year'", "10")}""",
)

MOVIE_ACTIVITY_ZOOM_SQL = build_query(
    TRAIN_CTE,
    """SELECT bin_no, 10 * bin_no - 5 AS lo, 10 * bin_no + 5 AS hi, count(*) AS n_movies,
              lo >= 0 AND hi <= 5000 AND n_movies <= 500 AS in_view
       FROM (SELECT (count(*) + 4) // 10 AS bin_no FROM train GROUP BY movie_id
             HAVING count(*) <= 5000)
       GROUP BY bin_no""",
)

YEAR_ACTIVITY_HISTOGRAM_SQL = build_query(
    TRAIN_CTE,
    GROUP_SUMMARY_CTES,
    f"""SELECT bin_no, lo, hi, height AS n_years
        FROM {histogram_sql("SELECT dimension, n FROM groups WHERE dimension = 'year'", THIRTY_BIN_WIDTH)}""",
)

LEAST_AND_MOST_RATED_SQL = build_query(
    TRAIN_CTE, GROUP_SUMMARY_CTES, _COHORTS_CTE, "SELECT * FROM cohorts"
)

_QUARTILES_CTE = """boxed AS (
    SELECT c.*, rating, quantile_cont(rating, 0.25) OVER member AS q1,
           quantile_cont(rating, 0.5) OVER member AS median,
           quantile_cont(rating, 0.75) OVER member AS q3,
           rating < q1 - 1.5 * (q3 - q1) OR rating > q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM cohorts c JOIN grouped_ratings r
         ON c.dimension = r.dimension AND c.group_id IS NOT DISTINCT FROM r.group_id
    WINDOW member AS (PARTITION BY c.dimension, cohort, place))"""

COHORT_BOXES_SQL = build_query(
    TRAIN_CTE,
    GROUP_SUMMARY_CTES,
    _COHORTS_CTE,
    _QUARTILES_CTE,
    f"""SELECT dimension, cohort, group_id, n,
               least(q1, min(rating) FILTER (NOT is_outlier)) AS whisker_lo, q1, median, q3,
               greatest(q3, max(rating) FILTER (NOT is_outlier)) AS whisker_hi,
               count(*) FILTER (is_outlier) AS n_outliers, {_GLOBAL_MEAN_EXPR} AS overall_mean
        FROM boxed GROUP BY dimension, cohort, group_id, n, q1, median, q3""",
)

COHORT_OUTLIERS_SQL = build_query(
    TRAIN_CTE,
    GROUP_SUMMARY_CTES,
    _COHORTS_CTE,
    _QUARTILES_CTE,
    """SELECT dimension, cohort, group_id, rating, if(rating < q1, 'low', 'high') AS side,
              count(*) AS n
       FROM boxed WHERE is_outlier GROUP BY ALL""",
)

SPREAD_BY_ACTIVITY_SQL = build_query(
    TRAIN_CTE,
    GROUP_SUMMARY_CTES,
    f"""SELECT dimension, {log2_bucket_sql("n")} AS band, count(*) AS n_groups, sum(n)::BIGINT AS n_ratings,
               sqrt(avg(pow(mean_rating - {_GLOBAL_MEAN_EXPR}, 2))) AS rms_gap
        FROM groups WHERE dimension <> 'year' GROUP BY 1, 2""",
)

GENRE_RATING_SUMMARY_SQL = build_query(
    TRAIN_CTE,
    GENRES_CTE,
    """SELECT genre, count(*) AS n, count(DISTINCT user_id) AS n_users,
              count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
              stddev_samp(rating) AS sd_rating
       FROM train LEFT JOIN genres USING (movie_id) GROUP BY genre""",
)

MONTHLY_RATING_TREND_SQL = build_query(
    TRAIN_CTE,
    f"""dated AS (
        SELECT *, date_trunc('month', {RATED_AT})::DATE AS month_start,
               ts = min(ts) OVER (PARTITION BY user_id) AS is_first
        FROM train WHERE {VALID_TIMESTAMP_FILTER})""",
    """SELECT month_start, count(*) AS n, count(DISTINCT user_id) AS n_users,
              count(DISTINCT user_id) FILTER (is_first) AS n_new_users, avg(rating) AS mean_rating,
              sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
       FROM dated GROUP BY month_start WINDOW so_far AS (ORDER BY month_start)""",
)
