"""Rating distributions by user, movie and release year.

All views derive from `group_summary`, which has one row per ``dimension`` and ``group_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    when,
)

from halfstar.functions.ratings import activity_bucket, number, ranking_score
from halfstar.operators.aggregates import rating_totals, sums
from halfstar.operators.boxes import BoxPlots, box_plots
from halfstar.operators.histograms import (
    fixed_count,
    fixed_width,
    histogram,
    zoomed_histogram,
)
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k, with_place
from halfstar.session import run_concurrently, create_literal_df

COHORT_SIZE = 10
# Activity charts: the bin width in ratings, and the axis limits of the zoomed chart.
ACTIVITY_BIN_WIDTH = 10
ZOOM_MAX_RATINGS = 5000
ZOOM_MAX_MOVIES = 500


def summary_by(ratings: DataFrame, dimension: str) -> DataFrame:
    """Compute the rating count ``n`` and ``mean_rating`` per 'user' or per 'movie'."""
    return _to_dimension_summary(
        rating_totals(ratings, f"{dimension}_id"), dimension, f"{dimension}_id"
    )


def summary_by_year(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize ratings by release year, pre-aggregating by movie to avoid joining raw ratings."""
    movies = rating_totals(ratings, "movie_id").join(catalogue, "movie_id", "left")
    years = movies.groupBy("movie_year").agg(*sums("n", "total"))
    return _to_dimension_summary(years, "year", "movie_year")


def group_summary(ratings: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Union the user and movie summaries, plus the release-year summary if a catalogue is given."""
    groups = summary_by(ratings, "user").unionByName(summary_by(ratings, "movie"))
    return (
        groups
        if catalogue is None
        else groups.unionByName(summary_by_year(ratings, catalogue))
    )


def overall_mean(groups: DataFrame) -> float | None:
    """Compute the global mean rating from a group summary."""
    movies = groups.where("dimension = 'movie'")
    return movies.selectExpr("sum(n * mean_rating) / sum(n)").first()[0]


def rank_by_mean(groups: DataFrame) -> DataFrame:
    """Add ``place``, each group's rank by ascending mean rating within its dimension."""
    order = ["_score", asc_nulls_last("group_id")]
    scored = groups.withColumn("_score", ranking_score("mean_rating"))
    return with_place(scored, order, by=["dimension"]).drop("_score")


def activity_bins(groups: DataFrame) -> DataFrame:
    """Compute histograms of the rating counts per user and per movie."""
    counts = groups.where("dimension IN ('user', 'movie')")
    bins = histogram(counts, "n", fixed_width(ACTIVITY_BIN_WIDTH), by="dimension")
    return _with_integer_edges(bins).withColumnRenamed("n", "n_groups")


def zoomed_movie_bins(groups: DataFrame) -> DataFrame:
    """Compute the movie `activity_bins` for a zoomed chart that excludes the most-rated movies."""
    movies = groups.where("dimension = 'movie'")
    bins = zoomed_histogram(
        movies, "n", ACTIVITY_BIN_WIDTH, ZOOM_MAX_RATINGS, ZOOM_MAX_MOVIES
    )
    return _with_integer_edges(bins).withColumnRenamed("n", "n_movies")


def year_bins(groups: DataFrame) -> DataFrame:
    """Compute a histogram of the rating counts per release year."""
    years = groups.where("dimension = 'year'")
    return histogram(years, "n", fixed_count()).withColumnRenamed("n", "n_years")


def extreme_groups(groups: DataFrame, k: int = COHORT_SIZE) -> DataFrame:
    """Return each dimension's ``k`` least and most rated groups, with ``cohort`` and ``place``."""

    def select_cohort(name: str, count_order: Column) -> DataFrame:
        members = top_k(
            groups, ["dimension"], [count_order, asc_nulls_last("group_id")], k
        )
        return members.withColumn("cohort", lit(name))

    cohorts = select_cohort("least", asc("n")).unionByName(
        select_cohort("most", desc("n"))
    )
    return cohorts.select(
        "dimension", "cohort", "place", "group_id", "n", "mean_rating"
    )


def extreme_group_boxes(
    ratings: DataFrame, catalogue: DataFrame, groups: DataFrame, k: int = COHORT_SIZE
) -> BoxPlots:
    """Compute box plots for the `extreme_groups`, adding ``overall_mean`` to each box."""
    spark = ratings.sparkSession
    # Safe to collect: two cohorts in each of three dimensions give at most 6 * k rows.
    cohorts = extreme_groups(groups, k).select("dimension", "cohort", "group_id", "n")
    members, mean = run_concurrently(
        spark, cohorts.collect, lambda: overall_mean(groups)
    )
    members = create_literal_df(
        spark,
        [(group, *member) for group, member in enumerate(members)],
        "group INT, dimension STRING, cohort STRING, group_id BIGINT, n BIGINT",
    )

    # Pre-aggregate by movie and rating value before joining the catalogue.
    movies = ratings.groupBy("movie_id", "rating").count()
    movies = lookup(
        movies, catalogue.select("movie_id", "movie_year"), "movie_id", like=ratings
    )
    unpivot_expr = (
        "stack(2, 'movie', movie_id, 'year', BIGINT(movie_year)) AS (kind, id)"
    )
    keyed = ratings.selectExpr(
        "'user' AS kind", "user_id AS id", "rating", "1L AS count"
    )
    keyed = keyed.unionByName(movies.selectExpr(unpivot_expr, "rating", "count"))
    cohort_ratings = keyed.join(
        broadcast(members), expr("kind = dimension AND id <=> group_id")
    )
    boxes, outliers = box_plots(cohort_ratings, weight="count")
    return BoxPlots(
        members.join(boxes, "group")
        .drop("group")
        .withColumn("overall_mean", number(mean)),
        broadcast(members.drop("n")).join(outliers, "group").drop("group"),
    )


def spread_by_band(groups: DataFrame, mean: float | None) -> DataFrame:
    """Compute the RMS deviation of group means from ``mean`` per power-of-two activity bucket."""
    deviation = col("mean_rating") - number(mean)
    return groups.groupBy("dimension", activity_bucket(col("n")).alias("band")).agg(
        count("*").alias("n_groups"),
        F.sum("n").alias("n_ratings"),
        sqrt(avg(deviation * deviation)).alias("rms_gap"),
    )


def dimension_overview(groups: DataFrame) -> DataFrame:
    """Summarize each dimension's count and mean ranges and cohort deviations from the global mean."""
    mean = number(overall_mean(groups))
    ranges = groups.groupBy("dimension").agg(
        count("*").alias("n_groups"),
        F.min("n").alias("min_count"),
        F.max("n").alias("max_count"),
        F.min("mean_rating").alias("min_mean"),
        F.max("mean_rating").alias("max_mean"),
        mean.alias("overall_mean"),
    )
    deviation = F.abs(col("mean_rating") - mean)
    deviation_aggs = [
        avg(when(col("cohort") == c, deviation)).alias(f"{c}_gap")
        for c in ("least", "most")
    ]
    return ranges.join(
        extreme_groups(groups).groupBy("dimension").agg(*deviation_aggs), "dimension"
    )


def _to_dimension_summary(totals: DataFrame, dimension: str, key: str) -> DataFrame:
    return totals.selectExpr(
        f"'{dimension}' AS dimension",
        f"BIGINT({key}) AS group_id",
        "n",
        "total / n AS mean_rating",
    )


def _with_integer_edges(bins: DataFrame) -> DataFrame:
    return bins.withColumns({edge: col(edge).cast("long") for edge in ("lo", "hi")})
