"""Exploratory reports on rating activity and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from halfstar.models.selection import Design
from halfstar.operators import explore, trends
from halfstar.operators.boxes import BoxPlots
from halfstar.operators.splits import holdout_split
from halfstar.session import run_concurrently
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage
from halfstar.sources.tables import read_catalogue, read_ratings


def build_exploration_tables(
    ratings: DataFrame, catalogue: DataFrame
) -> dict[str, DataFrame]:
    """Build all exploration tables from a shared summary by user, movie and release year."""
    group_stats = stage(explore.group_summary(ratings, catalogue))
    builders = {
        "mean_curves": lambda: explore.rank_by_mean(group_stats),
        "activity_histograms": lambda: explore.activity_bins(group_stats),
        "movie_activity_zoom": lambda: explore.zoomed_movie_bins(group_stats),
        "year_activity_histogram": lambda: explore.year_bins(group_stats),
        "cohort_boxes": lambda: explore.extreme_group_boxes(
            ratings, catalogue, group_stats
        ),
        "overview": lambda: explore.dimension_overview(group_stats),
    }
    tables = dict(
        zip(builders, run_concurrently(ratings.sparkSession, *builders.values()))
    )
    tables["cohort_boxes"], tables["cohort_outliers"] = tables["cohort_boxes"]
    return tables


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    design: Design = Design(),
) -> DataFrame:
    """Write all exploration tables for the dev set and return the overview table."""
    dev = holdout_split(read_ratings(spark, data_dir), design.draws[0]).dev
    tables = build_exploration_tables(dev, read_catalogue(spark, data_dir))
    return Output(spark, output).publish("exploration", tables)["overview"]


def mean_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, mean and ascending rank by mean for each user, movie and year."""
    return explore.rank_by_mean(_build_group_summary(spark, data_dir))


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of rating counts per user and per movie, with a bin width of 10."""
    return explore.activity_bins(
        stage(explore.group_summary(read_ratings(spark, data_dir)))
    )


def movie_activity_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings-per-movie histogram, zoomed to counts up to 5000 and heights up to 500."""
    return explore.zoomed_movie_bins(
        explore.summary_by(read_ratings(spark, data_dir), "movie")
    )


def year_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of rating counts per release year."""
    year_stats = explore.summary_by_year(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )
    return explore.year_bins(stage(year_stats))


def least_and_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bottom ten and top ten users, movies and release years by rating count."""
    return explore.extreme_groups(_build_group_summary(spark, data_dir))


def cohort_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the least and most rated groups, with the global mean."""
    return _build_cohort_box_plots(spark, data_dir).boxes


def cohort_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the box plot outliers for the least and most rated groups."""
    return _build_cohort_box_plots(spark, data_dir).outliers


def spread_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure user and movie deviation from the global mean by activity, to motivate shrinkage."""
    ratings = read_ratings(spark, data_dir)
    global_mean = ratings.agg(avg("rating")).first()[0]
    return explore.spread_by_band(explore.group_summary(ratings), global_mean)


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts, mean and standard deviation per genre."""
    return trends.summary_by_genre(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rating volume, new users and mean rating drift by month."""
    return trends.summary_by_month(read_ratings(spark, data_dir))


def _build_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.group_summary(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def _build_cohort_box_plots(spark: SparkSession, data_dir: str) -> BoxPlots:
    ratings = read_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    group_stats = stage(explore.group_summary(ratings, catalogue))
    return explore.extreme_group_boxes(ratings, catalogue, group_stats)
