"""Rating aggregates by genre and by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    trunc,
)

from halfstar.functions.catalogue import serialize_genres, deserialize_genres
from halfstar.functions.dates import has_valid_timestamp, rating_date
from halfstar.operators.aggregates import rating_totals, sums
from halfstar.operators.joins import cluster_by, lookup


def summary_by_genre(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return counts, mean and standard deviation per ``genre`` (null for movies without one).

    Only the distinct user count needs row-level ratings; the rest rolls up from movie aggregates.
    Ratings are clustered by user first, so each task tracks only one partition's users in memory.
    """
    genres = catalogue.select("movie_id", serialize_genres().alias("genres"))
    user_genres = lookup(ratings, genres, "movie_id").select("user_id", "genres")
    user_counts = _group_by_genre(cluster_by(user_genres, "user_id", ratings)).agg(
        count_distinct("user_id")
    )

    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.sum(col("rating") * col("rating")).alias("squares"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    )
    genre_stats = _group_by_genre(movie_stats.join(genres, "movie_id", "left")).agg(
        *sums("n", "total", "squares"),
        count("*").alias("n_movies"),
        (F.min("lowest") < F.max("highest")).alias("varies"),
    )
    sum_squared_deviations = "if(varies, greatest(squares - total * total / n, 0), 0)"
    return genre_stats.join(
        user_counts.toDF("name", "n_users"), expr("genre <=> name")
    ).selectExpr(
        "genre",
        "n",
        "n_users",
        "n_movies",
        "total / n AS mean_rating",
        f"sqrt(try_divide({sum_squared_deviations}, n - 1)) AS sd_rating",
    )


def summary_by_month(ratings: DataFrame) -> DataFrame:
    """Return rating count, active and new users, and running mean per UTC month with ratings."""
    month = trunc(rating_date(), "month").alias("month_start")
    user_months = rating_totals(ratings.where(has_valid_timestamp()), "user_id", month)
    # Partitions of both windows hold one row per month, and valid timestamps span 1,560 months.
    is_new = col("month_start") == F.min("month_start").over(
        Window.partitionBy("user_id")
    )
    cumulative_window = Window.orderBy("month_start")

    user_counts = count("*").alias("n_users"), count_if("is_new").alias("n_new_users")
    by_month = user_months.withColumn("is_new", is_new).groupBy("month_start")
    means = {
        "mean_rating": col("total") / col("n"),
        "running_mean": F.sum("total").over(cumulative_window)
        / F.sum("n").over(cumulative_window),
    }
    return (
        by_month.agg(*sums("n", "total"), *user_counts).withColumns(means).drop("total")
    )


def _group_by_genre(df: DataFrame) -> GroupedData:
    return df.withColumn("genre", explode_outer(deserialize_genres())).groupBy("genre")
