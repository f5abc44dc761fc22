"""Aggregate each user's ratings by genre into one row per user.

Each rating is shuffled once, with its genres serialized as a single string. Genres are exploded
only inside the task that aggregates them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from halfstar.functions.catalogue import deserialize_genres
from halfstar.operators.joins import summarise_by


def user_genre_preferences(
    ratings: DataFrame, value: Column, like: DataFrame
) -> DataFrame:
    """Return ``tastes`` per user: a map from genre to the count ``n`` and ``total`` of ``value``.

    ``ratings`` must have a serialized ``genres`` column. See `lookup` for ``like``.
    """

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        by_genre = df.withColumn("genre", explode(deserialize_genres())).groupBy(
            "user_id", "genre"
        )
        totals = by_genre.agg(count("*").alias("n"), F.sum("amount").alias("total"))
        entries = collect_list(struct("genre", struct("n", "total")))
        return totals.groupBy("user_id").agg(map_from_entries(entries).alias("tastes"))

    ratings = ratings.select("user_id", "genres", value.alias("amount"))
    return summarise_by(ratings, "user_id", aggregate_by_user, like)


def sum_genre_preferences(score_fn: Callable[[Column], Column]) -> Column:
    """Sum ``score_fn`` over the ``tastes`` for a row's ``genres``. Missing entries count as 0."""
    preferences = transform(
        deserialize_genres(), lambda genre: try_element_at("tastes", genre)
    )
    total = aggregate(
        preferences, lit(0.0), lambda acc, x: acc + zeroifnull(score_fn(x))
    )
    return zeroifnull(total)


def genre_count() -> Column:
    """Return the number of genres in a row's serialized ``genres`` column."""
    return zeroifnull(array_size(deserialize_genres()))
