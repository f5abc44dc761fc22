"""Tables maintained incrementally from the live rating feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, trunc

from halfstar.functions.dates import has_valid_timestamp, rating_date
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.operators.aggregates import rating_totals
from halfstar.operators.merge import UpsertTable, newest_rows
from halfstar.operators.ranking import top_k
from halfstar.sources.outputs import Output
from halfstar.streaming import runner

TOP_N_MOVIES = 10


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest rating, by ``ts``, for each user and movie.

    Upserting a duplicate event changes nothing, so this stream needs no state beyond the table.
    """
    events = runner.stream_valid_events(spark, data_dir)
    events = events.select("user_id", "movie_id", "event_id", "rating", "ts")
    store = Output(spark, output)
    return _upsert(
        events, store, "latest_ratings", ["user_id", "movie_id"], ["ts", "event_id"]
    )


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count, mean rating and regularized effect.

    Only counts and totals are stored. Every event changes the global mean and therefore all
    effects, so effects are computed at read time.
    """
    totals = rating_totals(
        runner.stream_deduplicated_events(spark, data_dir), "movie_id"
    )
    movies = _upsert(totals, Output(spark, output), "movie_totals", ["movie_id"], ["n"])

    n, total = col("n"), col("total")
    mu = movies.agg(F.sum(total) / F.sum(n)).scalar()
    effect = (total - n * mu) / (n + DEFAULT_PENALTY)
    return movies.select(
        "movie_id", n, (total / n).alias("mean_rating"), effect.alias("effect")
    )


def stream_weekly_most_rated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a ranking of each week's ten most rated movies, updated as late ratings arrive.

    Counts only increase, so a movie can enter the top ten only in a batch that adds to its count.
    Each batch therefore ranks just the stored top ten and the counts that changed.
    """
    store = Output(spark, output)
    name = "weekly_chart"
    counts = (
        runner.stream_deduplicated_events(spark, data_dir)
        .where(has_valid_timestamp())
        .groupBy(trunc(rating_date(), "week").alias("week_start"), "movie_id")
        .agg(count("*").alias("n"), avg("rating").alias("mean_rating"))
    )

    def update_ranking(batch: runner.MicroBatch) -> None:
        candidates = batch.rows
        if (snapshot := store.latest(name)) is not None:
            combined = candidates.unionByName(snapshot["chart"].drop("place"))
            candidates = newest_rows(combined, ["week_start", "movie_id"], ["n"])
        top_movies = top_k(
            candidates, ["week_start"], [desc("n"), "movie_id"], TOP_N_MOVIES
        )
        store.publish_once(name, batch.tag, lambda: {"chart": top_movies})

    runner.for_each_batch(counts, store, name, update_ranking)
    return store[name]["chart"].select(
        "week_start", "place", "movie_id", "n", "mean_rating"
    )


def _upsert(
    stream: DataFrame,
    output: Output,
    name: str,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Upsert each micro-batch, keeping the highest version per key, and return the table."""
    table = UpsertTable(output, name, keys, lambda df: newest_rows(df, keys, version))
    runner.for_each_batch(stream, output, name, lambda batch: table.merge(batch.rows))
    return table.read().select(stream.columns)
