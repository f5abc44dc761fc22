"""Match prediction requests to the ratings that followed them."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from halfstar.operators.asof import with_next_event
from halfstar.operators.joins import semi_join
from halfstar.operators.merge import UpsertTable, get_earliest_rows
from halfstar.sources import files
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import stage
from halfstar.sources.tables import stream_table
from halfstar.streaming import runner

# How long after a request a rating still counts as its outcome.
ATTRIBUTION_WINDOW = timedelta(hours=24)

_JOIN_KEYS = ["user_id", "movie_id"]
_EPOCH_DAY_EXPR = "unix_date(CAST(at AS DATE))"


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each request to the user's first rating of the movie in the following 24 hours.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state,
    and it would pair every request of a high-volume user with every one of their ratings. Instead,
    both streams are appended to one Parquet log partitioned by day. Each batch recomputes matches
    for the days it can affect, and each request keeps the earliest match found by any batch.
    """
    store = Output(spark, output)
    name = "request_outcomes"
    outcomes = UpsertTable(store, name, ["request_id"], _get_earliest_matches)
    requests = stream_table(spark, data_dir, "score_requests").dropna(subset=_JOIN_KEYS)
    traffic = requests.withColumnRenamed("requested_at", "at").unionByName(
        runner.stream_valid_events(spark, data_dir)
        .drop("ts")
        .withColumnRenamed("logged_at", "at"),
        allowMissingColumns=True,
    )

    def match_batch(batch: runner.MicroBatch) -> None:
        # A replayed batch is appended again. This is safe because duplicates give the same matches.
        log_path = f"{store.path}/traffic"
        new_rows = batch.rows.withColumn("day", expr(_EPOCH_DAY_EXPR))
        new_rows.distinct().hint("rebalance", "day").write.parquet(
            log_path, "append", "day"
        )
        outcomes.merge(
            _match_requests_to_events(_get_affected_rows(log_path, new_rows, batch.n))
        )

    runner.for_each_batch(traffic, store, name, match_batch)
    return outcomes.read().select("request_id", *_JOIN_KEYS, "event_id", "rating")


def _get_affected_rows(log_path: str, new_rows: DataFrame, n_rows: int) -> DataFrame:
    """Read log rows with the batch's join keys from partitions within its attribution window."""
    spark = new_rows.sparkSession
    window_days = math.ceil(ATTRIBUTION_WINDOW / timedelta(days=1))
    days = [day for (day,) in new_rows.select("day").distinct().collect()]
    partition_paths = {
        f"{log_path}/day={day + offset}"
        for day in days
        for offset in range(-window_days, window_days + 1)
    }
    existing_paths = [path for path in partition_paths if files.exists(spark, path)]
    log_rows = spark.read.schema(new_rows.drop("day").schema).parquet(*existing_paths)
    return stage(semi_join(log_rows, new_rows, _JOIN_KEYS, n_rows))


def _match_requests_to_events(traffic: DataFrame) -> DataFrame:
    requests = traffic.where("request_id IS NOT NULL").select(
        "request_id", *_JOIN_KEYS, "at"
    )
    events = traffic.where("event_id IS NOT NULL")
    events = events.selectExpr(*_JOIN_KEYS, "at AS logged_at", "event_id", "rating")
    joined = with_next_event(requests, "at", events, "logged_at", _JOIN_KEYS)
    matches = joined.where(col("event.logged_at") <= col("at") + ATTRIBUTION_WINDOW)
    return matches.select("request_id", *_JOIN_KEYS, "event.*")


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    return get_earliest_rows(matches, ["request_id"], ["logged_at", "event_id"])
