"""Serving and monitoring a fixed model on live traffic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from halfstar.models.effects import EffectModel, fit_effects
from halfstar.sources.outputs import Output
from halfstar.sources.tables import read_catalogue, read_ratings, stream_table
from halfstar.streaming import runner


def stream_score_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each request once. Anonymous and cold-start requests fall back to the known effects."""
    store = Output(spark, output)
    name = "served_answers"
    model = load_or_fit_model(
        store, "serving_model", lambda: fit_serving_model(spark, data_dir)
    )
    requests = stream_table(spark, data_dir, "score_requests").drop("requested_at")

    def score_batch(batch: runner.MicroBatch) -> None:
        scored = model.narrowed_to(batch.rows, batch.n).predict_with_fallback(
            batch.rows
        )
        predictions = scored.select(*requests.columns, "prediction")
        runner.append_once(store, name, batch.tag, lambda: predictions)

    runner.for_each_batch(
        requests.dropDuplicates(["request_id"]), store, name, score_batch
    )
    return runner.read_log(store, name)


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the movie-and-user model's error and coverage on the feed, by log date."""
    store = Output(spark, output)
    name = "daily_errors"
    model = load_or_fit_model(
        store, "watched_model", lambda: fit_effects(read_ratings(spark, data_dir))
    )

    def record_metrics(batch: runner.MicroBatch) -> None:
        scored = model.narrowed_to(batch.rows, batch.n).predict(batch.rows)
        error = col("prediction") - col("rating")
        daily_totals = scored.groupBy(
            col("logged_at").cast("date").alias("log_date")
        ).agg(
            count("prediction").alias("n_scored"),
            count("unseen").alias("n_unseen"),
            F.sum(error).alias("errors"),
            F.sum(error * error).alias("squared_errors"),
        )
        runner.append_once(store, name, batch.tag, lambda: daily_totals)

    runner.for_each_batch(
        runner.stream_deduplicated_events(spark, data_dir), store, name, record_metrics
    )
    n_scored = F.sum("n_scored")
    return (
        runner.read_log(store, name)
        .groupBy("log_date")
        .agg(
            n_scored.alias("n_scored"),
            F.sum("n_unseen").alias("n_unseen"),
            try_divide(F.sum("errors"), n_scored).alias("bias"),
            sqrt(try_divide(F.sum("squared_errors"), n_scored)).alias("rmse"),
        )
    )


def fit_serving_model(spark: SparkSession, data_dir: str) -> EffectModel:
    """Fit movie, user and year effects on historical ratings, and add unrated movies' years."""
    catalogue = read_catalogue(spark, data_dir)
    return fit_effects(read_ratings(spark, data_dir), catalogue).with_unrated_movies(
        catalogue
    )


def load_or_fit_model(
    output: Output, name: str, fit: Callable[[], EffectModel]
) -> EffectModel:
    """Load the model ``name``. The first run fits and saves it, so restarts score consistently."""
    return EffectModel.load(output.latest(name) or output.publish(name, fit().tables()))
