"""Incremental updates to the stored ratings, catalogue, model and recommendations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from halfstar.functions.catalogue import extract_release_year
from halfstar.functions.ratings import is_valid_rating, number
from halfstar.models.effects import fit_effects
from halfstar.models.recommend import diff_recommendations, recommend
from halfstar.models.refresh import RefreshableModel
from halfstar.operators.joins import cluster_by
from halfstar.operators.merge import UpsertTable, newest_rows
from halfstar.plans.serving import recommend_top_movies
from halfstar.sources import files
from halfstar.sources.outputs import Output, Tables
from halfstar.sources.scratch import stage, temporary_tables
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_catalogue,
    read_ratings,
    read_table,
    table_path,
)

_RATING_KEYS = ("user_id", "movie_id")
_RECOMMENDATIONS_NAME = "recommendations"


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored table of the latest rating per user and movie.

    The table is initialized from the history. The row with the latest ``ts`` is kept. Ties prefer
    feed rows, then the higher ``event_id`` within the feed or the higher rating within the history.
    ``outcome`` records whether the feed inserted the row, updated it or left it unchanged.
    """
    table = UpsertTable(
        Output(spark, output), "current_ratings", _RATING_KEYS, _get_latest_ratings
    )
    if not table.exists():
        history = read_ratings(spark, data_dir)
        table.merge(
            history.selectExpr("*", "BIGINT(NULL) AS event_id", "true AS in_history")
        )
    feed = read_table(spark, data_dir, "rating_feed").where(is_valid_rating())
    table.merge(feed.selectExpr(*RATING_COLUMNS, "event_id", "false AS in_history"))

    outcome = (
        when(isnull("event_id"), "kept")
        .when(col("in_history"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(*RATING_COLUMNS, outcome.alias("outcome"))


def merge_movie_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the stored catalogue and its release years.

    The latest edit per movie takes precedence. Deleted movies remain in the stored table as
    tombstones so that an older, late-arriving edit cannot restore them.
    """
    catalogue = _merge_edits(Output(spark, output), data_dir)
    active_movies = catalogue.where("edit_kind IS DISTINCT FROM 'remove'")
    return active_movies.select("movie_id", "title", "genres", "movie_year", "edit_id")


def republish_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge new ratings and edits, refit, and publish recommendations with a serving store diff.

    The initial recommendations are built from the history. Deleted movies are no longer
    recommended, but their ratings are still used for training, without a release year. ``lists``
    and ``changes`` are published atomically as one snapshot, so an interrupted run publishes
    neither. Reruns on the same inputs are idempotent and return the same changes.
    """
    store = Output(spark, output)

    def build_snapshot() -> Tables:
        previous = store.latest(_RECOMMENDATIONS_NAME)
        previous = previous or store.publish(
            _RECOMMENDATIONS_NAME, {"lists": recommend_top_movies(spark, data_dir)}
        )
        ratings = stage(
            upsert_latest_ratings(spark, data_dir, store.path).drop("outcome")
        )
        catalogue = stage(_merge_edits(store, data_dir).drop("title", "genres"))
        is_removed = col("edit_kind").eqNullSafe("remove")
        model = fit_effects(ratings, catalogue.where(~is_removed))
        recommendations = stage(
            recommend(model, ratings, withdrawn=catalogue.where(is_removed))
        )
        return {
            "lists": recommendations,
            "changes": diff_recommendations(previous["lists"], recommendations),
        }

    input_paths = (
        table_path(data_dir, table) for table in ("rating_feed", "movie_edits")
    )
    input_fingerprint = "-".join(files.fingerprint(spark, path) for path in input_paths)
    with temporary_tables():
        return store.publish_once(
            _RECOMMENDATIONS_NAME, input_fingerprint, build_snapshot
        )["changes"]


def refresh_model(
    history: DataFrame,
    catalogue: DataFrame,
    batches: Iterable[DataFrame],
    output: Output,
) -> DataFrame:
    """Initialize the stored model from ``history`` if needed, then update it with each batch.

    Returns the stored effects, which match a full refit on the history and all batches.
    """
    stored_model = RefreshableModel(output, catalogue)
    stored_model.start(history)
    for batch in batches:
        stored_model.deliver(batch)
    model = stored_model.current()
    return model.effects().withColumn("mu", number(model.summary.mu))


def refresh_model_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored model with any unprocessed feed events."""
    history = read_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    feed = read_table(spark, data_dir, "rating_feed")
    return refresh_model(history, catalogue, [feed], Output(spark, output))


def _merge_edits(output: Output, data_dir: str) -> DataFrame:
    """Upsert catalogue edits and return the latest record per movie, including tombstones."""
    spark = output.spark
    table = UpsertTable(output, "catalogue", ["movie_id"], _get_latest_edits)
    edits = read_table(spark, data_dir, "movie_edits").where(
        "edit_kind IN ('put', 'remove')"
    )
    edits = edits.withColumn("movie_year", extract_release_year())
    if not table.exists():
        table.merge(read_catalogue(spark, data_dir).to(edits.schema))
    table.merge(edits)
    return table.read()


def _get_latest_ratings(rows: DataFrame) -> DataFrame:
    # Duplicate keys are rare, so an extra map-side sort would barely reduce the shuffle size.
    rows = cluster_by(rows, _RATING_KEYS)
    return newest_rows(
        rows, _RATING_KEYS, ["ts", "event_id", "rating"], in_history=F.max("in_history")
    )


def _get_latest_edits(rows: DataFrame) -> DataFrame:
    return newest_rows(rows, ["movie_id"], ["edited_at", "edit_id"])
