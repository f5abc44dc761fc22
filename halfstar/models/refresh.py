"""A persisted model that is updated incrementally from rating batches and matches a full refit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.ratings import is_valid_rating
from halfstar.models.effects import (
    DEFAULT_PENALTY,
    EffectModel,
    merge_movie_totals,
    centre_movies,
    fit_from_movie_residuals,
    movie_totals,
)
from halfstar.operators.joins import lookup
from halfstar.sources.outputs import Output, read_from_snapshots
from halfstar.sources.scratch import stage

_NAME = "model"
_COLUMNS = ("event_id", "user_id", "movie_id", "rating")


class RefreshableModel:
    """Incrementally maintains the movie, user and year model under ``<output>/model``.

    Each snapshot stores a model together with its newly ingested ratings, so a batch is committed
    atomically. Movie totals are updated incrementally. New ratings change the global mean and
    therefore every movie effect, so user and year effects are recomputed from the stored ratings.
    The original history never has to be reread.
    """

    def __init__(
        self, output: Output, catalogue: DataFrame, penalty: float = DEFAULT_PENALTY
    ) -> None:
        self.output = output
        self.catalogue = catalogue
        self.penalty = penalty

    def current(self) -> EffectModel:
        return EffectModel.load(self.output[_NAME])

    def start(self, history: DataFrame) -> None:
        """Fit and publish the initial model, unless a snapshot already exists."""
        if self.output.latest(_NAME) is None:
            ratings = history.where(is_valid_rating()).withColumn(
                "event_id", lit(None).cast("long")
            )
            ratings = ratings.select(*_COLUMNS)
            self._publish(ratings, ratings, movie_totals(ratings))

    def deliver(self, events: DataFrame) -> None:
        """Ingest events with a new ``event_id``. Idempotent: replaying a batch is a no-op."""
        snapshots = list(self.output.snapshots(_NAME))
        if not snapshots:
            raise FileNotFoundError(
                f"No model has been started under {self.output.path}"
            )
        stored_ratings = read_from_snapshots(snapshots, "ratings")

        incoming = stage(events.where(is_valid_rating()).select(*_COLUMNS).distinct())
        stored_ids = stored_ratings.select("event_id").dropna()
        duplicate_ids = lookup(
            stored_ids, incoming.select("event_id"), "event_id", "left_semi"
        )
        new_ratings = stage(incoming.join(duplicate_ids, "event_id", "left_anti"))
        if not new_ratings.isEmpty():
            totals = merge_movie_totals(
                snapshots[0]["movie_totals"], movie_totals(new_ratings)
            )
            self._publish(new_ratings, stored_ratings.unionByName(new_ratings), totals)

    def _publish(
        self, new_ratings: DataFrame, all_ratings: DataFrame, totals: DataFrame
    ) -> None:
        totals = stage(totals)
        model = fit_from_movie_residuals(
            all_ratings, centre_movies(totals, self.catalogue), self.penalty
        )
        self.output.publish(
            _NAME, {**model.tables(), "movie_totals": totals, "ratings": new_ratings}
        )
