"""Fit and score the additive model over a penalty grid for roughly the cost of a single fit.

A movie's effect at any penalty depends only on its rating count and residual sum. Users and years
need one sum per penalty, all computed in the same aggregation. The number of passes over the
ratings, and the data they shuffle, are therefore independent of the number of penalties.
The width of that aggregation is also bounded, because a large `Grid` is processed in chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from halfstar.functions.ratings import number
from halfstar.models.effects import (
    MovieResiduals,
    TrainingSummary,
    centre_movies,
    check_penalty,
    join_years,
    movie_totals,
)
from halfstar.models.user_blocks import UserEffectSweep
from halfstar.operators.joins import (
    counted_lookup,
    hot_key_predicate,
    lookup,
    with_group_totals,
)
from halfstar.operators.splits import Split
from halfstar.session import BLOCK_ROWS, run_concurrently
from halfstar.sources.scratch import stage

# Default tuning grid: 0, 0.25, ..., 10.
PENALTY_GRID = tuple(step / 4 for step in range(41))
# Errors are rounded to this many decimals so that ties do not depend on summation order.
TIE_DECIMALS = 12

# Maximum penalties, as literals or per chunk, for which the JVM still compiles the generated code.
_CONSTANT_PENALTIES = 42
_CHUNK_PENALTIES = 16


class Grid:
    """A penalty grid split into equal-sized chunks, padded by repeating the last penalty.

    ``slots`` holds the SQL expressions for the penalties in a row's chunk. With multiple chunks,
    ``each`` explodes a row into one row per ``chunk``, so all chunks share the same generated code.
    """

    def __init__(self, penalties: Sequence[float]) -> None:
        _check_grid(penalties)
        self.penalties = list(penalties)
        is_small = len(penalties) <= _CONSTANT_PENALTIES
        n_chunks = 1 if is_small else math.ceil(len(penalties) / _CHUNK_PENALTIES)
        size = math.ceil(len(penalties) / n_chunks)
        self.slots = list(map(_double, penalties))
        self.each = {}
        self.point = "position"
        self.filled = self.penalties + self.penalties[-1:] * (
            n_chunks * size - len(penalties)
        )
        if n_chunks > 1:
            padded = list(map(_double, self.filled))
            self.slots = [
                f"array({', '.join(padded[i::size])})[chunk]" for i in range(size)
            ]
            self.each = {"chunk": expr(f"explode(sequence(0, {n_chunks - 1}))")}
            self.point = f"chunk * {size} + position"
        self._last_chunk = n_chunks - 1

    def cut(self, df: DataFrame, array_col: str) -> DataFrame:
        """Explode rows by chunk, slicing ``array_col``, which has a value per ``filled`` entry."""
        if not self.each:
            return df
        chunk_values = F.slice(
            array_col, col("chunk") * len(self.slots) + 1, len(self.slots)
        )
        return df.withColumns(self.each).withColumn(array_col, chunk_values)

    def with_missing_chunks(self, df: DataFrame) -> DataFrame:
        """Explode rows whose ``chunk`` is null after an outer join into one row per chunk."""
        chunks = f"explode(sequence(coalesce(chunk, 0), coalesce(chunk, {self._last_chunk})))"
        return df.withColumns(dict.fromkeys(self.each, expr(chunks)))


@dataclass(frozen=True)
class Sweep:
    """Test rows with the statistics needed to predict them at every penalty.

    Rows have ``rating``, ``mu``, ``movie_n`` and ``movie_sum``, plus ``user_n``, ``user_effects``
    and ``year_effects`` where those were fitted. The arrays are aligned with the grid's slots.
    ``summary`` describes the training set, if all rows share one.
    """

    grid: Grid
    rows: DataFrame
    summary: TrainingSummary | None = None

    def prediction(self, last_effect: str, penalty: float | None = None) -> Column:
        """Return ``mu`` plus the effects up to and including ``last_effect``; nulls count as 0.

        Omit ``penalty`` to get an expression for `curve`, which evaluates every penalty. It must
        be omitted if the grid has multiple chunks.
        """
        if penalty is None:
            position, shrinkage = "position", "penalty"
        elif self.grid.each:
            raise ValueError("A grid of several chunks gives whole curves only.")
        else:
            position = self.grid.penalties.index(penalty)
            shrinkage = _double(penalty)
        effects = {
            "movie": f"movie_sum / (movie_n + {shrinkage})",
            "user": f"user_effects[{position}]",
            "year": f"year_effects[{position}]",
        }
        included = list(effects.values())[: list(effects).index(last_effect) + 1]
        return expr(
            " + ".join(["mu", *(f"coalesce({effect}, 0D)" for effect in included)])
        )

    def regularized_models(self) -> dict[str, Column]:
        """Return the prediction expressions of the five regularized models, for `curve`."""
        return {
            "movie": self.prediction("movie"),
            "movie_user": self.prediction("user"),
            "movie_user_adjusted": self.summary.adjust(self.prediction("user")),
            "full": self.prediction("year"),
            "full_adjusted": self.summary.adjust(self.prediction("year")),
        }

    def curve(self, predictions: Mapping[str, Column]) -> DataFrame:
        """Return the scored row count ``n`` and each named prediction's RMSE per ``penalty``."""
        chunk_penalties = posexplode(_array(self.grid.slots)).alias(
            "position", "penalty"
        )
        errors = {
            name: prediction - col("rating") for name, prediction in predictions.items()
        }
        rmse_aggs = [
            expr(f"sqrt(avg(`{name}` * `{name}`)) AS `{name}`") for name in predictions
        ]
        scored = self.rows.select("*", chunk_penalties).withColumns(errors)
        point = expr(self.grid.point).alias("point")
        metrics = scored.groupBy(point).agg(count("*").alias("n"), *rmse_aggs)

        # A placeholder row per penalty keeps the curve complete when there are no rows to score.
        all_penalties = _array(map(_double, self.grid.penalties))
        all_penalties = posexplode(all_penalties).alias("point", "penalty")
        defaults = self.rows.sparkSession.range(0, 1, 1, 1).select(
            all_penalties, expr("0L AS n")
        )
        columns = [F.max(name).alias(name) for name in ("penalty", "n", *predictions)]
        padded = metrics.unionByName(defaults, allowMissingColumns=True)
        return (
            padded.groupBy("point")
            .agg(*columns)
            .where("penalty IS NOT NULL")
            .drop("point")
        )


def penalty_grid(start: str, end: str, step: str) -> tuple[float, ...]:
    """Return penalties from ``start`` to ``end`` inclusive. Decimal strings keep steps exact."""
    low, high, stride = map(Fraction, (start, end, step))
    if not (0 <= low <= high and stride > 0):
        raise ValueError(f"A grid must rise from 0 or more: {start} to {end} by {step}")
    return (
        *(float(low + i * stride) for i in range(-((low - high) // stride))),
        float(high),
    )


def sweep_movies(
    train: DataFrame, test: DataFrame, penalties: Sequence[float] = PENALTY_GRID
) -> Sweep:
    """Sweep only movie effects, over the test rows whose user and movie occur in ``train``."""
    grid = Grid(penalties)
    residuals, users = run_concurrently(
        train.sparkSession,
        lambda: centre_movies(movie_totals(train)),
        lambda: stage(train.select("user_id").distinct()),
    )
    test_rows = _with_movie_sums(
        lookup(test, users, "user_id", "left_semi"), residuals, "inner"
    )
    return Sweep(grid, test_rows.withColumns(grid.each), residuals.summary)


def sweep_effects(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None = None,
    penalties: Sequence[float] = PENALTY_GRID,
    keep_unseen: bool = False,
) -> Sweep:
    """Sweep movie and user effects, plus year effects if a catalogue provides ``movie_year``.

    Test rows whose user or movie does not occur in ``train`` are dropped unless ``keep_unseen``
    is set, in which case an unseen movie still gets its year effect.
    """
    users = train.select("user_id").union(test.select("user_id"))
    return _sweep(
        train, test, users, movie_totals(train), catalogue, penalties, keep_unseen
    )


def sweep_split(
    split: Split,
    train_totals: DataFrame,
    catalogue: DataFrame,
    penalties: Sequence[float],
) -> Sweep:
    """Like `sweep_effects`, but saves passes by reusing the split's training `movie_totals`."""
    return _sweep(
        split.train, split.drawn, split.marked, train_totals, catalogue, penalties
    )


def _sweep(
    train: DataFrame,
    test: DataFrame,
    combined: DataFrame,
    train_totals: DataFrame,
    catalogue: DataFrame | None,
    penalties: Sequence[float],
    keep_unseen: bool = False,
) -> Sweep:
    grid = Grid(penalties)
    residuals, is_hot = run_concurrently(
        train.sparkSession,
        lambda: centre_movies(train_totals, catalogue),
        lambda: hot_key_predicate(combined, ["user_id"]),
    )
    how = "left" if keep_unseen else "inner"
    train_rows = _with_movie_sums(train, residuals, "inner", is_train=True)
    test_rows = _with_movie_sums(test, residuals, how)
    if keep_unseen and catalogue is not None:
        years = catalogue.select("movie_id", "movie_year")
        test_rows = lookup(test_rows.drop("movie_year"), years, "movie_id", like=test)
    if (n_train := residuals.summary.n_ratings) > BLOCK_ROWS.get(train.sparkSession):
        test_rows, user_effects = _join_user_totals_by_block(
            test_rows, train_rows, grid, is_hot, how, n_train + test.count()
        )
    else:
        test_rows, user_effects = (
            with_group_totals(
                df,
                train_rows,
                ["user_id"],
                user_totals(grid),
                is_hot,
                join_type,
                grid.each,
            )
            for df, join_type in ((test_rows, how), (train_rows, "inner"))
        )
    if keep_unseen:
        test_rows = grid.with_missing_chunks(test_rows)
    if catalogue is not None:
        test_rows = join_years(
            test_rows, _year_effects(user_effects, residuals.movies, grid), *grid.each
        )
    return Sweep(grid, test_rows, residuals.summary)


def _join_user_totals_by_block(
    test: DataFrame,
    train: DataFrame,
    grid: Grid,
    is_hot: Column | None,
    how: str,
    n_rows: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``test`` joined with `user_totals`, and the partial sums for `_year_effects`.

    Hot users are aggregated map-side and broadcast. All others share one bundled shuffle.
    """
    is_cold = lit(True) if is_hot is None else ~is_hot
    # A block holds its users' effects at every penalty, so a large grid needs smaller blocks.
    n_rows *= max(1, len(grid.filled) // _CONSTANT_PENALTIES)
    user_sweep = UserEffectSweep(
        train.where(is_cold), test.where(is_cold), grid.filled, n_rows
    )
    scored = (
        user_sweep.test_rows()
        if how == "left"
        else user_sweep.test_rows().where("user_n > 0")
    )
    scored = grid.cut(scored, "user_effects")
    partials = (
        grid.cut(user_sweep.year_sums(), "user_effects")
        if "movie_year" in test.columns
        else None
    )
    if is_hot is not None:
        hot_users = (
            train.where(is_hot).withColumns(grid.each).groupBy("user_id", *grid.each)
        )
        hot_users = broadcast(hot_users.agg(*user_totals(grid)))
        scored = scored.unionByName(test.where(is_hot).join(hot_users, "user_id", how))
        if partials is not None:
            partials = partials.union(
                train.where(is_hot).join(hot_users, "user_id").select(partials.columns)
            )
    return scored, partials


def separate_penalty_surface(
    sweep: Sweep, user_penalties: Sequence[float]
) -> DataFrame:
    """Return the RMSE for each ``movie_penalty`` in the sweep and each ``user_penalty``."""
    _check_grid(user_penalties)
    user_sum = expr("user_effects[position] * (user_n + penalty)")
    predictions = {
        f"rmse_{i}": sweep.prediction("movie") + user_sum / (col("user_n") + penalty)
        for i, penalty in enumerate(user_penalties)
    }
    pairs = ", ".join(
        f"{_double(penalty)}, rmse_{i}" for i, penalty in enumerate(user_penalties)
    )
    unpivoted = f"stack({len(predictions)}, {pairs}) AS (user_penalty, rmse)"
    surface = sweep.curve(predictions).selectExpr(
        "penalty AS movie_penalty", unpivoted, "n"
    )
    return surface.select("movie_penalty", "user_penalty", "n", "rmse")


def mark_best(curve: DataFrame, penalties: Sequence[str] = ("penalty",)) -> DataFrame:
    """Flag the lowest ``rmse`` in a tuning curve as ``is_best``, breaking ties by lowest penalty.

    A curve has only one row per grid point, so an unpartitioned window is safe.
    """
    rmse_window = Window.orderBy(
        F.round("rmse", TIE_DECIMALS).asc_nulls_last(), *penalties
    )
    rank = row_number().over(rmse_window)
    return curve.withColumn("is_best", (rank == 1) & isnotnull("rmse"))


def select_best_penalties(curves: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the lowest ``rmse`` and its ``penalty`` per ``model``; both null without test rows."""
    points = curves.unpivot("penalty", list(models), "model", "rmse")
    sort_key = struct(F.round("rmse", TIE_DECIMALS), "penalty", "rmse")
    best = F.min(when(isnotnull("rmse"), sort_key))
    return points.groupBy("model").agg(
        best["penalty"].alias("penalty"), best["rmse"].alias("rmse")
    )


def user_totals(grid: Grid) -> list[Column]:
    """Build ``user_n`` and per-penalty ``user_effects`` aggregates over a user's training rows."""
    effects = ", ".join(
        f"(sum(rating - mu) - sum(movie_sum / (movie_n + {penalty}))) / (count(*) + {penalty})"
        for penalty in grid.slots
    )
    return [count("*").alias("user_n"), expr(f"array({effects}) AS user_effects")]


def _year_effects(user_effects: DataFrame, movies: DataFrame, grid: Grid) -> DataFrame:
    """Compute year effects from the residuals after subtracting movie and user effects."""
    # Negate the movie residuals so that one aggregation can sum them with the user effects.
    neg_residuals = _array(
        f"-residual_sum * {penalty} / (n + {penalty})" for penalty in grid.slots
    )
    keys = ["movie_year", *grid.each]
    partials = user_effects.selectExpr(*keys, "0L AS n", "user_effects AS part").union(
        movies.withColumns(grid.each).select(*keys, "n", neg_residuals)
    )
    effects = ", ".join(
        f"-sum(get(part, {position})) / (sum(n) + {penalty})"
        for position, penalty in enumerate(grid.slots)
    )
    return partials.groupBy(keys).agg(expr(f"array({effects}) AS year_effects"))


def _with_movie_sums(
    df: DataFrame, residuals: MovieResiduals, how: str, is_train: bool = False
) -> DataFrame:
    summary = residuals.summary
    movies = residuals.movies.withColumnsRenamed(
        {"n": "movie_n", "residual_sum": "movie_sum"}
    )
    df = df.select("user_id", "movie_id", "rating", number(summary.mu).alias("mu"))
    join = partial(counted_lookup, count="movie_n") if is_train else lookup
    return join(df, movies, "movie_id", how, max_rows=summary.n_movies)


def _check_grid(penalties: Sequence[float]) -> None:
    if not penalties:
        raise ValueError("At least one penalty is needed.")
    for penalty in penalties:
        check_penalty(penalty)


def _array(exprs: Iterable[str]) -> Column:
    return expr(f"array({', '.join(exprs)})")


def _double(value: float) -> str:
    return f"{float(value)!r}D"
