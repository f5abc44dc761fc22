"""Evaluate the movie-and-user model on multiple train/test splits of one table at once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from halfstar.functions.dates import has_valid_timestamp, rating_date
from halfstar.functions.ratings import number
from halfstar.models.effects import DEFAULT_PENALTY, check_penalty
from halfstar.models.sweep import PENALTY_GRID, Grid, Sweep, user_totals
from halfstar.operators.aggregates import rating_totals
from halfstar.operators.joins import (
    hot_key_predicate,
    lookup,
    summarise_by,
    with_group_totals,
)
from halfstar.session import run_concurrently, create_literal_df
from halfstar.sources.scratch import stage


def cross_validate(
    ratings: DataFrame, n_folds: int = 5, penalties: Sequence[float] = PENALTY_GRID
) -> DataFrame:
    """Run k-fold cross-validation and return the RMSE at each ``penalty``, pooled over folds.

    A row's fold is ``user_id + movie_id`` modulo ``n_folds``, so duplicate pairs share a fold.
    Rows whose user or movie occurs in no other fold are not scored.
    """
    if n_folds < 2:
        raise ValueError(f"At least two folds are needed: {n_folds}")
    folds, grid = range(n_folds), Grid(penalties)
    fold_expr = (
        f"INT(pmod(user_id % {n_folds} + movie_id % {n_folds}, {n_folds})) AS own_fold"
    )
    df = ratings.selectExpr("user_id", "movie_id", "rating", fold_expr)

    # Per-movie count and total over each fold's training set, i.e. all other folds.
    train_aggs = [expr(f"count_if(own_fold <> {fold}) AS n_{fold}") for fold in folds]
    train_aggs += [
        expr(f"sum(if(own_fold <> {fold}, rating, 0)) AS total_{fold}")
        for fold in folds
    ]
    movies, is_hot = run_concurrently(
        ratings.sparkSession,
        lambda: stage(df.groupBy("movie_id").agg(*train_aggs)),
        lambda: hot_key_predicate(ratings, ["user_id"]),
    )
    means = (f"try_divide(sum(total_{fold}), sum(n_{fold}))" for fold in folds)
    n_movies, *means = movies.selectExpr("count(*)", *means).first()

    fold_stats = [
        struct(
            lit(fold).alias("fold"),
            number(mu).alias("mu"),
            col(f"n_{fold}").alias("movie_n"),
            (col(f"total_{fold}") - col(f"n_{fold}") * number(mu)).alias("movie_sum"),
        )
        for fold, mu in zip(folds, means)
    ]
    per_fold = lookup(df, movies, "movie_id", "inner", max_rows=n_movies).select(
        "user_id", "rating", "own_fold", inline(array(*fold_stats))
    )
    scored = with_group_totals(
        per_fold.where("fold = own_fold AND movie_n > 0"),
        per_fold.where("fold <> own_fold"),
        ["user_id", "fold"],
        user_totals(grid),
        is_hot,
        each=grid.each,
    )
    sweep = Sweep(grid, scored)
    return sweep.curve({"rmse": sweep.prediction("user")})


class _Cutoff(NamedTuple):
    """A test year, with the count and mean of all earlier ratings."""

    year: int
    n_train: int
    mu: float


def backtest(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Score each calendar year after the first with a model fitted on all earlier years.

    All models are fitted in the same passes: movies and users have one value per test year, of
    which there are at most 129. A user's effect shifts all their errors in a year by the same
    amount, so test rows are reduced to the mean and variance of those errors.
    """
    check_penalty(penalty)
    df = ratings.where(has_valid_timestamp()).select(
        "user_id", "movie_id", "rating", F.year(rating_date()).alias("year")
    )
    totals = stage(rating_totals(df, "movie_id", "year"), bulky=True)
    cutoffs = _cutoffs(totals)
    if not cutoffs:
        schema = "test_year INT, n_train BIGINT, n_scored BIGINT, n_unseen BIGINT, rmse DOUBLE"
        return create_literal_df(ratings.sparkSession, [], schema)

    baselines = totals.groupBy("movie_id").agg(
        *(_movie_baseline(cutoff, penalty) for cutoff in cutoffs)
    )
    years, n_train, _ = map(list, zip(*cutoffs))
    # A rating does not need the baselines of earlier years, and nulls are cheaper to shuffle.
    baseline_exprs = (
        f"if(year <= {year}, level_{year}, NULL) AS level_{year}" for year in years
    )
    joined = lookup(df, stage(baselines), "movie_id").selectExpr(
        "user_id", "rating", "year", *baseline_exprs
    )
    year_idx = (array_position(lit(years), col("year")) - 1).cast("int")
    baseline_error = get(array(*(f"level_{year}" for year in years)), year_idx) - col(
        "rating"
    )

    def aggregate_by_user(user_ratings: DataFrame) -> DataFrame:
        user_years = user_ratings.groupBy("user_id", "year").agg(
            count("*").alias("n"),
            count(baseline_error).alias("n_known"),
            avg(baseline_error).alias("miss"),
            var_pop(baseline_error).alias("variance"),
            *(expr(f"sum(rating - level_{year}) AS left_{year}") for year in years),
        )
        return user_years.groupBy("user_id").agg(
            array(*(_user_effect(year, penalty) for year in years)).alias(
                "user_effects"
            ),
            collect_list(struct("year", "n", "n_known", "miss", "variance")).alias(
                "tests"
            ),
        )

    users = summarise_by(joined, "user_id", aggregate_by_user, like=df)
    scored = users.select("user_effects", inline("tests")).where(
        col("year") >= years[0]
    )

    mean_error = col("miss") + get("user_effects", year_idx)
    n_scored = F.sum(when(mean_error.isNotNull(), col("n_known")).otherwise(0))
    squared_error_sum = F.sum(
        col("n_known") * (col("variance") + mean_error * mean_error)
    )
    per_year = scored.groupBy("year").agg(
        get(lit(n_train), year_idx).cast("long").alias("n_train"),
        n_scored.alias("n_scored"),
        (F.sum("n") - n_scored).alias("n_unseen"),
        sqrt(try_divide(squared_error_sum, n_scored)).alias("rmse"),
    )
    return per_year.withColumnRenamed("year", "test_year")


def _cutoffs(totals: DataFrame) -> list[_Cutoff]:
    cutoffs, running_count, running_total = [], 0, 0.0
    for year, n, total in sorted(totals.groupBy("year").sum("n", "total").collect()):
        if running_count:
            cutoffs.append(_Cutoff(year, running_count, running_total / running_count))
        running_count = running_count + n
        running_total = running_total + total
    return cutoffs


def _movie_baseline(cutoff: _Cutoff, penalty: float) -> Column:
    """Build an aggregate for the mean plus a movie's effect before ``cutoff``; null if unrated."""
    train_filter = f"FILTER (WHERE year < {cutoff.year})"
    mu = f"{cutoff.mu!r}D"
    effect = (
        f"sum(total - n * {mu}) {train_filter} / (sum(n) {train_filter} + {penalty!r}D)"
    )
    return expr(f"{mu} + {effect} AS level_{cutoff.year}")


def _user_effect(year: int, penalty: float) -> Column:
    """Build an aggregate for a user's effect before ``year``; null without earlier ratings."""
    train_filter = f"FILTER (WHERE year < {year})"
    return expr(
        f"sum(left_{year}) {train_filter} / (sum(n) {train_filter} + {penalty!r}D)"
    )
