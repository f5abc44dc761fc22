"""Point-in-time features, computed only from earlier ratings to prevent data leakage.

Running totals are computed by movie, by user and then globally over time. Timestamps are split
into buckets (``_era``) with roughly equal row counts. Large groups are aggregated per bucket in
separate tasks, then joined to a small lookup table with the totals of all earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.models.effects import DEFAULT_PENALTY, check_penalty
from halfstar.operators.aggregates import rating_totals
from halfstar.operators.joins import hot_key_predicate, lookup
from halfstar.session import choose_partition_count
from halfstar.sources.scratch import stage

# Time buckets are hash-partitioned, so several per task are needed to balance the load.
_TIME_BUCKETS_PER_TASK = 4


def with_point_in_time_features(
    ratings: DataFrame, catalogue: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Add features computed from each row's history: the ratings with a strictly smaller ``ts``.

    ``mu`` is their global mean. ``movie_n`` counts those of the row's movie, and ``movie_mean`` is
    their mean, shrunk towards ``mu`` by ``penalty``; likewise for the user and the release year.
    With no history, all means are null. Rows with a null ``ts`` have no history and are excluded
    from that of other rows.
    """
    check_penalty(penalty)
    timestamped = ratings.where("ts IS NOT NULL")
    n_partitions = choose_partition_count(ratings.sparkSession, timestamped.count())
    time_bucket = _time_bucket(timestamped, _TIME_BUCKETS_PER_TASK * n_partitions)
    # Rows with equal timestamps exclude each other, so single-timestamp buckets are safe to salt.
    row_hash = pmod(F.hash(spark_partition_id(), *ratings.columns), lit(n_partitions))
    salt = when(col("_era") % 2 == 1, row_hash).otherwise(0)

    years = catalogue.selectExpr("movie_id", "movie_year AS _year")
    # Group missing years under a sentinel key.
    df = lookup(timestamped, years, "movie_id").fillna(-1, "_year")
    df = df.withColumn("_era", time_bucket).withColumn("_piece", salt)
    for prefix, key in (("movie", "movie_id"), ("user", "user_id")):
        if (is_hot := hot_key_predicate(timestamped, [key])) is None:
            df = _with_prior_totals(df.repartition(n_partitions, key), prefix, [key])
            continue
        df = df.withColumn(
            "_part", when(is_hot, col("_era") * n_partitions + col("_piece"))
        )
        df = _with_prior_totals(
            df.repartition(n_partitions, key, "_part"), prefix, [key, "_part"]
        )
        hot_key_rows = timestamped.where(is_hot).withColumn("_era", time_bucket)
        df = _add_prior_bucket_totals(df.drop("_part"), prefix, hot_key_rows, [key])

    staged = stage(df, bulky=True)
    partition_keys = ["_era", "_piece"]
    df = staged.repartition(n_partitions, *partition_keys)
    df = _with_prior_totals(
        _with_prior_totals(df, "all", partition_keys),
        "year",
        [*partition_keys, "_year"],
    )
    df = _add_prior_bucket_totals(
        _add_prior_bucket_totals(df, "all", staged, []), "year", staged, ["_year"]
    )

    features = {"mu": try_divide("all_total", "all_n")}
    for prefix in ("movie", "user", "year"):
        n = zeroifnull(f"{prefix}_n")
        total = col(f"{prefix}_total") + penalty * features["mu"]
        features |= {f"{prefix}_n": n, f"{prefix}_mean": try_divide(total, n + penalty)}
    df = df.unionByName(ratings.where("ts IS NULL"), allowMissingColumns=True)
    return df.select(
        *ratings.columns, *(value.alias(name) for name, value in features.items())
    )


def _time_bucket(timestamped: DataFrame, n_buckets: int) -> Column:
    """Return a bucket id that increases with ``ts``: odd at a quantile boundary, even otherwise.

    A heavily skewed timestamp is always a boundary, so it gets its own bucket.
    """
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = timestamped.agg(
        percentile_approx("ts", probabilities, 10 * n_buckets)
    ).first()[0]
    boundaries = np.unique(np.array(quantiles or [], dtype=np.int64))

    @arrow_udf("long")
    def assign_bucket(ts: pa.Array) -> pa.Array:
        times = ts.fill_null(0).to_numpy()
        return pa.array(
            boundaries.searchsorted(times)
            + boundaries.searchsorted(times, side="right")
        )

    return assign_bucket("ts")


def _with_prior_totals(
    df: DataFrame, prefix: str, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_total`` over the group's ratings with a smaller ``ts``."""
    window = Window.partitionBy(*group_keys).orderBy("ts")
    cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_ts = window.rangeBetween(Window.currentRow, Window.currentRow)
    totals = {f"{prefix}_n": count("*"), f"{prefix}_total": F.sum("rating")}
    return df.withColumns(
        {name: agg.over(cumulative) - agg.over(same_ts) for name, agg in totals.items()}
    )


def _add_prior_bucket_totals(
    df: DataFrame, prefix: str, source: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Add per-group ``source`` totals of prior buckets to ``<prefix>_n`` and ``<prefix>_total``."""
    join_keys = [*group_keys, "_era"]
    metrics = ("n", "total")
    preceding = (
        Window.partitionBy(*group_keys)
        .orderBy("_era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sums = (
        F.sum(metric).over(preceding).alias(f"_{metric}") for metric in metrics
    )
    offsets = stage(rating_totals(source, *join_keys).select(*join_keys, *prior_sums))
    updated_totals = {
        f"{prefix}_{x}": col(f"{prefix}_{x}") + zeroifnull(f"_{x}") for x in metrics
    }
    return (
        lookup(df, offsets, join_keys).withColumns(updated_totals).drop("_n", "_total")
    )
