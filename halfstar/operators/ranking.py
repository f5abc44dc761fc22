"""Ranks, running totals and top-k lists that avoid shuffling a whole group into one partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from halfstar.session import create_literal_df, get_shuffle_partitions
from halfstar.sources.scratch import stage


def global_top_k(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def top_k(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    Spark applies the ``row_number`` limit before the shuffle, so each task emits at most
    ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)


def with_place(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based row number within each of a few large groups.

    Rows are range-partitioned, sorted and numbered within each partition, then offset. Rows that
    tie on ``order`` may go to different partitions, so heavily duplicated values are spread too.
    Only partition sizes are collected, about one row per task. ``by`` values must not be null.
    """
    sort_keys = [*by, *order, "_origin"]
    sorted_rows = stage(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    keys = [*by, "_run"]
    partition_stats = (
        sorted_rows.groupBy(keys).agg(count("*"), F.max("_serial")).collect()
    )

    offsets, running_counts = [], Counter()
    for *key, n, max_row_id in sorted(partition_stats):
        group = tuple(key[: len(by)])
        running_counts[group] += n
        offsets.append((*key, running_counts[group] - max_row_id))
    schema = f"{sorted_rows.select(keys).schema.toDDL()}, _shift BIGINT"
    with_offsets = sorted_rows.join(
        broadcast(create_literal_df(rows.sparkSession, offsets, schema)), keys
    )
    return with_offsets.select(*rows.columns, F.expr("_serial + _shift AS place"))


def with_preceding_sums(
    rows: DataFrame,
    order: Sequence[str],
    exprs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``exprs`` with its sum over the group's preceding rows.

    Supports any number and size of groups, and treats null as a regular key value. ``order``
    should be unique within each group.
    """
    return _prefix_scan(
        rows, order, exprs, by, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def with_preceding_min(
    rows: DataFrame,
    order: Sequence[str],
    exprs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Like `with_preceding_sums`, but add the minimum preceding non-null value, or null if none."""
    return _prefix_scan(rows, order, exprs, by, F.min, least)


def _prefix_scan(
    rows: DataFrame,
    order: Sequence[str],
    exprs: Mapping[str, Column],
    by: Sequence[str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the ``aggregate`` of each expression over preceding rows; ``combine`` merges partials.

    The rows are range-partitioned. Only the last group in a partition can continue into the next,
    so one row per partition holds all the state that must be carried forward.
    """
    staged = stage(
        rows.repartitionByRange(*by, *order).withColumn("_run", spark_partition_id())
    )
    group_key = struct(lit(0), *by)
    agg_exprs = (aggregate(expr).alias(name) for name, expr in exprs.items())
    partials = staged.groupBy("_run", group_key.alias("_group")).agg(*agg_exprs)
    last_groups = partials.groupBy("_run").agg(
        F.max(struct("_group", *exprs)).alias("tail")
    )

    carry_window = Window.orderBy("_run")
    cumulative = (
        aggregate(name).over(carry_window.partitionBy("_group")).alias(name)
        for name in exprs
    )
    carryover = last_groups.select("_run", "tail.*").select(
        lead("_run").over(carry_window).alias("_run"),
        "_group",
        struct(*cumulative).alias("_carried"),
    )
    carry_in = when(col("_group") == group_key, col("_carried"))
    local_window = Window.partitionBy("_run", *by).orderBy(*order)
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = (
        combine(carry_in[name], aggregate(expr).over(preceding_window)).alias(name)
        for name, expr in exprs.items()
    )
    partitioned = staged.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_run"
    )
    return partitioned.join(broadcast(carryover), "_run", "left").select(
        *rows.columns, *prefix_cols
    )
