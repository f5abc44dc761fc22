"""Exact order statistics for a few very large groups, computed without sorting them.

Each pass builds a histogram with a fixed number of buckets, then refines only the buckets that
contain a requested rank. Star ratings need one pass; a trillion distinct values need about four.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, width_bucket

from halfstar.session import create_literal_df


class Span(NamedTuple):
    """A range ``[low, high]`` with ``n`` of a group's values; ``below`` counts smaller values."""

    group: int
    low: float
    high: float
    below: int
    n: int


class Quantiles(NamedTuple):
    n: int
    values: list[float]


def order_statistics(
    values: DataFrame,
    get_ranks: Callable[[int, int], Iterable[int]],
    initial_range: tuple[float, float],
    n_buckets: int = 1024,
) -> tuple[dict[int, int], dict[tuple[int, int], Span]]:
    """Find the values at the requested ranks in each group.

    Args:
        values: rows with non-null ``group`` (a low-cardinality integer), ``value`` and ``weight``
            (the row's frequency).
        get_ranks: returns the requested 1-based ranks, given a group and its size.
        initial_range: the range of the first histogram. A poor estimate costs an extra pass but
            does not affect the result.

    Returns:
        The size of each group, and for each (group, rank) the span of values equal to the value
        at that rank.
    """
    bucket = width_bucket("value", *map(lit, initial_range), lit(n_buckets))
    counts = _bucket_counts(
        values.withColumns({"part": col("group"), "bucket": bucket})
    )
    sizes, rank_spans = {}, {}
    for group, histogram in counts.items():
        spans = _build_spans(group, 0, histogram)
        sizes[group] = spans[-1].below + spans[-1].n
        rank_spans |= {
            (group, rank): _find_span_at_rank(spans, rank)
            for rank in get_ranks(group, sizes[group])
        }

    while unresolved := sorted(
        {span for span in rank_spans.values() if span.low < span.high}
    ):
        subspans = _subdivide(values, unresolved, n_buckets)
        rank_spans = {
            (group, rank): (
                _find_span_at_rank(subspans[span], rank) if span in subspans else span
            )
            for (group, rank), span in rank_spans.items()
        }
    return sizes, rank_spans


def quantiles(
    values: DataFrame,
    probabilities: Sequence[float],
    initial_range: tuple[float, float],
) -> dict[int, Quantiles]:
    """Return exact, linearly interpolated quantiles per group. See `order_statistics` for input."""

    def get_bounding_ranks(_: int, n: int) -> list[int]:
        return [
            1 + round_fn((n - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    sizes, rank_spans = order_statistics(values, get_bounding_ranks, initial_range)

    def interpolate(group: int, position: float) -> float:
        lower = rank_spans[group, 1 + math.floor(position)].low
        upper = rank_spans[group, 1 + math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    return {
        group: Quantiles(n, [interpolate(group, (n - 1) * p) for p in probabilities])
        for group, n in sizes.items()
    }


def _subdivide(
    values: DataFrame, spans: Sequence[Span], n_buckets: int
) -> dict[Span, list[Span]]:
    bounds = create_literal_df(
        values.sparkSession,
        [(part, span.group, span.low, span.high) for part, span in enumerate(spans)],
        "part INT, group INT, low DOUBLE, high DOUBLE",
    )
    in_range = values.join(broadcast(bounds), "group").where(
        "value BETWEEN low AND high"
    )
    bucket = width_bucket("value", "low", "high", lit(n_buckets))
    counts = _bucket_counts(in_range.withColumn("bucket", bucket))
    return {
        span: _build_spans(span.group, span.below, counts[part])
        for part, span in enumerate(spans)
    }


def _bucket_counts(values: DataFrame) -> dict[int, list[tuple[float, float, int]]]:
    """Collect a sorted histogram per ``part``. Its size is bounded regardless of the row count."""
    totals = values.groupBy("part", "bucket").agg(
        F.min("value"), F.max("value"), F.sum("weight")
    )
    counts = defaultdict(list)
    for part, _, low, high, n in totals.collect():
        if low is None or not math.isfinite(high - low):
            raise ValueError(
                "Null, NaN and infinite values have no rank; filter them out first."
            )
        counts[part].append((low, high, n))
    return {part: sorted(buckets) for part, buckets in counts.items()}


def _build_spans(
    group: int, n_below: int, counts: Iterable[tuple[float, float, int]]
) -> list[Span]:
    spans = []
    for low, high, n in counts:
        spans.append(Span(group, low, high, n_below, n))
        n_below += n
    return spans


def _find_span_at_rank(spans: Sequence[Span], rank: int) -> Span:
    return spans[bisect_left(spans, rank, key=lambda span: span.below + span.n)]
