"""Exact histograms with right-closed bins. The lowest bin also includes its left edge."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, greatest, lit

from halfstar.session import create_literal_df

# The bin width when all values are equal.
FLAT_WIDTH = 0.1
# (limit, factor) pairs: a raw width's mantissa is rounded to the factor of the first limit above it.
ROUND_FACTORS = ((1.4, 1), (2.8, 2), (7.0, 5), (math.inf, 10))

# Floating-point tolerances for distance from a bin edge (in bin widths) and for value equality.
_EDGE_TOLERANCE = 1e-9
_EQUALITY_TOLERANCE = 1e-12


class Extent(NamedTuple):
    n: int
    low: float
    high: float

    @property
    def is_flat(self) -> bool:
        return self.high - self.low <= _EQUALITY_TOLERANCE


class Bins(NamedTuple):
    """Equal-width bins, where bin k starts at ``(k - shift) * width``."""

    width: float
    shift: float


BinRule = Callable[[Extent], Bins]


def fixed_width(width: float) -> BinRule:
    """Return a rule for bins centred on multiples of ``width``."""
    return lambda extent: Bins(width, 0.5)


def fixed_count(count: int = 30) -> BinRule:
    """Return a rule that covers the value range with ``count`` centred bins."""
    return lambda extent: Bins(
        FLAT_WIDTH if extent.is_flat else (extent.high - extent.low) / (count - 1), 0.5
    )


def round_width(extent: Extent) -> Bins:
    """Choose bins that approximate Sturges' rule, with edges on multiples of a rounded width."""
    if extent.is_flat:
        return Bins(FLAT_WIDTH, 0.0)
    raw_width = (extent.high - extent.low) / math.ceil(math.log2(extent.n) + 1)
    magnitude = 10.0 ** math.floor(math.log10(raw_width))
    return Bins(
        magnitude
        * next(
            factor for limit, factor in ROUND_FACTORS if raw_width / magnitude < limit
        ),
        0.0,
    )


def histogram(
    df: DataFrame, value_col: str, bin_rule: BinRule, by: str | None = None
) -> DataFrame:
    """Return the non-empty bins of ``value_col`` with columns ``bin_no``, ``lo``, ``hi`` and ``n``.

    ``by`` optionally names a low-cardinality string column whose groups are binned independently.
    The input is scanned twice (first to find its range), so it should be materialized.
    """
    series = (
        df.select(lit("") if by is None else by, value_col)
        .toDF("series", "value")
        .dropna()
    )
    extents = (
        series.groupBy("series")
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .collect()
    )
    bin_specs = []
    for name, n, low, high in extents:
        width, shift = bin_rule(Extent(n, low, high))
        bin_specs.append(
            (
                name,
                float(width),
                shift,
                math.floor(low / width + shift + _EDGE_TOLERANCE),
            )
        )
    bin_specs = create_literal_df(
        df.sparkSession,
        bin_specs,
        "series STRING, width DOUBLE, shift DOUBLE, first_bin BIGINT",
    )

    bin_no = greatest(_bin_index(col("value"), col("width"), col("shift")), "first_bin")
    binned = series.join(broadcast(bin_specs), "series").withColumn("bin_no", bin_no)
    counts = binned.groupBy("series", "width", "shift", "bin_no").agg(
        F.count("*").alias("n")
    )
    edges = ["(bin_no - shift) * width AS lo", "(bin_no - shift + 1) * width AS hi"]
    bins = counts.selectExpr("series", "bin_no", *edges, "n")
    return bins.drop("series") if by is None else bins.withColumnRenamed("series", by)


def zoomed_histogram(
    df: DataFrame, value_col: str, width: float, max_value: float, max_height: int
) -> DataFrame:
    """Compute centred bins for values from 0 to ``max_value``, for a chart with fixed axes.

    Bins that exceed an axis limit keep their full count and have ``in_view`` set to false.
    """
    bin_no = _bin_index(col(value_col), lit(float(width)), lit(0.5)).alias("bin_no")
    counts = df.where(col(value_col).between(0, max_value)).groupBy(bin_no).count()
    n = col("count")
    lo = (col("bin_no") - 0.5) * width
    hi = (col("bin_no") + 0.5) * width
    in_view = (lo >= 0) & (hi <= max_value) & (n <= max_height)
    return counts.withColumns({"lo": lo, "hi": hi, "n": n, "in_view": in_view}).drop(
        "count"
    )


def _bin_index(value: Column, width: Column, shift: Column) -> Column:
    return ceil(value / width + shift - _EDGE_TOLERANCE) - 1
