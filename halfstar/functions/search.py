"""Searching sorted arrays with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    when,
)


def count_at_most(ascending: Column, value: Column) -> Column:
    """How many items of a sorted array do not exceed ``value``, by binary search; 0 for a null."""

    def advance(count: Column, bit: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), bit)
        return when(get(ascending, further - 1) <= value, further).otherwise(count)

    top_bit = log2(size(ascending) + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), advance)
