"""The Hilbert curve in any number of dimensions, as built-in expressions.

The curve visits every cell of a grid, always stepping to a neighbour, so a run of it covers a
compact region. It is followed from the coarsest level down. At each level, a cube's half-size cubes
are visited in Gray-code order, mirrored to start at the corner where the curve enters, and turned
to end where it leaves (Hamilton, "Compact Hilbert Indices", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

_INDEX_BITS = 62


def validate_grid(n_axes: int, bits: int) -> None:
    if n_axes < 1 or bits < 1 or n_axes * bits > _INDEX_BITS:
        raise ValueError(
            f"The axes need from 1 to {_INDEX_BITS} bits in all: {n_axes} of {bits}"
        )


def with_curve_index(
    rows: DataFrame, coordinates: Sequence[Column], bits: int
) -> DataFrame:
    """Add ``curve_index``, the place on the curve of the cell at ``coordinates`` below 2^bits."""
    validate_grid(n := len(coordinates), bits)

    def rotated_right(value: str, steps: str) -> str:
        return f"(shiftright({value}, {steps}) | shiftleft({value}, {n} - {steps})) & {2**n - 1}"

    axes = {f"_axis_{i}": value.cast("long") for i, value in enumerate(coordinates)}
    start = {"curve_index": expr("0L"), "_entry": expr("0L"), "_turn": lit(0)}
    walk = rows.withColumns(axes | start)
    # Each step is a projection of its own, so that generated code computes its values only once.
    for bit in reversed(range(bits)):
        halves = (
            f"shiftleft(shiftright({name}, {bit}) & 1, {i})"
            for i, name in enumerate(axes)
        )
        corner = " | ".join(halves)
        walk = walk.withColumn(
            "_gray", expr(rotated_right(f"({corner}) ^ _entry", "_turn"))
        )
        visit = " ^ ".join(f"shiftright(_gray, {i})" for i in range(n))
        walk = walk.withColumn("_visit", expr(visit))

        even = "(greatest(_visit - 1, 0) & -2)"
        entry = rotated_right(f"{even} ^ shiftright({even}, 1)", f"({n} - _turn)")
        axis = f"if(_visit = 0, 0, bit_count(({even} + 1) ^ ({even} + 2)) - 1)"
        walk = walk.withColumns(
            {
                "curve_index": expr(f"shiftleft(curve_index, {n}) | _visit"),
                "_entry": expr(f"_entry ^ ({entry})"),
                "_turn": expr(f"(_turn + {axis} + 1) % {n}"),
            }
        )
    return walk.select(*rows.columns, "curve_index")
