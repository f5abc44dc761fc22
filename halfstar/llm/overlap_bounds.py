"""Upper bounds on set overlap, used to prune most candidate pairs before exact comparison.

A set is an ascending array of tokens. Each bound needs only a small sketch of one or both sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    get,
    least,
    size,
    struct,
    transform,
)

from halfstar.functions.search import count_at_most

_SUFFIX_PARTS = 4


def parity_bitmap(tokens: np.ndarray, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words in which each token toggles one bit."""
    bit_counts = np.bincount(tokens % (64 * n_words), minlength=64 * n_words)
    return np.packbits(bit_counts % 2 == 1).view(np.int64)


def bitmap_bound(n_words: int) -> Column:
    """Bound the overlap using ``n_shared``, ``bitmap`` and their ``other_`` counterparts.

    Each bit that differs between the bitmaps implies a token that is in only one of the sets. This
    prunes dissimilar sets as long as their token counts do not greatly exceed the number of bits.
    """
    hamming_terms = (
        f"bit_count(get(bitmap, {i}) ^ get(other_bitmap, {i}))" for i in range(n_words)
    )
    return expr(f"(n_shared + other_n_shared - {' - '.join(hamming_terms)}) DIV 2")


def suffix_pivots(tokens: Column, prefix_length: Column) -> Column:
    """Return the ``rank`` and ``token`` that end the prefix and each equal part of the suffix."""
    part_size = (size(tokens) - prefix_length) / _SUFFIX_PARTS
    ranks = (
        prefix_length + (i * part_size).cast("int") for i in range(_SUFFIX_PARTS + 1)
    )
    return array(
        *(struct(r.alias("rank"), get(tokens, r - 1).alias("token")) for r in ranks)
    )


def suffix_bound(tokens: Column, other_pivots: Column) -> Column:
    """Compute the suffix filter bound by splitting a set at the other set's pivots.

    Only corresponding parts can overlap, so each pair contributes at most its smaller size.
    """

    def add_part_bound(acc: Column, boundary: Column) -> Column:
        max_overlap = least(
            boundary["own"] - acc["own"], boundary["other"] - acc["other"]
        )
        return boundary.withField("bound", acc["bound"] + max_overlap)

    def find_boundary(pivot: Column) -> Column:
        rank = count_at_most(tokens, pivot["token"])
        return struct(rank.alias("own"), pivot["rank"].alias("other"))

    initial = expr("struct(0 AS own, 0 AS other, 0 AS bound)")
    return aggregate(transform(other_pivots, find_boundary), initial, add_part_bound)[
        "bound"
    ]
