"""Bloom filter cascades: exact membership over a known universe of keys, in a few bits per key.

The first level holds the member keys. The second holds the first level's false positives from the
universe, the third holds the members that pass the second, and so on until no false positives
remain. The first level that rejects a key determines whether it is a member. Building and probing
use only built-in expressions, and neither needs a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from halfstar.sources.scratch import release, restage, stage

# A rate of 1/2 is the most compact. 1/16 uses a third more space but a quarter as many levels.
_SUBSEQUENT_LEVEL_ERROR_RATE = 1 / 16
# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096


class _BloomLevel(NamedTuple):
    """A single Bloom filter. ``bits`` is a binary literal of ``n_words`` 64-bit words."""

    seed: int
    n_words: int
    n_hashes: int
    bits: Column | None = None

    def positions(self, key: Column) -> Column:
        hashes = (xxhash64(lit(self.seed), lit(i), key) for i in range(self.n_hashes))
        return array(*(pmod(value, 64 * self.n_words) for value in hashes))

    def passes(self, key: Column) -> Column:
        def is_set(position: Column) -> Column:
            byte = substring(self.bits, shiftright(position, 3).cast("int") + 1, 1)
            value = conv(F.hex(byte), 16, 10).cast("int")
            return getbit(value, (position % 8).cast("int")) == 1

        return forall(self.positions(key), is_set)


class BloomCascade(NamedTuple):
    """Exact membership filter for keys in the universe it was built from."""

    levels: tuple[_BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and universe keys; others may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a ``key`` column. Nulls and duplicates are allowed.

    The universe is scanned, but only the keys that pass the first level are shuffled. The cascade
    is collected and embedded in the query plan, and its size is bounded by `max_cascade_bytes`.
    """
    n_members = members.count()
    if n_members == 0:
        return BloomCascade(())
    n_universe = universe.agg(approx_count_distinct("key")).first()[0]
    # The cascade is smallest when there are about as many false positives as members.
    first_error_rate = min(_SUBSEQUENT_LEVEL_ERROR_RATE, n_members / max(n_universe, 1))
    levels = [_build_level(members, n_members, first_error_rate, seed=0)]

    key = col("key")
    positives = universe.where(levels[0].passes(key)).select(
        key, lit(False).alias("listed")
    )
    candidates = positives.union(members.select(key, lit(True))).where(key.isNotNull())
    unresolved = stage(candidates.groupBy(key).agg(F.max("listed").alias("listed")))
    while True:
        is_misclassified = col("listed") == (len(levels) % 2 == 0)
        misclassified = unresolved.where(is_misclassified)
        if (n_misclassified := misclassified.count()) == 0:
            release(unresolved)
            return BloomCascade(tuple(levels))
        levels.append(
            _build_level(
                misclassified,
                n_misclassified,
                _SUBSEQUENT_LEVEL_ERROR_RATE,
                seed=len(levels),
            )
        )
        unresolved = restage(
            unresolved.where(is_misclassified | levels[-1].passes(key)), unresolved
        )


def max_cascade_bytes(n_members: int) -> int:
    """Return an upper bound on cascade size, for universes of up to 2^40 * ``n_members`` keys."""
    return 10 * n_members


def _build_level(
    keys: DataFrame, n_keys: int, error_rate: float, seed: int
) -> _BloomLevel:
    n_hashes = math.ceil(-math.log2(error_rate))
    level = _BloomLevel(seed, math.ceil(n_keys * n_hashes / math.log(2) / 64), n_hashes)
    set_bits = keys.select(explode(level.positions(col("key"))).alias("bit"))
    set_bits = set_bits.selectExpr(
        f"bit DIV {8 * _PAGE_BYTES} AS page", f"bit % {8 * _PAGE_BYTES} AS bit"
    )
    bitmaps = dict(set_bits.groupBy("page").agg(bitmap_construct_agg("bit")).collect())
    n_bytes = 8 * level.n_words
    pages = (
        bitmaps.get(i, bytes(_PAGE_BYTES))
        for i in range(math.ceil(n_bytes / _PAGE_BYTES))
    )
    return level._replace(bits=lit(b"".join(pages)[:n_bytes]))
