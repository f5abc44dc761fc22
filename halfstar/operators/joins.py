"""Skew-resistant joins for data where one key has a large share of all rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_shuffle_partitions,
    choose_partition_count,
)

# A key cannot overload a task unless it has at least 1/8 of the average rows per task. At most
# eight keys per task can be that large, which bounds the hot key list without missing real skew.
# Shuffles with few tasks use the bound for _MIN_TASKS, at negligible extra cost.
_HOT_KEYS_PER_TASK = 8
_MIN_TASKS = 512
# Hot keys are detected from a sample with about this many rows of a key at the threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Salts hash to arbitrary tasks, so many salts per task are needed to balance the load.
_SALTS_PER_TASK = 64

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)

# Detected hot keys per DataFrame, cached so that repeated joins do not resample it.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[tuple, _HotKeys]] = (
    WeakKeyDictionary()
)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    max_rows: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``table`` with one or a few rows per key.

    Uses a broadcast join if the table is small enough, and `salted_join` otherwise.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        max_rows: an upper bound on the table's row count. Without it, or with variable-width
            columns, estimating the size takes an extra scan, so the table should be materialised.
        like: a DataFrame with the same keys as ``rows`` that is cheaper to sample, such as
            ``rows`` before upstream joins.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table, max_rows):
        return rows.join(broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, like=like)


def counted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    *,
    count: str,
    max_rows: int,
) -> DataFrame:
    """Run a 'left' or 'inner' `lookup` using the per-key row counts in the ``count`` column.

    If the table is too large to broadcast, only its most frequent keys are broadcast and the
    remaining rows are shuffled. Falls back to `salted_join` if a remaining key could be hot.
    """
    if fits_broadcast(table, max_rows):
        return rows.join(broadcast(table), key, how)
    buckets = table.groupBy(length(F.bin(count))).agg(
        F.min(count), F.count("*"), F.sum(count)
    )
    buckets, spark = sorted(buckets.collect(), reverse=True), rows.sparkSession
    cutoff = None
    n_keys = 0
    n_remaining = sum(n_rows for *_, n_rows in buckets)
    for _, min_count, n_bucket_keys, n_rows in buckets:
        if not fits_broadcast(
            table.where(col(count) >= min_count), n_keys := n_keys + n_bucket_keys
        ):
            break
        cutoff = min_count
        n_remaining = n_remaining - n_rows
    if cutoff is None or cutoff > HOT_KEY_ROWS.get(spark):
        return salted_join(rows, table, [key], how)
    frequent = table.where(col(count) >= cutoff)
    n_tasks = choose_partition_count(spark, n_remaining)
    remaining = rows.join(broadcast(frequent[[key]]), key, "left_anti").repartition(
        n_tasks, key
    )
    rare = (
        table.where(col(count) < cutoff).repartition(n_tasks, key).hint("shuffle_hash")
    )
    return rows.join(broadcast(frequent), key).unionByName(
        remaining.join(rare, key, how)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join after salting the hot keys in ``rows`` and replicating their ``table`` rows per salt.

    Hot keys are detected by row count. Adaptive query execution detects skew by bytes, so it
    misses narrow rows that become wide in the join. See `lookup` for ``how`` and ``like``.
    """
    hot_keys = _detect_hot_keys(rows if like is None else like, keys)
    rows = hot_keys.salt(rows)
    table = hot_keys.copy(table)
    if hot_keys.needs_more_tasks(rows):
        rows = hot_keys.deal(rows)
        table = hot_keys.deal(table)
    return rows.join(table, hot_keys.join_keys, how).drop("_salt")


def semi_join(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``wanted``, which has at most ``max_rows`` rows.

    If the keys of ``wanted`` can be broadcast, ``rows`` is scanned without a shuffle.
    """
    return lookup(
        rows, wanted.select(*on).distinct(), on, "left_semi", max_rows=max_rows
    )


class RepeatedLookup(AbstractContextManager):
    """A reusable inner `lookup` of the same rows in successive tables, as in an iterative fit.

    If the tables are too large to broadcast, the rows are salted, repartitioned, sorted and cached
    once, so each join shuffles only the table. Use it as a context manager to release the cache.
    """

    def __init__(self, rows: DataFrame, key: str, max_rows: int) -> None:
        self._rows = rows
        self._key = key
        self._max_rows = max_rows
        self._placed: DataFrame | None = None

    def __call__(self, table: DataFrame) -> DataFrame:
        if fits_broadcast(table, self._max_rows):
            return self._rows.join(broadcast(table), self._key)
        hot_keys = _detect_hot_keys(self._rows, [self._key])
        if self._placed is None:
            n_tasks = choose_partition_count(table.sparkSession, hot_keys.n_rows)
            partitioned = hot_keys.salt(self._rows).repartition(
                n_tasks, *hot_keys.join_keys
            )
            self._placed = partitioned.sortWithinPartitions(
                *hot_keys.join_keys
            ).persist()
        return self._placed.join(
            hot_keys.copy(table).hint("merge"), hot_keys.join_keys
        ).drop("_salt")

    def __exit__(self, *_: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def with_group_totals(
    rows: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    is_hot: Column | None,
    how: str = "inner",
    each: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate ``source`` by ``keys`` using ``agg_exprs`` and join the result to ``rows``.

    Intended for aggregates that are much wider than their input rows. The narrow rows are
    repartitioned before aggregation, so the wide results are never shuffled. Keys matching
    ``is_hot`` (from `hot_key_predicate`, which bounds their number) are instead aggregated
    map-side and broadcast, so their rows are not shuffled at all.

    ``each`` optionally maps a column name to a generator expression. Each generated value gets its
    own aggregates and output row. The rows are expanded after the shuffle.
    """
    keys, each = list(keys), dict(each or {})

    def aggregate(df: DataFrame) -> DataFrame:
        return df.withColumns(each).groupBy(*keys, *each).agg(*agg_exprs)

    if is_hot is None:
        return rows.join(aggregate(source.repartition(*keys)), keys, how)
    cold = rows.where(~is_hot).join(
        aggregate(source.where(~is_hot).repartition(*keys)), keys, how
    )
    hot_totals = aggregate(source.where(is_hot))
    return cold.unionByName(rows.where(is_hot).join(broadcast(hot_totals), keys, how))


def cluster_by(
    rows: DataFrame, on: str | Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by key, salting hot keys to spread them across partitions.

    A subsequent wide aggregation by key shuffles at most about one partial result per key, and
    each task holds the keys of about one block of rows. See `lookup` for ``like``.
    """
    hot_keys = _detect_hot_keys(
        rows if like is None else like, [on] if isinstance(on, str) else on
    )
    return hot_keys.deal(hot_keys.salt(rows)).drop("_salt")


def summarise_by(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``aggregate``, a chain of aggregations whose grouping columns all include ``key``.

    Non-skewed keys are shuffled once and fully aggregated within one task. Only hot keys are
    salted and have their partial results shuffled again. See `lookup` for ``like``.
    """
    hot_keys = _detect_hot_keys(rows if like is None else like, [key])
    if not hot_keys.n_salts:
        return aggregate(hot_keys.deal(rows))
    cold_rows = hot_keys._replace(n_salts={}).deal(rows.where(~hot_keys.is_hot))
    hot_rows = hot_keys.deal(hot_keys.salt(rows.where(hot_keys.is_hot))).drop("_salt")
    return aggregate(cold_rows).union(aggregate(hot_rows))


def hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-null predicate matching the hot keys of ``rows``, or None if there are none."""
    hot_keys = _detect_hot_keys(rows, keys)
    return hot_keys.is_hot if hot_keys.n_salts else None


def fits_broadcast(table: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether the table's estimated uncompressed size is within the broadcast limit."""
    limit = BROADCAST_BYTES.get(table.sparkSession)
    fields = table.schema.fields
    row_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(fields)
    varlen_fields = [
        field for field in fields if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    if max_rows is not None and (not varlen_fields or max_rows * row_bytes > limit):
        return max_rows * row_bytes <= limit
    size = sum(
        (_estimate_bytes(table[field.name], field.dataType) for field in varlen_fields),
        lit(row_bytes),
    )
    return (table.agg(F.sum(size)).first()[0] or 0) <= limit


class _HotKeys(NamedTuple):
    """The hot values of ``key_hash``, a hash of ``keys``, and the number of salts for each.

    ``n_rows`` is the estimated total row count, or 0 if that is below the hot key threshold.
    """

    keys: list[str]
    key_hash: str
    n_salts: dict[int, int]
    n_rows: int

    @property
    def is_hot(self) -> Column:
        return self._is_among(self.n_salts)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, "_salt"] if self.n_salts else self.keys

    def needs_more_tasks(self, rows: DataFrame) -> bool:
        """Return whether the default shuffle partitions would each exceed one block of rows."""
        return choose_partition_count(
            rows.sparkSession, self.n_rows
        ) > get_shuffle_partitions(rows.sparkSession)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition salted or replicated rows by join key, adding partitions if needed."""
        if self.needs_more_tasks(rows):
            return rows.repartition(
                choose_partition_count(rows.sparkSession, self.n_rows), *self.join_keys
            )
        return rows.repartition(*self.join_keys)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts."""
        if not self.n_salts:
            return rows
        # The input partition ID spreads identical rows across salts. Unlike a random number, it
        # is stable across task retries.
        non_key_cols = [name for name in rows.columns if name not in self.keys]
        salt_hash = F.hash(spark_partition_id(), *non_key_cols[:1])
        return rows.withColumn("_salt", pmod(salt_hash, self._own_salts()))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        if not self.n_salts:
            return table
        return table.withColumn(
            "_salt", explode(sequence(lit(0), self._own_salts() - 1))
        )

    def _own_salts(self) -> Column:
        """Return each row's salt count, with one set lookup for each of the few distinct counts."""
        hashes_by_count = defaultdict(list)
        salt_count = lit(1)
        for hash_value, n in self.n_salts.items():
            hashes_by_count[n].append(hash_value)
        for n, hashes in hashes_by_count.items():
            salt_count = when(self._is_among(hashes), n).otherwise(salt_count)
        return when(self.is_hot, salt_count).otherwise(1)

    def _is_among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"{self.key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"
        )


def _detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> _HotKeys:
    """Detect hot keys from a sample. Sampling affects only partitioning, never the result."""
    spark = rows.sparkSession
    cache = _hot_keys_cache.setdefault(rows, {})
    threshold = HOT_KEY_ROWS.get(spark)
    if (threshold, *keys) not in cache:
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        cast_keys = (
            f"CAST(`{key}` AS {rows.schema[key].dataType.simpleString()})"
            for key in keys
        )
        key_hash = f"xxhash64({', '.join(cast_keys)})"
        n_tasks = get_shuffle_partitions(spark)
        sample = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .selectExpr(f"{key_hash} AS hash")
        )
        counts = sample.rollup("hash").count()
        counts = counts.where(col("count") >= threshold * fraction).orderBy(
            desc("count")
        )
        hot_counts = dict(
            counts.take(_HOT_KEYS_PER_TASK * max(n_tasks, _MIN_TASKS) + 1)
        )
        # Hashes are never null, so the null entry is the rollup's grand total.
        n_rows = round(hot_counts.pop(None, 0) / fraction)
        # Allocate a fixed salt budget in proportion to row counts, rounding up to powers of two.
        salts_per_row = (
            _SALTS_PER_TASK
            * choose_partition_count(spark, n_rows)
            / max(sum(hot_counts.values()), 1)
        )
        n_salts = {
            value: 2 << int(n * salts_per_row / 2).bit_length()
            for value, n in hot_counts.items()
        }
        cache[threshold, *keys] = _HotKeys(list(keys), key_hash, n_salts, n_rows)
    return cache[threshold, *keys]


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)) + _FIELD_BYTES
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(_FIELD_BYTES),
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        initial = lit(_FIELD_BYTES).cast("long")
        total = F.aggregate(
            value, initial, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return zeroifnull(total)
    return lit(_FIELD_BYTES)
