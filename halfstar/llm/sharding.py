"""Shard a corpus along a Hilbert curve, so a filter on any clustering column prunes most shards.

Each *dimension* is quantized by its rank among all documents, which handles any orderable type and
any skew. Documents are sorted by the curve index of their grid cell, then split into ranges of
equal weight. Within a cell they are ordered by text checksum, then by id. Identical texts with the
same metadata are therefore adjacent, and a dense cell can be split like any other range.

Shard boundaries are computed from a few numbers per document. Text is shuffled only once, when the
shards are written. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    expr,
    from_json,
    get,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from halfstar.functions.search import count_at_most
from halfstar.llm import blobs
from halfstar.llm.corpus import LOSSLESS_JSON_OPTIONS, deduplicate_by_id
from halfstar.llm.hilbert import validate_grid, with_curve_index
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import with_preceding_sums
from halfstar.sources.scratch import (
    stage,
    stage_observed,
    stage_result,
    temporary_tables,
)

BYTES, ROWS = "bytes", "rows"

# Each dimension's quantization levels are inlined in the query plan, so keep their number small.
_MAX_BITS = 16
_SORT_KEYS = ("curve_index", "text_crc32", "doc_id")
_SCHEMA_DIR = "schema"


@dataclass(frozen=True)
class Sharding:
    """Splits documents into ``n_shards`` by ``dimensions``, each quantized to 2^``bits`` levels.

    A document's size is the UTF-8 byte length of its full text (0 if null) plus 1. When ``law`` is
    `BYTES`, each shard's size is within one document of the mean; when it is `ROWS`, row counts
    differ by at most one. Some shards stay empty if documents are few or very large, and all do if
    the input is empty. Nulls sort first in each dimension. Null and duplicate ids are handled by
    `deduplicate_by_id`, so the sort order has no ties. Other columns do not affect the assignment.
    """

    n_shards: int = 8
    dimensions: Sequence[str] = ("lang", "source", "n_chars")
    law: str = BYTES
    bits: int = 8

    def __post_init__(self) -> None:
        validate_grid(len(self.dimensions), self.bits)
        if self.n_shards < 1 or self.bits > _MAX_BITS:
            raise ValueError(
                f"n_shards must be positive, and bits at most {_MAX_BITS}."
            )
        if self.law not in (BYTES, ROWS):
            raise ValueError(f"law must be '{BYTES}' or '{ROWS}': {self.law!r}")

    def assign(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``curve_index``.

        ``slot`` is the document's zero-based position within its shard, in curve order.
        """
        assignments, _ = self._place(deduplicate_by_id(docs))
        shard_starts = assignments.groupBy("shard").agg(
            F.min("place").alias("first_place")
        )
        slot = (col("place") - col("first_place")).alias("slot")
        joined = lookup(
            assignments, shard_starts, "shard", "inner", max_rows=self.n_shards
        )
        return joined.select(
            "doc_id", "size", "text_crc32", "shard", slot, "curve_index"
        )

    def write(self, docs: DataFrame, folder: str) -> DataFrame:
        """Write the rows, with all their columns, to a new ``folder`` and return its manifest.

        Each shard is a subfolder of Parquet files, written by as many tasks as its size requires.
        The manifest lists each shard's ``shard``, ``path``, ``n_docs`` and ``size``, and the
        ``lowest`` and ``highest`` value of every dimension. It is written last, and `read_shards`
        uses it for pruning.
        """
        with temporary_tables():
            docs = deduplicate_by_id(docs)
            assignments, coordinates = self._place(docs)
            sort_key = struct(*_SORT_KEYS)
            shard_starts = assignments.groupBy(col("shard").alias("level")).agg(
                F.min(sort_key).alias("value")
            )
            (boundaries,) = _aggregates_as_literals(
                shard_starts, [_collect_level_boundaries(col("value"), lit(True))]
            )

            rows = docs.select(struct("*").alias("row"), *self._facts())
            rows = with_curve_index(rows, coordinates, self.bits).repartitionByRange(
                *_SORT_KEYS
            )
            rows = rows.withColumn("shard", _quantize(boundaries, sort_key))
            rows = rows.sortWithinPartitions("shard", *_SORT_KEYS)
            partition_col = "shard"
            while partition_col in map(str.lower, docs.columns):
                partition_col += "_"
            rows.select("row.*", col("shard").alias(partition_col)).write.partitionBy(
                partition_col
            ).parquet(folder)

            docs.limit(0).write.parquet(f"{folder}/{_SCHEMA_DIR}")
            path = concat(lit(f"{partition_col}="), "shard").alias("path")
            blobs.write_manifest(
                assignments.groupBy("shard", path).agg(*self._summary()), folder
            )
        return blobs.read_manifest(docs.sparkSession, folder)

    def _facts(self) -> list[Column]:
        content = coalesce(col("text").cast("string"), lit("")).cast("binary")
        return [
            col("doc_id"),
            (length(content).cast("long") + 1).alias("size"),
            crc32(content).alias("text_crc32"),
            struct(*self.dimensions).alias("point"),
        ]

    def _summary(self) -> list[Column]:
        bounds = (
            struct(
                *(agg_func(col("point")[dim]).alias(dim) for dim in self.dimensions)
            ).alias(name)
            for name, agg_func in (("lowest", F.min), ("highest", F.max))
        )
        return [count("*").alias("n_docs"), F.sum("size").alias("size"), *bounds]

    def _place(self, docs: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return document metadata with ``place`` and ``shard``, and the coordinate expressions."""
        weight = "size" if self.law == BYTES else "1"
        metrics = [count("*"), expr(f"coalesce(sum({weight}), 1)")]
        metadata, (n_docs, total_weight) = stage_observed(
            docs.select(self._facts()), metrics
        )
        coordinates = self._coordinates(metadata, max(n_docs, 1))

        def assign_shards() -> DataFrame:
            indexed = stage(with_curve_index(metadata, coordinates, self.bits))
            sum_exprs = {"place": lit(1), "before": expr(weight)}
            shard = _weighted_bucket("before", weight, total_weight, self.n_shards)
            return with_preceding_sums(indexed, _SORT_KEYS, sum_exprs).withColumn(
                "shard", shard
            )

        return stage_result(assign_shards), coordinates

    def _coordinates(self, metadata: DataFrame, n_docs: int) -> list[Column]:
        """Quantize each dimension of ``point`` by the midrank of the rows that share its value."""
        point = col("point")
        axes = list(enumerate(self.dimensions))
        axis_values = (when(col("axis") == i, point[dim]).alias(dim) for i, dim in axes)
        stacked = metadata.select(
            point, explode(lit([i for i, _ in axes])).alias("axis")
        )
        counts = stacked.groupBy("axis", struct(*axis_values).alias("point")).count()
        with temporary_tables():
            ranked = with_preceding_sums(
                counts, ["point"], {"before": col("count")}, by=["axis"]
            )
            level = _weighted_bucket("before", "count", n_docs, 1 << self.bits).alias(
                "level"
            )
            level_starts = ranked.groupBy("axis", level).agg(
                F.min(point).alias("point")
            )
            boundaries = _aggregates_as_literals(
                level_starts,
                [
                    _collect_level_boundaries(point[dim], col("axis") == i)
                    for i, dim in axes
                ],
            )
        return [_quantize(boundaries[i], point[dim]) for i, dim in axes]


def prune_shards(manifest: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Filter the manifest to shards whose min/max bounds overlap every (low, high) range."""
    for dim, (low, high) in ranges.items():
        manifest = manifest.where(
            (col("highest")[dim] >= low) & (col("lowest")[dim] <= high)
        )
    return manifest


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read rows within all inclusive ``ranges``, opening only the shards `prune_shards` returns."""
    ranges = ranges or {}
    shards = prune_shards(blobs.read_manifest(spark, folder), ranges)
    paths = [_SCHEMA_DIR, *(row.path for row in shards.select("path").collect())]
    df = spark.read.parquet(*(f"{folder}/{path}" for path in paths))
    for dim, (low, high) in ranges.items():
        df = df.where(col(dim).between(low, high))
    return df


def _weighted_bucket(
    preceding_weight: str, weight: str, total_weight: int, n_buckets: int
) -> Column:
    """Return which of ``n_buckets`` equal-weight buckets holds the midpoint of a row's weight."""
    doubled_midpoint = f"CAST(2 * {preceding_weight} + {weight} AS DECIMAL(20))"
    return expr(f"CAST({doubled_midpoint} * {n_buckets} DIV {2 * total_weight} AS INT)")


def _collect_level_boundaries(value: Column, condition: Column) -> Column:
    """Aggregate the lower-bound ``value`` of each ``level`` into a sorted array for `_quantize`."""
    return sort_array(
        collect_list(when(condition, struct(value.alias("value"), "level")))
    )


def _quantize(boundaries: Column, value: Column) -> Column:
    """Return the level of the last boundary at or below ``value``."""
    search_key = struct(value.alias("value"), lit(2**31 - 1).alias("level"))
    return zeroifnull(
        get(boundaries, count_at_most(boundaries, search_key) - 1)["level"]
    )


def _aggregates_as_literals(
    df: DataFrame, aggregates: Sequence[Column]
) -> list[Column]:
    """Evaluate bounded-size aggregates into plan constants, each a single JSON literal."""
    result = df.agg(*(column.alias(f"_{i}") for i, column in enumerate(aggregates)))
    json_values = result.select(
        *(to_json(name, LOSSLESS_JSON_OPTIONS) for name in result.columns)
    ).first()
    pairs = zip(json_values, result.schema)
    return [
        from_json(lit(json_value), field.dataType, LOSSLESS_JSON_OPTIONS)
        for json_value, field in pairs
    ]
