"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

*Terms* are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. A language's
vocabulary is the V terms that meet a minimum document frequency. A *group* (a source within a
language) assigns each vocabulary term the weight
``p = 1 + floor(SCALE * (count + s) / (N + s * V))``, where N is the group's total count and s is
the smoothing constant. Language-wide weights use the same formula. The distance between two weights
is ``floor((p - q)^2 / (p + q))``, and its sum over all terms is the triangular divergence.

A term's contribution depends only on its two counts. Two sources are therefore compared through
their *joint table*, the number of terms with each pair of counts, and the distance is evaluated
once per cell. `level_products` builds the tables tile by tile to avoid joining sources on term.

Terms are pre-aggregated in blocks of text, each emitting one row per language and term. A single
shuffle by term sums the counts and determines the vocabulary, so no vocabulary join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm import arrays
from halfstar.llm.level_products import JOINT_CELLS_SCHEMA, joint_cells
from halfstar.llm.texts import (
    SLICE_BYTES,
    Spans,
    build_byte_class_table,
    map_words,
    slice_batches,
)
from halfstar.operators.aggregates import sums
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k
from halfstar.session import Setting, get_shuffle_partitions
from halfstar.sources.scratch import stage
from halfstar.workers import map_batches, pickle_by_value

SCALE = 1_000_000_000
# Approximate tile size: sources in each of its two panels, and terms in its band.
PANEL_SOURCES = Setting("spark.halfstar.panelSources", 32)
BAND_TERMS = Setting("spark.halfstar.bandTerms", 1 << 14)
# Approximate bytes of text a task buffers before emitting partial counts.
TERM_BLOCK_BYTES = Setting("spark.halfstar.termBlockBytes", 24 << 20)

_TERM_BYTES = build_byte_class_table(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]")
_GROUP_KEYS = ["lang", "source"]
_DISTANCE_EXPR = "(p - q) * (p - q) DIV (p + q)"
_TERM_USAGE_TYPE = pa.struct(
    {"source": pa.string(), "count": pa.int32(), "n_docs": pa.int32()}
)
_TERM_USAGE_SCHEMA = pa.schema(
    {"lang": pa.string(), "term": pa.string(), "uses": pa.list_(_TERM_USAGE_TYPE)}
)


class TermWeights(NamedTuple):
    """Per-group weights of the vocabulary terms, as returned by `compute_term_weights`.

    ``rows`` has ``lang``, ``source``, ``term``, ``count``, the group weight ``p``, the language
    weight ``q``, and the language's ``vocabulary`` size and ``n_sources``. Each group has one
    placeholder row with a null term that represents all terms with count 0.
    """

    rows: DataFrame

    def joint_tables(self) -> DataFrame:
        """Count vocabulary terms (``n_terms``) by ``count`` and ``other_count`` for each
        ``source`` and ``other_source`` of a ``lang``, in both directions.
        """
        cells = _symmetrize_pairs(self._joint_cells(), "source", "count")
        grouped = cells.groupBy(*_GROUP_KEYS, "other_source", "count", "other_count")
        return grouped.agg(*sums("n_terms")).where("n_terms > 0")

    def divergences(self) -> DataFrame:
        """Return the divergence ``value`` per ``lang``, ``source`` and ``other_source``."""
        divergence = F.sum(col("n_terms") * expr(_DISTANCE_EXPR)).alias("value")
        return _symmetrize_pairs(
            self._joint_cells().groupBy(*_GROUP_KEYS, "other_source").agg(divergence),
            "source",
        )

    def favoured_terms(self) -> DataFrame:
        """Return the terms that occur in a group and are overrepresented relative to its language.

        ``value`` is the distance between the group weight and the language weight.
        """
        overrepresented = self.rows.where("count > 0 AND p > q")
        return overrepresented.selectExpr(
            *_GROUP_KEYS, "term", f"{_DISTANCE_EXPR} AS value"
        )

    def audit(self, n_terms: int = 10) -> DataFrame:
        """Return a report with ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

        Part 'pair' ranks all of a group's `divergences`, and part 'term' ranks its top ``n_terms``
        `favoured_terms`. Ranking is by descending value, with ties broken by the item's UTF-8 bytes.
        """
        order_by = [desc("value"), "item"]
        pairs = self.divergences().withColumnRenamed("other_source", "item")
        rank = row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(order_by))
        pairs = pairs.withColumns({"place": rank, "part": lit("pair")})
        terms = self.favoured_terms().withColumnRenamed("term", "item")
        terms = top_k(terms, _GROUP_KEYS, order_by, n_terms).withColumn(
            "part", lit("term")
        )
        report = pairs.unionByName(terms)
        return report.selectExpr(*_GROUP_KEYS, "part", "item", "value", "place AS rank")

    def _joint_cells(self) -> DataFrame:
        """Partition the counts into bounded-size tiles and compute joint table cells per tile."""
        spark = self.rows.sparkSession
        panel_cols = ("panel", "other_panel")
        n_panels = ceil(col("n_sources") / PANEL_SOURCES.get(spark))
        n_bands = floor(col("vocabulary") / BAND_TERMS.get(spark)) + 1
        term_band = array(pmod(xxhash64("term"), n_bands))
        bands = when(isnull("term"), sequence(lit(0), n_bands - 1)).otherwise(term_band)
        tile_keys = ["band", "low_panel", "high_panel", "lang"]
        tiled_counts = (
            self.rows.withColumn("band", explode(bands))
            .withColumn("panel", pmod(xxhash64("source"), n_panels))
            .withColumn("other_panel", explode(sequence(lit(0), n_panels - 1)))
            .withColumns(
                {"low_panel": least(*panel_cols), "high_panel": greatest(*panel_cols)}
            )
            .select(*tile_keys, "panel", "source", "term", "count", "p", "vocabulary")
        )
        tiles = tiled_counts.repartition(
            get_shuffle_partitions(spark), *tile_keys
        ).groupBy(tile_keys)
        return tiles.applyInArrow(
            pickle_by_value(joint_cells), from_arrow_schema(JOINT_CELLS_SCHEMA)
        )


def compute_term_weights(
    docs: DataFrame, min_docs: int = 10, smoothing: int = 2
) -> TermWeights:
    """Compute weights for the terms that occur in at least ``min_docs`` documents of a language.

    Texts are counted in full. A null ``text``, ``lang`` or ``source`` is treated as an empty string.
    Rows are not deduplicated; IDs and other columns are ignored. Groups with no vocabulary terms
    are still compared, all divergences are 0 for a language with an empty vocabulary, and empty
    input produces no groups.
    """
    if min_docs < 1 or smoothing < 1:
        raise ValueError("min_docs and smoothing must be positive.")
    columns = (
        coalesce(col(c).cast("string"), lit("")).alias(c)
        for c in (*_GROUP_KEYS, "text")
    )
    term_counts = stage(
        _count_vocabulary_terms(docs.select(*columns), min_docs), bulky=True
    )
    weights = {
        "p": term_weight("count", "total", smoothing),
        "q": term_weight("lang_count", "lang_total", smoothing),
    }
    weighted = lookup(
        term_counts, stage(_compute_group_sizes(term_counts)), _GROUP_KEYS, "inner"
    ).withColumns(weights)
    return TermWeights(weighted.drop("total", "lang_total", "lang_count", "opens_term"))


def term_weight(count: str, total: str, smoothing: int) -> Column:
    """Return the exact smoothed weight of ``count`` relative to ``total``.

    Requires a ``vocabulary`` column. Decimal arithmetic is slow, so it is used only when the scaled
    count would overflow 64 bits.
    """
    smoothed = f"({count} + {smoothing})"
    scaling = f"* {SCALE} DIV greatest({total} + {smoothing} * vocabulary, {smoothing})"
    fits_in_long = f"{smoothed} < {2**63 // SCALE}"
    as_decimal = f"CAST({smoothed} AS DECIMAL(20))"
    return expr(f"1 + if({fits_in_long}, {smoothed} {scaling}, {as_decimal} {scaling})")


def _count_vocabulary_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return the per-group ``count`` and the ``lang_count`` of vocabulary terms and the null term.

    ``opens_term`` flags one row per vocabulary term. Each window partition has one row per source.
    """
    block_bytes = TERM_BLOCK_BYTES.get(docs.sparkSession)
    block_counts = map_batches(
        docs, _count_terms, _TERM_USAGE_SCHEMA, block_bytes=block_bytes
    )
    usage = block_counts.repartition("term", "lang").select(
        "lang", "term", inline("uses")
    )
    counts = usage.groupBy(*_GROUP_KEYS, "term").agg(*sums("count", "n_docs"))

    term_window = Window.partitionBy("term", "lang")
    is_term = isnotnull("term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "lang_docs": F.sum("n_docs").over(term_window),
        "opens_term": is_term & (col("source") == F.min("source").over(term_window)),
    }
    vocabulary_counts = counts.withColumns(totals).where(
        ~is_term | (col("lang_docs") >= min_docs)
    )
    return vocabulary_counts.drop("n_docs", "lang_docs")


def _compute_group_sizes(term_counts: DataFrame) -> DataFrame:
    """Return ``total``, ``lang_total``, ``n_sources`` and ``vocabulary`` for each group."""
    aggregates = F.sum("count").alias("total"), count_if("opens_term").alias("n_opened")
    groups = term_counts.groupBy(_GROUP_KEYS).agg(*aggregates)
    lang_window = Window.partitionBy("lang")
    return groups.select(
        *_GROUP_KEYS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.count("*").over(lang_window).alias("n_sources"),
        F.sum("n_opened").over(lang_window).alias("vocabulary"),
    )


def _symmetrize_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Return each row plus a copy with ``columns`` swapped with their ``other_`` counterparts."""
    swaps = {name: f"other_{name}" for name in columns}
    swaps |= {other: name for name, other in swaps.items()}
    swapped = struct(
        *(col(swaps.get(name, name)).alias(name) for name in pairs.columns)
    )
    return pairs.select(inline(array(struct(*pairs.columns), swapped)))


def _count_terms(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for docs in slice_batches(batches, min(SLICE_BYTES, block_bytes)):
        buffer.append(docs)
        if (buffered_bytes := buffered_bytes + docs.nbytes) >= block_bytes:
            yield from _count_block_terms(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _count_block_terms(pa.Table.from_batches(buffer))


def _count_block_terms(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    (docs,) = (
        docs.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        .combine_chunks()
        .to_batches()
    )
    for start, end in pairwise([*_find_run_starts(docs["lang"]), len(docs)]):
        yield _count_language_terms(docs[start:end])


def _count_language_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count terms per source in one language, adding a null term with count 0 for every source.

    ``docs`` must be sorted by source.
    """
    source_starts = _find_run_starts(docs["source"])
    source_start_by_doc = np.repeat(
        source_starts, np.diff(source_starts, append=len(docs))
    ).astype(np.int32)
    terms, term_indices, doc_indices = _find_term_occurrences(docs["text"])
    source_rows = source_start_by_doc[doc_indices]
    is_term_start = arrays.run_start_mask(term_indices)
    run_starts = np.flatnonzero(is_term_start | arrays.run_start_mask(source_rows))
    bounds = np.append(run_starts, len(term_indices))

    counts = np.diff(bounds), arrays.row_sums(
        is_term_start | arrays.run_start_mask(doc_indices), bounds, np.int32
    )
    counts = (
        np.pad(values.astype(np.int32), (0, len(source_starts))) for values in counts
    )
    sources = docs["source"].take(np.append(source_rows[run_starts], source_starts))
    usage = pa.StructArray.from_arrays(
        [sources, *counts], fields=list(_TERM_USAGE_TYPE)
    )
    offsets = np.append(
        np.flatnonzero(is_term_start[run_starts]), [len(run_starts), len(usage)]
    )
    terms = pa.concat_arrays([terms, pa.nulls(1, pa.string())])
    langs = pa.repeat(docs["lang"][0], len(terms))
    return pa.record_batch(
        [langs, terms, pa.ListArray.from_arrays(offsets, usage)], _TERM_USAGE_SCHEMA
    )


def _find_term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the term index and document index of each occurrence.

    Occurrences are sorted by term index, then by document index.
    """
    words, offsets = map_words(texts, _TERM_BYTES, Spans.values)
    words = pa.chunked_array(words).dictionary_encode().combine_chunks()
    packed_pairs = words.indices.to_numpy().astype(
        "<i8"
    ) << 32 | arrays.offsets_to_row_indices(offsets)
    packed_pairs.sort()
    doc_indices, term_indices = packed_pairs.view("<i4").reshape(-1, 2).T
    return words.dictionary.view(pa.string()), term_indices, doc_indices


def _find_run_starts(values: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        arrays.run_start_mask(values.dictionary_encode().indices.to_numpy())
    )
