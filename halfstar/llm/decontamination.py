"""Benchmark contamination detection using suffix arrays over the training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A *window*
is an n-gram of ``window`` words from a benchmark item, or the whole item if it is shorter. A
document word is a *hit* if it is covered by an occurrence of a window.

Every match comes from a binary search for an item's suffixes in the word-level suffix array of a
document shard. Window hashes are used only for prefiltering and routing, so the cost scales with
the sum of the corpus and benchmark sizes rather than their product:

1. A single corpus scan selects the *candidates*: documents with n-grams that pass a Bloom filter
   (see `sieve`). The filter also holds each window's *prefix*, its first few words, which prunes
   most positions for many window widths at once.
2. Candidates are hash-partitioned into shards, and a join routes each item to the shards that may
   contain it.
3. Each shard builds its suffix array once and looks up every suffix of the items routed to it.

The benchmark can be any size: only the Bloom filter and tables measured to be small are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm import arrays
from halfstar.llm.corpus import select_id_and_text, deduplicate_by_id
from halfstar.llm.sieve import SegmentedBloomFilter, build_bloom_filter
from halfstar.llm.suffix_search import (
    WORD_BYTES,
    HitSpans,
    Matches,
    SuffixArrayShard,
    item_windows,
)
from halfstar.llm.texts import Spans, map_words, slice_batches
from halfstar.operators.joins import lookup
from halfstar.session import Setting, get_shuffle_partitions
from halfstar.sources.scratch import stage, stage_observed, stage_result
from halfstar.workers import map_batches

WINDOW = 13
MIN_OVERLAP_RATIO = 0.05
# Target size of the training text per shard, and of the benchmark text per lookup batch.
SHARD_BYTES = Setting("spark.halfstar.suffixShardBytes", 2 << 20)
# Windows shared by more items than this (e.g. from a prompt template) are salted into parts of
# about this size to avoid join skew.
ITEMS_PER_PART = Setting("spark.halfstar.itemsPerPart", 256)

_WINDOWS_SCHEMA = pa.schema(dict.fromkeys(("key", "hash", "head", "width"), pa.int64()))
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "n_words": pa.int64()}
_SCREENED_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"hashes": pa.list_(pa.int64()), "text": pa.string()}
)
_SPAN_TYPE = pa.struct(dict.fromkeys(HitSpans._fields[1:], pa.int64()))
_MATCH_TYPE = pa.struct(
    {"item_id": pa.string()} | dict.fromkeys(Matches._fields[2:], pa.int64())
)
_RESULTS_SCHEMA = pa.schema(
    _DOCUMENT_FIELDS | {"spans": _SPAN_TYPE, "matches": _MATCH_TYPE}
)


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_overlap: float = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Compute each document's overlap with the ``benchmark`` items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (items with a matching window, as
    sorted strings), ``matches`` and ``contaminated`` (at least one hit, and a hit ratio of at least
    ``min_overlap``). ``matches`` holds each matched item's longest exact match: ``item_id``,
    ``length``, ``doc_start`` and ``item_start``, measured in words. Ties are broken by the earliest
    position in the item, then in the document.

    Null texts have no words, and items without words never match. Items with a null id count
    towards hits but are excluded from ``item_ids``; duplicate items count once. Null and duplicate
    document ids are handled by `deduplicate_by_id`. Extra columns are ignored.
    """
    return _compute_overlap(deduplicate_by_id(docs), benchmark, window, min_overlap)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_overlap: float = MIN_OVERLAP_RATIO,
) -> DataFrame:
    """Drop rows that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = stage_result(
        lambda: _compute_overlap(docs, benchmark, window, min_overlap)
        .where("contaminated")
        .select("doc_id")
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int, min_overlap: float
) -> DataFrame:
    if window < 1:
        raise ValueError(f"window must be positive: {window}")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.where(col("text") != "").distinct()
    items = stage(items.withColumn("key", xxhash64("item_id", "text")))
    windows = map_batches(items, _hash_windows, _WINDOWS_SCHEMA, window=window)
    windows, (n_windows, widths) = stage_observed(
        windows, [count("*"), collect_set("width")]
    )

    bloom_filter = build_bloom_filter(windows.select("hash", "head"), 2 * n_windows)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    tiers = {
        prefix_width: [*group]
        for prefix_width, group in groupby(
            sorted(widths), partial(_prefix_width, window)
        )
    }
    screened = map_batches(
        select_id_and_text(docs),
        _screen,
        _SCREENED_SCHEMA,
        sieve=bloom_filter,
        tiers=tiers,
    )
    screened, (n_bytes,) = stage_observed(
        screened, [F.sum(octet_length("text"))], bulky=True
    )
    bloom_filter.destroy()

    candidates = screened.where("text IS NOT NULL")
    results = _search_candidates(candidates, n_bytes or 1, items, windows, window)
    results = results.unionByName(
        candidates.select(*_DOCUMENT_FIELDS), allowMissingColumns=True
    )
    agg_exprs = [
        sort_array(collect_list(name)).alias(name) for name in ("spans", "matches")
    ]
    clean_docs = screened.where("text IS NULL").select(
        *_DOCUMENT_FIELDS, array(), array()
    )
    overlap = results.groupBy(*_DOCUMENT_FIELDS).agg(*agg_exprs).union(clean_docs)

    numerator, denominator = (
        Fraction(min_overlap).limit_denominator(1_000_000).as_integer_ratio()
    )
    n_hit = col("n_hit")
    return overlap.withColumn("n_hit", _span_union_length(col("spans"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_distinct(array_compact("matches.item_id")).alias("item_ids"),
        "matches",
        ((n_hit > 0) & (denominator * n_hit >= numerator * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _search_candidates(
    candidates: DataFrame,
    n_bytes: int,
    items: DataFrame,
    windows: DataFrame,
    window: int,
) -> DataFrame:
    """Shard and search the candidates, returning one row per hit span and per longest match."""
    spark = candidates.sparkSession
    shard_bytes = SHARD_BYTES.get(spark)
    n_shards = math.ceil(n_bytes / shard_bytes)
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("doc_id"), n_shards).cast("int")
    )
    routed_items = lookup(
        _route_items_to_shards(candidates, windows), items, "key", "inner"
    ).drop("key")
    combined = candidates.drop("hashes").unionByName(
        routed_items, allowMissingColumns=True
    )
    # Sort so that a task reads each shard's documents (even key) just before its items (odd key).
    sort_key = 2 * col("shard").cast("long") + isnull("doc_id").cast("int")
    partitioned = combined.repartitionById(
        min(n_shards, get_shuffle_partitions(spark)), "shard"
    )
    partitioned = partitioned.withColumn("turn", sort_key).sortWithinPartitions("turn")
    return map_batches(
        partitioned,
        _search_shards,
        _RESULTS_SCHEMA,
        window=window,
        block_bytes=shard_bytes,
    )


def _route_items_to_shards(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``shard`` and item ``key`` that share a window hash."""
    n_parts = ceil(count("*") / ITEMS_PER_PART.get(windows.sparkSession)).alias(
        "n_parts"
    )
    hot_hashes = stage(windows.groupBy("hash").agg(n_parts).where("n_parts > 1"))
    n_hot_hashes = hot_hashes.count()
    n_parts = coalesce("n_parts", lit(1))

    item_hashes = lookup(windows, hot_hashes, "hash", max_rows=n_hot_hashes)
    item_hashes = item_hashes.select("hash", pmod("key", n_parts).alias("part"), "key")
    shard_hashes = stage(
        candidates.select("shard", explode("hashes").alias("hash")).distinct()
    )
    shard_hashes = lookup(shard_hashes, hot_hashes, "hash", max_rows=n_hot_hashes)
    shard_hashes = shard_hashes.withColumn(
        "part", explode(sequence(lit(0), n_parts - 1))
    )
    routes = lookup(shard_hashes, item_hashes, ["hash", "part"], "inner")
    return stage(routes.select("shard", "key").distinct())


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        length = acc["n"] + end - greatest(acc["end"], span["start"])
        return struct(length.alias("n"), end.alias("end"))

    return aggregate(spans, expr("struct(0L AS n, 0L AS end)"), merge_span)["n"]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = map_words(texts, WORD_BYTES, Spans.hashes)
    return np.concatenate(hashes), offsets


def _prefix_width(window: int, width: int) -> int:
    """Return a prefix width above ``width / 3``. Few are needed: 1, 2 and 5 cover widths up to 13."""
    prefix_width = window // 3 + 1
    return (
        prefix_width
        if prefix_width <= width
        else _prefix_width(prefix_width - 1, width)
    )


def _hash_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash each item's distinct windows. Prefix hashes are inverted to avoid matching as windows."""
    for items in slice_batches(batches):
        word_hashes, offsets = _hash_words(items["text"])
        starts, widths = item_windows(offsets[:-1], np.diff(offsets), window)
        for width in np.unique(widths):
            positions = starts[widths == width]
            keys = items["key"].take(offsets.searchsorted(positions, "right") - 1)
            lengths = width, _prefix_width(window, width)
            hashes, prefix_hashes = (
                arrays.hash_ngrams(word_hashes, n)[positions].view(np.int64)
                for n in lengths
            )
            table = pa.table(
                [keys, hashes, ~prefix_hashes, np.full(len(positions), width)],
                _WINDOWS_SCHEMA,
            )
            yield from table.group_by(
                _WINDOWS_SCHEMA.names, use_threads=False
            ).aggregate([]).to_batches()


def _screen(
    batches: Iterable[pa.RecordBatch], sieve: Broadcast, tiers: dict[int, list[int]]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count, Bloom filter matches and text (null if nothing matches)."""
    for docs in slice_batches(batches):
        word_hashes, offsets = _hash_words(docs["text"])
        positions, hashes = np.empty((2, 0), np.int64)
        for prefix_width, widths in tiers.items():
            for starts, ngram_hashes in _filter_windows(
                word_hashes, sieve.value, prefix_width, widths
            ):
                positions = np.append(positions, starts)
                hashes = np.append(hashes, ngram_hashes.view(np.int64))
        order = np.argsort(positions)
        hash_offsets = positions[order].searchsorted(offsets)
        hash_lists = pa.ListArray.from_arrays(hash_offsets, hashes[order])
        texts = docs["text"].take(
            pa.array(np.arange(len(docs)), mask=np.diff(hash_offsets) == 0)
        )
        yield pa.record_batch(
            [docs["doc_id"], np.diff(offsets), hash_lists, texts], _SCREENED_SCHEMA
        )


def _filter_windows(
    word_hashes: np.ndarray,
    sieve: SegmentedBloomFilter,
    prefix_width: int,
    widths: list[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the positions and hashes where prefix and window both pass the filter."""
    ngram_hashes = arrays.hash_ngrams(word_hashes, prefix_width)
    ngram_hashes = ngram_hashes[positions := sieve.passing(~ngram_hashes)]
    for width in range(prefix_width, max(widths) + 1):
        if width in widths:
            passed = sieve.passing(ngram_hashes)
            yield positions[passed], ngram_hashes[passed]
        positions = positions[: positions.searchsorted(len(word_hashes) - width)]
        ngram_hashes = (
            ngram_hashes[: len(positions)] * arrays.GOLDEN_RATIO_64
            + word_hashes[positions + width]
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for sort_key, group in groupby(
        _split_batches_by_turn(batches), lambda batch: batch["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            docs = pa.concat_batches(group)
            continue
        shard = SuffixArrayShard(docs["text"])
        for items in slice_batches(group, block_bytes):
            for found in shard.search(items["text"], window):
                yield _build_results_batch(found, docs, items)


def _split_batches_by_turn(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(arrays.run_start_mask(batch["turn"].to_numpy()))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _build_results_batch(
    found: HitSpans | Matches, docs: pa.RecordBatch, items: pa.RecordBatch
) -> pa.RecordBatch:
    spans, matches = (
        pa.nulls(len(found.text), dtype) for dtype in (_SPAN_TYPE, _MATCH_TYPE)
    )
    if isinstance(found, HitSpans):
        spans = pa.StructArray.from_arrays(found[1:], fields=list(_SPAN_TYPE))
    else:
        fields = [items["item_id"].take(found.item), *found[2:]]
        matches = pa.StructArray.from_arrays(fields, fields=list(_MATCH_TYPE))
    matched_docs = docs.select(list(_DOCUMENT_FIELDS)).take(found.text)
    return pa.record_batch([*matched_docs.columns, spans, matches], _RESULTS_SCHEMA)
