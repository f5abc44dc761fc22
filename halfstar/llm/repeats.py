"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A *window* is ``min_bytes`` consecutive bytes of one text. A byte is removed if any window covering
it also occurs earlier: in a document with a smaller id, or at a lower offset in the same document.
Windows are matched against the original input, so the first occurrence is always kept.

The corpus does not fit in one index, and querying every shard with every text is quadratic.
Instead, text is partitioned so that identical windows are always compared:

1. A window's *anchor* is its minimizer, the minimum hash of its n-grams. A window whose anchor is
   unique in the corpus cannot repeat. The rest are shuffled as *passages* of consecutive windows.
2. The anchor determines the shard. Rare anchors are routed by where they were first counted, so
   duplicated text stays contiguous and every shard is highly repetitive.
3. Each shard builds a `RunLengthIndex`, whose matching statistics identify the repeated windows.
4. An anchor too frequent for one shard is salted across several. Their unmatched windows, at most
   one occurrence of each per shard, are then compared across shards by digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    left,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm import arrays
from halfstar.llm.blocks import KeyOccurrences, TotalsLookup, with_key_totals
from halfstar.llm.corpus import select_id_and_text, deduplicate_by_id
from halfstar.llm.suffixes import RunLengthIndex
from halfstar.llm.texts import TextBuffer, sliding_uint64_windows, keep_leading_bytes
from halfstar.session import Setting
from halfstar.sources.scratch import stage
from halfstar.workers import map_batches, pickle_by_value

MIN_BYTES = 100
# Approximate bytes of text per index. Building an index takes 100 times as much memory.
INDEX_BYTES = Setting("spark.halfstar.indexBytes", 1 << 19)

# Rare anchors first counted in the same byte range of this size share a shard.
_LOCALITY_RANGE_BYTES = 1 << 13
# Passages are processed in lockstep, so none may be much longer than the others.
_PASSAGE_WINDOWS = 1 << 10
_HASH_BATCH_SIZE = 1 << 15

_POSITION_FIELDS = [("doc_id", pa.int64()), ("start", pa.int64())]
_PASSAGES_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("content", pa.binary()),
        ("route", pa.int64()),
        ("n_shards", pa.int64()),
    ]
)
# Each row is a confirmed repeated span or, if content is set, a span to check across shards.
_RESULTS_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("end", pa.int64()), ("content", pa.binary())]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_TYPE = pa.struct(
    [("spans", _SPANS_TYPE), ("kept", pa.binary()), ("text", pa.string())]
)


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Spans are the maximal removed runs, as ascending half-open byte ranges (start, end). Null,
    empty and short texts have none. Null and duplicate ids are handled by `deduplicate_by_id`, so
    a row delivered twice is not treated as a repeat of itself. Other columns are ignored.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return _with_removals(docs, docs, min_bytes).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        coalesce("cut.spans", array()).alias("spans"),
        coalesce("cut.kept", text_bytes).alias("kept"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Apply `deduplicate_by_id`, then remove the spans reported by `find_repeats` from ``text``.

    Partially removed characters are dropped, as are documents that lose all their characters.
    Other columns and unaffected texts, including null and empty ones, are unchanged.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    with_removals = _with_removals(rows, select_id_and_text(docs), min_bytes)
    cleaned_row = col("row").withField("text", coalesce("cut.text", "text"))
    # Use inline rather than a filter so the optimizer does not evaluate the removal UDF twice.
    return with_removals.select(
        inline(when(~col("cut.text").eqNullSafe(""), array(cleaned_row)))
    )


def _with_removals(df: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Add a ``cut`` column to ``df``. It is null for documents with no repeated spans."""
    spans = _find_repeated_spans(docs, width).groupBy("doc_id")
    spans = spans.agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    affected_text = when(col("starts").isNotNull(), col("text").cast("binary"))
    removal = arrow_udf(pickle_by_value(_cut), from_arrow_type(_REMOVAL_TYPE))(
        affected_text, "starts", "ends"
    )
    return df.join(spans, "doc_id", "left").withColumn("cut", removal)


def _find_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the byte ranges to remove, which may overlap."""
    if width < 1:
        raise ValueError(f"min_bytes must be positive: {width}")
    size_kwargs = {"width": width, "index_bytes": INDEX_BYTES.get(docs.sparkSession)}
    passages = with_key_totals(
        docs,
        partial(_extract_anchor_keys, width=width),
        partial(_extract_candidate_passages, **size_kwargs),
        _PASSAGES_SCHEMA,
    )
    salt = pmod(xxhash64("doc_id", "start"), "n_shards")
    routed = passages.withColumn("route", xxhash64("route", salt))
    routed = routed.repartition("route").sortWithinPartitions("route")
    results = stage(
        map_batches(routed, _search_shards, _RESULTS_SCHEMA, **size_kwargs), bulky=True
    )
    candidates = results.where(col("content").isNotNull())
    confirmed = results.where(col("content").isNull()).drop("content")
    return confirmed.unionByName(_find_cross_shard_repeats(candidates, width))


def _find_cross_shard_repeats(candidates: DataFrame, width: int) -> DataFrame:
    window_offset = explode(sequence(lit(0), F.length("content") - width))
    windows = candidates.withColumn("shift", window_offset).select(
        "doc_id",
        (col("start") + col("shift")).alias("start"),
        _digest(substring("content", col("shift") + 1, width)).alias("digest"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy("doc_id", "start")
    )
    duplicates = windows.withColumn("turn", row_number).where("turn > 1")
    return duplicates.select("doc_id", "start", (col("start") + width).alias("end"))


def _digest(content: Column) -> Column:
    return unhex(left(sha2(content, 256), lit(32)))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A count above 1 means the anchor may recur."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    counts: np.ndarray


def _find_anchor_runs(texts: TextBuffer, width: int) -> _AnchorRuns:
    text_starts = texts.offsets[:-1]
    lengths = np.diff(texts.offsets)
    n_windows = np.maximum(lengths - width, 0)
    mask_run_lengths = np.column_stack([n_windows, lengths - n_windows]).ravel()
    is_window_start = np.repeat(
        np.tile([True, False], len(text_starts)), mask_run_lengths
    )
    gram_size = max(width * 2 // 5, 1)
    grams_per_window = width - gram_size + 1

    run_batches = [
        _AnchorRuns(
            *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint64, np.int64))
        )
    ]
    for offset in range(0, len(texts.data) - width + 1, _HASH_BATCH_SIZE):
        hashes = _hash_substrings(
            texts.data[offset : offset + _HASH_BATCH_SIZE + width - 1], gram_size
        )
        anchors, covered = hashes, 1
        while step := min(covered, grams_per_window - covered):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered = covered + step
        valid = is_window_start[offset : offset + len(anchors)]
        is_run_start = arrays.run_start_mask(anchors) | arrays.run_start_mask(valid)
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts[1:], len(anchors))
        # If an anchor slides out of the window and the minimum hash is unchanged, it occurs again.
        recurs = (hashes[: len(anchors)] == anchors) & ~np.roll(is_run_start, -1)
        counts = (
            1
            + np.logical_or.reduceat(recurs, starts)
            + (ends - starts - 1) // grams_per_window
        )
        runs = (starts + offset, ends + offset, anchors[starts], counts)
        run_batches.append(_AnchorRuns(*(column[valid[starts]] for column in runs)))
    return _AnchorRuns(*map(np.concatenate, zip(*run_batches)))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    covered = min(length, 8)
    hashes = (
        keep_leading_bytes(
            sliding_uint64_windows(data)[: len(data) - covered + 1], covered
        )
        * arrays.GOLDEN_RATIO_64
    )
    while step := min(covered, length - covered):
        hashes = (
            (hashes[:-step] >> 29) ^ hashes[:-step]
        ) * arrays.GOLDEN_RATIO_64 + hashes[step:]
        covered += step
    return hashes


def _extract_anchor_keys(block: pa.Table, width: int) -> KeyOccurrences:
    runs = _find_anchor_runs(TextBuffer(block["text"]), width)
    return KeyOccurrences(
        runs.anchors, runs.counts, runs.starts // _LOCALITY_RANGE_BYTES
    )


def _extract_candidate_passages(
    block: pa.Table, look_up: TotalsLookup, width: int, index_bytes: int
) -> pa.Table:
    """Return passages of windows with repeated anchors. The route depends only on the anchor."""
    texts = TextBuffer(block["text"])
    runs = _find_anchor_runs(texts, width)
    totals = look_up(runs.anchors)
    is_repeated = totals.counts > 1
    starts = runs.starts[is_repeated]
    ends = runs.ends[is_repeated]
    counts = totals.counts[is_repeated]
    is_rare = counts * _LOCALITY_RANGE_BYTES <= index_bytes
    routes = np.where(is_rare, totals.homes[is_repeated], ~totals.cells[is_repeated])
    n_shards = np.where(is_rare, 1, counts * width // index_bytes + 1)

    # Merge adjacent runs with the same route, then split long runs into passages.
    is_run_start = arrays.run_start_mask(routes) | (starts != np.roll(ends, 1))
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    n_passages = (ends - starts - 1) // _PASSAGE_WINDOWS + 1
    run_indices = np.repeat(np.flatnonzero(is_run_start), n_passages)
    starts = (
        np.repeat(starts, n_passages)
        + arrays.concat_ranges(0, n_passages) * _PASSAGE_WINDOWS
    )
    ends = (
        np.minimum(np.repeat(ends, n_passages), starts + _PASSAGE_WINDOWS) + width - 1
    )

    doc_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    position_columns = [
        block["doc_id"].take(doc_indices),
        starts - texts.offsets[doc_indices],
    ]
    content = _extract_substrings(texts.data, starts, ends)
    return pa.table(
        [*position_columns, content, routes[run_indices], n_shards[run_indices]],
        schema=_PASSAGES_SCHEMA,
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    buffer = data.tobytes()
    return pa.array(
        (buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())),
        pa.binary(),
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], width: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches, index_bytes):
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        yield from _search_shard(shard, width)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], index_bytes: int
) -> Iterator[pa.Table]:
    """Group route-sorted passages into tables of about ``index_bytes``, never splitting a route."""
    pending = _PASSAGES_SCHEMA.empty_table()
    for batch in batches:
        pending = pa.concat_tables([pending, pa.table(batch).cast(_PASSAGES_SCHEMA)])
        bounds = np.flatnonzero(arrays.run_start_mask(pending["route"].to_numpy()))
        bounds = np.append(bounds, pending.num_rows)
        sizes = arrays.row_sums(pc.binary_length(pending["content"]).to_numpy(), bounds)
        *complete_slices, last_slice = arrays.slice_by_size(sizes, index_bytes)
        for route_slice in complete_slices:
            yield pending[bounds[route_slice.start] : bounds[route_slice.stop]]
        pending = pending[bounds[last_slice.start] :]
    if pending.num_rows:
        yield pending


def _search_shard(shard: pa.Table, width: int) -> Iterator[pa.RecordBatch]:
    """Find repeats in passages sorted in corpus order, indexing only the first copy of each."""
    doc_ids = shard["doc_id"].to_numpy()
    starts = shard["start"].to_numpy()
    encoded = shard["content"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_first = arrays.run_start_mask(np.maximum.accumulate(codes))
    distinct = TextBuffer(encoded.dictionary)
    sizes = np.diff(distinct.offsets) - 1
    symbols = distinct.data.astype(np.uint16) + 1
    symbols[distinct.offsets[1:] - 1] = 0
    is_repeated = RunLengthIndex(symbols).repeats(width)

    def build_result_batch(window_mask: np.ndarray, confirmed: bool) -> pa.RecordBatch:
        span_starts, span_ends = arrays.find_true_runs(window_mask)
        span_ends = span_ends + width - 1
        passage_indices = np.searchsorted(distinct.offsets, span_starts, "right") - 1
        shift = starts[is_first][passage_indices] - distinct.offsets[passage_indices]
        content = (
            pa.nulls(len(span_starts))
            if confirmed
            else _extract_substrings(distinct.data, span_starts, span_ends)
        )
        columns = [
            doc_ids[is_first][passage_indices],
            span_starts + shift,
            span_ends + shift,
            content,
        ]
        return pa.record_batch(columns, schema=_RESULTS_SCHEMA)

    passage_columns = [doc_ids, starts, starts + sizes[codes], pa.nulls(len(codes))]
    yield pa.record_batch(passage_columns, schema=_RESULTS_SCHEMA).filter(~is_first)
    yield build_result_batch(is_repeated, confirmed=True)

    is_salted = shard["n_shards"].to_numpy()[is_first] > 1
    cross_shard_mask = np.zeros(len(symbols), bool)
    cross_shard_mask[
        arrays.concat_ranges(
            distinct.offsets[:-1][is_salted], sizes[is_salted] - width + 1
        )
    ] = True
    yield build_result_batch(cross_shard_mask & ~is_repeated, confirmed=False)


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
        fragments = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        decoded_text = "".join(
            fragment.decode(errors="ignore") for fragment in fragments
        )
        return {
            "spans": [*zip(starts, ends)],
            "kept": b"".join(fragments),
            "text": decoded_text,
        }

    removals = [
        (
            remove_spans(
                text.as_py(), *arrays.merge_spans(span_starts.values, span_ends.values)
            )
            if text.is_valid
            else None
        )
        for text, span_starts, span_ends in zip(texts, starts, ends)
    ]
    return pa.array(removals, _REMOVAL_TYPE)
