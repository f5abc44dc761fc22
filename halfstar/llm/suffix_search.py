"""Binary search for benchmark items in the suffix array of a shard. This runs in Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from halfstar.llm import arrays
from halfstar.llm.suffixes import build_suffix_array
from halfstar.llm.texts import Spans, build_byte_class_table, map_words

WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Number of binary searches per vectorized batch.
_SEARCHES_PER_STEP = 1 << 17


class HitSpans(NamedTuple):
    """Maximal spans of matched words: the text index, and the start and end offsets in that text."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Matches(NamedTuple):
    """The longest exact match for each (text, item) pair, with its start offset in both."""

    text: np.ndarray
    item: np.ndarray
    length: np.ndarray
    doc_start: np.ndarray
    item_start: np.ndarray


class _SymbolSequence:
    """A batch of texts encoded as a flat array of word symbols, with a 0 terminating each text.

    A word's symbol is its 1-based index in the shard's ``vocabulary``. Out-of-vocabulary words can
    never match, so they are also encoded as 0.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None) -> None:
        words, offsets = map_words(texts, WORD_BYTES, Spans.values)
        words = pa.chunked_array(words)
        self.vocabulary = words.unique() if vocabulary is None else vocabulary
        self.n_words = np.diff(offsets)
        self.offsets = offsets + np.arange(len(offsets))
        vocab_indices = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        self.symbols = np.insert(vocab_indices + 1, offsets[1:], 0)

    def text_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, places, "right") - 1

    def heads(self, n: int) -> np.ndarray:
        """Return a sliding window view of the ``n`` symbols starting at each position."""
        return sliding_window_view(np.pad(self.symbols, (0, n)), n)


class SuffixArrayShard:
    """Training texts and their word-level suffix array, built once and reused across searches."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = _SymbolSequence(texts)
        self._suffixes = build_suffix_array(self._texts.symbols)[len(texts) :]

    def search(self, item_texts: pa.Array, window: int) -> Iterator[HitSpans | Matches]:
        """Yield the spans matched by the items' windows, then the longest matches of those items."""
        items = _SymbolSequence(item_texts, self._texts.vocabulary)
        window_starts, widths, low, high = self._find_windows(items, window)
        if len(window_starts) == 0:
            return
        # Identical windows share a suffix array interval. A *run* is one text's subset of it.
        group_starts = np.flatnonzero(
            arrays.run_start_mask(low) | arrays.run_start_mask(widths)
        )
        group_sizes = np.diff(group_starts, append=len(window_starts))
        interval_sizes = (high - low)[group_starts]
        positions = self._suffixes[
            arrays.concat_ranges(low[group_starts], interval_sizes)
        ]
        text_order = np.argsort(self._texts.text_at(positions), kind="stable")
        positions = positions[text_order]
        group_ids = np.repeat(np.arange(len(group_starts)), interval_sizes)[text_order]
        yield self._hits(positions, widths[group_starts][group_ids])

        text_ids = self._texts.text_at(positions)
        run_starts = np.flatnonzero(
            arrays.run_start_mask(text_ids) | arrays.run_start_mask(group_ids)
        )
        run_ends = np.append(run_starts[1:], len(positions))
        n_searches = group_sizes[group_ids[run_starts]]
        text_run_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(text_ids[run_starts])), len(run_starts)
        )
        extender = _MatchExtender(self._texts, items, positions)
        for text_slice in arrays.slice_by_size(
            arrays.row_sums(n_searches, text_run_offsets), _SEARCHES_PER_STEP
        ):
            run_slice = slice(
                text_run_offsets[text_slice.start], text_run_offsets[text_slice.stop]
            )
            item_positions = window_starts[
                arrays.concat_ranges(
                    group_starts[group_ids[run_starts[run_slice]]],
                    n_searches[run_slice],
                )
            ]
            bounds = (
                np.repeat(bound[run_slice], n_searches[run_slice])
                for bound in (run_starts, run_ends)
            )
            yield extender.longest_matches(item_positions, *bounds)

    def _find_windows(self, items: _SymbolSequence, window: int) -> list[np.ndarray]:
        """Return each matching window's start, width and suffix array interval, sorted by interval."""
        window_starts, widths = item_windows(items.offsets[:-1], items.n_words, window)
        zero_positions = np.flatnonzero(items.symbols == 0)
        in_vocabulary = (
            zero_positions[zero_positions.searchsorted(window_starts)]
            >= window_starts + widths
        )
        window_starts, widths = window_starts[in_vocabulary], widths[in_vocabulary]
        text_ngrams = self._texts.heads(window)
        item_ngrams = items.heads(window)

        def compare(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            diffs = text_ngrams[self._suffixes[row]] - item_ngrams[window_starts[query]]
            first_mismatch = (diffs != 0).argmax(axis=1)
            return diffs[np.arange(len(diffs)), first_mismatch] * (
                first_mismatch < widths[query]
            )

        upper_bounds = np.full(len(window_starts), len(self._suffixes))
        low = arrays.vectorized_bisect(
            np.zeros_like(upper_bounds), upper_bounds, lambda *args: compare(*args) < 0
        )
        high = arrays.vectorized_bisect(
            low, upper_bounds, lambda *args: compare(*args) == 0
        )
        matched = np.flatnonzero(high > low)
        matched = matched[np.lexsort((widths[matched], low[matched]))]
        return [column[matched] for column in (window_starts, widths, low, high)]

    def _hits(self, places: np.ndarray, widths: np.ndarray) -> HitSpans:
        starts, ends = arrays.merge_spans(places, places + widths)
        text_ids = self._texts.text_at(starts)
        return HitSpans(
            text_ids,
            starts - self._texts.offsets[text_ids],
            ends - self._texts.offsets[text_ids],
        )


def item_windows(
    starts: np.ndarray, n_words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and width of each sliding window, given the items' starts and word counts."""
    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    return arrays.concat_ranges(starts, n_windows), np.repeat(
        np.minimum(n_words, window), n_windows
    )


class _MatchExtender:
    """Extends matches beyond their window by searching sorted runs of training text positions.

    Two suffixes are compared in logarithmic time using polynomial prefix hashes.
    """

    def __init__(
        self, texts: _SymbolSequence, items: _SymbolSequence, places: np.ndarray
    ) -> None:
        self._texts = texts
        self._items = items
        self._places = np.append(places, 0)
        self._symbols = np.concatenate([texts.symbols, items.symbols])
        self._powers = np.cumprod(np.full(len(self._symbols), arrays.GOLDEN_RATIO_64))
        terms = arrays.mix64(self._symbols.astype(np.uint64)) * self._powers
        self._sums = np.insert(np.cumsum(terms, out=terms), 0, 0)
        self._terminators = np.flatnonzero(self._symbols == 0)

    def longest_matches(
        self, item_positions: np.ndarray, run_starts: np.ndarray, run_ends: np.ndarray
    ) -> Matches:
        """Search for each item suffix in its run and return the longest match per (text, item)."""
        positions = self._places
        query_positions = item_positions + len(self._texts.symbols)

        def sorts_before_query(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            lcp = self._common_lengths(positions[row], query_positions[query])
            return (
                self._symbols[positions[row] + lcp]
                < self._symbols[query_positions[query] + lcp]
            )

        insertion_points = arrays.vectorized_bisect(
            run_starts, run_ends, sorts_before_query
        )
        neighbours = np.maximum(insertion_points - 1, run_starts), np.minimum(
            insertion_points, run_ends - 1
        )
        lengths = np.maximum(
            *(
                self._common_lengths(positions[row], query_positions)
                for row in neighbours
            )
        )
        text_ids = self._texts.text_at(positions[run_starts])
        item_ids = self._items.text_at(item_positions)
        ranked = np.lexsort((item_positions, -lengths, item_ids, text_ids))
        best = ranked[
            arrays.run_start_mask(text_ids[ranked])
            | arrays.run_start_mask(item_ids[ranked])
        ]
        best = best[np.argsort(insertion_points[best])]

        def has_max_length(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            return (
                self._common_lengths(positions[row], query_positions[best[query]])
                == lengths[best[query]]
            )

        low = arrays.vectorized_bisect(
            run_starts[best],
            insertion_points[best],
            lambda *args: ~has_max_length(*args),
        )
        high = arrays.vectorized_bisect(
            insertion_points[best], run_ends[best], has_max_length
        )
        first_occurrences = np.minimum.reduceat(
            positions, np.column_stack([low, high]).ravel()
        )[::2]
        text_ids = text_ids[best]
        item_ids = item_ids[best]
        starts = (
            first_occurrences - self._texts.offsets[text_ids],
            item_positions[best] - self._items.offsets[item_ids],
        )
        return Matches(text_ids, item_ids, lengths[best], *starts)

    def _common_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = self._sums
        powers = self._powers
        terminators = self._terminators

        def prefix_hashes_match(
            pair: np.ndarray, last_offset: np.ndarray
        ) -> np.ndarray:
            i, j, n = a[pair], b[pair], last_offset + 1
            return (sums[i + n] - sums[i]) * powers[j] == (
                sums[j + n] - sums[j]
            ) * powers[i]

        max_lengths = np.minimum(
            terminators[terminators.searchsorted(a)] - a,
            terminators[terminators.searchsorted(b)] - b,
        )
        return arrays.vectorized_bisect(
            np.zeros_like(max_lengths), max_lengths, prefix_hashes_match
        )
