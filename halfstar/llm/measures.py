"""Structural text statistics, computed lazily for a batch of texts.

Words are split on ASCII whitespace and lines on line feeds; blank lines are not counted.
All counts are 0 for a null text. Words and lines are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from halfstar.llm import arrays
from halfstar.llm.texts import Spans, TextBuffer, build_byte_class_table

_IN_LINE = build_byte_class_table(rb"[^\n]")
_LETTERS = build_byte_class_table(rb"[A-Za-z\xC0-\xFF]")


class Measures:
    """Lazy cache of text statistics. ``measures[name]`` returns one of `MEASURES` for each text."""

    def __init__(
        self, texts: pa.Array, cache: dict[str, np.ndarray] | None = None
    ) -> None:
        self._column, self._known = texts, cache or {}

    def __len__(self) -> int:
        return len(self._column)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def where(self, mask: np.ndarray) -> Measures:
        """Filter the texts by a boolean mask, preserving their cached measures."""
        if mask.all():
            return self
        cache = {name: values[mask] for name, values in self._known.items()}
        return Measures(self._column.filter(mask), cache)

    @cached_property
    def texts(self) -> TextBuffer:
        return TextBuffer(self._column)

    @cached_property
    def words(self) -> Spans:
        return self.texts.spans()

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return _hash_spans_by_text(self.words)

    @cached_property
    def lines(self) -> Spans:
        lines = self.texts.spans(_IN_LINE)
        word_starts = self.words.starts
        has_words = word_starts.searchsorted(lines.starts) < word_starts.searchsorted(
            lines.ends
        )
        starts = lines.starts[has_words]
        ends = lines.ends[has_words]
        return Spans(lines.data, starts, ends, starts.searchsorted(self.texts.offsets))


def _hash_spans_by_text(spans: Spans) -> np.ndarray:
    """Hash spans, salted with the row index so that equal spans match only within the same text."""
    return spans.hashes() + arrays.offsets_to_row_indices(spans.offsets).view(np.uint64)


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    is_first = np.empty(len(hashes), bool)
    is_first[order] = arrays.run_start_mask(hashes[order])
    return arrays.row_sums(is_first, offsets)


def _count_bytes_in_class(members: bytes, batch: Measures) -> np.ndarray:
    return arrays.row_sums(batch.texts.flags(members), batch.texts.offsets)


def _make_char_counter(first_byte_pattern: bytes) -> Callable[[Measures], np.ndarray]:
    return partial(_count_bytes_in_class, build_byte_class_table(first_byte_pattern))


def _count_words_with_letters(batch: Measures) -> np.ndarray:
    has_letter = np.logical_or.reduceat(batch.texts.flags(_LETTERS), batch.words.starts)
    return arrays.row_sums(has_letter, batch.words.offsets)


def _count_duplicate_lines(batch: Measures) -> np.ndarray:
    return batch["n_lines"] - _count_distinct(
        _hash_spans_by_text(batch.lines), batch.lines.offsets
    )


def _count_repeated_words(batch: Measures, n: int = 3) -> np.ndarray:
    # An n-gram that crosses a text boundary mixes hashes from two texts, so it is always unique.
    ngram_hashes = arrays.hash_ngrams(batch.word_hashes, n)
    order = np.argsort(ngram_hashes)
    is_first = arrays.run_start_mask(ngram_hashes[order])
    duplicate_starts = order[~(is_first & np.roll(is_first, -1))]
    is_covered = np.zeros(len(batch.word_hashes), bool)
    for shift in range(n):
        is_covered[duplicate_starts + shift] = True
    return arrays.row_sums(is_covered, batch.words.offsets)


MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda batch: np.diff(batch.words.offsets),
    "n_lines": lambda batch: np.diff(batch.lines.offsets),
    # Code points in words: all bytes except whitespace and UTF-8 continuation bytes.
    "word_chars": _make_char_counter(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": _make_char_counter(rb"[#*$%&|<>]"),
    "n_capitals": _make_char_counter(rb"[A-Z]"),
    "n_digits": _make_char_counter(rb"[0-9]"),
    "n_stops": _make_char_counter(rb"[.,;:]"),
    "n_exclamations": _make_char_counter(rb"[!?]"),
    # Words with an ASCII letter or any non-ASCII character.
    "n_letter_words": _count_words_with_letters,
    "n_distinct_words": lambda batch: _count_distinct(
        batch.word_hashes, batch.words.offsets
    ),
    # Lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words in any trigram that occurs more than once, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}
