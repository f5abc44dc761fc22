"""Suffix arrays and run-length Burrows-Wheeler transform (BWT) indexes for a corpus shard.

A shard is an array of integer symbols in which every string, including the last, ends with a 0.
These terminators never match each other, and sort by position.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.arrays import run_start_mask, lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling."""
    n = len(symbols)
    terminators = np.flatnonzero(symbols == 0)
    keys = symbols.astype(np.int64) + len(terminators)
    keys[terminators] = np.arange(len(terminators))

    suffix_array = np.empty(n, np.int64)
    rank = np.empty(n, np.int64)
    rows = suffixes = np.arange(n)
    prefix_length = 1
    while len(rows):
        keys, suffixes = _sort_pairs(keys, suffixes, n.bit_length())
        is_group_start = run_start_mask(keys)
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class RunLengthIndex:
    """The run-length encoded BWT of a shard, with suffix array samples at the end of each run.

    Neither the text nor the full suffix array is stored, so the index is small for repetitive text.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.run_starts = np.flatnonzero(run_start_mask(bwt) | (bwt == 0))
        run_lengths = np.diff(self.run_starts, append=len(symbols))
        self.terminators = suffix_array[: np.count_nonzero(symbols == 0)].copy()

        # LF mapping (one step back in the text) maps each run to consecutive rows, in symbol order.
        symbol_order = np.argsort(bwt[self.run_starts], kind="stable")
        self.targets = np.empty_like(symbol_order)
        self.targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[:-1]
        # The row before a run's target is mapped from the end of the previous run in symbol order.
        run_end_samples = (
            suffix_array[self.run_starts + run_lengths - 1][symbol_order] - 1
        )
        run_end_samples[: len(self.terminators)] = self.terminators
        self.samples = np.empty_like(symbol_order)
        self.samples[symbol_order] = np.roll(run_end_samples, 1)
        self.sample_lengths = _common_lengths(
            symbols, suffix_array[self.run_starts] - 1, self.samples
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and source of each position's longest match among smaller suffixes.

        All strings are traversed backwards through the index in one vectorized pass. Inside a run
        the match grows by one symbol. At the start of a run it resets to a sampled run end.
        """
        string_lengths = np.diff(self.terminators, prepend=-1) - 1
        lengths, sources = np.zeros(
            (2, len(string_lengths) + string_lengths.sum()), np.int64
        )
        row = np.argsort(-string_lengths)
        position = self.terminators[row]
        source = self.terminators[row - 1]
        length = np.zeros_like(row)
        for n_active in (
            len(string_lengths) - np.cumsum(np.bincount(string_lengths))[:-1]
        ):
            row = row[:n_active]
            position = position[:n_active] - 1
            run = self.run_starts.searchsorted(row, "right") - 1
            run_offset = row - self.run_starts[run]
            source = np.where(run_offset, source[:n_active] - 1, self.samples[run])
            length = np.where(
                run_offset, length[:n_active] + 1, self.sample_lengths[run]
            )
            row = self.targets[run] + run_offset
            lengths[position], sources[position] = length, source
        return lengths, sources

    def repeats(self, width: int) -> np.ndarray:
        """Return a mask of positions whose substring of ``width`` symbols also occurs earlier."""
        lengths, sources = self.matching_statistics()
        # Long matches link all occurrences of a substring. Find each root by pointer jumping.
        matched = np.flatnonzero(lengths >= width)
        roots = np.arange(len(lengths))
        ancestors = sources[matched]
        while not np.array_equal(ancestors, roots[matched]):
            roots[matched] = ancestors
            ancestors = roots[ancestors]
        first_occurrences = np.arange(len(lengths))
        np.minimum.at(first_occurrences, ancestors, matched)
        return first_occurrences[roots] < np.arange(len(lengths))


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort key-value pairs by key. For speed, pack each pair into a single int64 when it fits."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _common_lengths(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    lengths = np.zeros(len(a), np.int64)
    active_pairs = np.arange(len(a))
    while len(active_pairs):
        symbol = symbols[a]
        matched = np.flatnonzero((symbol == symbols[b]) & (symbol != 0))
        active_pairs = active_pairs[matched]
        a = a[matched] + 1
        b = b[matched] + 1
        lengths[active_pairs] += 1
    return lengths
