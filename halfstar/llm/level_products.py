"""Contingency tables of term counts, computed from indicator matrices in Python workers.

A *level* is a (source, count) pair. The indicator matrix has one row per term and one column per
level, with a 1 where the term has that count in that source. Its Gram matrix gives the number of
terms shared by each pair of levels, which yields all contingency tables at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import run_start_mask

JOINT_CELLS_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("lang", "source", "other_source")),
        *((name, pa.int64()) for name in ("count", "other_count", "p", "q", "n_terms")),
    ]
)

# Size limits for one matrix product. Sums this small are exact in float32, which is fastest.
_BLOCK_TERMS = 4096
_BLOCK_LEVELS = 512


def joint_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one tile's partial contingency table counts, once per unordered pair of sources.

    A tile holds the counts for a *band* of terms in two *panels* of sources, or in a single panel
    for a diagonal tile. Each source also has a sentinel row with a null term, representing count 0.
    """
    tile = pa.Table.from_batches(batches)
    tile = tile.sort_by([(name, "ascending") for name in ("panel", "source", "count")])
    sources, terms = (
        tile[c].combine_chunks().dictionary_encode() for c in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    counts = tile["count"].to_numpy()
    is_level_start = run_start_mask(source_ids) | run_start_mask(counts)
    levels = tile.filter(is_level_start).combine_chunks()
    level_ids = np.cumsum(is_level_start) - 1
    zero_levels = level_ids[counts == 0]

    # Map each (term, source) to its level. Sort by frequency to group terms that share levels.
    term_ids = terms.indices.drop_null().to_numpy()
    is_present = counts > 0
    term_levels = np.tile(zero_levels.astype(np.int32), (len(terms.dictionary), 1))
    term_levels[term_ids, source_ids[is_present]] = level_ids[is_present]
    term_levels = term_levels[np.argsort(np.bincount(term_ids, counts[is_present]))]

    is_diagonal = tile["low_panel"][0] == tile["high_panel"][0]
    side = source_ids[is_level_start] if is_diagonal else levels["panel"].to_numpy()
    for used_levels, product in _compute_block_products(term_levels):
        a, b = np.nonzero((product > 0) & (side[used_levels, None] < side[used_levels]))
        yield _build_cells_batch(
            levels, used_levels[a], used_levels[b], product[a, b].astype(np.int64)
        )

    # Terms absent from a tile have count 0 on both sides. To include them, the first band adds the
    # vocabulary size to the (0, 0) cell, and every band subtracts the terms it has already counted.
    initial_count = tile["vocabulary"][0].as_py() if tile["band"][0].as_py() == 0 else 0
    a, b = np.nonzero(side[zero_levels, None] < side[zero_levels])
    yield _build_cells_batch(
        levels,
        zero_levels[a],
        zero_levels[b],
        np.full(len(a), initial_count - len(term_levels)),
    )


def _compute_block_products(
    term_levels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the levels used by each block of terms and the Gram matrix of their indicators."""
    blocks = [
        term_levels[i : i + _BLOCK_TERMS]
        for i in range(0, len(term_levels), _BLOCK_TERMS)
    ]
    while blocks:
        block = blocks.pop()
        used_levels, columns = np.unique(block, return_inverse=True)
        if len(used_levels) > _BLOCK_LEVELS and len(block) > 1:
            blocks += np.array_split(block, 2)
            continue
        indicators = np.zeros((len(block), len(used_levels)), np.float32)
        np.put_along_axis(indicators, columns.reshape(block.shape), 1, axis=1)
        yield used_levels, indicators.T @ indicators


def _build_cells_batch(
    levels: pa.Table, a: np.ndarray, b: np.ndarray, n_terms: np.ndarray
) -> pa.RecordBatch:
    lang, *fields = (levels[name].chunk(0) for name in ("lang", "source", "count", "p"))
    paired_columns = (field.take(indices) for field in fields for indices in (a, b))
    return pa.record_batch([lang.take(a), *paired_columns, n_terms], JOINT_CELLS_SCHEMA)
