"""The k-core of the rating graph, computed by iteratively pruning low-degree users and movies."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, zeroifnull

from halfstar.operators.joins import cluster_by, lookup
from halfstar.session import BLOCK_ROWS
from halfstar.sources.scratch import release, restage, stage, stage_observed
from halfstar.workers import map_batches

MIN_DEGREE = 5

# Number of single-hop pruning steps to run before block-local peeling handles longer cascades.
_DEGREE_PRUNING_STEPS = 8
_ENDPOINT_COLUMNS = ("user_id", "movie_id")
_PAIRS_SCHEMA = pa.schema(dict.fromkeys(_ENDPOINT_COLUMNS, pa.int64()))


def dense_core(ratings: DataFrame, k: int = MIN_DEGREE) -> DataFrame:
    """Return the ratings in the k-core, the largest subgraph where all degrees are at least ``k``.

    Duplicate ratings are kept, but each user-movie pair counts as one edge. Removing a user can
    push a movie below ``k``, and such removals can cascade to any depth. Most cascades end within
    a few steps that update only the degree table. After that, each round joins the current degrees
    to the edges and peels each block locally. Edges are range-partitioned by degree, which
    co-locates the low-degree edges that cascades pass through.
    """
    if k < 1:
        raise ValueError(f"k must be positive: {k}")
    edges = stage(
        cluster_by(ratings.select(*_ENDPOINT_COLUMNS), "user_id", ratings).distinct(),
        bulky=True,
    )
    n_steps = _DEGREE_PRUNING_STEPS
    while True:
        degrees, n_nodes, n_edges, n_low_degree = _prune_low_degree_nodes(
            edges, k, n_steps
        )
        if n_low_degree == 0:
            return _with_degrees(ratings, degrees, n_nodes).select(ratings.columns)
        edges_with_degrees = restage(
            _with_degrees(edges, degrees, n_nodes), edges, degrees
        )
        n_blocks = math.ceil(n_edges / BLOCK_ROWS.get(ratings.sparkSession))
        max_degree = greatest(*(f"{endpoint}_degree" for endpoint in _ENDPOINT_COLUMNS))
        blocks = edges_with_degrees.repartitionByRange(
            n_blocks, max_degree, *_ENDPOINT_COLUMNS
        )
        edges = restage(
            map_batches(blocks, _peel, _PAIRS_SCHEMA, k=k), edges_with_degrees
        )
        n_steps = 0


def _prune_low_degree_nodes(
    edges: DataFrame, k: int, n_steps: int
) -> tuple[DataFrame, int, float, int]:
    """Prune nodes with degree below ``k`` for up to ``n_steps`` steps, without rewriting ``edges``.

    Returns the remaining subgraph's degrees and its node, edge and low-degree node counts.
    """
    is_low_degree = col("count") < k
    metrics = [count("*"), F.sum("count") / 2]
    metrics += [
        count_if(is_low_degree & (col("end") == endpoint))
        for endpoint in _ENDPOINT_COLUMNS
    ]
    next_degrees = (
        edges.unpivot([], list(_ENDPOINT_COLUMNS), "end", "id")
        .groupBy("end", "id")
        .count()
    )
    stale_tables = ()
    while True:
        degrees, (n_nodes, n_edges, *n_low_degree) = stage_observed(
            next_degrees, metrics, bulky=True
        )
        release(*stale_tables)
        if n_steps == 0 or not any(n_low_degree):
            return degrees, n_nodes, n_edges, sum(n_low_degree)
        neighbors = []
        for endpoint, opposite, n in zip(
            _ENDPOINT_COLUMNS, reversed(_ENDPOINT_COLUMNS), n_low_degree
        ):
            low_degree_nodes = degrees.where(
                is_low_degree & (col("end") == endpoint)
            ).selectExpr(f"id AS {endpoint}")
            removed_edges = lookup(
                edges, low_degree_nodes, endpoint, "left_semi", max_rows=n
            )
            neighbors.append(
                removed_edges.select(
                    lit(opposite).alias("end"), col(opposite).alias("id")
                )
            )
        decrements = (
            neighbors[0]
            .union(neighbors[1])
            .groupBy("end", "id")
            .agg(count("*").alias("lost"))
        )
        decrements, (n_affected,) = stage_observed(decrements, [count("*")], bulky=True)
        next_degrees = lookup(
            degrees.where(~is_low_degree),
            decrements,
            ["end", "id"],
            max_rows=n_affected,
        )
        next_degrees = next_degrees.withColumn(
            "count", col("count") - zeroifnull("lost")
        ).drop("lost")
        n_steps = n_steps - 1
        stale_tables = (degrees, decrements)


def _with_degrees(rows: DataFrame, degrees: DataFrame, n_nodes: int) -> DataFrame:
    joined = rows
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_degrees = (
            degrees.where(col("end") == endpoint)
            .drop("end")
            .toDF(endpoint, f"{endpoint}_degree")
        )
        joined = lookup(
            joined, endpoint_degrees, endpoint, "inner", max_rows=n_nodes, like=rows
        )
    return joined


def _peel(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield the edges left after k-core peeling of one block, assuming no other block changes."""
    if not (batches := list(batches)):
        return
    block = pa.concat_batches(batches)
    users, movies = (
        np.unique(block[endpoint], return_inverse=True)[1]
        for endpoint in _ENDPOINT_COLUMNS
    )
    edge_nodes = np.stack([users, movies + users.max() + 1])
    degrees = np.zeros(edge_nodes.max() + 1, np.int64)
    degrees[edge_nodes] = [
        block[f"{endpoint}_degree"].to_numpy() for endpoint in _ENDPOINT_COLUMNS
    ]

    edges_by_node = np.argsort(edge_nodes, axis=None) % len(block)
    local_degrees = np.bincount(edge_nodes.ravel())
    end_offsets = np.cumsum(local_degrees)
    keep_mask = np.ones(len(block), bool)
    frontier = np.flatnonzero(degrees < k)
    while len(frontier):
        n = local_degrees[frontier]
        removed_edges = edges_by_node[
            np.repeat(end_offsets[frontier] - np.cumsum(n), n) + np.arange(n.sum())
        ]
        removed_edges = np.unique(removed_edges[keep_mask[removed_edges]])
        keep_mask[removed_edges] = False
        affected, decrements = np.unique(
            edge_nodes[:, removed_edges], return_counts=True
        )
        frontier = affected[
            (degrees[affected] >= k) & (degrees[affected] - decrements < k)
        ]
        degrees[affected] -= decrements
    yield block.select(_ENDPOINT_COLUMNS).filter(keep_mask)
