"""Connected components of large graphs, computed by iterative contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from halfstar.operators.aggregates import sums
from halfstar.operators.joins import lookup
from halfstar.session import BLOCK_ROWS, create_literal_df
from halfstar.sources.scratch import release, restage, stage
from halfstar.workers import map_batches

_ROOT_SCHEMA = pa.schema(
    [("node", pa.int64()), ("root", pa.int64()), ("priority", pa.int64())]
)
# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (a, b) with the smallest id in its component.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored.
    """
    labels = create_literal_df(edges.sparkSession, [], "node BIGINT, root BIGINT")
    for iteration, roots in enumerate(
        _iter_contractions(edges.select("a", "b").where("a <> b"))
    ):
        if iteration:
            joined = lookup(labels, roots.toDF("root", "next_root"), "root")
            roots = joined.select("node", coalesce("next_root", "root").alias("root"))
        labels = restage(roots, labels)
    component_ids = stage(
        labels.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return restage(
        lookup(labels, component_ids, "root").drop("root"), labels, component_ids
    )


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return one row per component with its smallest movie id and user, movie and rating counts.

    Each rating is an edge between a user and a movie. Each user is first contracted into one of
    their movies, leaving a movie-only graph.
    """
    users = ratings.groupBy("user_id").agg(
        F.min("movie_id").alias("node"), F.count("*").alias("n")
    )
    users = stage(users)
    ratings_with_node = lookup(ratings, users.select("user_id", "node"), "user_id")

    # A node is a set of users and movies known to be connected, identified by one of its movie ids.
    movies = ratings.selectExpr("movie_id AS node", "1 AS n_movies").distinct()
    user_counts = users.selectExpr("node", "1 AS n_users", "n AS n_ratings")
    members = movies.unionByName(user_counts, allowMissingColumns=True)
    nodes = _merge_nodes(members.withColumn("component_id", col("node")))

    for roots in _iter_contractions(
        _distinct_edges(ratings_with_node, "movie_id", "node")
    ):
        relabeled = nodes.join(roots, "node", "left").withColumn(
            "node", coalesce("root", "node")
        )
        nodes = restage(_merge_nodes(relabeled), nodes, users)
    return nodes.drop("node")


def _iter_contractions(edges: DataFrame) -> Iterator[DataFrame]:
    """Contract a graph until no edges remain, yielding a ``node`` to ``root`` map per iteration.

    Each iteration merges the nodes connected within each block of edges, using new pseudo-random
    priorities. This removes a constant fraction of the nodes, so even a long chain converges in
    O(log n) iterations. Each yielded DataFrame is only valid until the generator advances.
    """
    block_rows = BLOCK_ROWS.get(edges.sparkSession)
    edges, seeds = stage(edges), count(1)
    while n_edges := edges.count():
        blocks = edges.coalesce(math.ceil(n_edges / block_rows))
        seed = next(seeds)
        candidate_roots = map_batches(
            blocks, _local_roots, _ROOT_SCHEMA, seed=seed, block_rows=block_rows
        )
        roots = stage(
            candidate_roots.groupBy("node").agg(
                min_by("root", "priority").alias("root")
            )
        )
        yield roots
        edges = restage(_contract(edges, roots, 2 * n_edges), edges, roots)
    release(edges)


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = df.select(least(src_col, dst_col), greatest(src_col, dst_col)).toDF(
        "a", "b"
    )
    return edges.where("a <> b").distinct()


def _contract(edges: DataFrame, roots: DataFrame, n_roots: int) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = lookup(
            joined,
            roots.toDF(endpoint, f"{endpoint}_root"),
            endpoint,
            max_rows=n_roots,
            like=edges,
        )
    return _distinct_edges(joined, "a_root", "b_root")


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    size_aggs = sums("n_users", "n_movies", "n_ratings")
    return nodes.groupBy("node").agg(
        F.min("component_id").alias("component_id"), *size_aggs
    )


def _local_roots(
    batches: Iterable[pa.RecordBatch], seed: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest priority value in its block-local component."""
    for block in _blocks(batches, block_rows):
        nodes, endpoints = np.unique(
            np.concatenate([block["a"], block["b"]]), return_inverse=True
        )
        priorities = _hash_node_ids(nodes, seed)
        priority_order = np.argsort(priorities)
        rank = np.argsort(priority_order)
        roots = priority_order[
            _find_component_roots(len(nodes), *rank[endpoints].reshape(2, -1))[rank]
        ]
        yield pa.record_batch(
            [nodes, nodes[roots], priorities[roots]], schema=_ROOT_SCHEMA
        )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _hash_node_ids(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with a seeded, collision-free function that is deterministic across tasks."""
    bits = nodes.view(np.uint64)
    for _ in range(2):
        bits = (bits + np.uint64(seed)) * np.uint64(_HASH_MULTIPLIER)
        bits ^= bits >> np.uint64(32)
    return bits.view(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            pending.append(batch.slice(start, block_rows))
            n_rows += pending[-1].num_rows
            if n_rows >= block_rows:
                yield pa.Table.from_batches(pending)
                pending, n_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
