"""Exact top-k search for each user's unrated movies under the factor model, with pruning.

A movie's score for a user is ``bias + movie_factors . user_factors``, which cannot exceed
``bias + |movie_factors| * |user_factors|``. A shared upper bound (``promise``) is tight only for
users with similar norms, so users are bucketed by norm (``shelf``), and each bucket sorts the
catalogue by its own bound and splits it into pages. A task stops scanning a page once a user's top
k can no longer change, so most users finish on the first page. Later rounds each go four times as
deep and read only pages that could still improve a user's top k. Pages are sorted lazily, by round.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    flatten,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    zeroifnull,
)

from halfstar.functions.ratings import clamp_to_scale, number
from halfstar.models.factors import FactorModel, FactorTable
from halfstar.models.recommend import DEFAULT_TOP_K
from halfstar.operators.joins import fits_broadcast, lookup, semi_join
from halfstar.operators.ranking import with_place
from halfstar.session import create_literal_df, materialize_as_literal
from halfstar.sources.scratch import stage
from halfstar.workers import group_round_robin, pickle_by_value

PAGE_SIZE = 8192

# Maximum number of users scored against a page per shard, and per matrix product.
_USERS_PER_SHARD = 100_000
_USERS_PER_PRODUCT = 512
# Number of movies per matrix product.
_SCORING_BLOCK_SIZE = 128
# Buckets are evenly spaced up to this quantile of the user norms. The last bucket holds the rest.
_N_NORM_BUCKETS = 32
_BUCKETED_FRACTION = 0.999
# Allows for floating-point error when a score is compared with its upper bound.
_BOUND_TOLERANCE = 1e-9
# Bin width of the upper-bound histogram used to prefilter the movies for a round's pages.
_BAND_WIDTH = 1 / 256

# ``loss`` is the negated score, so an ascending sort puts the best pick first. ``factors`` is null
# unless a later page could still change the user's recommendations.
_RECOMMENDATIONS_SCHEMA = (
    "user_id BIGINT, bias DOUBLE, shelf INT, factors ARRAY<DOUBLE>, "
    "picks ARRAY<STRUCT<loss: DOUBLE, movie_id: BIGINT>>"
)


def recommend_by_factors(
    model: FactorModel,
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top ``k`` movies for each user in the model, excluding their ``ratings``."""
    users = _select_factor_vectors(model.users, model)
    movies = _select_factor_vectors(model.movies, model)
    norm_aggs = percentile_approx("length", _BUCKETED_FRACTION), F.max("length")
    quantile_norm, max_norm = users.agg(*map(zeroifnull, norm_aggs)).first()
    bucket_width = quantile_norm / (_N_NORM_BUCKETS - 1) + _BOUND_TOLERANCE
    norm_limits = [bucket_width * bucket for bucket in range(1, _N_NORM_BUCKETS)] + [
        max_norm
    ]

    bucket = least(floor(col("length") / bucket_width), lit(_N_NORM_BUCKETS - 1)).cast(
        "int"
    )
    users = users.select("user_id", "bias", bucket.alias("shelf"), "factors")
    candidates = _build_candidate_pages(
        movies, dict(enumerate(norm_limits)), pages := range(1), page_size
    )
    requests = users.withColumns(
        {"to_beat": lit(-math.inf), "page": lit(0).cast("long")}
    )
    recs = _PageSearch(candidates, ratings, k, page_size).best(
        requests, model.users.n, pages
    )
    completed = []
    while True:
        recs = stage(recs, bulky=True)
        pages = range(pages.stop, 4 * pages.stop)
        pending = recs.where("factors IS NOT NULL")
        pending_limits = {
            row.shelf: norm_limits[row.shelf]
            for row in pending[["shelf"]].distinct().collect()
        }
        if not pending_limits or pages.start * page_size >= model.movies.n:
            break
        candidates = _build_candidate_pages(movies, pending_limits, pages, page_size)
        search = _PageSearch(candidates, ratings, k, page_size)
        requests = stage(search.requests(pending, pages))
        if (n_requests := requests.count()) == 0:
            break
        completed.append(recs.where("factors IS NULL"))
        recs = search.merged(pending, search.best(requests, n_requests, pages))

    recs = reduce(DataFrame.unionByName, completed, recs)
    picks = recs.select(
        "user_id", "bias", posexplode("picks").alias("position", "pick")
    )
    rank = (col("position") + 1).alias("place")
    prediction = clamp_to_scale(number(model.mu) + col("bias") - col("pick.loss"))
    return picks.select(
        "user_id", rank, "pick.movie_id", prediction.alias("prediction")
    )


@dataclass(frozen=True)
class _PageSearch:
    """One round of the search. ``charts`` holds the round's candidate pages."""

    charts: DataFrame
    ratings: DataFrame
    k: int
    page_size: int

    def best(self, requests: DataFrame, n_requests: int, pages: range) -> DataFrame:
        """Return the top unrated movies for each requested ``user_id`` and candidate ``page``."""
        join_keys = ["shelf", "page"]
        shards = []
        n_tiles = 0
        for *page_key, n_users in requests.groupBy(join_keys).count().collect():
            shards.append(
                (*page_key, n_tiles, n_shards := math.ceil(n_users / _USERS_PER_SHARD))
            )
            n_tiles += n_shards
        schema = "shelf INT, page BIGINT, first_tile BIGINT, n_shards BIGINT"
        page_shards = broadcast(
            create_literal_df(requests.sparkSession, shards, schema)
        )
        candidates = self.charts.join(page_shards, join_keys)
        user_tile_sql = "first_tile + pmod(xxhash64(user_id), n_shards) AS tile"
        movie_tiles_sql = (
            "explode(sequence(first_tile, first_tile + n_shards - 1)) AS movie_tile"
        )

        # Bounds never increase, so a user who requests any of these pages also requests the first.
        user_buckets = requests.where(col("page") == pages.start).select(
            "user_id", "shelf", "to_beat"
        )
        slots = candidates.select(
            "shelf", "movie_id", "slot", "promise", "first_tile", "n_shards"
        )
        rated = self.ratings.select("user_id", "movie_id")
        n_slots = len(shards) * self.page_size
        if fits_broadcast(slots[["movie_id"]], n_slots) and not fits_broadcast(
            user_buckets, n_requests
        ):
            rated = semi_join(rated, slots, ["movie_id"], n_slots)
        rated = lookup(
            rated,
            user_buckets,
            "user_id",
            "inner",
            max_rows=n_requests,
            like=self.ratings,
        )
        rated = lookup(rated, slots, slots.columns[:2], "inner", max_rows=n_slots)
        # Only these movies can reach the top k, and all of them are on pages the user requested.
        rated = (
            rated.where("promise >= to_beat")
            .selectExpr("user_id", "slot", user_tile_sql)
            .distinct()
        )

        users = requests.join(page_shards, join_keys)
        users = users.selectExpr(
            "user_id", "bias", "shelf", "factors", "to_beat", user_tile_sql
        )
        users = users.unionByName(rated, allowMissingColumns=True)
        movies = candidates.selectExpr(
            "movie_id", "bias", "factors", "promise", "slot", movie_tiles_sql
        )

        top_k_for_page = pickle_by_value(_top_k_for_page)
        k = self.k

        def score_tile(users: pa.Table, movies: pa.Table) -> pa.Table:
            return top_k_for_page(users, movies, k)

        users = group_round_robin(users, col("tile"), n_tiles or 1, n_requests)
        movies = group_round_robin(movies, col("movie_tile"), n_tiles or 1, n_requests)
        return users.cogroup(movies).applyInArrow(score_tile, _RECOMMENDATIONS_SCHEMA)

    def requests(self, lists: DataFrame, pages: range) -> DataFrame:
        """Return a row per user and page whose upper bound reaches the user's k-th best score."""
        bounds = self.charts.where("slot = 0").select("shelf", "page", "promise")
        to_beat = coalesce(-get("picks", self.k - 1)["loss"], lit(-math.inf))
        pending = lists.withColumn("to_beat", to_beat).drop("picks")
        user_pages = lookup(
            pending, bounds, "shelf", "inner", max_rows=_N_NORM_BUCKETS * len(pages)
        )
        return user_pages.where("promise >= to_beat").drop("promise")

    def merged(self, previous: DataFrame, found: DataFrame) -> DataFrame:
        """Merge the previous results and this round's per-page results into one top k per user."""
        recs = found.unionByName(previous.drop("factors"), allowMissingColumns=True)
        picks = F.slice(sort_array(flatten(collect_list("picks"))), 1, self.k)
        factors = first("factors", ignorenulls=True).alias("factors")
        return recs.groupBy("user_id", "bias", "shelf").agg(
            factors, picks.alias("picks")
        )


def _select_factor_vectors(side: FactorTable, model: FactorModel) -> DataFrame:
    factor_cols = model.factor_columns
    norm_sql = (
        f"sqrt({' + '.join(f'{name} * {name}' for name in factor_cols)}) AS length"
    )
    return side.table.selectExpr(
        side.key, "bias", f"array({', '.join(factor_cols)}) AS factors", norm_sql
    )


def _build_candidate_pages(
    movies: DataFrame, norm_limits: Mapping[int, float], pages: range, page_size: int
) -> DataFrame:
    """Return each norm bucket's movies on ``pages``, with ``promise``, ``page`` and ``slot``."""
    limit_map = map_from_arrays(lit(list(norm_limits)), lit(list(norm_limits.values())))
    bucketed = movies.select("*", explode(limit_map).alias("shelf", "limit"))
    upper_bound = col("bias") + col("limit") * col("length") + _BOUND_TOLERANCE
    bucketed = bucketed.withColumn("promise", upper_bound).drop("limit", "length")

    band = floor(col("promise") / _BAND_WIDTH)
    running_count = F.sum("count").over(
        Window.partitionBy("shelf").orderBy(desc("band"))
    )
    histogram = bucketed.groupBy("shelf", band.alias("band")).count()
    histogram = histogram.withColumn("above", running_count - col("count"))
    required_bands = histogram.where(col("above") < pages.stop * page_size)
    min_bands = materialize_as_literal(
        required_bands.groupBy("shelf").agg(F.min("band").alias("floor"))
    )
    candidates = bucketed.join(broadcast(min_bands), "shelf").where(
        band >= col("floor")
    )

    ranked = with_place(
        candidates.drop("floor"), [desc("promise"), "movie_id"], by=["shelf"]
    )
    position_exprs = (
        f"(place - 1) div {page_size} AS page",
        f"(place - 1) % {page_size} AS slot",
    )
    ranked = ranked.selectExpr(*bucketed.columns, *position_exprs)
    return ranked.where(col("page").between(pages.start, pages.stop - 1))


def _top_k_for_page(rows: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return one page's top ``k`` per user in a shard. Rows with a ``slot`` mark rated movies."""
    users = rows.filter(rows["slot"].is_null()).sort_by("user_id")
    rated = rows.select(["user_id", "slot"]).drop_null().sort_by("user_id")
    rated_user_idx = np.searchsorted(
        users["user_id"].to_numpy(), rated["user_id"].to_numpy()
    )
    rated_slots = rated["slot"].to_numpy()
    to_beat = users["to_beat"].to_numpy()
    user_vectors = np.column_stack(
        [_to_matrix(users["factors"]), np.ones(users.num_rows)]
    )
    movies = movies.sort_by("slot")
    movie_vectors = np.column_stack(
        [_to_matrix(movies["factors"]), movies["bias"].to_numpy()]
    )
    movie_ids = movies["movie_id"].to_numpy()
    upper_bounds = movies["promise"].to_numpy()

    pick_chunks, is_complete = [], []
    for start in range(0, users.num_rows, _USERS_PER_PRODUCT):
        block = slice(start, min(start + _USERS_PER_PRODUCT, users.num_rows))
        rated_slice = slice(*np.searchsorted(rated_user_idx, [block.start, block.stop]))
        block_rated = rated_user_idx[rated_slice] - start, rated_slots[rated_slice]
        user_idx, slot, score, thresholds = _find_top_candidates(
            user_vectors[block],
            to_beat[block],
            block_rated,
            movie_vectors,
            upper_bounds,
            k,
        )
        # Break ties by the smaller movie id.
        order = np.lexsort((movie_ids[slot], -score, user_idx))
        counts = np.bincount(user_idx, minlength=len(thresholds))
        order = order[
            np.arange(len(order)) - np.repeat(counts.cumsum() - counts, counts) < k
        ]
        columns = -score[order], movie_ids[slot[order]]
        picks = pa.StructArray.from_arrays(columns, ["loss", "movie_id"])
        offsets = np.append(0, np.minimum(counts, k).cumsum()).astype(np.int32)
        pick_chunks.append(pa.ListArray.from_arrays(offsets, picks))
        is_complete.append(thresholds > upper_bounds[-1])
    pending_idx = pa.array(np.arange(users.num_rows), mask=np.concatenate(is_complete))
    factors = users["factors"].take(pending_idx).cast(pa.list_(pa.float64()))
    users = users.select(["user_id", "bias", "shelf"]).append_column("factors", factors)
    return users.append_column("picks", pa.concat_arrays(pick_chunks)).combine_chunks()


def _find_top_candidates(
    user_vectors: np.ndarray,
    to_beat: np.ndarray,
    rated: tuple[np.ndarray, np.ndarray],
    movie_vectors: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the user index, slot and score of each candidate, plus the per-user thresholds.

    A candidate must reach the user's threshold: the ``k``-th best score so far, or ``to_beat`` if
    that is higher.
    """
    top_scores = np.full((len(user_vectors), k), -np.inf)
    thresholds = np.nan_to_num(to_beat)
    candidates = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    for start in range(0, len(movie_vectors), _SCORING_BLOCK_SIZE):
        is_active = thresholds <= upper_bounds[start]
        if not len(users := np.flatnonzero(is_active)):
            break
        scores = (
            user_vectors[users] @ movie_vectors[start : start + _SCORING_BLOCK_SIZE].T
        )
        in_block = (
            (rated[1] >= start)
            & (rated[1] < start + _SCORING_BLOCK_SIZE)
            & is_active[rated[0]]
        )
        scores[
            np.searchsorted(users, rated[0][in_block]), rated[1][in_block] - start
        ] = -np.inf
        has_candidate = scores.max(axis=1) >= thresholds[users]
        users = users[has_candidate]
        scores = scores[has_candidate]
        top_scores[users] = np.partition(
            np.hstack([top_scores[users], scores]), -k, axis=1
        )[:, -k:]
        thresholds[users] = np.maximum(thresholds[users], top_scores[users, 0])
        row, column = np.nonzero(scores >= thresholds[users, None])
        candidates.append((users[row], start + column, scores[row, column]))
    user_idx, slot, score = map(np.concatenate, zip(*candidates))
    mask = score >= thresholds[user_idx]
    return user_idx[mask], slot[mask], score[mask], thresholds


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
