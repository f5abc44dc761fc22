"""Top-k recommendations of unrated movies under the additive model.

A user's effect is constant across movies, so all users share one global ranking, and each user gets
its top entries excluding the movies they have rated. The ranking is read in pages of 64, with a
user's rated movies on a page encoded as a 64-bit mask. This avoids a user-catalogue cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_get,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from halfstar.functions.ratings import number, ranking_score
from halfstar.models.effects import EffectModel, join_years
from halfstar.operators.aggregates import aggregate_rows
from halfstar.operators.joins import lookup, semi_join
from halfstar.operators.ranking import global_top_k, top_k, with_place
from halfstar.sources.scratch import stage

DEFAULT_TOP_K = 10
# Minimum held-out rating for a movie to count as relevant to the user.
RELEVANCE_THRESHOLD = 4.0

_PAGE_SIZE = 64


def recommend(
    model: EffectModel,
    ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` unrated movies for each user in ``ratings``, ranked by ``place``.

    ``ratings`` must be the model's training set. Any ``movie_id`` in ``withdrawn`` is excluded.
    """
    movies = _movie_scores(model)
    if withdrawn is not None:
        movies = movies.join(withdrawn, "movie_id", "left_anti")
    order = [ranking_score("score").desc(), col("movie_id")]
    first_page = stage(
        global_top_k(movies, order, _PAGE_SIZE).withColumn("slot", col("place") - 1)
    )

    rated = ratings.join(broadcast(first_page), "movie_id")
    masks = rated.groupBy("user_id").agg(_slot_bitmask().alias("mask"))
    users = stage(model.users.join(masks, "user_id", "left").fillna(0, "mask"))
    fits_first_page = bit_count("mask") + k <= _PAGE_SIZE

    picks = users.where(fits_first_page).select(
        "user_id", "effect", posexplode(_lowest_unset_bits(k)).alias("index", "slot")
    )
    recs = _resolve_movie_ids(
        picks.withColumn("place", col("index") + 1), first_page, _PAGE_SIZE
    )
    if not users.where(~fits_first_page).isEmpty():
        n_movies = model.summary.n_movies
        ranked_movies = with_place(movies, order).withColumn("slot", col("place") - 1)
        picks = _pick_from_all_pages(
            users.where(~fits_first_page), ratings, ranked_movies, n_movies, k
        )
        recs = recs.unionByName(_resolve_movie_ids(picks, ranked_movies, n_movies))

    prediction = model.summary.adjust(
        number(model.summary.mu) + col("score") + col("effect")
    )
    return recs.select("user_id", "place", "movie_id", prediction.alias("prediction"))


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return an 'insert', 'update' or 'delete' row per user and ``place`` whose movie changed."""
    # Recommendation lists are short, so collect each into one row for the join.
    movies_by_rank = map_from_entries(collect_list(struct("place", "movie_id")))
    old = old.groupBy("user_id").agg(movies_by_rank.alias("old"))
    new = new.groupBy("user_id").agg(movies_by_rank.alias("new"))
    ranks_sql = (
        "array_union(ifnull(map_keys(old), array()), ifnull(map_keys(new), array()))"
    )
    joined = old.join(new, "user_id", "full").withColumn(
        "place", explode(expr(ranks_sql))
    )
    movie_id_cols = (
        try_element_at(side, "place").alias(f"{side}_movie_id")
        for side in ("old", "new")
    )
    joined = joined.select("user_id", "place", *movie_id_cols)
    change_kind = when(isnull("old_movie_id"), "insert").when(
        isnull("new_movie_id"), "delete"
    )
    changed = joined.where("old_movie_id IS DISTINCT FROM new_movie_id")
    return changed.withColumn("change_kind", change_kind.otherwise("update"))


def evaluate_recommendations(
    recs: DataFrame,
    ratings: DataFrame,
    held_out: DataFrame,
    cutoffs: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute hit rate, precision and recall at ``k`` for each ``k`` in ``cutoffs``.

    A user is evaluated only if they have recommendations and a relevant movie in ``held_out`` that
    they have not already rated in ``ratings``.
    """
    pair_keys = ["user_id", "movie_id"]
    relevant = stage(
        held_out.where(col("rating") >= RELEVANCE_THRESHOLD)
        .select(pair_keys)
        .distinct()
    )
    n_relevant = relevant.count()
    already_rated = semi_join(
        ratings.select(pair_keys), relevant, pair_keys, n_relevant
    ).distinct()
    ground_truth = relevant.join(already_rated, pair_keys, "left_anti").withColumn(
        "is_liked", lit(True)
    )

    user_counts = (
        semi_join(recs, relevant, ["user_id"], n_relevant)
        .join(ground_truth, pair_keys, "full")
        .groupBy("user_id")
        .agg(
            count("place").alias("n_listed"),
            count("is_liked").alias("n_liked"),
            *(
                expr(f"count_if(is_liked AND place <= {k}) AS hits_{k}")
                for k in cutoffs
            ),
        )
        .where("n_listed > 0 AND n_liked > 0")
    )
    metrics = [
        {
            "k": lit(k),
            "n_users": count("*"),
            "hit_rate": avg((col(f"hits_{k}") > 0).cast("double")),
            "mean_precision": avg(col(f"hits_{k}") / k),
            "mean_recall": avg(col(f"hits_{k}") / col("n_liked")),
        }
        for k in cutoffs
    ]
    return aggregate_rows(user_counts, metrics)


def _movie_scores(model: EffectModel) -> DataFrame:
    if model.years is None:
        return model.movies.selectExpr("movie_id", "effect AS score")
    with_year_effect = join_years(
        model.movies, model.years.selectExpr("movie_year", "effect AS year_effect")
    )
    return with_year_effect.selectExpr("movie_id", "effect + year_effect AS score")


def _pick_from_all_pages(
    users: DataFrame,
    ratings: DataFrame,
    ranked_movies: DataFrame,
    n_movies: int,
    k: int,
) -> DataFrame:
    """Return the first ``k`` unrated slots for users with fewer than ``k`` on the first page."""
    user_ratings = lookup(ratings, users.select("user_id"), "user_id", "left_semi")
    slots = lookup(
        user_ratings,
        ranked_movies.select("movie_id", "slot"),
        "movie_id",
        max_rows=n_movies,
    )
    masks = slots.groupBy("user_id", expr(f"slot div {_PAGE_SIZE} AS page")).agg(
        _slot_bitmask().alias("mask")
    )

    # A user with n ratings has at least k unrated slots among the first n + k.
    pages = users.selectExpr(
        "user_id",
        "effect",
        f"explode(sequence(0, least(n + {k}, {n_movies}) div {_PAGE_SIZE})) AS page",
    )
    pages = pages.join(masks, ["user_id", "page"], "left").fillna(0, "mask")
    candidate_pages = top_k(
        pages.where(bit_count("mask") < _PAGE_SIZE), ["user_id"], ["page"], k
    )
    unrated = candidate_pages.withColumn("bit", explode(_lowest_unset_bits(k)))
    unrated = unrated.selectExpr(
        "user_id", "effect", f"page * {_PAGE_SIZE} + bit AS slot"
    )
    return top_k(unrated, ["user_id"], ["slot"], k)


def _resolve_movie_ids(
    picks: DataFrame, ranked_movies: DataFrame, n_slots: int
) -> DataFrame:
    resolved = lookup(
        picks, ranked_movies.drop("place"), "slot", "inner", max_rows=n_slots
    )
    return resolved.select("user_id", "place", "movie_id", "score", "effect")


def _slot_bitmask() -> Column:
    """Aggregate ``slot`` values into a bitmask of their positions within the page."""
    return expr(f"zeroifnull(bit_or(shiftleft(1L, INT(slot % {_PAGE_SIZE}))))")


def _lowest_unset_bits(k: int) -> Column:
    """Return the positions of the lowest ``k`` unset bits of ``mask``."""
    candidates = sequence(lit(0), least(bit_count("mask") + k, lit(_PAGE_SIZE)) - 1)
    return F.slice(F.filter(candidates, lambda bit: bit_get("mask", bit) == 0), 1, k)
