"""Feature screening using a one-way analysis of variance (ANOVA) for each candidate variable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.catalogue import parse_genres
from halfstar.functions.ratings import number
from halfstar.operators.aggregates import aggregate_rows, sums
from halfstar.sources.scratch import stage

DIMENSIONS = ("user", "movie", "year", "title", "genres", "genre_count", "week")

_WEEK = "ts DIV 604800 - if(ts % 604800 < 0, 1, 0)"
_TOTALS = ["n", "gap", "n_validation"]


def screen_variables(
    dev: DataFrame, validation: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute explained variance on ``dev`` and coverage of ``validation`` per ``dimension``.

    ``explained`` is the between-group share of variance (R-squared) for ``n`` ratings in
    ``n_groups`` groups, or null if the ratings are constant. ``explained_adjusted`` corrects it for
    degrees of freedom. ``n_unmatched`` counts validation rows whose group is absent from ``dev``.
    Null is treated as its own group. Ratings are aggregated by movie before the catalogue's text
    columns are joined.
    """
    total_ss_expr = "if(min(rating) < max(rating), var_pop(rating) * count(*), NULL)"
    n_rows, mu, sum_of_squares = dev.selectExpr(
        "count(*)", "avg(rating)", total_ss_expr
    ).first()

    keys = [col("user_id").alias("user"), col("movie_id").alias("movie")]
    keys.append(expr(_WEEK).alias("week"))
    centred = dev.select(
        *keys, lit(1).alias("n"), (col("rating") - number(mu)).alias("gap")
    )
    held_out = validation.select(*keys, lit(1).alias("n_validation"))
    id_totals = stage(
        _group_totals(centred.unionByName(held_out, allowMissingColumns=True))
    )

    movies = id_totals.where("dimension = 'movie'").join(
        catalogue, expr("key = movie_id"), "left"
    )
    movie_features = movies.select(
        col("movie_year").cast("string").alias("year"),
        "title",
        "genres",
        zeroifnull(array_size(parse_genres())).cast("string").alias("genre_count"),
        *_TOTALS,
    )

    def build_metrics(dimension: str) -> dict[str, Column]:
        n = col("n")
        in_dimension = col("dimension") == dimension
        n_groups = count_if(in_dimension & (n > 0))
        between_ss = F.sum(when(in_dimension & (n > 0), col("gap") * col("gap") / n))
        explained = between_ss / number(sum_of_squares)
        unexplained_per_dof = try_divide(1 - explained, n_rows - n_groups)
        return {
            "dimension": lit(dimension),
            "n": lit(n_rows).cast("long"),
            "n_groups": n_groups,
            "explained": explained,
            "explained_adjusted": 1 - unexplained_per_dof * (n_rows - 1),
            "n_unmatched": zeroifnull(
                F.sum(when(in_dimension & (n == 0), col("n_validation")))
            ),
        }

    groups = id_totals.drop("key").union(_group_totals(movie_features).drop("key"))
    return aggregate_rows(
        groups, [build_metrics(dimension) for dimension in DIMENSIONS]
    )


def _group_totals(rows: DataFrame) -> DataFrame:
    """Unpivot the feature columns to (``dimension``, ``key``) and sum the totals for each pair."""
    unpivoted = rows.unpivot(_TOTALS, None, "dimension", "key")
    return unpivoted.groupBy("dimension", "key").agg(*sums(*_TOTALS))
