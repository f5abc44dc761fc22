"""Expressions over ratings and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, lit, sqrt, when

# The ends of the star scale.
MIN_RATING = 0.0
MAX_RATING = 5.0

# Scores are compared at this many decimals, so that summation order cannot break a tie.
RANKING_DECIMALS = 9


def is_valid_rating() -> Column:
    """True for a rating on the scale. Null fails the test, and so does NaN, which sorts last."""
    return col("rating").between(MIN_RATING, MAX_RATING)


def replace_out_of_range(
    prediction: Column, lowest: float | None, highest: float | None
) -> Column:
    """Replace a prediction off the scale with the lowest or highest rating seen in training.

    This is not a clamp: if the lowest rating is 0.5, then -0.1 becomes 0.5 while 0.2 stays 0.2.
    """
    return (
        when(prediction > MAX_RATING, lit(highest))
        .when(prediction < MIN_RATING, lit(lowest))
        .otherwise(prediction)
    )


def clamp_to_scale(prediction: Column) -> Column:
    """Move a prediction off the scale to the nearer end of it."""
    return replace_out_of_range(prediction, MIN_RATING, MAX_RATING)


def rmse(prediction: Column | str) -> Column:
    """Aggregate: root mean squared error against ``rating``.

    It is null if any row lacks a prediction, so that a model cannot look better by skipping rows.
    """
    error = (col(prediction) if isinstance(prediction, str) else prediction) - col(
        "rating"
    )
    return when(F.count(error) == F.count("*"), sqrt(avg(error * error)))


def regularized_mean(residual: Column | str, penalty: float) -> Column:
    """Aggregate: the mean residual, pulled towards zero as if by ``penalty`` more rows of 0."""
    return F.sum(residual) / (F.count("*") + float(penalty))


def ranking_score(score: Column | str) -> Column:
    """A score as it is compared when rows are put in order."""
    return F.round(score, RANKING_DECIMALS)


def activity_bucket(count: Column) -> Column:
    """The largest power of two not above ``count``, or 0 for a count that is null or 0."""
    highest_bit = length(F.bin(count)) - 1
    return when(count > 0, F.pow(2, highest_bit)).otherwise(0).cast("long")


def cold_start_label(user_unseen: Column, movie_unseen: Column) -> Column:
    """Which keys of a row training lacks: 'user', 'movie', 'both', or null for neither."""
    return (
        when(user_unseen & movie_unseen, "both")
        .when(user_unseen, "user")
        .when(movie_unseen, "movie")
    )


def number(value: float | None) -> Column:
    """A double literal that keeps its type when the statistic behind it is undefined."""
    return lit(value).cast("double")
