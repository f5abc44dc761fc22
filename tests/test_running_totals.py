import random
from bisect import bisect_right
from collections import Counter

from pyspark.sql.functions import col

from halfstar.functions.search import count_at_most
from halfstar.operators.ranking import with_preceding_sums
from halfstar.session import create_literal_df, settings
from tests.support import LARGE_SCALE_CONF, largest_partition_share, tuples


def test_running_totals_span_partitions_without_skew(spark):
    rng = random.Random(1)
    groups = [*["hot"] * 30, *[None] * 15, *map(str, range(15))]
    rows = [(rng.choice(groups), step, rng.randrange(-3, 9)) for step in range(900)]
    expected, running_totals = [], Counter()
    for group, step, amount in rows:
        expected.append((step, running_totals[group]))
        running_totals[group] += amount

    df = create_literal_df(spark, rows, "key STRING, step BIGINT, amount BIGINT")
    with settings(spark, LARGE_SCALE_CONF):
        actual = with_preceding_sums(
            df, ["step"], {"before": col("amount")}, by=["key"]
        )
        assert tuples(actual.select("step", "before")) == expected
        assert largest_partition_share(actual) < 0.25


def test_count_at_most_matches_bisect_right(spark):
    rows = [
        ([2 * (i // 2) for i in range(n)], x)
        for n in range(18)
        for x in range(-1, n + 1)
    ]
    df = create_literal_df(spark, [*rows, ([1], None)], "items ARRAY<BIGINT>, x BIGINT")
    for items, x, actual in df.select(
        "*", count_at_most(col("items"), col("x"))
    ).collect():
        assert actual == (0 if x is None else bisect_right(items, x))
