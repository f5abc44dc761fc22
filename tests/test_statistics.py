"""Test ranks, quantiles, histograms and box plots against NumPy and hand-computed results."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from halfstar.functions.ratings import activity_bucket
from halfstar.operators import histograms
from halfstar.operators.boxes import box_plots
from halfstar.operators.explore import extreme_groups
from halfstar.operators.quantiles import quantiles
from halfstar.operators.ranking import with_place
from halfstar.session import create_literal_df
from tests.support import tuples

WEIGHTED_VALUES_STRATEGY = st.lists(
    st.tuples(
        st.integers(0, 2), st.floats(0, 5) | st.floats(3, 3.0001), st.integers(1, 9)
    ),
    min_size=1,
    max_size=60,
)


@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    rows=WEIGHTED_VALUES_STRATEGY,
    likely_range=st.sampled_from([(0.0, 5.0), (7.0, 8.0)]),
)
def test_quantiles_are_exact_for_any_initial_search_range(spark, rows, likely_range):
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    df = create_literal_df(spark, rows, "group INT, value DOUBLE, weight BIGINT")

    actual = quantiles(df, probabilities, likely_range)

    assert actual.keys() == {row[0] for row in rows}
    for group, (n, values) in actual.items():
        sample = [
            value for key, value, weight in rows if key == group for _ in range(weight)
        ]
        assert n == len(sample)
        assert values == pytest.approx(np.quantile(sample, probabilities), abs=1e-12)


@pytest.mark.parametrize("value", [None, float("nan"), float("inf")])
def test_quantiles_reject_null_and_non_finite_values(spark, value):
    rows = [(0, 1.0, 1), (0, 45.0, 1), (0, value, 1)]
    with pytest.raises(ValueError, match="no rank"):
        quantiles(
            create_literal_df(spark, rows, "group INT, value DOUBLE, weight INT"),
            [1],
            (0, 5),
        )


def test_ranks_are_consecutive_with_many_ties(spark, either_route):
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "id % 2 AS side", "if(id % 3 = 0, 500, id * 7919 % 1009) AS value"
    )
    ranked_df = with_place(df, [desc("value")], by=["side"])
    ranked_rows = tuples(ranked_df.select("side", "place", "value"))
    for side in (0, 1):
        ranks, values = zip(*(row[1:] for row in ranked_rows if row[0] == side))
        assert ranks == tuple(range(1, 1501))
        assert list(values) == sorted(values, reverse=True)


def test_count_ties_are_broken_by_smallest_id_in_both_cohorts(spark):
    groups_df = create_literal_df(
        spark,
        [("year", group_id, 1, 3.0) for group_id in (None, *range(12, 0, -1))],
        "dimension STRING, group_id BIGINT, n BIGINT, mean_rating DOUBLE",
    )
    members = tuples(extreme_groups(groups_df).select("cohort", "place", "group_id"))
    assert members == [
        (cohort, n, n) for cohort in ("least", "most") for n in range(1, 11)
    ]


@pytest.mark.parametrize(
    ("values", "rule", "width", "expected"),
    [
        (
            [1, 5, 6, 15, 16, 40],
            histograms.fixed_width(10),
            10,
            {0: 2, 1: 2, 2: 1, 4: 1},
        ),
        ([5, 15, 16], histograms.fixed_width(10), 10, {1: 2, 2: 1}),
        ([1, 3, 59], histograms.fixed_count(), 2, {1: 2, 29: 1}),
        ([7, 7], histograms.fixed_count(), 0.1, {70: 2}),
        ([-0.4, -0.2, 0.0, 0.3], histograms.round_width, 0.2, {-2: 2, -1: 1, 1: 1}),
        ([0, 15], histograms.round_width, 10, {0: 1, 1: 1}),
        ([0, -1e-17], histograms.round_width, 0.1, {0: 2}),
    ],
)
def test_bins_are_right_closed_and_first_bin_includes_left_edge(
    spark, values, rule, width, expected
):
    df = create_literal_df(spark, [(float(value),) for value in values], "x DOUBLE")
    bins = histograms.histogram(df, "x", rule).collect()
    assert {row.bin_no: row.n for row in bins} == expected
    assert [row.hi - row.lo for row in bins] == pytest.approx([width] * len(bins))


def test_bins_crossing_an_axis_limit_are_marked_out_of_view(spark):
    df = create_literal_df(
        spark, [(value,) for value in (5, 6, 7, 8, 20, 50, 51)], "x BIGINT"
    )
    bins_df = histograms.zoomed_histogram(df, "x", width=10, max_value=50, max_height=2)
    assert tuples(bins_df.select("bin_no", "n", "in_view")) == [
        (0, 1, False),
        (1, 3, False),
        (2, 1, True),
        (5, 1, False),
    ]


def test_whiskers_end_at_furthest_non_outlier_but_never_inside_box(spark):
    samples = [[0.5, 3.0, 3.5, 4.0, 4.0, 5.0], [0.5, 4.0, 4.0, 4.0], [2.5]]
    rows = [
        (group, rating) for group, sample in enumerate(samples) for rating in sample
    ]
    assert tuples(
        box_plots(create_literal_df(spark, rows, "group INT, rating DOUBLE")).boxes
    ) == [
        (0, 3.0, 3.125, 3.75, 4.0, 5.0, 1),
        (1, 3.125, 3.125, 4.0, 4.0, 4.0, 1),
        (2, 2.5, 2.5, 2.5, 2.5, 2.5, 0),
    ]


def test_activity_buckets_are_exact_at_powers_of_two(spark):
    expected = {None: 0, 0: 0, 1: 1, 7: 4, 8: 8, 2**29: 2**29, 2**55 - 1: 2**54}
    counts_df = create_literal_df(spark, [(count,) for count in expected], "n BIGINT")
    assert dict(counts_df.select("n", activity_bucket(col("n"))).collect()) == expected
