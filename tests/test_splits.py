import hashlib
import math
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import strategies as st

from halfstar.operators import splits
from halfstar.plans.splitting import approx_stratified_sample
from halfstar.session import ZONE_FOLDER_BYTES, create_literal_df, settings
from halfstar.sources.tables import read_ratings
from tests.support import RATING_SCHEMA, get_physical_plan, sample_dir, tuples

RATINGS_STRATEGY = st.lists(
    st.tuples(
        st.integers(-2, 6),
        st.integers(0, 3),
        st.sampled_from([0.0, 0.5, 3.5, 3.6, 3.75, 5.0]),
        st.none() | st.integers(0, 1),
    ),
    min_size=1,
    max_size=80,
)


def test_large_split_uses_partition_pruning_for_each_subset(spark):
    rows = [(i % 97, i % 31, i % 10 / 2, i) for i in range(40_000)]
    ratings = create_literal_df(spark, rows, RATING_SCHEMA)
    unpartitioned = splits.train_test(ratings)
    with settings(spark, {ZONE_FOLDER_BYTES.key: 100_000}):
        partitioned = splits.train_test(ratings)
    assert not any("zone_inner=" in file for file in unpartitioned.marked.inputFiles())
    assert tuples(unpartitioned.drawn) == tuples(partitioned.drawn)
    assert re.search(
        r"PartitionFilters: \[[^]]*zone_inner#\d+ >= 1",
        get_physical_plan(partitioned.train),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*zone_inner#\d+ <= 1",
        get_physical_plan(partitioned.drawn),
    )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    ratings = read_ratings(spark, sample_dir("sf0.001"))
    sample = tuples(splits.flag_stratified_sample(ratings).where("drawn"))

    assert (
        tuples(
            splits.flag_stratified_sample(ratings.repartition(7, "ts")).where("drawn")
        )
        == sample
    )
    reseeded = splits.flag_stratified_sample(
        ratings, splits.SampleSpec("outer", Fraction(1, 10), seed=2)
    )
    reseeded = tuples(reseeded.where("drawn"))
    assert (
        len(reseeded) == len(sample)
        and len(set(reseeded) & set(sample)) < len(sample) / 5
    )


def test_unseen_keys_are_dropped_or_moved_to_train_but_unseen_pairs_stay_in_test(spark):
    train = [(1, 10, 4.0, 0), (2, 20, 4.0, 0)]
    new_pair = [(1, 20, 3.0, 0)]
    unseen = [(1, 30, 3.0, 0), (2, 30, 3.0, 0), (3, 10, 3.0, 0)]
    flagged = [(*row, row not in train) for row in train + new_pair + unseen]
    split = splits.Split(
        create_literal_df(spark, flagged, f"{RATING_SCHEMA}, drawn BOOLEAN")
    )

    assert (tuples(split.test), tuples(split.dropped)) == (new_pair, unseen)
    assert list(map(tuples, split.returning_unseen())) == [
        sorted(train + unseen),
        new_pair,
    ]


def test_labelled_rows_match_subsets_without_staging_sampled_rows(
    spark, awkward_dir, either_route, monkeypatch
):
    split = splits.train_test(read_ratings(spark, awkward_dir))
    stage_observed = splits.stage_observed
    staged_columns = []

    def stage_observed_spy(df, *args):
        staged_columns.append(df.columns)
        return stage_observed(df, *args)

    monkeypatch.setattr(splits, "stage_observed", stage_observed_spy)
    all_rows = tuples(split.labelled("a", "b", "c"))
    scorable_rows = tuples(split.labelled("a", "b"))
    assert staged_columns == [["is_user", "id"]]
    assert all_rows == tuples(
        splits.label_subsets(a=split.train, b=split.test, c=split.dropped)
    )
    assert scorable_rows == [row for row in all_rows if row[-1] != "c"] != all_rows


@pytest.mark.parametrize("fraction", [Fraction(0), Fraction(3, 2)])
def test_rejects_out_of_range_fractions(fraction):
    with pytest.raises(ValueError):
        splits.SampleSpec("outer", fraction)


def test_float_fraction_gives_exact_sample_size():
    assert [splits.SampleSpec("outer", 0.07).quota(n) for n in (100, 101)] == [7, 8]


def test_hash_sample_selects_about_ten_percent_per_rating_user_and_movie(spark):
    data_dir = sample_dir("sf0.01")
    population = read_ratings(spark, data_dir).toArrow().to_pandas().drop_duplicates()
    sample = (
        approx_stratified_sample(spark, data_dir)
        .toArrow()
        .to_pandas()
        .drop_duplicates()
    )
    for column in ("rating", "user_id", "movie_id"):
        group_sizes = population[column].value_counts()
        sample_sizes = (
            sample[column].value_counts().reindex(group_sizes.index, fill_value=0)
        )
        assert (
            abs(sample_sizes - group_sizes / 10) <= 5 + 2 * np.sqrt(group_sizes)
        ).all()


def test_hash_sample_membership_is_independent_of_other_rows(spark, awkward_dir):
    ratings = read_ratings(spark, awkward_dir)
    sample = tuples(splits.hash_sample(ratings))
    subset = ratings.where("movie_id < 7").repartition(3)
    assert tuples(splits.hash_sample(subset.union(subset))) == [
        row for row in sample for _ in range(2) if row[1] < 7
    ]
