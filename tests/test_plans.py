"""Test the physical plan properties that jobs need in order to scale to a large cluster."""

import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from halfstar.models.effects import fit_effects
from halfstar.models.sweep import PENALTY_GRID, sweep_effects
from halfstar.operators.joins import cluster_by
from halfstar.operators.ranking import top_k
from halfstar.plans import exploration, ingest, splitting, tuning
from halfstar.session import BROADCAST_BYTES, settings
from halfstar.sources.tables import read_catalogue, read_probe, read_ratings
from tests.support import (
    LARGE_SCALE_CONF,
    get_physical_plan,
    largest_partition_share,
    tuples,
)


@pytest.mark.parametrize(
    "job",
    [
        ingest.rejected_rating_lines,
        splitting.holdout_split,
        exploration.mean_curves,
        tuning.tune_full_penalty,
    ],
)
def test_core_plans_avoid_cross_joins_python_udfs_and_single_partitions(
    spark, awkward_dir, job
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(exploration.movie_activity_zoom(spark, awkward_dir))
    assert "GreaterThanOrEqual(rating,0.0), LessThanOrEqual(rating,5.0)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_larger_penalty_grid_adds_no_scans_or_shuffles(spark, awkward_dir):
    tables = [
        read(spark, awkward_dir) for read in (read_ratings, read_probe, read_catalogue)
    ]

    def count_operators(penalties):
        sweep = sweep_effects(*tables, penalties)
        plan = get_physical_plan(sweep.curve({"rmse": sweep.prediction("year")}))
        return plan.count("FileScan"), plan.count("Exchange")

    assert (
        count_operators(range(500))
        == count_operators(PENALTY_GRID)
        == count_operators(PENALTY_GRID[:2])
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, awkward_dir):
    top_ratings = top_k(
        read_ratings(spark, awkward_dir), ["movie_id"], [desc("rating")], 10
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(top_ratings)
    )


def test_model_above_threshold_is_never_broadcast(spark, awkward_dir):
    model = fit_effects(read_ratings(spark, awkward_dir))
    with settings(spark, LARGE_SCALE_CONF):
        assert "Broadcast" not in get_physical_plan(
            model.predict(read_probe(spark, awkward_dir))
        )


def test_scoring_small_batch_does_not_shuffle_large_model(spark, awkward_dir):
    model = fit_effects(read_ratings(spark, awkward_dir))
    batch = read_probe(spark, awkward_dir).where("user_id IN (1, 61)")
    with settings(spark, {**LARGE_SCALE_CONF, BROADCAST_BYTES.key: 2000}):
        scored = model.narrowed_to(batch, batch.count()).predict(batch)
        assert "SortMergeJoin" not in get_physical_plan(scored)
        assert tuples(scored) == tuples(model.predict(batch))


def test_cluster_by_colocates_regular_keys_and_spreads_hot_key(spark):
    df = spark.range(0, 6000, numPartitions=8).selectExpr(
        "if(id < 2000, 0, id % 500) key", "id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        clustered = cluster_by(df, "key")
        assert largest_partition_share(clustered) < 0.16
        key_partitions = set(clustered.select("key", spark_partition_id()).collect())
    assert len([key for key, _ in key_partitions if key != 0]) == 499
