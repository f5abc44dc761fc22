import time
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from halfstar.plans import fitting, learning, training
from halfstar.session import run_concurrently, settings, shared_settings
from halfstar.sources.scratch import (
    release,
    restage,
    stage,
    stage_observed,
    stage_result,
    temporary_tables,
)


def exists(table):
    return all(Path(urlparse(file).path).exists() for file in table.inputFiles())


def test_only_staged_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source = spark.read.parquet(str(tmp_path / "given"))
    first = restage(source, source)
    second = restage(first.where("id > 0"), first)
    release(second.select("id"))
    assert exists(source) and not exists(first) and second.count() == 2


def test_temporary_tables_releases_only_in_scope_tables_across_threads(spark):
    outer_table = stage(spark.range(3))
    with temporary_tables():
        scoped_tables = [
            stage(outer_table),
            *run_concurrently(spark, lambda: stage(outer_table)),
        ]
    assert exists(outer_table) and not any(map(exists, scoped_tables))


def test_stage_result_keeps_result_and_releases_intermediate_tables(spark):
    intermediates = []

    def build():
        intermediates.append(stage(spark.range(3)))
        return intermediates[0].where("id > 0")

    assert stage_result(build).count() == 2 and not exists(intermediates[0])


def test_aggregates_are_observed_when_plan_is_optimized_to_empty_relation(spark):
    aggs = [count("*"), F.sum("id")]
    ids = spark.range(5)
    assert stage_observed(ids.repartitionByRange("id").distinct(), aggs)[1] == [5, 10]
    for empty_df in (ids.limit(0), ids.join(ids.where("id * id = 2").distinct(), "id")):
        assert stage_observed(empty_df, aggs)[1] == [0, None]


def test_aggregates_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr("halfstar.sources.scratch._OBSERVATION_SECONDS", 0.1)
    monkeypatch.setattr(
        "pyspark.sql.Observation.get", property(lambda _: time.sleep(5) or {})
    )
    assert stage_observed(spark.range(5), [F.sum("id")])[1] == [10]
    squares = spark.range(5).withColumn("square", expr("id * id"))
    assert stage_observed(squares, [F.sum("square")], without=["square"])[1] == [30]


def test_column_can_be_observed_without_being_stored(spark):
    squares = spark.range(5).withColumn("square", expr("id * id"))
    staged, metrics = stage_observed(squares, [F.sum("square")], without=["square"])
    assert (staged.columns, staged.count(), metrics) == (["id"], 5, [30])


def test_shared_settings_persist_until_last_context_exits(spark):
    first, second = (
        shared_settings(spark, {"spark.halfstar.example": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.halfstar.example") == "on"
    assert spark.conf.get("spark.halfstar.example", None) is None


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (learning.factor_model_predictions, 4),
        (fitting.converged_effects, 4),
        (training.model_leaderboard, 1),
    ],
)
def test_jobs_release_staged_tables_not_needed_by_result(
    spark, awkward_dir, tmp_path, job, most
):
    core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, core_settings), settings(
        spark, {"spark.checkpoint.dir": tmp_path}
    ):
        assert job(spark, awkward_dir).count() > 0
    assert 0 < len(list(tmp_path.glob("*/*"))) <= most
