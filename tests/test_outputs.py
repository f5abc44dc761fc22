from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from halfstar.sources import files
from halfstar.sources.outputs import Output
from halfstar.sources.scratch import new_scratch_path, stage
from tests.support import tuples


def test_partially_written_snapshot_is_never_read_or_reused(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    output.publish("result", {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).where(raise_error(lit("disk full")).isNull())

    with pytest.raises(Exception, match="disk full"):
        output.publish("result", {"a": spark.range(2), "b": failing_df})

    assert tuples(output["result"]["a"]) == [(0,)]
    assert output.publish("result", {"a": spark.range(3)}).path.endswith("v00000003")
    assert output["result"]["a"].count() == 3


def test_publish_once_skips_existing_tags(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    for tag, size in [("monday", 1), ("monday", 2), ("tuesday", 3)]:
        output.publish_once(
            "result", tag, lambda size=size: {"rows": spark.range(size)}
        )
    assert [snapshot["rows"].count() for snapshot in output.snapshots("result")] == [
        3,
        1,
    ]


def test_missing_results_and_unsafe_tags_raise_errors(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output["result"]
    with pytest.raises(ValueError):
        output.publish("result", {"rows": spark.range(1)}, tag="../elsewhere")


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    (tmp_path / "a.zip").write_text("a")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "b.zip").write_text("b")
    assert files.fingerprint(spark, str(tmp_path)) != before


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged = stage(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged.inputFiles()
    )
    assert staged.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))
