import pytest

from halfstar import cli
from halfstar.plans import training_sql
from halfstar.sources.outputs import Output
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert {
        "analyse_archives",
        "model_leaderboard",
        "stream_daily_error",
    } <= cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


def test_report_is_printed_and_published(spark, awkward_dir, tmp_path, capsys):
    cli.main(["rating_summary", awkward_dir, "--output", str(tmp_path)])
    assert "mean_rating" in capsys.readouterr().out
    assert Output(spark, str(tmp_path))["rating_summary"]["rows"].count() == 1


def test_job_that_writes_tables_requires_output_directory(spark, awkward_dir, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["read_rating_lines", awkward_dir])
    cli.main(["read_rating_lines", awkward_dir, "--output", str(tmp_path)])
    assert Output(spark, str(tmp_path)).latest("loaded_lines") is not None


def test_seed_split_fractions_and_penalty_grid_are_configurable(
    spark, awkward_dir, tmp_path
):
    args = "--seed 4 --validation-fraction 0.25 --test-fraction 1/3 --penalties 0:6:1.5".split()
    cli.main(["model_leaderboard", awkward_dir, "--output", str(tmp_path), *args])
    reference_sql = training_sql.leaderboard(
        4, 4, 3, "SELECT range * 1.5 FROM range(5)"
    )
    assert_matches_sql(
        Output(spark, str(tmp_path))["leaderboard"]["scores"],
        reference_sql,
        awkward_dir,
    )
