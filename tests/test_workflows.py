import pytest
from halfstar.plans import (
    exploration,
    exploration_sql,
    fitting_sql,
    ingest_sql,
    splitting_sql,
    sql_parts,
    workflows,
)
from halfstar.sources.outputs import Output
from tests.support import assert_same_table, run_sql, tuples
from tests.unzipped import build_lines_table

STAGES = (
    "datasets",
    "profile",
    "exploration",
    "effects",
    "tuning",
    "model",
    "leaderboard",
)
RATING_TEXT = (
    "\n".join(f"{n % 11}::{n % 7}::{1 + n % 5}::{n}" for n in range(100)) + "\nbad line"
)
MOVIE_TEXT = "1::Ox (1990)::Spy\n2::Ox (1991)::Spy\n1::Ox (1992)::Fable"
EXPLORATION_SQL_BY_TABLE = {
    "mean_curves": exploration_sql.MEAN_CURVES_SQL,
    "activity_histograms": exploration_sql.ACTIVITY_HISTOGRAMS_SQL,
    "movie_activity_zoom": exploration_sql.MOVIE_ACTIVITY_ZOOM_SQL,
    "year_activity_histogram": exploration_sql.YEAR_ACTIVITY_HISTOGRAM_SQL,
    "cohort_boxes": exploration_sql.COHORT_BOXES_SQL,
    "cohort_outliers": exploration_sql.COHORT_OUTLIERS_SQL,
}
EFFECT_SQL_BY_TABLE = {
    "effect_histograms": fitting_sql.EFFECT_HISTOGRAMS_SQL,
    "shrunk_effect_histogram": fitting_sql.SHRUNK_EFFECT_HISTOGRAM_SQL,
}
SUBSET_SQL_TEMPLATE = "SELECT * EXCLUDE subset FROM ({}) WHERE subset = '{}'"
DEV_SQL = SUBSET_SQL_TEMPLATE.format(splitting_sql.HOLDOUT_SPLIT_SQL, "dev")
TRAIN_SQL = SUBSET_SQL_TEMPLATE.format(splitting_sql.TRAIN_TEST_SPLIT_SQL, "train")


def assert_snapshot_matches_sql(snapshot, sql_by_table, subset_sql, data_dir, **tables):
    """Assert that each snapshot table matches its reference SQL run on a ratings subset."""
    tables["ratings"] = run_sql(subset_sql, data_dir, **tables)
    for name, sql in sql_by_table.items():
        assert_same_table(snapshot[name].toArrow(), run_sql(sql, data_dir, **tables))


def load_tables_from_archives(data_dir):
    rating_lines = build_lines_table(data_dir, "ratings.dat")
    movie_lines = build_lines_table(data_dir, "movies.dat")
    latest_movies_sql = sql_parts.build_query(
        sql_parts.MOVIE_ENTRIES_CTE,
        """SELECT movie_id, title, genres FROM movie_entries
           QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)""",
    )
    return {
        "ratings": run_sql(
            ingest_sql.READ_RATING_LINES_SQL, data_dir, rating_lines=rating_lines
        ),
        "movies": run_sql(latest_movies_sql, data_dir, movie_lines=movie_lines),
    }


def test_exploration_report_writes_all_tables(spark, data_dir, tmp_path):
    exploration.exploration_report(spark, data_dir, str(tmp_path))
    assert_snapshot_matches_sql(
        Output(spark, str(tmp_path))["exploration"],
        EXPLORATION_SQL_BY_TABLE,
        DEV_SQL,
        data_dir,
    )


def test_prepare_from_files_overwrites_datasets_on_rerun(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text(RATING_TEXT)
    (tmp_path / "movies.dat").write_text(MOVIE_TEXT)
    paths = [str(tmp_path / name) for name in ("ratings.dat", "movies.dat", "out")]

    first_run = tuples(workflows.prepare_from_files(spark, *paths))
    second_run = tuples(workflows.prepare_from_files(spark, *paths))

    assert first_run == second_run and len(second_run) == 100
    assert {row[6] for row in second_run if row[1] == 1} == {1992}
    output = Output(spark, paths[-1])
    assert output["datasets"]["quarantined_lines"].count() == 1
    title_stats = output["profile"]["columns"].where("column_name = 'title'").collect()
    assert sum(row.n_rows for row in title_stats) == 100
    assert sum(row.n_missing for row in title_stats) == sum(
        row[4] is None for row in second_run
    )
