"""Tests for experiment configuration, persisted results and holdout data leakage."""

from datetime import datetime

import pytest
from halfstar.models.sweep import PENALTY_GRID, penalty_grid
from halfstar.plans import learning, training, training_sql
from halfstar.sources.outputs import Output
from tests.awkward import make_edge_case_tables
from tests.support import append_rows, assert_matches_sql, assert_same_table, tuples


def write_modified_tables(data_dir, **row_transforms):
    """Write the edge-case tables, applying any row transforms passed by table name."""
    for table_name, rows in make_edge_case_tables().items():
        append_rows(
            data_dir, table_name, map(row_transforms.get(table_name, tuple), rows)
        )
    return str(data_dir)


def invert_rating(rating):
    return None if rating is None else 5 - rating


def assign_event_to_period(event, transform_holdout_rating=lambda rating: rating):
    event_id, user, movie, rating, ts, _ = event
    day = (11, 12, 18, 19)[event_id % 4]
    rating = transform_holdout_rating(rating) if day == 19 else rating
    return event_id, user, movie, rating, ts, datetime(2025, 2, day)


def test_penalty_grid_includes_endpoints_and_uses_exact_steps():
    assert penalty_grid("0", "10", "0.25") == PENALTY_GRID
    assert penalty_grid("0.1", "0.45", "0.1") == (0.1, 0.2, 0.3, 0.4, 0.45)
    with pytest.raises(ValueError):
        penalty_grid("0", "1", "0")


def test_final_validation_persists_rmse(spark, awkward_dir, tmp_path):
    training.final_validation(spark, awkward_dir, str(tmp_path))
    last_step_sql = (
        f"SELECT penalty, n, rmse FROM ({training_sql.leaderboard()}) WHERE step = 7"
    )
    assert_matches_sql(
        Output(spark, str(tmp_path))["validation"]["error"], last_step_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "job", [learning.factor_model_predictions, learning.feature_model_predictions]
)
def test_probe_ratings_do_not_leak_into_training(spark, tmp_path, job):
    def invert_row_rating(row):
        return (*row[:2], invert_rating(row[2]), row[3])

    data_dirs = write_modified_tables(tmp_path / "a"), write_modified_tables(
        tmp_path / "b", probe_ratings=invert_row_rating
    )
    assert_same_table(*(job(spark, data_dir).toArrow() for data_dir in data_dirs))
