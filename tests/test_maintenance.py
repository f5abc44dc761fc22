from functools import partial

import pytest

from halfstar.models.effects import fit_effects
from halfstar.models.refresh import RefreshableModel
from halfstar.operators.merge import UpsertTable, newest_rows
from halfstar.plans import maintenance, maintenance_sql
from halfstar.session import create_literal_df
from halfstar.sources import files
from halfstar.sources.outputs import Output
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_catalogue,
    read_ratings,
    read_table,
)
from tests.awkward import make_edge_case_tables
from tests.support import append_rows, assert_matches_sql, assert_same_table, tuples


def test_out_of_order_upserts_keep_latest_rows_across_compactions(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    deduplicate = partial(newest_rows, keys=["key"], version=["version"])
    table = UpsertTable(output, "t", ["key"], deduplicate, compact_after=2)
    batches = [
        [(1, 5), (2, None)],
        [(1, 4), (3, 1)],
        [(2, 1)],
        [(1, 4), (3, 2), (3, 2)],
    ]
    for batch in batches:
        table.merge(create_literal_df(spark, batch, "key INT, version INT"))

    assert [snapshot.tag for snapshot in output.snapshots("t")][:2] == [
        "changes",
        "full",
    ]
    assert tuples(table.read()) == tuples(table.compact()) == [(1, 5), (2, 1), (3, 2)]


@pytest.mark.parametrize(
    ("job", "sql", "base", "changes"),
    [
        pytest.param(
            maintenance.upsert_latest_ratings,
            maintenance_sql.UPSERT_LATEST_RATINGS_SQL,
            "ratings",
            "rating_feed",
            id="ratings",
        ),
        pytest.param(
            maintenance.merge_movie_edits,
            maintenance_sql.MERGE_MOVIE_EDITS_SQL,
            "movies",
            "movie_edits",
            id="catalogue",
        ),
    ],
)
def test_out_of_order_and_replayed_batches_produce_same_table(
    spark, awkward_dir, tmp_path, job, sql, base, changes
):
    tables = make_edge_case_tables()
    first_batch = tables[changes][:50]
    second_batch = tables[changes][50:]
    append_rows(tmp_path / "0", base, tables[base])
    for batch_id, batch in enumerate([second_batch, first_batch, second_batch]):
        append_rows(tmp_path / str(batch_id), changes, batch)
        merged = job(spark, str(tmp_path / str(batch_id)), str(tmp_path / "out"))
    assert_matches_sql(merged, sql, awkward_dir)


def test_incremental_refresh_matches_full_refit_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    history = read_ratings(spark, awkward_dir)
    catalogue = read_catalogue(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "rating_feed")
    output = Output(spark, str(tmp_path))
    maintenance.refresh_model(
        history, catalogue, [feed.where("event_id > 400")], output
    )

    refreshed = maintenance.refresh_model_from_feed(spark, awkward_dir, output.path)
    RefreshableModel(output, catalogue).deliver(feed.where("event_id > 400"))

    events = feed.distinct().where("rating BETWEEN 0 AND 5").select(*RATING_COLUMNS)
    refitted = fit_effects(history.union(events), catalogue)
    assert_same_table(refreshed.drop("mu").toArrow(), refitted.effects().toArrow())
    assert refreshed.first().mu == pytest.approx(refitted.summary.mu)
    assert len(list(output.snapshots("model"))) == 3


def test_interrupted_republish_serves_previous_snapshot_and_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    append_rows(
        tmp_path, "ratings", [(1, 10, 5.0, 0), (2, 20, 4.0, 0), (3, 30, 1.0, 0)]
    )
    append_rows(tmp_path, "movies", [])
    append_rows(tmp_path, "rating_feed", [(1, 4, 30, 1.0, 0, 0)])
    append_rows(tmp_path, "movie_edits", [(1, 10, "remove", None, None, None)])
    output = Output(spark)
    create_marker = files.create_marker
    republish = partial(
        maintenance.republish_recommendations, spark, str(tmp_path), output.path
    )

    def read_recommendations():
        rows = output["recommendations"]["lists"].collect()
        return {(row.user_id, row.place): row.movie_id for row in rows}

    def fail_before_commit(session, path):
        if "recommendations/v00000002" in path:
            raise InterruptedError
        create_marker(session, path)

    monkeypatch.setattr(files, "create_marker", fail_before_commit)
    with pytest.raises(InterruptedError):
        republish()
    store = read_recommendations()
    assert store == {
        (1, 1): 20,
        (1, 2): 30,
        (2, 1): 10,
        (2, 2): 30,
        (3, 1): 10,
        (3, 2): 20,
    }

    changes = tuples(republish())
    store |= {(user, rank): new_movie for user, rank, _, new_movie, _ in changes}
    assert read_recommendations() == {
        key: movie for key, movie in store.items() if movie is not None
    }
    assert [change[-1] for change in changes] == [
        "update",
        "delete",
        "update",
        "delete",
        "insert",
    ]
    assert tuples(republish()) == changes
