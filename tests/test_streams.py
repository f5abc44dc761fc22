"""Test that stream output is unaffected by batching, arrival order, failures and restarts."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.operators.asof import with_next_event
from halfstar.session import STREAM_BATCH_BYTES, create_literal_df, settings
from halfstar.sources import files
from halfstar.sources.tables import read_catalogue
from halfstar.streaming import feed, line_stream, online, outcomes, results_sql, scoring
from tests.awkward import make_edge_case_tables
from tests.support import (
    LARGE_SCALE_CONF,
    append_rows,
    assert_matches_sql,
    largest_partition_share,
    sample_dir,
    tuples,
)

EXPECTED_SQL_BY_STREAM = {
    feed.stream_latest_ratings: results_sql.LATEST_RATINGS_SQL,
    feed.stream_movie_effects: results_sql.MOVIE_EFFECTS_SQL,
    feed.stream_weekly_most_rated: results_sql.WEEKLY_MOST_RATED_SQL,
    line_stream.stream_ingest_lines: results_sql.INGESTED_LINES_SQL,
    outcomes.stream_request_outcomes: results_sql.REQUEST_OUTCOMES_SQL,
    scoring.stream_daily_error: results_sql.DAILY_ERROR_SQL,
    scoring.stream_score_requests: results_sql.SERVED_ANSWERS_SQL,
}
STREAM_SOURCE_TABLES = ("rating_feed", "score_requests", "rating_lines")


@pytest.fixture
def inbox(tmp_path):
    """Create an input directory with ratings and movies but no streaming source tables yet."""
    for table in ("ratings", "movies"):
        append_rows(tmp_path / "in", table, make_edge_case_tables()[table])
    return str(tmp_path / "in")


def deliver(input_dir, chunk_index, of):
    for table in STREAM_SOURCE_TABLES:
        rows = make_edge_case_tables()[table]
        random.Random(1).shuffle(rows)
        append_rows(input_dir, table, rows[chunk_index::of])


def delete_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_stream_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL_BY_STREAM[job], data_dir)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM)
def test_stream_handles_batch_replay_and_late_data(spark, inbox, tmp_path, job):
    output_dir = tmp_path / "out"
    deliver(inbox, 0, of=2)
    job(spark, inbox, str(output_dir))
    delete_last_commit(output_dir)
    deliver(inbox, 1, of=2)
    assert_matches_sql(
        job(spark, inbox, str(output_dir)), EXPECTED_SQL_BY_STREAM[job], inbox
    )


def test_batch_is_reprocessed_after_publish_failure(
    spark, inbox, tmp_path, monkeypatch
):
    create_marker = files.create_marker
    output_dir = str(tmp_path / "out")

    def fail_in_second_batch(session, path):
        if "batch-1" in path:
            raise OSError("storage went away")
        create_marker(session, path)

    for chunk_index in range(3):
        deliver(inbox, chunk_index, of=3)
    with settings(spark, {STREAM_BATCH_BYTES.key: 1}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "create_marker", fail_in_second_batch)
            scoring.stream_score_requests(spark, inbox, output_dir)
        responses_df = scoring.stream_score_requests(spark, inbox, output_dir)
    assert_matches_sql(responses_df, results_sql.SERVED_ANSWERS_SQL, inbox)
    assert not spark.streams.active


def group_by_period(events):
    def get_period(event):
        return (event[-1] - datetime(1970, 1, 1)).days // online.PERIOD_DAYS

    return [
        list(group) for _, group in groupby(sorted(events, key=get_period), get_period)
    ]


def test_online_model_updates_per_period_regardless_of_batching_and_restarts(
    spark, inbox, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    create_marker = files.create_marker
    events = [
        (*e[:5], datetime(2025, 1 + e[0] % 2, 1))
        for e in make_edge_case_tables()["rating_feed"]
    ]
    batches = group_by_period(events[:200]) + group_by_period(events[200:])

    def fail_to_store_corrections(session, path):
        if "corrections" in path:
            raise OSError("storage went away")
        create_marker(session, path)

    append_rows(inbox, "rating_feed", events[:100])
    append_rows(inbox, "rating_feed", events[100:200])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_marker", fail_to_store_corrections)
        with settings(spark, {STREAM_BATCH_BYTES.key: 1}):
            online.stream_online_model(spark, inbox, str(output_dir))
    delete_last_commit(output_dir)
    append_rows(inbox, "rating_feed", events[200:])
    result_df = online.stream_online_model(spark, inbox, str(output_dir))

    model = scoring.fit_serving_model(spark, inbox)
    _, _, mu, min_rating, max_rating = model.summary
    years = dict(
        read_catalogue(spark, inbox).select("movie_id", "movie_year").collect()
    )
    counts = defaultdict(int)
    effects = defaultdict(float)
    expected = {}
    for dimension, group_id, n, effect in model.effects().collect():
        counts[dimension, group_id], effects[dimension, group_id] = n, effect
    for batch in batches:
        new_events = {
            event_id: (
                [("movie", movie), ("user", user), ("year", years.get(movie))],
                rating,
            )
            for event_id, user, movie, rating, *_ in batch
            if event_id not in expected and rating is not None and 0 <= rating <= 5
        }
        for event_id, (groups, _) in new_events.items():
            score = mu + sum(effects[group] for group in groups)
            expected[event_id] = (
                max_rating if score > 5 else min_rating if score < 0 else score
            )
        for dim_index in range(3):
            residuals = defaultdict(list)
            for groups, rating in new_events.values():
                residuals[groups[dim_index]].append(
                    rating - mu - sum(effects[g] for g in groups)
                )
            for group, group_residuals in residuals.items():
                counts[group] += len(group_residuals)
                effects[group] += sum(group_residuals) / (counts[group] + model.penalty)

    predictions = result_df.select("event_id", "prediction").collect()
    assert len(predictions) == len(expected)
    assert dict(predictions) == pytest.approx(expected)


def test_online_model_has_lower_mse_than_fixed_model_in_a_single_run(spark):
    pdf = online.stream_online_model(spark, sample_dir("sf0.01")).toPandas()
    online_errors, fixed_errors = (
        pdf[name] - pdf.rating for name in ("prediction", "fixed_prediction")
    )
    assert (online_errors**2).mean() < (fixed_errors**2).mean()


def test_outcomes_batch_reads_only_affected_day_partitions(spark, tmp_path):
    def make_request(day):
        return day, 1, 1, datetime(2025, 1, day, 23)

    def make_event(day):
        return day, 1, 1, 4.0, None, datetime(2025, 1, day, 1)

    append_rows(tmp_path, "score_requests", map(make_request, (1, 10, 20)))
    append_rows(tmp_path, "rating_feed", [])
    outcomes.stream_request_outcomes(spark, str(tmp_path), str(tmp_path / "out"))
    # Corrupt the middle day's partition, which the next batch should not read.
    for file in sorted(tmp_path.glob("out/traffic/day=*"))[1].glob("*.parquet"):
        file.write_bytes(b"not Parquet")

    append_rows(tmp_path, "rating_feed", map(make_event, (2, 21)))
    result_df = outcomes.stream_request_outcomes(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert tuples(result_df.select("request_id", "event_id")) == [(1, 2), (20, 21)]


def test_stream_uses_rocksdb_state_store_without_leaking_conf(
    spark, awkward_dir, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    feed.stream_movie_effects(spark, awkward_dir, str(tmp_path))
    assert "RocksDB" in next(tmp_path.glob("checkpoints/*/offsets/0")).read_text()
    assert "RocksDB" not in spark.conf.get(provider_key)


def test_asof_join_finds_next_event_within_and_across_minutes(spark):
    rng = random.Random(6)
    start = datetime(1969, 12, 31, 23, 55)

    def make_timestamped_rows(count):
        times = (
            start + timedelta(seconds=15 * rng.randrange(40)) for _ in range(count)
        )
        return [(rng.randrange(4), time, row_id) for row_id, time in enumerate(times)]

    requests = make_timestamped_rows(200)
    events = make_timestamped_rows(30)
    joined_df = with_next_event(
        create_literal_df(spark, requests, "key INT, asked TIMESTAMP_NTZ, ask_no INT"),
        "asked",
        create_literal_df(spark, events, "key INT, logged TIMESTAMP_NTZ, event_no INT"),
        "logged",
        ["key"],
    )
    assert sorted(joined_df.select("ask_no", "event.event_no").collect()) == [
        (
            request_id,
            min((e for e in events if e[0] == key and e[1] >= time), default=[None])[
                -1
            ],
        )
        for key, time, request_id in requests
    ]


def test_asof_join_spreads_skewed_key_and_timestamp_across_partitions(spark):
    now = datetime(2025, 3, 9, 2, 30)
    tick = timedelta(microseconds=1)
    requests = [(1, now, request_id) for request_id in range(2_000)]
    requests += [(1, datetime.min, -1), (1, datetime.max, -2), (2, now, -3)]
    events = [
        (1, now - tick, 7),
        (1, now + tick, 9),
        (1, now + tick, 8),
        (0, now, 6),
        (3, now, 5),
    ]
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = with_next_event(
            create_literal_df(
                spark, requests, "key INT, asked TIMESTAMP_NTZ, ask_no INT"
            ),
            "asked",
            create_literal_df(
                spark, events, "key INT, logged TIMESTAMP_NTZ, event_no INT"
            ),
            "logged",
            ["key"],
        )
        actual = tuples(joined_df.select("ask_no", "event.event_no"))
        assert actual == [
            (-3, None),
            (-2, None),
            (-1, 7),
            *((i, 8) for i in range(2_000)),
        ]
        assert largest_partition_share(joined_df) < 0.25
