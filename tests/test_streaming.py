"""Tests for streaming jobs under out-of-order delivery, restarts and failures."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from starcast.operators.factors import FactorModel
from starcast.operators.feedback import match_first_feedback, build_timeline
from starcast.plans import inputs_sql, streams
from starcast.session import session_setting
from starcast.sources.storage import Folder
from starcast.sources.tables import stream_table
from starcast.sources.versioned import AppendTable
from starcast.streaming.ingest import RatingFileIngest, stream_landing_files
from starcast.streaming.ratings import CurrentRatings
from tests.brute_force import solve_side, vectors_by_id
from tests.support import (
    append_rows,
    arrow_table,
    assert_same_rows,
    edge_case_rows,
    run_sql,
    collect_tuples,
    corrupt_files,
    write_tables,
)
from tests.test_against_sql import STREAM_STATEMENTS

FEEDS = ("rating_events", "score_requests")


def fail_after_next_write(patch):
    """Inject a failure after the next table write, before Spark commits the micro-batch."""
    original_write = AppendTable.write

    def write_and_fail(table, version, rows):
        original_write(table, version, rows)
        raise RuntimeError("stopped by the test")

    patch.setattr(AppendTable, "write", write_and_fail)


def run_with_restart_and_failure(spark, job, tmp_path):
    """Run a job on the edge-case feeds in two halves, with a restart between them and a failure in the second."""
    rows = edge_case_rows()
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(
        tmp_path, ratings=rows["ratings"], **{name: rows[name][0::2] for name in FEEDS}
    )
    job(spark, data_dir, output_dir)
    for name in FEEDS:
        append_rows(tmp_path, name, rows[name][1::2])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_next_write(patch)
        job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize("job", STREAM_STATEMENTS)
def test_batching_and_restarts_do_not_change_result(spark, tmp_path, as_if_large, job):
    assert_same_rows(
        run_with_restart_and_failure(spark, job, tmp_path),
        run_sql(STREAM_STATEMENTS[job], str(tmp_path)),
    )


def test_running_job_processes_new_files_and_preserves_tombstone(
    spark, tmp_path, folder
):
    noon = datetime(2025, 1, 1, 12)
    data_dir = write_tables(
        tmp_path, rating_events=[(2, 1, 10, None, noon), (3, 2, 10, 4.0, noon)]
    )
    job = CurrentRatings(folder)
    query = job.start(
        stream_table(spark, data_dir, "rating_events"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_rows(
            tmp_path / "staging",
            "rating_events",
            [(1, 1, 10, 5.0, noon), (4, 2, 10, 1.0, noon)],
        )
        staged_file = tmp_path / "staging/rating_events.parquet/part-0.parquet"
        (tmp_path / "rating_events.parquet/late.parquet").hardlink_to(staged_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result()) == [(2, 10, 1.0, 4, noon)]


def test_als_scoring_scores_each_request_once_with_saved_model(
    spark, tmp_path, odd_dir
):
    predictions = run_with_restart_and_failure(
        spark, streams.stream_als_scoring, tmp_path
    ).collect()
    model = FactorModel.load(Folder(spark, str(tmp_path / "output/model")))
    users = vectors_by_id(model.users)
    items = vectors_by_id(model.items)
    ratings = collect_tuples(run_sql(inputs_sql.DEDUPED_RATINGS, odd_dir))
    assert sorted(row[:3] for row in predictions) == [
        row[:3] for row in edge_case_rows()["score_requests"]
    ]
    assert {row.source for row in predictions} == {
        "als",
        "item_mean",
        "user_mean",
        "default",
    }
    for _, user, item, prediction, source in predictions:
        if user in users and item in items:
            expected = users[user] @ items[item], "als"
        elif item in items:
            expected = (
                np.mean([row[2] for row in ratings if row[1] == item]),
                "item_mean",
            )
        elif user in users:
            expected = (
                np.mean([row[2] for row in ratings if row[0] == user]),
                "user_mean",
            )
        else:
            expected = 2.5, "default"
        assert (prediction, source) == pytest.approx(expected)


def test_online_item_vectors_match_exact_solution_for_current_ratings_and_users(
    spark, tmp_path, odd_dir
):
    vectors = run_with_restart_and_failure(
        spark, streams.stream_online_factors, tmp_path
    )
    users, items = (
        vectors_by_id(vectors.filter(vectors.side == side)) for side in ("user", "item")
    )
    ratings = [
        row[:3] for row in collect_tuples(run_sql(inputs_sql.MERGED_RATINGS, odd_dir))
    ]
    expected = solve_side(
        [(item, user, rating) for user, item, rating in ratings], users
    )
    assert users.keys() == {user for user, _, _ in ratings}
    assert items.keys() == expected.keys()
    assert max(np.abs(items[item] - expected[item]).max() for item in items) < 1e-8
    assert users[910] @ items[960] == pytest.approx(
        4.0, abs=0.2
    ), "a new user's rating of a new item is learned"


def test_one_week_feedback_window_includes_both_bounds(spark):
    requested_at = datetime(2025, 3, 5)
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    delays = [
        -epsilon,
        timedelta(0),
        timedelta(seconds=2) - epsilon,
        week,
        week + epsilon,
    ]
    requests = arrow_table(
        "score_requests", [(user, user, 10, requested_at) for user in range(5)]
    )
    events = arrow_table(
        "rating_events",
        [
            (user, user, 10, 3.0, requested_at + delay)
            for user, delay in enumerate(delays)
        ],
    )
    matches = match_first_feedback(
        build_timeline(spark.createDataFrame(requests), spark.createDataFrame(events))
    )
    assert dict(collect_tuples(matches.select("request_id", "delay_seconds"))) == {
        1: 0,
        2: 1,
        3: 604_800,
    }


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_delays_ignore_daylight_saving_time(spark, tmp_path, zone):
    time_pairs = [
        ("09 01:30", "09 02:30"),
        ("09 02:30", "09 03:10"),
        ("02 02:45", "09 02:30"),
    ]
    request_times, rating_times = (
        [datetime.fromisoformat(f"2025-03-{time}") for time in times]
        for times in zip(*time_pairs)
    )
    requests = [
        (user, user, 10, timestamp) for user, timestamp in enumerate(request_times)
    ]
    events = [
        (user, user, 10, 3.0, timestamp) for user, timestamp in enumerate(rating_times)
    ]
    data_dir = write_tables(tmp_path, score_requests=requests, rating_events=events)
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        matches = streams.stream_request_feedback(spark, data_dir)
        assert dict(collect_tuples(matches.select("request_id", "delay_seconds"))) == {
            0: 3_600,
            1: 2_400,
            2: 603_900,
        }


def test_feedback_skips_files_older_than_join_window(spark, tmp_path, folder):
    january = datetime(2025, 1, 1)
    june = datetime(2025, 6, 1)
    data_dir = write_tables(
        tmp_path,
        score_requests=[(1, 1, 10, january)],
        rating_events=[(1, 1, 10, 2.0, january)],
    )
    streams.stream_request_feedback(spark, data_dir, folder.path)
    assert corrupt_files(Path(folder.path).glob("arrivals/**/*.parquet"))
    append_rows(tmp_path, "score_requests", [(2, 1, 10, june)])
    append_rows(tmp_path, "rating_events", [(2, 1, 10, 4.0, june)])
    matches = streams.stream_request_feedback(spark, data_dir, folder.path)
    assert dict(collect_tuples(matches.select("request_id", "rating"))) == {
        1: 2.0,
        2: 4.0,
    }


def test_ingest_loads_each_file_once_with_its_own_header(
    spark, tmp_path, folder, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4_000)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_ingest():
        return RatingFileIngest(folder).catch_up(
            stream_landing_files(spark, str(landing_dir))
        )

    # The malformed lines are synthetic test data.
    (landing_dir / "a.csv").write_text(
        f"u,i,r\n1,10,4.0,{'long note ' * 999}\n\n1,11,x\nu,i,r\n1,12,2.0\n"
    )
    run_ingest()
    (landing_dir / "b.csv").write_text("5,5,5\nu,i,r\n5,5,5\n2,10,99\n")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch)
        run_ingest()
    file_stats = run_ingest()

    job = RatingFileIngest(folder)
    assert [row[1:] for row in sorted(collect_tuples(file_stats))] == [
        (6, 3, 2, 1, 3.0),
        (4, 2, 1, 1, 99.0),
    ]
    assert sorted(collect_tuples(job.ratings.read().drop("file_uri"))) == [
        (1, 10, 4.0),
        (1, 12, 2.0),
        (2, 10, 99.0),
    ]
    assert sorted(collect_tuples(job.quarantine.read())) == [
        ("a.csv", 4, "1,11,x", "bad_rating"),
        ("b.csv", 2, "u,i,r", "bad_user_id"),
    ]
