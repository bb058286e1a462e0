"""Tests that run jobs on tiny tables and compare the output with hand-computed results."""

from datetime import date, datetime

import pytest

from starcast.plans import baselines, inputs, knn, streams
from tests.brute_force import root_mean_square
from tests.support import SMALL_TEST, SMALL_TRAIN, collect_tuples, write_tables

JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)

# The similarities of item 10 to items 20 and 30 in SMALL_TRAIN.
ALIKE, OPPOSED = 4 / 40**0.5, -8 / 80**0.5


def assert_rows(actual_df, expected: list[tuple]) -> None:
    assert sorted(collect_tuples(actual_df)) == [pytest.approx(row) for row in expected]


def neighbor_error(rho: float) -> float:
    """Return the kNN error on item 10 for user 4, who rated it 4.5 and rated items 20 and 30 as 5 and 2."""
    positive_weight = ALIKE**rho
    negative_weight = (-OPPOSED) ** rho
    return (5 * positive_weight - 2 * negative_weight) / (
        positive_weight + negative_weight
    ) - 4.5


@pytest.fixture
def holdout_dir(tmp_path) -> str:
    return write_tables(
        tmp_path, ratings=SMALL_TRAIN + SMALL_TEST, test_pairs=SMALL_TEST
    )


@pytest.fixture
def feed_dir(tmp_path) -> str:
    ratings = [(1, 10, 2.0), (1, 10, 4.0), (2, 10, 1.0), (3, 20, 9.0)]
    events = [
        (5, 1, 10, 5.0, JANUARY),
        (4, 3, 10, 2.0, JANUARY),
        (3, 3, 20, 1.0, FEBRUARY),
        (2, 3, 10, 3.0, FEBRUARY),
    ]
    unusable_events = [(1, 4, 30, None, JANUARY), (0, 3, 20, 6.0, JANUARY)]
    return write_tables(
        tmp_path, ratings=ratings, rating_events=events + events[:2] + unusable_events
    )


def test_input_audit_counts_data_quality_issues(spark, tmp_path):
    ratings = [
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 2, 3.0),
        (1, 2, 5.0),
        (2, 1, None),
        (2, 2, float("nan")),
        (2, 2, 9.0),
    ]
    data_dir = write_tables(
        tmp_path, ratings=ratings, test_pairs=[(1, 1), (1, 1), (2, 1), (3, 3)]
    )
    assert dict(collect_tuples(inputs.audit_inputs(spark, data_dir))) == {
        "rating_rows": 7,
        "null_ratings": 1,
        "off_scale_ratings": 2,
        "repeated_pairs": 3,
        "conflicting_pairs": 1,
        "test_rows": 4,
        "repeated_test_pairs": 1,
        "unrated_test_pairs": 2,
    }


def test_cold_start_backtest(spark, tmp_path):
    jan_ratings = [(1, 10, 4.0, JANUARY), (2, 10, 2.0, JANUARY)]
    feb_ratings = [
        (1, 10, 1.0, FEBRUARY),
        (3, 10, 5.0, FEBRUARY),
        (1, 20, 3.0, FEBRUARY),
        (4, 30, 0.5, FEBRUARY),
    ]
    assert_rows(
        baselines.cold_start_backtest(
            spark, write_tables(tmp_path, ratings=jan_ratings + feb_ratings)
        ),
        [
            (date(2024, 1, 1), 2, 2, 2, root_mean_square([1.5, 0.5])),
            (date(2024, 2, 1), 3, 2, 2, 3**0.5),
        ],
    )


def test_user_and_item_biases_converge_to_one_sixth_of_residual(spark, tmp_path):
    test = [(1, 20, 0.0), (1, 99, 0.0), (9, 20, 0.0)]
    data_dir = write_tables(
        tmp_path, ratings=[(1, 10, 5.0), (2, 20, 1.0), *test], test_pairs=test
    )
    expected = [(1, 20, 0, 3), (1, 99, 0, 3 + 2 / 7), (9, 20, 0, 3 - 2 / 7)]
    assert_rows(baselines.bias_baseline(spark, data_dir), expected)


def test_knn_parameter_sweep(spark, holdout_dir):
    errors = {
        rho: [1 / 3, neighbor_error(rho), 1, 0, 0.5, 3, 2.5] for rho in (1.0, 1.5, 2.5)
    }
    expected = [
        (k, rho, 7, root_mean_square(errors[rho]))
        for k in (5, 10, 20, 40)
        for rho in errors
    ]
    assert_rows(knn.knn_parameter_sweep(spark, holdout_dir), expected)


def test_knn_error_by_segment(spark, holdout_dir):
    warm_rmse = root_mean_square([neighbor_error(2.5), 1, 0, 0.5])
    expected = [(0, 0, 1, 2.5), (0, 1, 1, 3), (1, 0, 1, 1 / 3), (1, 1, 4, warm_rmse)]
    assert_rows(knn.knn_error_by_segment(spark, holdout_dir), expected)


def test_daily_item_ratings(spark, feed_dir):
    expected = [
        (JANUARY.date(), 10, 2, 3.5, 2.5),
        (FEBRUARY.date(), 10, 1, 3, 2.5),
        (FEBRUARY.date(), 20, 1, 1, None),
    ]
    assert_rows(streams.stream_daily_item_ratings(spark, feed_dir), expected)


def test_cold_start_exits(spark, feed_dir):
    rows = sorted(collect_tuples(streams.stream_cold_start_exits(spark, feed_dir)))
    assert rows == [("item", 20, 3, FEBRUARY, 1), ("user", 3, 4, JANUARY, 3)]
