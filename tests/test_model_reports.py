"""Tests for the jobs that score holdout pairs with ALS, alone or together with item kNN."""

from collections import Counter

import numpy as np
import pytest

from starcast.operators.als import AlsParams
from starcast.operators.blend import predict_blended
from starcast.plans import baselines_sql, factors, knn_sql
from tests.brute_force import root_mean_square, read_train_test_rows
from tests.support import assert_same_rows, ratings_frame, run_sql, collect_tuples


def get_cold_start_coverage(data_dir):
    return {
        row[0]: row[1]
        for row in collect_tuples(run_sql(baselines_sql.COLD_START_COVERAGE, data_dir))
    }


def test_prediction_equals_dot_product_of_returned_factors(spark, odd_dir):
    rows = factors.als_predict_holdout(spark, odd_dir).collect()
    assert len(rows) == get_cold_start_coverage(odd_dir)["warm"]
    assert [row.prediction for row in rows] == pytest.approx(
        [np.dot(*row[-2:]) for row in rows]
    )


def test_cold_start_pairs_fall_back_to_means(spark, odd_dir):
    scored_df = factors.als_predict_with_fallback(spark, odd_dir)
    assert (
        scored_df.filter("source = 'als'").count()
        == get_cold_start_coverage(odd_dir)["warm"]
    )
    fallback_df = scored_df.filter("source != 'als'").drop("rating")
    assert_same_rows(
        fallback_df, run_sql(baselines_sql.COLD_START_PREDICTIONS, odd_dir)
    )


@pytest.mark.parametrize(
    "job", [factors.als_error_report, factors.mllib_als_error_report]
)
def test_error_report_covers_all_pairs_with_rmse_below_item_mean_baseline(
    spark, medium_dir, job
):
    report = job(spark, medium_dir).collect()
    coverage = get_cold_start_coverage(medium_dir)
    baseline_rmses = {
        row[0]: row[3]
        for row in collect_tuples(run_sql(baselines_sql.BASELINE_ERRORS, medium_dir))
    }
    assert (
        sum(row.n_pairs for row in report)
        == report[0].n_total
        == sum(coverage.values())
    )
    assert sum(row.n_fallback for row in report) == report[0].n_total - coverage["warm"]
    assert report[0].rmse < baseline_rmses["item_mean"]


def test_models_are_compared_on_the_same_warm_pairs(spark, medium_dir):
    query = f"""SELECT count(*), sqrt(avg((item_mean - rating) ^ 2)), sqrt(avg((prediction - rating) ^ 2))
    FROM ({knn_sql.HOLDOUT_PREDICTIONS}) JOIN ({baselines_sql.COLD_START_STATUS}) USING (user_id, item_id)
    WHERE status = 'warm'"""
    row = factors.compare_als_knn(spark, medium_dir).first()
    assert row[:3] == pytest.approx(collect_tuples(run_sql(query, medium_dir))[0])
    assert row.als_rmse < row.mean_rmse


def test_blend_outperforms_als_and_knn(spark, medium_dir):
    rows = factors.blend_als_knn(spark, medium_dir).collect()
    warm_rows = [row for row in rows if row.source == "blend"]
    blend_rmse, *base_model_rmses = (
        root_mean_square([row[column] - row.rating for row in warm_rows])
        for column in ("prediction", "als_prediction", "knn_prediction")
    )
    assert sorted(Counter(row.source for row in rows).values()) == sorted(
        get_cold_start_coverage(medium_dir).values()
    )
    assert all(0 <= row.prediction <= 5 for row in rows)
    assert blend_rmse < min(base_model_rmses)


def test_blend_does_not_require_holdout_ratings(spark, odd_dir):
    train, test = read_train_test_rows(odd_dir)
    unlabeled_df = ratings_frame(spark, test).drop("rating")
    blended_df = predict_blended(
        ratings_frame(spark, train), unlabeled_df, als_params=AlsParams(iterations=1)
    )
    assert blended_df.filter("prediction BETWEEN 0 AND 5").count() == len(test)
