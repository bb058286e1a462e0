"""Compare each job that can be expressed in SQL against its reference query."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from starcast.plans import (
    baselines,
    inputs,
    knn,
    streams,
    streams_sql,
)
from starcast.sources.storage import materialize
from tests.support import large_scale_paths

STREAM_STATEMENTS = {
    streams.stream_current_ratings: streams_sql.CURRENT_RATINGS,
    streams.stream_fallback_means: streams_sql.FALLBACK_MEANS,
    streams.stream_daily_item_ratings: streams_sql.DAILY_ITEM_RATINGS,
    streams.stream_cold_start_exits: streams_sql.COLD_START_EXITS,
    streams.stream_knn_scoring: streams_sql.KNN_RESPONSES,
    streams.stream_error_monitor: streams_sql.DAILY_ERRORS,
    streams.stream_request_feedback: streams_sql.REQUEST_FEEDBACK,
}
FIXED_ROW_REPORTS = [
    inputs.audit_inputs,
    baselines.cold_start_coverage,
    baselines.baseline_error_report,
    knn.item_knn_error_report,
    knn.knn_parameter_sweep,
]


def assert_efficient_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@contextmanager
def checking_stored_plans():
    """Check the physical plan of every Parquet write, since materialization hides upstream operators."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        assert_efficient_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


def run_selected_jobs(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Run the jobs for the selected tests that use this fixture and return a result future for each job.

    Jobs run concurrently because Spark scheduling overhead dominates on such small inputs.
    """

    def run_job(job):
        assert_efficient_plan(result_df := job(spark, data_dir))
        return result_df.toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with checking_stored_plans(), ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in (test.callspec.params["job"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_dir):
    with large_scale_paths(spark):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def test_plan_check_detects_materialized_cross_join(spark):
    with checking_stored_plans(), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
