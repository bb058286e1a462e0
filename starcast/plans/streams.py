"""Incremental jobs that read the ``rating_events`` and ``score_requests`` tables as streams.

Each job processes all available files and returns its output table. Rerunning with the same ``output``
processes only new files. To run a job continuously, call ``start`` on its class instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import als
from starcast.operators.coldstart import MeanModel
from starcast.operators.factors import FactorModel
from starcast.operators.feedback import build_timeline
from starcast.operators.knn import ItemKnn
from starcast.plans.common import resolve_output_folder, read_matrix
from starcast.session import run_concurrently
from starcast.sources.storage import Folder, scratch_scope
from starcast.sources.tables import BYTES_PER_BATCH, read_table, stream_table
from starcast.streaming.factors import OnlineFactors
from starcast.streaming.feedback import RequestFeedback
from starcast.streaming.ratings import (
    ColdStartExits,
    CurrentRatings,
    DailyItemRatings,
    FallbackMeans,
)
from starcast.streaming.scoring import AlsScoring, ErrorMonitor, KnnScoring


def _load_or_fit_knn(data_dir: str, output: Folder) -> ItemKnn:
    """Load the item kNN model, fitting and saving it on the first run so that restarts use the same model."""
    if not ItemKnn.is_saved(output / "model"):
        with scratch_scope(output.spark):
            ItemKnn.fit(read_matrix(output.spark, data_dir), on_demand=True).save(
                output / "model"
            )
    return ItemKnn.load(output / "model")


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current rating for each user-item pair, handling late, duplicate and delete events."""
    job = CurrentRatings(resolve_output_folder(spark, output, "current-ratings"))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_fallback_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the user and item means for cold-start fallbacks as ratings are inserted, updated and deleted."""
    job = FallbackMeans(
        resolve_output_folder(spark, output, "fallback-means"),
        read_table(spark, data_dir, "ratings"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_daily_item_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each item's daily rating count and mean alongside its stored mean, to detect rating drift."""
    job = DailyItemRatings(
        resolve_output_folder(spark, output, "daily-ratings"),
        read_table(spark, data_dir, "ratings"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_cold_start_exits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag users and items with no stored ratings when their first rating arrives, so a model can include them."""
    job = ColdStartExits(
        resolve_output_folder(spark, output, "cold-start-exits"),
        read_table(spark, data_dir, "ratings"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_knn_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score prediction requests with the item kNN model and its cold-start fallbacks."""
    folder = resolve_output_folder(spark, output, "knn-answers")
    job = KnnScoring(folder, _load_or_fit_knn(data_dir, folder))
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def stream_als_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score prediction requests with an ALS model and mean fallbacks, both fitted and saved on the first run."""
    folder = resolve_output_folder(spark, output, "als-answers")
    model_dir = folder / "model"
    if not (FactorModel.is_saved(model_dir) and MeanModel.is_saved(model_dir)):
        with scratch_scope(spark):
            ratings = read_matrix(spark, data_dir)
            run_concurrently(
                spark,
                lambda: als.fit(ratings, folder=model_dir),
                lambda: MeanModel.fit(ratings).save(model_dir),
            )
    job = AlsScoring(folder, FactorModel.load(model_dir), MeanModel.load(model_dir))
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the item kNN model for drift by tracking its daily RMSE on ratings that arrive after training."""
    folder = resolve_output_folder(spark, output, "error-monitor")
    job = ErrorMonitor(folder, _load_or_fit_knn(data_dir, folder))
    return job.catch_up(stream_table(spark, data_dir, "rating_events"))


def stream_request_feedback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each request to the rating its user gave within a week, as ground truth for online predictions."""
    requests, events = (
        stream_table(spark, data_dir, name)
        for name in ("score_requests", "rating_events")
    )
    return RequestFeedback(resolve_output_folder(spark, output, "feedback")).catch_up(
        build_timeline(requests, events)
    )


def stream_online_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update a factor model incrementally by recomputing the user and item vectors affected by new events.

    The model updates once per micro-batch, so the vectors depend on ``bytes_per_batch``. No events are skipped.
    """
    job = OnlineFactors(
        resolve_output_folder(spark, output, "online-factors"),
        read_table(spark, data_dir, "ratings"),
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_events", bytes_per_batch))
