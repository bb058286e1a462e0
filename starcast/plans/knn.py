"""Prediction and error analysis jobs for the item-based k-nearest neighbors (kNN) model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starcast.operators.batch_scoring import score_in_batches
from starcast.operators.knn import ItemKnn
from starcast.operators.metrics import (
    error_by_segment,
    error_quantiles,
    error_report,
    rmse,
)
from starcast.operators.sketches import uniform_sample
from starcast.plans.common import resolve_output_folder, read_holdout, read_matrix
from starcast.plans.rating_jobs import SCORED_COLUMNS, predict_by_neighbors
from starcast.schema import USER_ITEM_KEY
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table

SWEEP_KS = (5, 10, 20, 40)
SWEEP_RHOS = (1.0, 1.5, 2.5)
ERROR_PERCENTILES = (50, 90, 95, 99)
RMSE_SAMPLE_SIZE = 20_000


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_by_neighbors(read_holdout(spark, data_dir))


def knn_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out pair's actual rating, kNN prediction and prediction source."""
    return _score_holdout(spark, data_dir).select(SCORED_COLUMNS)


def item_knn_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kNN model's held-out RMSE and five-bucket error histogram, including cold starts."""
    return error_report(_score_holdout(spark, data_dir)).select(
        "bucket", "label", "n_pairs", "rmse"
    )


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors (up to 20) used for each prediction, with their weights and the user's ratings."""
    holdout = read_holdout(spark, data_dir)
    return ItemKnn.fit(holdout.train, targets=holdout.test).neighbors(holdout.test)


def knn_outlier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range or undefined raw predictions with the item mean used as their fallback."""
    outliers = _score_holdout(spark, data_dir).filter(
        "source IN ('out_of_range', 'zero_weight')"
    )
    return outliers.selectExpr(
        *USER_ITEM_KEY, "source AS reason", "raw_prediction", "n_negative", "prediction"
    )


def knn_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out RMSE segmented by user activity and item popularity."""
    return error_by_segment(_score_holdout(spark, data_dir))


def knn_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out RMSE for several neighborhood sizes, with and without case amplification."""
    holdout = read_holdout(spark, data_dir)
    return ItemKnn.fit(holdout.train, targets=holdout.test).sweep(
        holdout.test, SWEEP_KS, SWEEP_RHOS
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of the absolute held-out error, for more detail than the histogram."""
    return error_quantiles(_score_holdout(spark, data_dir), ERROR_PERCENTILES)


def approx_knn_rmse(
    spark: SparkSession, data_dir: str, sample_size: int = RMSE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate RMSE quickly by scoring a random sample of the held-out pairs against the full training set."""
    holdout = read_holdout(spark, data_dir)
    n_pairs = holdout.test.count()
    sample = materialize(
        uniform_sample(holdout.test, n_pairs, USER_ITEM_KEY, sample_size)
    )
    model = ItemKnn.fit(holdout.train, targets=sample).narrowed_to(sample)
    return model.predict(sample).agg(
        lit(n_pairs).cast("long").alias("n_pairs"),
        count("*").alias("n_sampled"),
        rmse().alias("rmse"),
    )


def knn_score_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a prediction for every requested pair. Rerunning with the same ``output`` skips completed batches."""
    requests = read_table(spark, data_dir, "score_requests")
    return score_in_batches(
        read_matrix(spark, data_dir),
        requests,
        resolve_output_folder(spark, output, "scores"),
    )
