"""Cold-start fallback jobs and baseline predictors for benchmarking models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.bias import BiasModel
from starcast.operators.coldstart import (
    IS_COLD,
    MeanModel,
    backtest,
    baseline_errors,
    coverage,
    leaky_fallback,
    mean_prediction,
)
from starcast.plans.common import resolve_output_folder, read_holdout
from starcast.schema import USER_ITEM_KEY, RATING_COLUMNS
from starcast.sources.export import read_predictions, write_predictions
from starcast.sources.tables import read_table


def _prepare_mean_model_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[MeanModel, DataFrame]:
    holdout = read_holdout(spark, data_dir)
    return MeanModel.fit(holdout.train), holdout.test


def cold_start_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out pair's cold-start status and the mean training ratings of its user and item."""
    mean_model, test = _prepare_mean_model_and_test(spark, data_dir)
    return mean_model.classify(test).select(
        *USER_ITEM_KEY, "status", "user_mean", "item_mean"
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, before fitting, how much of the test set a model can score and how much needs each mean fallback."""
    return coverage(*_prepare_mean_model_and_test(spark, data_dir))


def cold_start_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute held-out cold-start pairs with the item mean, falling back to the user mean and then 2.5."""
    mean_model, test = _prepare_mean_model_and_test(spark, data_dir)
    return (
        mean_model.predict(test)
        .filter(IS_COLD)
        .select(*USER_ITEM_KEY, "prediction", "source")
    )


def als_fallback_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy cold-start fallback, which leaks held-out ratings, with the documented mean fallback."""
    cold = leaky_fallback(*_prepare_mean_model_and_test(spark, data_dir))
    return cold.select(
        *RATING_COLUMNS,
        cold.prediction.alias("coded_prediction"),
        mean_prediction().alias("documented_prediction"),
    )


def cold_start_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the mean fallback by month, reporting cold-start counts and RMSE."""
    return backtest(read_table(spark, data_dir, "ratings"))


def baseline_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out error for the constant, global mean, item mean and user mean baselines."""
    return baseline_errors(*_prepare_mean_model_and_test(spark, data_dir))


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every held-out pair, including cold starts, as the global mean plus user and item biases."""
    holdout = read_holdout(spark, data_dir)
    return BiasModel.fit(holdout.train).predict(holdout.test)


def export_sorted_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the mean model's held-out predictions as sorted CSV and read them back with row numbers."""
    mean_model, test = _prepare_mean_model_and_test(spark, data_dir)
    folder = resolve_output_folder(spark, output, "export")
    write_predictions(mean_model.predict(test), folder, single_file)
    return read_predictions(folder)
