"""ALS training, evaluation and inference jobs. Defaults are rank 10, 10 iterations and regularization 0.06."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starcast.operators import als
from starcast.operators.blend import predict_blended, predict_knn_and_als
from starcast.operators.coldstart import IS_WARM
from starcast.operators.factors import FactorModel, union_sides
from starcast.operators.feed import apply_feed, get_current_ratings
from starcast.operators.metrics import error_report, ranking_quality, rmse
from starcast.operators.tuning import cross_validate, grid_search
from starcast.plans.common import (
    LIST_LENGTH,
    get_liked_pairs,
    resolve_output_folder,
    read_holdout,
    read_matrix,
)
from starcast.plans.rating_jobs import predict_by_factors
from starcast.schema import RATING_COLUMNS
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table

SEARCH_RANKS = (5, 10, 20)
SEARCH_REGULARIZATIONS = (0.02, 0.06, 0.2)


def als_fit_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ALS on the training set, save the model and return the saved user and item factors."""
    folder = resolve_output_folder(spark, output, "factors") / "model"
    als.fit(read_holdout(spark, data_dir).train, folder=folder)
    return FactorModel.load(folder).vectors()


def als_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score warm held-out pairs with ALS only, returning each prediction with its user and item factors."""
    holdout = read_holdout(spark, data_dir)
    scored = als.fit(holdout.train).score(holdout.test).filter("prediction IS NOT NULL")
    return scored.select(*RATING_COLUMNS, "prediction", "user_factors", "item_factors")


def als_predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out pair's actual rating and ALS prediction, falling back to a mean for cold starts."""
    return predict_by_factors(read_holdout(spark, data_dir))


def als_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ALS model's held-out RMSE and five-bucket error histogram, including cold starts."""
    return error_report(als_predict_with_fallback(spark, data_dir))


def mllib_als_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ALS error report with ``pyspark.ml`` as an independent check on this library's solver."""
    return error_report(
        predict_by_factors(read_holdout(spark, data_dir), solver="mllib")
    )


def als_repeatable_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ALS with deterministic initialization and predict the warm held-out pairs.

    Rerunning with the same ``output`` resumes training.
    """
    holdout = read_holdout(spark, data_dir)
    model = als.fit_resumable(
        holdout.train, resolve_output_folder(spark, output, "factors") / "iterations"
    )
    return (
        model.score(holdout.test)
        .filter("prediction IS NOT NULL")
        .select(*RATING_COLUMNS, "prediction")
    )


def als_fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train until the loss improves by 1% or less, for up to 20 iterations, and report per-iteration errors."""
    holdout = read_holdout(spark, data_dir)
    _, history = als.fit_until_converged(holdout.train, holdout.test)
    return history


def als_parameter_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid search over rank and regularization, save the best model and report training and held-out RMSE."""
    holdout = read_holdout(spark, data_dir)
    best_model, report = grid_search(
        holdout.train, holdout.test, SEARCH_RANKS, SEARCH_REGULARIZATIONS
    )
    best_model.save(resolve_output_folder(spark, output, "factors") / "model")
    return report


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to check that accuracy does not depend on a single train/test split."""
    return cross_validate(read_matrix(spark, data_dir))


def als_recommend_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on all ratings, save the model and write each user's top 10 unrated items."""
    ratings = read_matrix(spark, data_dir)
    folder = resolve_output_folder(spark, output, "factors")
    model = als.fit(ratings, folder=folder / "model")
    return folder.write("recommendations", model.recommend(ratings, LIST_LENGTH))


def als_item_audiences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on all ratings, save the model and return each item's top 10 users among those who have not rated it."""
    ratings = read_matrix(spark, data_dir)
    model = als.fit(
        ratings, folder=resolve_output_folder(spark, output, "factors") / "model"
    )
    return model.audiences(ratings, LIST_LENGTH)


def als_similar_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on all ratings, save the model and return each item's 10 nearest neighbors in latent factor space.

    Neighbors do not need to have any raters in common.
    """
    model = als.fit(
        read_matrix(spark, data_dir),
        folder=resolve_output_folder(spark, output, "factors") / "model",
    )
    return model.similar_items(LIST_LENGTH)


def als_ranking_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute recall@10 and NDCG@10 per training user, treating their liked held-out items as relevant."""
    holdout = read_holdout(spark, data_dir)
    model = als.fit(
        holdout.train, folder=resolve_output_folder(spark, output, "factors") / "model"
    )
    liked_pairs = get_liked_pairs(holdout)
    return ranking_quality(
        model.recommend(holdout.train, LIST_LENGTH, users=liked_pairs),
        liked_pairs,
        LIST_LENGTH,
    )


def als_fold_in_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fold new users from the change feed into a saved model without retraining it.

    Returns the unchanged item factors and the new users' factors.
    """
    folder = resolve_output_folder(spark, output, "factors") / "model"
    model = als.fit(read_matrix(spark, data_dir), folder=folder)
    new_users = materialize(
        als.fold_in(
            model, get_current_ratings(read_table(spark, data_dir, "rating_events"))
        )
    )
    return union_sides(new_users, FactorModel.add_users(folder, new_users).items)


def als_warm_retrain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed, warm-start a saved model for three more iterations and return old and new factors."""
    ratings = read_matrix(spark, data_dir)
    folder = resolve_output_folder(spark, output, "factors")
    old = als.fit(ratings, folder=folder / "model")
    updated_ratings = materialize(
        apply_feed(ratings, read_table(spark, data_dir, "rating_events"))
    )
    new = als.retrain(old, updated_ratings, folder=folder / "updated_model")
    joined = new.vectors().join(
        old.vectors().selectExpr("side", "id", "factors AS old_factors"),
        ["side", "id"],
        "left",
    )
    return joined.selectExpr(
        "side",
        "id",
        "n_ratings",
        "old_factors IS NULL AS is_new",
        "old_factors",
        "factors",
    )


def compare_als_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of item means, item-based kNN and ALS on the same warm held-out pairs."""
    holdout = read_holdout(spark, data_dir)
    warm_predictions = predict_knn_and_als(holdout.train, holdout.test).filter(IS_WARM)
    return warm_predictions.agg(
        count("*").alias("n_pairs"),
        rmse("item_mean").alias("mean_rmse"),
        rmse("knn_prediction").alias("knn_rmse"),
        rmse("als_prediction").alias("als_rmse"),
    )


def blend_als_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every held-out pair by blending ALS and kNN, with weights learned from training ratings only."""
    holdout = read_holdout(spark, data_dir)
    return predict_blended(holdout.train, holdout.test).select(
        *RATING_COLUMNS,
        "prediction",
        "source",
        "als_prediction",
        "knn_prediction",
        "als_weight",
        "knn_weight",
    )
