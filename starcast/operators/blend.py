"""Blend the ALS and item-based kNN models.

Weights are learned by stacking: both models are fitted with a random validation split held out, and the
weights are fitted on that split. They are learned per user activity bucket, since the two models have
different error patterns for users with few ratings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from starcast.functions.numeric import digit_count, deterministic_uniform
from starcast.operators import als
from starcast.operators.als import AlsParams
from starcast.operators.coldstart import (
    IS_WARM,
    mean_prediction,
    mean_prediction_source,
)
from starcast.operators.knn import ItemKnn, KnnParams
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.session import run_concurrently, releasing_shuffles
from starcast.sources.storage import scratch_scope

# Regularize toward equal weights, so that buckets with few validation pairs stay close to this prior.
EQUAL_WEIGHTS = (0.5, 0.5)
PRIOR_STRENGTH = 5.0


def predict_knn_and_als(
    train: DataFrame,
    pairs: DataFrame,
    als_params: AlsParams = AlsParams(),
    knn_params: KnnParams = KnnParams(),
    scale: RatingScale = DEFAULT_SCALE,
) -> DataFrame:
    """Add user and item statistics, ``knn_prediction`` and ``als_prediction`` (null for cold-start pairs)."""
    als_model, knn_model = run_concurrently(
        train.sparkSession,
        lambda: als.fit(train, als_params),
        lambda: ItemKnn.fit(train, knn_params, scale, targets=pairs),
    )
    als_scores = als_model.score(pairs.select(USER_ITEM_KEY)).selectExpr(
        *USER_ITEM_KEY, "prediction AS als_prediction"
    )
    return (
        knn_model.predict(pairs)
        .withColumnRenamed("prediction", "knn_prediction")
        .join(als_scores, USER_ITEM_KEY)
    )


@dataclass(frozen=True)
class Blend:
    """ALS and kNN weights per user activity bucket, applied to each model's deviation from the item mean."""

    weights: dict[int, tuple[float, float]]

    @classmethod
    def learn(cls, scored: DataFrame) -> Blend:
        """Fit a ridge regression on ``predict_knn_and_als`` rows with a ``rating``. Only aggregates are collected."""
        als_dev, knn_dev, target = (
            f"({name} - item_mean)"
            for name in ("als_prediction", "knn_prediction", "rating")
        )
        products = [
            expr(f"sum({x} * {y})")
            for x in (als_dev, knn_dev)
            for y in (als_dev, knn_dev, target)
        ]
        weights = {}
        for bucket, *sums in (
            scored.filter(IS_WARM)
            .groupBy(digit_count("user_count"))
            .agg(*products)
            .collect()
        ):
            equations = np.reshape(sums, (2, 3)) + PRIOR_STRENGTH * np.column_stack(
                [np.eye(2), EQUAL_WEIGHTS]
            )
            weights[bucket] = tuple(
                np.linalg.solve(equations[:, :2], equations[:, 2]).tolist()
            )
        return cls(weights)

    def apply(self, scored: DataFrame, scale: RatingScale = DEFAULT_SCALE) -> DataFrame:
        """Add both weights, the blended ``prediction`` (clamped to the rating scale) and its ``source``."""
        weights = lit(list(EQUAL_WEIGHTS))
        for bucket, bucket_weights in self.weights.items():
            weights = when(
                digit_count("user_count") == bucket, lit(list(bucket_weights))
            ).otherwise(weights)
        is_warm = expr(IS_WARM)
        weighted = scored.withColumns(
            {
                "als_weight": when(is_warm, weights[0]),
                "knn_weight": when(is_warm, weights[1]),
            }
        )
        offset = expr(
            "als_weight * (als_prediction - item_mean) + knn_weight * (knn_prediction - item_mean)"
        )
        clamped = greatest(
            least(col("item_mean") + offset, lit(scale.high)), lit(scale.low)
        )
        return weighted.withColumns(
            {
                "prediction": when(is_warm, clamped).otherwise(mean_prediction(scale)),
                "source": when(is_warm, "blend").otherwise(mean_prediction_source()),
            }
        )


def predict_blended(
    train: DataFrame,
    pairs: DataFrame,
    validation_fraction: float = 0.1,
    als_params: AlsParams = AlsParams(),
    knn_params: KnnParams = KnnParams(),
    scale: RatingScale = DEFAULT_SCALE,
) -> DataFrame:
    """Learn blend weights on a split of ``train``, then apply them to both models refitted on all of ``train``.

    The validation models are removed from disk before the final models are fitted.
    """
    is_validation = (
        deterministic_uniform(*USER_ITEM_KEY, seed=als_params.seed)
        < validation_fraction
    )
    model_args = als_params, knn_params, scale
    with scratch_scope(train.sparkSession), releasing_shuffles(train.sparkSession):
        blend = Blend.learn(
            predict_knn_and_als(
                train.filter(~is_validation), train.filter(is_validation), *model_args
            )
        )
    return blend.apply(predict_knn_and_als(train, pairs, *model_args), scale)
