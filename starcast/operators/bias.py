"""Baseline predictor that models a rating as the global mean plus a user bias and an item bias.

The biases are fitted alternately and shrunk towards 0 for users and items with few ratings (Koren, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from starcast.operators.joins import LookupJoin, join_lookups
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import materialize

CHECKPOINT_INTERVAL = 3


@dataclass(frozen=True)
class BiasModel:
    """The global ``mean``, and materialized tables with the bias (``offset``) of each training user and item."""

    mean: float
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        iterations: int = 10,
        damping: float = 5.0,
        scale: RatingScale = DEFAULT_SCALE,
    ) -> BiasModel:
        """Alternately fit the item biases and the user biases, adding ``damping`` to each rating count."""
        mean = train.agg(coalesce(avg("rating"), lit(scale.neutral))).first()[0]
        residuals = train.select(
            *USER_ITEM_KEY, (col("rating") - mean).alias("residual")
        )
        damped_bias = (expr("sum(residual - offset)") / (count("*") + damping)).alias(
            "offset"
        )

        # The first iteration also reveals the size of both tables, which determines the join strategy from then on.
        items = materialize(
            residuals.withColumn("offset", lit(0.0)).groupBy("item_id").agg(damped_bias)
        )
        item_lookup = LookupJoin.prepare(residuals, items, "item_id")
        users = materialize(
            item_lookup.join(residuals, items).groupBy("user_id").agg(damped_bias)
        )
        user_lookup = LookupJoin.prepare(residuals, users, "user_id")
        for remaining in reversed(range(iterations - 1)):
            items = (
                user_lookup.join(residuals, users).groupBy("item_id").agg(damped_bias)
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                items = materialize(items)
            users = (
                item_lookup.join(residuals, items).groupBy("user_id").agg(damped_bias)
            )
        return cls(mean, materialize(users), items)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclamped ``prediction`` column. Cold-start users and items have a bias of 0."""
        bias_tables = {
            "item_id": self.items.withColumnRenamed("offset", "item_offset"),
            "user_id": self.users.withColumnRenamed("offset", "user_offset"),
        }
        prediction = self.mean + expr(
            "coalesce(user_offset, 0) + coalesce(item_offset, 0)"
        )
        return join_lookups(pairs, bias_tables).select(
            *pairs.columns, prediction.alias("prediction")
        )
