"""Mean-based fallback predictions for cold-start users and items, which have no training ratings.

The fallback order is the item mean, the user mean, then the midpoint of the rating scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starcast.operators.joins import LookupJoin, lookup, join_lookups, prefilter_by_keys
from starcast.operators.metrics import mse, build_report, rmse
from starcast.operators.statistics import (
    explode_sides,
    item_statistics,
    user_statistics,
)
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.session import run_concurrently
from starcast.sources.storage import Folder, materialize

STATUSES = {
    "warm": "user_mean IS NOT NULL AND item_mean IS NOT NULL",
    "cold_user": "user_mean IS NULL AND item_mean IS NOT NULL",
    "cold_item": "user_mean IS NOT NULL AND item_mean IS NULL",
    "cold_both": "user_mean IS NULL AND item_mean IS NULL",
}
IS_WARM = STATUSES["warm"]
IS_COLD = f"NOT ({IS_WARM})"


def mean_prediction(scale: RatingScale = DEFAULT_SCALE) -> Column:
    return coalesce("item_mean", "user_mean", lit(scale.neutral))


def mean_prediction_source() -> Column:
    """Return the name of the fallback used by ``mean_prediction``."""
    return expr(
        "if(item_mean IS NOT NULL, 'item_mean', if(user_mean IS NOT NULL, 'user_mean', 'default'))"
    )


@dataclass(frozen=True)
class MeanModel:
    """The materialized ``user_statistics`` and ``item_statistics`` of a training set."""

    users: DataFrame
    items: DataFrame
    scale: RatingScale = DEFAULT_SCALE

    @classmethod
    def fit(cls, train: DataFrame, scale: RatingScale = DEFAULT_SCALE) -> MeanModel:
        users, items = run_concurrently(
            train.sparkSession,
            lambda: materialize(user_statistics(train)),
            lambda: materialize(item_statistics(train)),
        )
        return cls(users, items, scale)

    @classmethod
    def load(cls, folder: Folder, scale: RatingScale = DEFAULT_SCALE) -> MeanModel:
        return cls(folder.read("user_means"), folder.read("item_means"), scale)

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        return folder.has("user_means", "item_means")

    def save(self, folder: Folder) -> MeanModel:
        return MeanModel(
            *folder.write_all(user_means=self.users, item_means=self.items), self.scale
        )

    def narrowed_to(self, pairs: DataFrame) -> MeanModel:
        """Prefilter the model to the users and items in a small batch of pairs."""
        users = prefilter_by_keys(self.users, pairs.select("user_id"))
        return MeanModel(
            users, prefilter_by_keys(self.items, pairs.select("item_id")), self.scale
        )

    def describe(self, pairs: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add ``user_count``, ``user_mean``, ``item_count``, ``item_mean`` and ``norm`` (null for cold-start ids)."""
        users = self.users.withColumnRenamed("n_ratings", "user_count")
        items = self.items.withColumnRenamed("n_ratings", "item_count")
        return join_lookups(pairs, {"item_id": items, "user_id": users}, like=like)

    def classify(self, pairs: DataFrame) -> DataFrame:
        """Add the ``describe`` columns and a cold-start ``status``, one of ``STATUSES``."""
        cases = " ".join(
            f"WHEN {condition} THEN '{status}'"
            for status, condition in STATUSES.items()
        )
        return self.describe(pairs).withColumn("status", expr(f"CASE {cases} END"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``describe`` columns, the mean-based ``prediction`` and its ``source``."""
        return self.describe(pairs).withColumns(
            {
                "prediction": mean_prediction(self.scale),
                "source": mean_prediction_source(),
            }
        )

    def fill(self, scored: DataFrame, source: str) -> DataFrame:
        """Fill null predictions with the mean fallback and label the other rows with ``source``.

        The input is materialized first, so that only cold-start rows are shuffled to look up their means.
        """
        materialized = materialize(scored)
        warm_rows = materialized.filter("prediction IS NOT NULL").withColumn(
            "source", lit(source)
        )
        return warm_rows.union(
            self.predict(materialized.filter("prediction IS NULL")).select(
                warm_rows.columns
            )
        )


def coverage(model: MeanModel, pairs: DataFrame) -> DataFrame:
    """Count the pairs, distinct users and distinct items for each cold-start status."""
    id_counts = (
        explode_sides(model.classify(pairs).select(*USER_ITEM_KEY, "status"))
        .groupBy("status", "side", "id")
        .count()
    )
    report_rows = [
        {
            "status": status,
            "n_pairs": expr(
                f"coalesce(sum(count) FILTER (WHERE status = '{status}' AND side = 'user'), 0)"
            ),
            "n_users": expr(f"count_if(status = '{status}' AND side = 'user')"),
            "n_items": expr(f"count_if(status = '{status}' AND side = 'item')"),
        }
        for status in STATUSES
    ]
    return build_report(id_counts, report_rows)


def baseline_errors(model: MeanModel, test: DataFrame) -> DataFrame:
    """Compute the MSE and RMSE of four baseline predictors on all of ``test``."""
    neutral = lit(model.scale.neutral)
    global_mean = model.items.selectExpr(
        "sum(item_mean * n_ratings) / sum(n_ratings)"
    ).scalar()
    predictors = {
        "constant": neutral,
        "global_mean": coalesce("global_mean", neutral),
        "item_mean": mean_prediction(model.scale),
        "user_mean": coalesce("user_mean", "item_mean", neutral),
    }
    report_rows = [
        {
            "predictor": name,
            "n_pairs": count("*"),
            "mse": mse(prediction),
            "rmse": rmse(prediction),
        }
        for name, prediction in predictors.items()
    ]
    return build_report(
        model.describe(test).withColumn("global_mean", global_mean), report_rows
    )


def leaky_fallback(model: MeanModel, test: DataFrame) -> DataFrame:
    """Return the cold-start pairs of ``test`` with the legacy fallback's ``prediction`` and ``source``.

    A cold item gets the mean *true* rating of the user's cold pairs; other cold pairs get the scale
    midpoint. This leaks test labels, so use it only to reconcile legacy results.
    """
    cold_pairs = materialize(model.describe(test).filter(IS_COLD))
    leaked_means = cold_pairs.groupBy("user_id").agg(avg("rating").alias("leaked_mean"))
    is_cold_item = isnull("item_mean")
    return lookup(cold_pairs, leaked_means, "user_id").select(
        *cold_pairs.columns,
        when(is_cold_item, col("leaked_mean"))
        .otherwise(model.scale.neutral)
        .alias("prediction"),
        when(is_cold_item, "held_out_mean").otherwise("default").alias("source"),
    )


def _prior_month_means(ratings: DataFrame, key: str, mean_col: str) -> DataFrame:
    """Compute the mean rating over prior months for each key and month. Each window has one row per month."""
    monthly_totals = ratings.groupBy(key, "month_start").agg(
        F.sum("rating").alias("total"), count("*").alias("n")
    )
    prior_months = (
        Window.partitionBy(key)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean = F.sum("total").over(prior_months) / F.sum("n").over(prior_months)
    return materialize(
        monthly_totals.select(key, "month_start", mean.alias(mean_col)).filter(
            isnotnull(mean_col)
        )
    )


def backtest(ratings: DataFrame, scale: RatingScale = DEFAULT_SCALE) -> DataFrame:
    """Backtest by month on raw timestamped ratings, predicting each pair's first rating from prior months' means."""
    first_ratings = materialize(
        ratings.filter(scale.holds() & isnotnull("rated_at"))
        .groupBy(USER_ITEM_KEY)
        .agg(expr("min(struct(rated_at, -rating AS negated)) AS first"))
        .selectExpr(
            *USER_ITEM_KEY,
            "-first.negated AS rating",
            "trunc(date(first.rated_at), 'month') AS month_start",
        )
    )
    with_means = first_ratings
    for key, mean_col in (("user_id", "user_mean"), ("item_id", "item_mean")):
        means = _prior_month_means(first_ratings, key, mean_col)
        with_means = LookupJoin.prepare(
            first_ratings, means, [key, "month_start"]
        ).join(with_means, means)
    return with_means.groupBy("month_start").agg(
        expr("count(*) AS n_pairs"),
        expr("count_if(user_mean IS NULL) AS n_cold_user"),
        expr("count_if(item_mean IS NULL) AS n_cold_item"),
        rmse(mean_prediction(scale)).alias("rmse"),
    )
