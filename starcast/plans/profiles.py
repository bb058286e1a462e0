"""Profiles of the rating matrix. *Training* ratings are the cleaned ratings, excluding test pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.components import find_rating_components
from starcast.operators.sketches import matrix_growth, popular_items
from starcast.operators.statistics import (
    center_ratings,
    item_statistics,
    paginate_ratings,
    user_histories,
)
from starcast.plans.common import read_holdout
from starcast.sources.tables import read_table


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's training raters by ascending ID, in pages of 1,000 to limit row size for popular items."""
    train_df = read_holdout(spark, data_dir).train
    return paginate_ratings(train_df, "item_id", "user_id").withColumnRenamed(
        "entries", "raters"
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full training history and mean rating. The mean is the fallback for unrated items."""
    return user_histories(read_holdout(spark, data_dir).train)


def user_profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's training history in pages of 1,000, for datasets where it may not fit in one row."""
    train_df = read_holdout(spark, data_dir).train
    return paginate_ratings(train_df, "user_id", "item_id").withColumnRenamed(
        "entries", "history"
    )


def item_means_and_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's training count, mean and deviation norm, used for similarity and mean fallbacks."""
    return item_statistics(read_holdout(spark, data_dir).train)


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center the training ratings by subtracting each item's mean."""
    return center_ratings(read_holdout(spark, data_dir).train)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the training graph. Collaborative filtering has no signal across them."""
    return find_rating_components(read_holdout(spark, data_dir).train)


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative user, item and rated-pair counts at each month end, for model sizing."""
    return matrix_growth(read_table(spark, data_dir, "ratings"))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with about 0.2% or more of all ratings, as default recommendations for cold-start users."""
    return popular_items(read_table(spark, data_dir, "ratings"))
