"""Sampling-based search for highly similar item pairs, without computing all-pairs similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, signum

from starcast.functions.numeric import round_and_clip_correlation, deterministic_uniform
from starcast.operators.coraters import join_co_ratings, sum_products, normalize_ratings
from starcast.operators.heavy_raters import terms_on
from starcast.operators.statistics import item_statistics
from starcast.schema import ITEM_PAIR_KEY
from starcast.sources.storage import materialize


def find_similar_pairs(
    ratings: DataFrame,
    threshold: float = 0.3,
    oversampling: float = 8.0,
    seed: int = 42,
) -> DataFrame:
    """Return item pairs whose exact ``similarity`` is at least ``threshold``. A few such pairs may be missed.

    Candidates come from a sketch of the matrix (after Zadeh and Carlsson, 2013). Each normalized rating is sampled
    with probability ``oversampling`` times its magnitude, and rescaled to keep sums unbiased. An item with n raters
    keeps at most about ``oversampling * sqrt(n)`` ratings, and each estimate has a standard deviation of at most
    ``1 / oversampling``. Pairs estimated at half the threshold or more are then verified against all ratings.
    """
    normalized = materialize(
        normalize_ratings(ratings, materialize(item_statistics(ratings))).filter(
            "unit != 0"
        )
    )
    sampled = normalized.filter(
        deterministic_uniform("user_id", "item_id", seed=seed)
        < F.abs("unit") * oversampling
    )
    sketch = sampled.withColumn(
        "unit", signum("unit") * greatest(F.abs("unit"), lit(1 / oversampling))
    )
    estimates = sum_products(join_co_ratings(sketch, ["unit"]))
    candidates = materialize(
        estimates.filter(col("dot") >= threshold / 2).select(ITEM_PAIR_KEY)
    )
    exact = sum_products(terms_on(candidates, normalized, "unit"))
    similarities = exact.select(
        *ITEM_PAIR_KEY, round_and_clip_correlation(col("dot")).alias("similarity")
    )
    return similarities.filter(col("similarity") >= threshold)
