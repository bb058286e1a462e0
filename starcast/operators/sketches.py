"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from starcast.functions.numeric import deterministic_uniform
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import materialize

# Merge sketches in two stages, so that no single task receives a sketch from every input partition.
MERGE_GROUP = "spark_partition_id() DIV 256 AS merge_group"


def matrix_growth(
    ratings: DataFrame, log_sketch_size: int = 14, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Compute cumulative row counts and approximate distinct counts of users, items and pairs by month.

    Theta sketches keep the smallest hashes, so estimates are unaffected by duplicates or row order. They are
    exact up to ``2**log_sketch_size`` distinct values; above that, the default size has a standard error of 0.8%.
    """
    distinct_exprs = {
        "approx_users": "user_id",
        "approx_items": "item_id",
        "approx_pairs": "array(user_id, item_id)",
    }
    with_month = ratings.filter(scale.holds() & isnotnull("rated_at")).selectExpr(
        *USER_ITEM_KEY, "trunc(date(rated_at), 'month') AS month_start", MERGE_GROUP
    )
    sketches = [
        theta_sketch_agg(F.expr(expr), log_sketch_size).alias(name)
        for name, expr in distinct_exprs.items()
    ]
    unions = {name: theta_union_agg(name, log_sketch_size) for name in distinct_exprs}
    monthly = (
        with_month.groupBy("month_start", "merge_group")
        .agg(count("*").alias("n_rows"), *sketches)
        .groupBy("month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[union.alias(name) for name, union in unions.items()],
        )
    )
    cumulative_window = Window.orderBy("month_start")
    estimates = [
        theta_sketch_estimate(union.over(cumulative_window)).alias(name)
        for name, union in unions.items()
    ]
    return monthly.select(
        "month_start",
        F.sum("n_rows").over(cumulative_window).alias("n_rows"),
        *estimates,
    )


def popular_items(
    ratings: DataFrame,
    min_share: float = 0.002,
    tolerance: float = 0.0005,
    scale: RatingScale = DEFAULT_SCALE,
) -> DataFrame:
    """Return every item with at least ``min_share`` of the valid rows, and none below ``min_share - tolerance``.

    ``approx_ratings`` is summed from one frequent-items sketch per group of partitions. A sketch that tracks m items
    miscounts or omits an item by at most 7 / m of its input rows; m is chosen to make this half the tolerance.
    """
    max_items_tracked = math.ceil(14 / tolerance)
    sketches = materialize(
        ratings.filter(scale.holds())
        .selectExpr("item_id", MERGE_GROUP)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k(item_id, {max_items_tracked}, {max_items_tracked}) AS frequent"
            ),
            F.expr("count(*) AS n"),
        )
    )
    return (
        sketches.selectExpr("inline(frequent) AS (item_id, n)")
        .groupBy("item_id")
        .agg(F.sum("n").alias("approx_ratings"))
        .withColumn("n_total", sketches.agg(F.sum("n")).scalar())
        .filter(col("approx_ratings") >= col("n_total") * (min_share - tolerance / 2))
    )


def uniform_sample(
    df: DataFrame, n_rows: int, key: list[str], size: int, seed: int = 42
) -> DataFrame:
    """Uniformly sample ``size`` of the ``n_rows`` rows (all, if there are fewer). ``key`` must be unique."""
    random_value = deterministic_uniform(*key, seed=seed)
    # Prefilter so that tasks don't each emit ``size`` rows. At twice the expected cutoff, a shortfall is very unlikely.
    return (
        df.filter(random_value < (2 * size + 100) / max(n_rows, 1))
        .orderBy(random_value, *key)
        .limit(size)
    )
