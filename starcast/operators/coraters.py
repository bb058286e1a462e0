"""Aggregates over co-raters (users who rated both items of a pair), used to compute item similarities.

The similarity of two items is the cosine of their mean-centered rating vectors, with missing entries
treated as 0. Each deviation is first divided by its item's norm. The cosine is then the dot product of
these normalized (``unit``) deviations, which avoids a per-pair join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starcast.operators.joins import lookup, tiled_join
from starcast.schema import ITEM_PAIR_KEY, RATING_COLUMNS


def normalize_ratings(
    ratings: DataFrame, item_stats: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the normalized deviation ``unit`` (null for zero-variance items), given the ``item_statistics``.

    ``extra_cols`` names additional columns of ``item_stats`` to keep.
    """
    with_stats = lookup(
        ratings,
        item_stats.select("item_id", "item_mean", "norm", *extra_cols),
        "item_id",
    )
    return with_stats.selectExpr(
        *RATING_COLUMNS, "try_divide(rating - item_mean, norm) AS unit", *extra_cols
    )


def join_co_ratings(
    ratings: DataFrame,
    value_cols: Sequence[str],
    flag_col: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Self-join ratings on user to get the terms of a sparse matrix product, with ``item_id < neighbor_id``.

    Each row holds one user's ``value_cols`` for the item and, as ``neighbor_<column>``, for the neighbor.
    Group the result by pair immediately, so that each task partially aggregates its own output. ``flag_col``
    names a boolean column; if set, only pairs with at least one flagged rating are generated. ``users`` is
    the precomputed ``user_statistics``, if available.
    """
    counts = (
        ratings.groupBy("user_id").agg(count("*").alias("n_ratings"))
        if users is None
        else users
    )
    key_sizes = counts.selectExpr(
        "user_id", "n_ratings AS n_left", "n_ratings AS n_right"
    )
    column_map = {
        "item_id": "neighbor_id",
        **{name: f"neighbor_{name}" for name in value_cols},
    }
    neighbor_exprs = [f"{name} AS {other}" for name, other in column_map.items()]
    if flag_col is None:
        left = ratings.select("user_id", *column_map)
        right = ratings.selectExpr("user_id", *neighbor_exprs)
        return (
            tiled_join(left, right, "user_id", key_sizes)
            .filter("item_id < neighbor_id")
            .drop("user_id")
        )

    flagged = ratings.filter(flag_col).select("user_id", *column_map)
    neighbors = ratings.selectExpr(
        "user_id", *neighbor_exprs, f"{flag_col} AS also_marked"
    )
    joined = tiled_join(flagged, neighbors, "user_id", key_sizes).filter(
        "item_id < neighbor_id OR NOT also_marked"
    )
    swaps = [
        *column_map.items(),
        *[(other, name) for name, other in column_map.items()],
    ]
    return joined.selectExpr(
        *[
            f"if(item_id < neighbor_id, {name}, {other}) AS {name}"
            for name, other in swaps
        ]
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of a symmetric item pair table in both directions."""
    value_cols = [name for name in pairs.columns if name not in ITEM_PAIR_KEY]
    return pairs.selectExpr(
        "stack(2, item_id, neighbor_id, neighbor_id, item_id) AS (item_id, neighbor_id)",
        *value_cols,
    )


def sum_products(co_ratings: DataFrame, value_col: str = "unit") -> DataFrame:
    """Aggregate ``join_co_ratings`` rows by pair into ``n_coraters`` and the ``dot`` product of ``value_col``."""
    agg_exprs = expr("count(*) AS n_coraters"), expr(
        f"sum({value_col} * neighbor_{value_col}) AS dot"
    )
    return co_ratings.groupBy(ITEM_PAIR_KEY).agg(*agg_exprs)
