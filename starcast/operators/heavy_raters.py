"""Handle data skew from heavy raters: users with very many ratings, such as crawlers and shared accounts.

Their item pairs would dominate the self-join, yet few of those pairs are ever needed. They are excluded from
the self-join, and their co-ratings are looked up only for the requested pairs. The aggregates are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcast.operators.joins import lookup, join_lookups, tiled_join
from starcast.schema import ITEM_PAIR_KEY
from starcast.sources.storage import materialize

HEAVY_HISTORY = 2_000


def heavy_raters_dominate(users: DataFrame) -> bool:
    """Return whether heavy raters in ``users`` (with ``n_ratings``) generate more item pairs than all other users."""
    return bool(
        users.selectExpr(
            f"sum(if(n_ratings > {HEAVY_HISTORY}, 1, -1) * pow(n_ratings, 2)) > 0"
        ).first()[0]
    )


def split_heavy_raters(
    ratings: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ratings into those of regular users and heavy raters (``None`` if absent), by ``users.n_ratings``."""
    heavy_users = users.filter(f"n_ratings > {HEAVY_HISTORY}").select("user_id")
    if heavy_users.isEmpty():
        return ratings, None
    flagged = materialize(
        lookup(
            ratings,
            materialize(heavy_users.selectExpr("user_id", "true AS heavy")),
            "user_id",
        )
    )
    return flagged.filter("heavy IS NULL").drop("heavy"), flagged.filter("heavy").drop(
        "heavy"
    )


def terms_on(pairs: DataFrame, ratings: DataFrame, value_col: str) -> DataFrame:
    """Return ``join_co_ratings`` rows for materialized, distinct item pairs, joining the less-rated item first."""
    item_counts = materialize(ratings.groupBy("item_id").count())
    count_lookups = {
        key: item_counts.selectExpr(f"item_id AS {key}", f"count AS {key}_count")
        for key in ITEM_PAIR_KEY
    }
    oriented_pairs = join_lookups(
        pairs.select(ITEM_PAIR_KEY), count_lookups, "inner"
    ).selectExpr(
        "if(item_id_count <= neighbor_id_count, item_id, neighbor_id) AS rare_id",
        "if(item_id_count <= neighbor_id_count, neighbor_id, item_id) AS common_id",
    )
    rare_item_ratings = ratings.selectExpr(
        "item_id AS rare_id", "user_id", f"{value_col} AS rare_value"
    )
    common_item_ratings = ratings.selectExpr(
        "item_id AS common_id", "user_id", f"{value_col} AS common_value"
    )
    return (
        tiled_join(materialize(oriented_pairs), rare_item_ratings, "rare_id")
        .join(common_item_ratings, ["user_id", "common_id"])
        .selectExpr(
            "least(rare_id, common_id) AS item_id",
            "greatest(rare_id, common_id) AS neighbor_id",
            f"if(rare_id < common_id, rare_value, common_value) AS {value_col}",
            f"if(rare_id < common_id, common_value, rare_value) AS neighbor_{value_col}",
        )
    )
