"""Per-item and per-user aggregations of a rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from starcast.functions.numeric import SIMILARITY_DECIMALS, round_half_away
from starcast.operators.joins import lookup
from starcast.operators.ordering import number_rows
from starcast.schema import RATING_COLUMNS
from starcast.sources.storage import materialize

PAGE_SIZE = 1_000


def item_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each item's ``n_ratings``, ``item_mean`` and ``norm`` (the L2 norm of its mean-centered ratings).

    The norm is exactly 0 for an item with a single rating or only identical ratings.
    """
    return ratings.groupBy("item_id").agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS item_mean"),
        expr(
            "if(min(rating) = max(rating), 0D, sqrt(var_pop(rating) * count(*))) AS norm"
        ),
    )


def user_statistics(ratings: DataFrame) -> DataFrame:
    """Compute each user's ``n_ratings`` and ``user_mean``."""
    return ratings.groupBy("user_id").agg(
        expr("count(*) AS n_ratings"), expr("avg(rating) AS user_mean")
    )


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Return each rating with its ``item_mean`` and its ``deviation`` from that mean."""
    means = materialize(item_statistics(ratings).select("item_id", "item_mean"))
    deviation = round_half_away(expr("rating - item_mean"), SIMILARITY_DECIMALS)
    return lookup(ratings, means, "item_id").select(
        *RATING_COLUMNS, "item_mean", deviation.alias("deviation")
    )


def explode_sides(df: DataFrame) -> DataFrame:
    """Unpivot each row into two rows keyed by (``side``, ``id``): one for its user and one for its item."""
    stacked = df.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)", "*"
    )
    return stacked.drop("user_id", "item_id")


def user_histories(ratings: DataFrame) -> DataFrame:
    """Return one row per user with the rating count, mean and full ``history``, sorted by item id.

    A history can have one entry per catalog item. If that is too large for a single row, use ``paginate_ratings``.
    """
    return ratings.groupBy("user_id").agg(
        expr("count(*) AS n_ratings"),
        expr("avg(rating) AS user_mean"),
        expr("sort_array(collect_list(struct(item_id, rating))) AS history"),
    )


def paginate_ratings(
    ratings: DataFrame, group_col: str, sort_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Collect ratings per ``group_col``, sorted by ``sort_col``, into ``entries`` arrays of at most ``page_size``.

    ``page`` is 0-based, and ``n_ratings`` is the group's total count. Row numbers are computed only
    for groups that span more than one page.
    """
    counts = ratings.groupBy(group_col).agg(count("*").alias("n_ratings"))
    with_counts = lookup(
        ratings, materialize(counts.filter(f"n_ratings > {page_size}")), group_col
    )
    single_page = with_counts.filter("n_ratings IS NULL").withColumn("position", lit(1))
    multi_page = number_rows(
        with_counts.filter("n_ratings IS NOT NULL"), [group_col], [sort_col]
    )
    return (
        single_page.unionByName(multi_page)
        .groupBy(group_col, expr(f"int((position - 1) DIV {page_size}) AS page"))
        .agg(
            expr("coalesce(max(n_ratings), count(*)) AS n_ratings"),
            expr(f"sort_array(collect_list(struct({sort_col}, rating))) AS entries"),
        )
    )
