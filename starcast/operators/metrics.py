"""Evaluation metrics for rows with a ground-truth ``rating`` and a ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from starcast.functions.numeric import RATING_DECIMALS, digit_count, round_half_away
from starcast.operators.joins import lookup

# Report labels for the absolute error buckets, in stars.
ERROR_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")

# Values of ``source`` for model predictions. Any other value indicates a fallback.
MODEL_SOURCES = ("als", "knn", "blend")


def mse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate for the mean squared error of the non-null predictions, which is null if there are none."""
    error = (col(prediction) if isinstance(prediction, str) else prediction) - col(
        "rating"
    )
    return avg(error * error)


def rmse(prediction: Column | str = "prediction") -> Column:
    return sqrt(mse(prediction))


def build_report(scored: DataFrame, row_specs: list[dict[str, object]]) -> DataFrame:
    """Build a report in a single pass, with one row per spec of constants and aggregates.

    Unlike a ``groupBy``, this keeps the rows for empty groups.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return scored.agg(array(*structs).alias("rows")).select(inline("rows"))


def error_report(scored: DataFrame) -> DataFrame:
    """Return ``n_pairs`` and ``n_fallback`` per error bucket, along with the overall ``n_total`` and ``rmse``.

    Null and NaN predictions are excluded from the buckets. The RMSE ignores nulls and propagates NaN.
    """
    error = round_half_away(expr("abs(prediction - rating)"), RATING_DECIMALS)
    is_valid = expr(
        "prediction - rating IS NOT NULL AND NOT isnan(prediction - rating)"
    )
    bucketed = scored.withColumns(
        {
            "bucket": when(is_valid, least(floor(error), lit(len(ERROR_LABELS) - 1))),
            "fallback": ~col("source").isin(*MODEL_SOURCES),
        }
    )
    overall_metrics = {"n_total": count("*"), "rmse": rmse()}
    row_specs = [
        {
            "bucket": bucket,
            "label": label,
            "n_pairs": expr(f"count_if(bucket = {bucket})"),
            "n_fallback": expr(f"count_if(bucket = {bucket} AND fallback)"),
            **overall_metrics,
        }
        for bucket, label in enumerate(ERROR_LABELS)
    ]
    return build_report(bucketed, row_specs)


def error_quantiles(
    scored: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return the ``abs_error`` at each percentile ``pct``, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = percentile_approx(
        expr("abs(prediction - rating)"), probabilities, accuracy
    )
    return build_report(
        scored,
        [{"pct": pct, "abs_error": quantiles[i]} for i, pct in enumerate(percentiles)],
    )


def error_by_segment(scored: DataFrame) -> DataFrame:
    """Compute RMSE grouped by the orders of magnitude of ``user_count`` and ``item_count``."""
    bands = digit_count("user_count").alias("user_band"), digit_count(
        "item_count"
    ).alias("item_band")
    return scored.groupBy(*bands).agg(count("*").alias("n_pairs"), rmse().alias("rmse"))


def ranking_quality(
    recommendations: DataFrame, relevant: DataFrame, n: int
) -> DataFrame:
    """Compute recall and NDCG of top-``n`` lists (``user_id``, ``item_rank``, ``item_id``) per user in ``relevant``.

    Each list is aggregated locally into one row, then joined to ``relevant``, which must be materialized and distinct.
    """
    entries = recommendations.groupBy("user_id").agg(
        expr("sort_array(collect_list(struct(item_rank, item_id))) AS top")
    )
    top_n_lists = entries.selectExpr(
        "user_id", "top.item_id AS top_items", "top.item_rank AS ranks"
    )
    hit_rank = "get(ranks, int(array_position(top_items, item_id)) - 1)"
    user_stats = (
        lookup(relevant.select("user_id", "item_id"), top_n_lists, "user_id")
        .groupBy("user_id", "top_items")
        .agg(
            expr("count(*) AS n_liked"),
            expr(f"count({hit_rank}) AS n_hits"),
            expr(f"sum(1 / log2({hit_rank} + 1)) AS gain"),
        )
    )
    ideal_dcg = f"aggregate(sequence(1, least(n_liked, {n})), 0D, (sum, place) -> sum + 1 / log2(place + 1))"
    return user_stats.fillna(0, ["gain"]).selectExpr(
        "user_id",
        "n_liked",
        "coalesce(top_items, array()) AS top_items",
        "int(n_hits) AS n_hits",
        "n_hits / n_liked AS recall",
        f"gain / {ideal_dcg} AS ndcg",
    )
