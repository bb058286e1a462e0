"""Match prediction requests to subsequent rating events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, isnotnull, lit

from starcast.operators.joins import lookup
from starcast.operators.ordering import range_partition
from starcast.schema import USER_ITEM_KEY, DEFAULT_SCALE, RatingScale
from starcast.sources.storage import materialize

ATTRIBUTION_WINDOW = timedelta(hours=168)
TIMELINE_SCHEMA = "user_id long, item_id long, at timestamp_ntz, request_id long, event_id long, rating double"


def build_timeline(
    requests: DataFrame, events: DataFrame, scale: RatingScale = DEFAULT_SCALE
) -> DataFrame:
    """Union requests that have a user id with valid rating events. Supports batch and streaming input."""
    valid_requests = requests.filter("user_id IS NOT NULL").selectExpr(
        *USER_ITEM_KEY, "requested_at AS at", "request_id"
    )
    valid_events = events.filter(scale.holds()).selectExpr(
        *USER_ITEM_KEY, "rated_at AS at", "event_id", "rating"
    )
    return valid_requests.unionByName(valid_events, allowMissingColumns=True)


def match_first_feedback(
    timeline: DataFrame, attribution_window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Match each request to the pair's first event at or after it, within ``attribution_window``.

    This is a forward as-of join over ``build_timeline`` output. Rows are scanned in time order, since an
    equi-join on the pair would cross all its requests with all its events. Hot keys are range-partitioned
    into slices, and each slice is joined with the earliest event of the slices after it.
    """
    event_expr = "if(event_id IS NULL, NULL, struct(at, event_id, rating)) AS event"
    # Requests sort first on timestamp ties, so a simultaneous event counts as following the request.
    sort_cols = ["at", "event_id", "request_id"]
    sliced = range_partition(
        timeline.distinct(), [*USER_ITEM_KEY, *sort_cols]
    ).selectExpr("*", event_expr)

    later_slices = (
        Window.partitionBy(USER_ITEM_KEY)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_events = sliced.groupBy(*USER_ITEM_KEY, "slice").agg(
        F.min("event").alias("event")
    )
    next_events = materialize(
        first_events.select(
            *USER_ITEM_KEY, "slice", F.min("event").over(later_slices).alias("beyond")
        ).dropna()
    )

    later_rows = Window.partitionBy(*USER_ITEM_KEY, "slice").orderBy(
        *map(desc, sort_cols)
    )
    matched = lookup(sliced, next_events, [*USER_ITEM_KEY, "slice"]).withColumn(
        "answer", coalesce(F.min("event").over(later_rows), "beyond")
    )
    # Unlike timestampdiff, subtraction does not convert timestamp_ntz values through the session time zone.
    delay = "(answer.at - at)"
    attributed = matched.filter(
        isnotnull("request_id") & (expr(delay) <= lit(attribution_window))
    )
    return attributed.selectExpr(
        "request_id",
        *USER_ITEM_KEY,
        "answer.event_id",
        "answer.rating",
        f"{delay} DIV INTERVAL 1 SECOND AS delay_seconds",
    )
