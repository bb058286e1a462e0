"""Helpers to generate dense ratings (few items, long histories) and measure shuffle volume and peak memory."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.storage import materialize


def make_dense_ratings(
    spark: SparkSession, n_users: int, n_items: int, samples_per_user: int
) -> DataFrame:
    """Generate synthetic pseudorandom ratings, deduplicated by user and item."""
    pairs = spark.range(n_users * samples_per_user).selectExpr(
        f"id DIV {samples_per_user} AS user_id",
        f"pmod(xxhash64(id), {n_items}) AS item_id",
    )
    return materialize(
        pairs.distinct().selectExpr(
            "*", "pmod(xxhash64(user_id, item_id), 11) / 2 AS rating"
        )
    )


def split_train_test(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_test = "pmod(hash(user_id, item_id), 5) = 0"
    return ratings.filter(f"NOT {is_test}"), ratings.filter(is_test)


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_peak_memory_bytes(action: Callable[[], object]) -> int:
    """Run an action and return the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
