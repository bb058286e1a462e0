"""Tests that skew-safe joins and rankings match native Spark results and distribute hot keys across tasks."""

import pytest
from pyspark.sql.functions import desc

from starcast.operators import joins
from starcast.operators.joins import (
    LookupJoin,
    lookup,
    prefilter_by_keys,
    split_hot_keys,
    tiled_join,
)
from starcast.operators.ordering import number_rows, top_k
from starcast.sources.storage import materialize
from tests.support import assert_same_rows, largest_partition_fraction, collect_tuples


def make_skewed_df(spark, hot_key: str, n_rows: int = 3_000):
    """Build a DataFrame where two thirds of the rows take their key from the SQL expression `hot_key`."""
    return spark.range(n_rows).selectExpr(f"if(id % 3 > 0, {hot_key}, id) AS key", "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(spark, as_if_large, how):
    skewed_df = make_skewed_df(spark, "if(id % 2 = 0, 6, NULL)")
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(3_000).selectExpr("id AS key")
    assert largest_partition_fraction(lookup(skewed_df, lookup_df, "key")) < 0.5
    assert [df.count() for df in split_hot_keys(skewed_df, "key")] == [1_000, 2_000]


def test_hottest_key_is_detected_when_max_hot_keys_is_exceeded(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    _, hot_df = split_hot_keys(
        make_skewed_df(spark, "-1").selectExpr("key % 100 AS key"), "key"
    )
    assert collect_tuples(hot_df.distinct()) == [(-1,)]


def test_broadcasts_only_tables_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    small_df, large_df = (
        materialize(spark.range(n).selectExpr("xxhash64(id) AS key"))
        for n in (100, 10_000)
    )
    assert LookupJoin.prepare(large_df, small_df, "key").strategy == "broadcast"
    assert LookupJoin.prepare(small_df, large_df, "key").strategy != "broadcast"
    assert prefilter_by_keys(large_df, small_df).count() == 100
    assert prefilter_by_keys(large_df, large_df) is large_df


def test_tiled_join_matches_native_join_and_balances_partitions(spark, as_if_large):
    left_df = make_skewed_df(spark, "6", 300)
    right_df = make_skewed_df(spark, "6", 90).withColumnRenamed("id", "other_id")
    joined_df = tiled_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key").toArrow())
    assert largest_partition_fraction(joined_df) < 0.35


def test_number_rows_matches_row_number_across_partitions(spark, as_if_large):
    skewed_df = make_skewed_df(spark, "6")
    expected_df = skewed_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC) AS position"
    )
    assert_same_rows(
        number_rows(skewed_df, ["key"], [desc("id")]), expected_df.toArrow()
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        make_skewed_df(spark, "6").filter("key = 6"), ["key"], ["id"], 2, "place"
    )
    assert sorted(collect_tuples(top_df)) == [(6, 1, 1), (6, 2, 2)]
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()
