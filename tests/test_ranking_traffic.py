"""Tests that computing ranking metrics shuffles each top-k list only once."""

import math

import pytest

from starcast.operators.metrics import ranking_quality
from tests.traffic import measure_shuffle_write_bytes


def test_top_k_list_is_joined_to_liked_items_as_single_row(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    columns = (
        "id DIV 10 AS user_id",
        "int(id % 10 + 1) AS item_rank",
        "xxhash64(id) AS item_id",
    )
    recommended_df = spark.range(20_000).selectExpr(*columns)
    rows = []
    liked_df = spark.range(2, 20_010, 10).selectExpr(*columns).drop("item_rank")
    liked_df = liked_df.union(spark.sql("VALUES (0L, 7L), (0L, NULL)"))
    baseline_bytes = measure_shuffle_write_bytes(
        spark, lambda: recommended_df.repartition("user_id", "item_id").collect()
    )
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: rows.extend(ranking_quality(recommended_df, liked_df, 10).collect()),
    )
    first_row, *other_rows, empty_list_row = sorted(rows)
    assert (first_row.n_liked, first_row.n_hits, first_row.ndcg) == (
        3,
        1,
        pytest.approx(0.5 / (1.5 + 1 / math.log2(3))),
    )
    assert [(len(row.top_items), row.recall, row.ndcg) for row in other_rows] == [
        (10, 1, 0.5)
    ] * 1_999
    assert tuple(empty_list_row) == (2_000, 1, [], 0, 0, 0)
    assert 0 < shuffle_bytes < 1.4 * baseline_bytes
