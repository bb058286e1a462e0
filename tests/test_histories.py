"""Tests that neighbors computed from packed histories match the SQL reference without shuffling item pairs."""

import pytest

from starcast.kernels import neighbors
from starcast.operators import histories
from starcast.operators.knn import ItemKnn
from starcast.plans import knn, knn_sql
from tests.support import assert_same_rows, run_sql
from tests.traffic import (
    measure_shuffle_write_bytes,
    make_dense_ratings,
    split_train_test,
)


def test_neighbors_match_reference_with_many_shards_and_split_items(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(histories, "RATINGS_PER_SHARD", 100)
    monkeypatch.setattr(histories, "LOAD_PER_READER", 500)
    monkeypatch.setattr(neighbors, "TERMS_PER_STEP", 30)
    neighbors_df = knn.knn_neighbors(spark, odd_dir)
    assert all(
        node in neighbors_df._jdf.queryExecution().sparkPlan().toString()
        for node in ("InArrow", "Union", "Window")
    )
    assert_same_rows(neighbors_df, run_sql(knn_sql.CHOSEN_NEIGHBORS, odd_dir))


def test_parameter_sweep_does_not_shuffle_candidates(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    train_df, test_df = split_train_test(make_dense_ratings(spark, 200, 2_000, 100))
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: ItemKnn.fit(train_df, targets=test_df)
        .sweep(test_df, [5, 40], [1, 2.5])
        .collect(),
    )
    assert shuffle_bytes < 150 * train_df.count()
