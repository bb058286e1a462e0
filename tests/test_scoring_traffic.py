"""Batch scoring shuffles less than one full item vector per user-item pair."""

import numpy as np

from starcast.operators.factors import FactorModel
from starcast.sources.storage import materialize
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_duplicate_item_vectors_are_shuffled_contiguously(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic vectors. Users reuse the vectors of the first items.
    factors_expr = (
        f"transform(sequence(1, 10), k -> xxhash64(id, k) / {2**63}D) AS factors"
    )
    vectors = materialize(
        spark.range(2_000).selectExpr("id", "1L AS n_ratings", factors_expr)
    )
    model = FactorModel(vectors, vectors, 10)
    pairs = make_dense_ratings(spark, 1_000, 2_000, 60)
    results = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: results.append(model.score(pairs).toArrow())
    )
    assert shuffle_bytes < 50 * pairs.count() == 50 * results[0].num_rows
    matrix = np.array([row.factors for row in vectors.orderBy("id").collect()])
    users, items = (
        matrix[results[0][key].to_numpy()] for key in ("user_id", "item_id")
    )
    np.testing.assert_allclose(
        results[0]["prediction"].to_numpy(), (users * items).sum(axis=1), atol=1e-12
    )
