"""ALS tasks keep running totals instead of holding every partial aggregate in memory."""

import numpy as np
import pyarrow as pa

from starcast.kernels.arrays import to_list_array, to_matrix
from starcast.kernels.least_squares import Regression
from starcast.kernels.payloads import pack
from starcast.kernels.rating_block import pack_block
from starcast.kernels.user_shard import Shard, item_terms, solve_items
from tests.traffic import measure_peak_memory_bytes


def test_reader_accumulates_moments_one_shard_at_a_time():
    n_shards = 60
    n_items = 300
    n_raters = 20
    model = Regression(10, 0.06, None)
    # Synthetic vectors and ratings. Every shard sends the same payload.
    rows = np.random.default_rng(0).random((n_items, n_raters, model.rank + 1))
    moments, (row_idx, col_idx) = rows.transpose(0, 2, 1) @ rows, np.triu_indices(
        model.rank + 1
    )
    sums = moments[:, row_idx, col_idx]
    empty = np.empty(0)
    payload = pack(
        np.arange(n_items),
        np.full(n_items, n_raters),
        np.ones(n_items, bool),
        sums,
        empty,
        empty,
    )
    terms = pa.table(
        {"shard": np.arange(n_shards, dtype=np.int32), "payload": [payload] * n_shards}
    )

    lhs = moments[:, :-1, :-1] + model.regularization * n_raters * np.eye(model.rank)
    expected = np.linalg.solve(lhs, moments[:, :-1, -1:])[..., 0]
    np.testing.assert_allclose(
        to_matrix(solve_items(terms, 0, model)["factors"], model.rank),
        expected,
        atol=1e-10,
    )
    assert (
        measure_peak_memory_bytes(lambda: solve_items(terms, 0, model))
        < n_shards * sums.nbytes / 2
    )


def test_shard_deduplicates_user_vectors_across_rare_items():
    n_users = 1_000
    ratings_per_user = 100
    n_items = 20_000
    model = Regression(10, 0.06, None)
    # Synthetic vectors and ratings. Every item has five raters, too few to pre-aggregate its moments.
    rng = np.random.default_rng(0)
    row_ids = np.arange(n_users * ratings_per_user)
    vectors = rng.random((n_users, model.rank))
    ratings = rng.random(len(row_ids))
    users = row_ids // ratings_per_user
    defaults = {"fold": 0 * row_ids, "reader": 0 * row_ids, "split": row_ids < 0}
    rows = pa.table(
        {
            "block": users % 10,
            "id": users,
            "partner_id": row_ids % n_items,
            "rating": ratings,
            **defaults,
        }
    )
    blocks = pa.concat_tables(
        pack_block(rows.filter(users % 10 == block)) for block in range(10)
    )
    user_factors = pa.table(
        {
            "is_user": np.ones(n_users, bool),
            "id": np.arange(n_users),
            "factors": to_list_array(vectors),
        }
    )
    shard = Shard(0, 0, model, blocks, user_factors)

    rater_vectors = vectors[users].reshape(-1, n_items, model.rank).transpose(1, 2, 0)
    lhs = rater_vectors @ rater_vectors.transpose(
        0, 2, 1
    ) + model.regularization * 5 * np.eye(model.rank)
    expected = np.linalg.solve(
        lhs, rater_vectors @ ratings.reshape(-1, n_items).T[..., None]
    )[..., 0]
    terms = item_terms(shard, 8, "float64")
    items = pa.concat_tables(
        solve_items(terms.slice(reader, 1), 0, model) for reader in range(8)
    ).sort_by("id")
    np.testing.assert_allclose(
        to_matrix(items["factors"], model.rank), expected, atol=1e-10
    )
    assert (
        measure_peak_memory_bytes(lambda: item_terms(shard, 8, "float64"))
        < rater_vectors.nbytes
    )
    assert terms.nbytes < rater_vectors.nbytes / 4
