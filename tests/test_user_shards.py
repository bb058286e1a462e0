"""Fitting on ratings sharded by user matches the reference result with low shuffle volume."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.kernels.payloads import pack, unpack
from starcast.operators import als, regression
from starcast.operators.als import AlsParams, Factorization
from starcast.operators.regression import RatingBlocks
from starcast.operators.user_shards import UserShards
from tests.brute_force import (
    assert_same_vectors,
    errors,
    fixed_start_iterations,
    root_mean_square,
    read_train_test_rows,
    vectors_by_id,
)
from tests.support import ratings_frame
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_pack_unpack_round_trip():
    arrays = [
        np.array([-(2**63), 2**63 - 1]),
        np.empty(0, np.float32),
        np.array([True, False]),
        np.array([0.1, -7]),
    ]
    unpacked = unpack(pa.scalar(pack(*arrays)))
    assert [(array.dtype, array.tolist()) for array in unpacked] == [
        (array.dtype, array.tolist()) for array in arrays
    ]


def test_fit_shuffles_far_less_than_one_vector_per_rating(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_BLOCK_NUMBERS", 100_000)
    ratings = make_dense_ratings(spark, 8_000, 100, 15)
    params = AlsParams(iterations=4)
    models = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: models.append(als.fit(ratings, params))
    )
    assert 0 < shuffle_bytes < 60 * ratings.count()
    reference = Factorization.prepare(ratings, [params.regression()])
    assert_same_vectors(
        vectors_by_id(models[0].items),
        vectors_by_id(reference.model(*reference.fit(params)).items),
        1e-6,
    )


def test_user_split_across_blocks_has_correct_factors_and_rmse(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(regression, "MAX_BLOCK_NUMBERS", 800)
    train, test = read_train_test_rows(odd_dir)
    input_dfs = ratings_frame(spark, train), ratings_frame(spark, test)
    model, progress = als.fit_until_converged(*input_dfs, AlsParams(iterations=2))
    for row, (users, items) in zip(
        sorted(progress.collect()), fixed_start_iterations(train)
    ):
        assert row.train_rmse == pytest.approx(
            root_mean_square(errors(train, users, items)), rel=1e-9
        )
        assert row.test_rmse == pytest.approx(
            root_mean_square(errors(test, users, items)), rel=1e-9
        )
    assert row.iteration == 2
    assert_same_vectors(vectors_by_id(model.users), users)


def test_initial_vectors_are_not_shuffled(spark):
    params = AlsParams(iterations=1)
    shards = UserShards.prepare(
        make_dense_ratings(spark, 8_000, 20, 2), [params.regression()]
    )
    assert (
        0
        < measure_shuffle_write_bytes(spark, lambda: als.fit_items(shards, params))
        < 30 * 8_000
    )


def test_models_fit_sequentially_when_shards_saturate_cores(spark, monkeypatch):
    ratings = make_dense_ratings(spark, 600, 30, 5)
    param_grid = [AlsParams(rank, iterations=1) for rank in (2, 3)]
    expected = als.fit(ratings, param_grid[1])
    monkeypatch.setattr(regression, "MAX_BLOCK_NUMBERS", 450)
    shards = UserShards.prepare(ratings, [params.regression() for params in param_grid])
    original_first_items = UserShards.first_items
    models_per_call = []

    def spy_first_items(self, start):
        models_per_call.append(len(self.models))
        return original_first_items(self, start)

    monkeypatch.setattr(UserShards, "first_items", spy_first_items)
    _, items = shards.only(1, als.fit_items(shards, param_grid[1]))
    assert models_per_call == [1, 1]
    assert_same_vectors(vectors_by_id(items), vectors_by_id(expected.items))


def test_item_moments_shuffle_less_than_one_vector_per_rating(spark, monkeypatch):
    ratings = make_dense_ratings(spark, 4_000, 30, 15)
    params = AlsParams(iterations=1)
    actual = []
    users = als.fit(ratings, params).users
    monkeypatch.setattr(regression, "MAX_BLOCK_NUMBERS", 50_000)
    shards = UserShards.prepare(ratings, [params.regression()])
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, lambda: actual.extend(shards.item_moments(users).collect())
    )
    assert 0 < shuffle_bytes < 15 * ratings.count()
    blocks = RatingBlocks.for_side(ratings, "item", params.regression())
    partial_moments = blocks.moments(blocks.parcels_of(users)).collect()
    assert sorted(row.id for row in actual) == sorted(
        {partial.id for partial in partial_moments}
    )
    for row in actual:
        expected = np.sum(
            [partial.moments for partial in partial_moments if partial.id == row.id],
            axis=0,
        )
        np.testing.assert_allclose(row.moments, expected, atol=1e-8)


def test_iteration_metrics_require_no_extra_pass(spark, odd_dir, monkeypatch):
    original_apply = UserShards._apply
    apply_calls = []

    def spy_apply(*args):
        apply_calls.append(args)
        return original_apply(*args)

    monkeypatch.setattr(UserShards, "_apply", spy_apply)
    input_dfs = (ratings_frame(spark, rows) for rows in read_train_test_rows(odd_dir))
    _, progress = als.fit_until_converged(
        *input_dfs, AlsParams(iterations=4), plateau=2
    )
    assert (progress.count(), len(apply_calls)) == (4, 6)


def test_sharding_preserves_pre_aggregation_with_large_catalog(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_BLOCK_NUMBERS", 20_000)
    ratings = make_dense_ratings(spark, 2_000, 500, 20)
    params = AlsParams(iterations=1)
    shards = UserShards.prepare(ratings, [params.regression()])
    assert (
        0
        < measure_shuffle_write_bytes(spark, lambda: als.fit_items(shards, params))
        < 25 * ratings.count()
    )
