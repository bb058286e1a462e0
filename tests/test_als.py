"""Tests for ALS model training, validated against a NumPy reference implementation."""

from collections import Counter
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starcast.kernels import least_squares
from starcast.kernels.arrays import to_list_array
from starcast.kernels.rating_block import Block
from starcast.operators import als, regression
from starcast.operators.als import AlsParams, Factorization
from starcast.operators.factors import FactorModel
from starcast.operators.regression import BlockPartitioning
from starcast.plans import factors, inputs_sql, streams_sql
from starcast.sources.storage import Folder
from tests.brute_force import (
    assert_same_vectors,
    errors,
    fixed_start_iterations,
    root_mean_square,
    solve_side,
    read_train_test_rows,
    transpose_ratings,
    vectors_by_id,
)
from tests.support import SMALL_TRAIN, ratings_frame, run_sql, collect_tuples

FAST_PARAMS = AlsParams(rank=3, iterations=2)


def vectors_by_side(vectors_df, column="factors"):
    return [
        vectors_by_id(vectors_df.filter(vectors_df.side == side), column)
        for side in ("user", "item")
    ]


def nth_iteration(ratings, n):
    return next(islice(fixed_start_iterations(ratings), n - 1, None))


@pytest.mark.parametrize("skipped_fold", [None, 0])
def test_short_history_solution_matches_normal_equations(monkeypatch, skipped_fold):
    monkeypatch.setattr(least_squares, "IDS_PER_CHUNK", 4)
    pairs = [(user, item) for user in range(40) for item in range(1 + user % 13)]
    rows = [
        (user, item, user * item % 11 / 2, (user + item) % 3) for user, item in pairs
    ]
    columns = dict(zip(["id", "partner_id", "rating", "fold"], zip(*rows)))
    block = Block.lay_out(
        pa.table({**columns, "split": [False] * len(rows), "reader": [0] * len(rows)})
    )
    vectors = to_list_array(np.random.default_rng(0).normal(size=(12, 15)))
    ids = to_list_array(np.arange(1, 13)[:, None])
    messages = pa.table(
        {"ids": ids, "factors": vectors, "packed": pa.nulls(12, pa.binary())}
    )
    models = [AlsParams(rank).regression(skipped_fold) for rank in (5, 10)]
    actual, expected = (
        least_squares.solve_block(block, messages, models, keep_moments)
        for keep_moments in (False, True)
    )
    for name in ("id", *least_squares.Fit._fields):
        np.testing.assert_allclose(
            actual[name].to_pylist(), expected[name].to_pylist(), atol=1e-10
        )


def test_fit_with_split_ids_and_many_blocks_matches_reference(
    spark, odd_dir, as_if_large
):
    train, _ = read_train_test_rows(odd_dir)
    factorization = Factorization.prepare(
        ratings_frame(spark, train), [AlsParams().regression()]
    )
    assert (
        factorization.by_user.placement.oversized is not None
        and factorization.by_item.placement.oversized is not None
    )
    fitted = vectors_by_side(
        factorization.model(
            *factorization.run(factorization.fixed_start(), 6)
        ).vectors()
    )
    for actual, expected in zip(fitted, nth_iteration(train, 6)):
        assert_same_vectors(actual, expected)


def test_readers_aggregate_split_item_without_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(regression, "MIN_BLOCK_RATINGS", 1)
    train = [
        (user, item, (user * item % 11) / 2)
        for user in range(900)
        for item in (1, 2 + user % 30)
    ]
    factorization = Factorization.prepare(
        ratings_frame(spark, train), [AlsParams().regression()]
    )
    half_step_df = factorization.by_item.pass_on(factorization.fixed_start())
    assert factorization.by_item.placement.oversized is not None
    assert "MapInArrow" not in half_step_df._jdf.queryExecution().sparkPlan().toString()
    fitted = vectors_by_side(
        factorization.model(
            *factorization.run(factorization.fixed_start(), 6)
        ).vectors()
    )
    for actual, expected in zip(fitted, nth_iteration(train, 6)):
        assert_same_vectors(actual, expected)


def test_hot_item_does_not_skew_block_sizes(spark, as_if_large):
    ratings_df = spark.range(6_000).selectExpr(
        "id AS user_id", "if(id < 2000, -1, id) AS item_id", "3D AS rating"
    )
    partitioning = BlockPartitioning.plan(ratings_df, "item", width=1)
    block_sizes = [
        row["count"]
        for row in partitioning.assign(ratings_df, "block")
        .groupBy("block")
        .count()
        .collect()
    ]
    assert max(block_sizes) < 1.5 * 6_000 / partitioning.n_blocks


def test_saved_factors_are_fit_on_training_ratings_only(spark, odd_dir):
    train, _ = read_train_test_rows(odd_dir)
    vectors_df = factors.als_fit_factors(spark, odd_dir)
    user_factors, item_factors = vectors_by_side(vectors_df)
    assert_same_vectors(user_factors, solve_side(train, item_factors))
    expected_counts = Counter(
        key for user, item, _ in train for key in (("user", user), ("item", item))
    )
    assert {
        (row.side, row.id): row.n_ratings for row in vectors_df.collect()
    } == expected_counts


def test_fit_is_invariant_to_row_order_and_partitioning(spark, odd_dir):
    train, _ = read_train_test_rows(odd_dir)
    model = als.fit(ratings_frame(spark, train), FAST_PARAMS)
    reordered_model = als.fit(
        ratings_frame(spark, train[::-1]).repartition(5), FAST_PARAMS
    )
    assert_same_vectors(
        vectors_by_id(model.users), vectors_by_id(reordered_model.users), 1e-12
    )


def test_deterministic_initialization_matches_reference_predictions(spark, odd_dir):
    train, test = read_train_test_rows(odd_dir)
    users, items = nth_iteration(train, 10)
    expected = {
        row: users[row[0]] @ items[row[1]]
        for row in test
        if row[0] in users and row[1] in items
    }
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(factors.als_repeatable_fit(spark, odd_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-7)


def test_interrupted_fit_resumes_from_last_completed_iteration(spark, folder):
    train_df = ratings_frame(spark, SMALL_TRAIN)
    params = AlsParams(iterations=3)
    original_write = Folder.write

    def write_or_interrupt(self, name, df):
        if name == "users-2":
            raise InterruptedError
        return original_write(self, name, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write", write_or_interrupt)
        als.fit_resumable(train_df, folder, params)
    checkpoint_files = set(Path(folder.path).glob("*/*-1/*"))
    model = als.fit_resumable(train_df, folder, params)
    assert set(Path(folder.path).glob("*/*-1/*")) == checkpoint_files != set()
    assert_same_vectors(vectors_by_id(model.users), nth_iteration(SMALL_TRAIN, 3)[0])


def test_fit_ignores_checkpoints_from_different_ratings(spark, folder):
    for ratings in (SMALL_TRAIN, SMALL_TRAIN[1:]):
        model = als.fit_resumable(
            ratings_frame(spark, ratings), folder, AlsParams(iterations=1)
        )
        assert_same_vectors(vectors_by_id(model.users), nth_iteration(ratings, 1)[0])


def test_fit_stops_when_loss_converges(spark, small_dir):
    train, test = read_train_test_rows(small_dir)
    expected = []
    for users, items in islice(fixed_start_iterations(train), 20):
        residuals = errors(train, users, items)
        penalty = 0.06 * sum(
            users[user] @ users[user] + items[item] @ items[item]
            for user, item, _ in train
        )
        rmses = root_mean_square(residuals), root_mean_square(
            errors(test, users, items)
        )
        expected.append((len(expected) + 1, residuals @ residuals + penalty, *rmses))
        if len(expected) > 1 and expected[-1][1] >= 0.99 * expected[-2][1]:
            break
    np.testing.assert_allclose(
        sorted(collect_tuples(factors.als_fit_until_converged(spark, small_dir))),
        expected,
        rtol=1e-9,
    )


def test_warm_start_retraining_uses_previous_item_factors(spark, odd_dir, folder):
    result_df = factors.als_warm_retrain(spark, odd_dir, folder.path)
    ratings = [
        row[:3] for row in collect_tuples(run_sql(inputs_sql.MERGED_RATINGS, odd_dir))
    ]
    _, item_factors = vectors_by_side(result_df, "old_factors")
    for _ in range(3):
        user_factors = solve_side(ratings, item_factors)
        item_factors = solve_side(transpose_ratings(ratings), user_factors)
    for fitted in (
        vectors_by_side(result_df),
        vectors_by_side(FactorModel.load(folder / "updated_model").vectors()),
    ):
        assert_same_vectors(fitted[0], user_factors)
        assert_same_vectors(fitted[1], item_factors)
    assert {("user", 910), ("item", 960)} <= set(
        collect_tuples(result_df.filter("is_new").select("side", "id"))
    )


def test_fold_in_adds_new_users_who_rated_known_items(spark, odd_dir, folder):
    new_user_factors, item_factors = vectors_by_side(
        factors.als_fold_in_users(spark, odd_dir, folder.path)
    )
    known_user_ids = {
        row[0] for row in collect_tuples(run_sql(inputs_sql.DEDUPED_RATINGS, odd_dir))
    }
    feed_ratings = [
        row[:3] for row in collect_tuples(run_sql(streams_sql.CURRENT_RATINGS, odd_dir))
    ]
    fold_in_ratings = [
        row
        for row in feed_ratings
        if row[0] not in known_user_ids and row[1] in item_factors
    ]
    assert_same_vectors(new_user_factors, solve_side(fold_in_ratings, item_factors))
    saved_users_df = FactorModel.load(folder / "model").users
    assert sorted(row.id for row in saved_users_df.collect()) == sorted(
        known_user_ids | new_user_factors.keys()
    )


def test_als_outperforms_item_mean_baseline_in_every_fold(spark, medium_dir):
    folds = factors.als_cross_validation(spark, medium_dir).collect()
    assert [row.fold for row in folds if row.als_rmse < row.item_mean_rmse] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_parameter_search_saves_best_model(spark, medium_dir, folder):
    report = sorted(
        factors.als_parameter_search(spark, medium_dir, folder.path).collect()
    )
    (best,) = [row for row in report if row.is_best]
    assert best.test_rmse == min(row.test_rmse for row in report) < best.item_mean_rmse
    assert (np.diff(np.reshape([row.train_rmse for row in report], (3, 3))) > 0).all()
    saved_factors = vectors_by_side(FactorModel.load(folder / "model").vectors())
    assert root_mean_square(
        errors(read_train_test_rows(medium_dir)[1], *saved_factors)
    ) == pytest.approx(best.test_rmse)


@pytest.mark.parametrize(
    "settings", [{"rank": 0}, {"iterations": 0}, {"regularization": 0}]
)
def test_rejects_invalid_params(settings):
    with pytest.raises(ValueError):
        AlsParams(**settings)
