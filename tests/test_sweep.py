"""A parameter sweep over packed histories aggregates neighbors in the same task that selects them."""

import numpy as np
import pytest

from starcast.operators import histories
from starcast.operators.histories import ShardedHistories
from starcast.operators.knn import ItemKnn
from tests.brute_force import read_train_test_rows
from tests.support import ratings_frame, collect_tuples


@pytest.mark.parametrize("load_per_reader", [histories.LOAD_PER_READER, 4_000])
def test_sweep_emits_one_row_per_pair_and_matches_precomputed(
    spark, odd_dir, monkeypatch, load_per_reader
):
    monkeypatch.setattr(histories, "LOAD_PER_READER", load_per_reader)
    train, test = (ratings_frame(spark, rows) for rows in read_train_test_rows(odd_dir))
    original_heaviest = ShardedHistories.heaviest
    row_counts = []

    def spy_heaviest(*args):
        df = original_heaviest(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(ShardedHistories, "heaviest", spy_heaviest)
    on_demand, precomputed = (
        ItemKnn.fit(train, on_demand=mode).sweep(test, [2, 5], [1, 2.5])
        for mode in (True, False)
    )
    np.testing.assert_allclose(
        sorted(collect_tuples(on_demand)),
        sorted(collect_tuples(precomputed)),
        rtol=1e-9,
    )
    assert 0 < sum(row_counts) <= test.count()


@pytest.mark.parametrize("load_per_reader", [histories.LOAD_PER_READER, 4_000])
def test_reader_emits_one_row_per_prediction(
    spark, odd_dir, monkeypatch, load_per_reader
):
    monkeypatch.setattr(histories, "LOAD_PER_READER", load_per_reader)
    train, test = (ratings_frame(spark, rows) for rows in read_train_test_rows(odd_dir))
    original_heaviest = ShardedHistories.heaviest
    reader_outputs = []

    def spy_heaviest(*args):
        reader_outputs.append(original_heaviest(*args))
        return reader_outputs[-1]

    monkeypatch.setattr(ShardedHistories, "heaviest", spy_heaviest)
    columns = "user_id", "item_id", "source", "n_negative", "round(raw_prediction, 7)"
    on_demand, precomputed = (
        ItemKnn.fit(train, on_demand=mode).predict(test).selectExpr(*columns)
        for mode in (True, False)
    )
    assert sorted(collect_tuples(on_demand)) == sorted(collect_tuples(precomputed))
    assert 0 < reader_outputs[0].count() <= test.count()
