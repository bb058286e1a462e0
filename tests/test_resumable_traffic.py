"""Checkpointing every ALS iteration adds writes but no extra shuffles."""

from starcast.operators import als
from starcast.operators.als import AlsParams
from starcast.operators.user_shards import UserShards
from starcast.sources.storage import materialize
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_checkpointed_iteration_shuffles_items_once_and_no_ratings(spark, folder):
    ratings = make_dense_ratings(spark, 1_000, 400, 20)
    params = AlsParams(iterations=1)
    shards = UserShards.prepare(ratings, [params.regression()])
    items = als.fit_items(shards, params)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    baseline_bytes = measure_shuffle_write_bytes(
        spark, lambda: materialize(shards.next_items(items))
    )
    one_iter_bytes = measure_shuffle_write_bytes(
        spark, lambda: als.fit_resumable(ratings, folder / "one", params)
    )
    two_iter_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: als.fit_resumable(ratings, folder / "two", AlsParams(iterations=2)),
    )
    assert 0 < two_iter_bytes - one_iter_bytes < 0.95 * baseline_bytes
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
