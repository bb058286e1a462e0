"""Tests for recommending from neighbor lists that are too large to broadcast."""

from starcast.kernels import neighbors
from starcast.operators import histories
from starcast.operators.knn_recommend import recommend
from starcast.operators.similarity import nearest_items
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_recommend_does_not_shuffle_item_pairs_or_per_rating_neighbor_lists(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings = make_dense_ratings(spark, 300, 1_000, 100)
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: recommend(ratings, nearest_items(ratings, 20)).collect()
        )
        < 120 * ratings.count()
    )
