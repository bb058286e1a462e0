"""Tests that an ALS fit shuffles ratings to blocks in packed form, and blocks to shards only once."""

from starcast.operators import als
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_fit_shuffles_under_10_bytes_per_rating(spark, folder):
    ratings_df = make_dense_ratings(spark, 6_000, 20, 30)
    models = []
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: models.append(als.fit(ratings_df, folder=folder))
        )
        < 10 * ratings_df.count()
    )
    assert (
        models[0].vectors().selectExpr("sum(n_ratings)").first()[0]
        == 2 * ratings_df.count()
    )
