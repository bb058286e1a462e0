"""Tests that the mean fallback shuffles only pairs with a missing prediction."""

from starcast.operators.coldstart import MeanModel
from tests.support import ratings_frame, collect_tuples
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_warm_predictions_are_not_shuffled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    mean_model = MeanModel.fit(ratings_frame(spark, [(-1, -1, 4.0), (-2, -1, 2.0)]))
    actual = []
    warm_df = make_dense_ratings(spark, 2_000, 500, 10).withColumnRenamed(
        "rating", "prediction"
    )
    cold_rows = [
        (None, -1, 3.0, "item_mean"),
        (-1, -9, 4.0, "user_mean"),
        (9, -9, 2.5, "default"),
    ]
    scored_df = warm_df.union(
        spark.createDataFrame([(*row[:2], None) for row in cold_rows], warm_df.schema)
    )

    def apply_fallback():
        actual.extend(
            collect_tuples(
                mean_model.fill(scored_df, "als").select(*scored_df.columns, "source")
            )
        )

    assert measure_shuffle_write_bytes(spark, apply_fallback) < warm_df.count()
    assert sorted(actual, key=str) == sorted(
        [*cold_rows, *((*row, "als") for row in collect_tuples(warm_df))], key=str
    )
