"""Tests that cleaned ratings are partitioned by user, with heavy raters split across files."""

import pytest

from starcast.operators.cleaning import Holdout, rating_matrix
from tests.support import collect_tuples
from tests.traffic import make_dense_ratings


@pytest.mark.parametrize(
    "clean", [rating_matrix, lambda df: Holdout.split(df, df.limit(0)).train]
)
def test_only_heavy_raters_are_split_across_files(spark, configure, clean):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    heavy_rater_df = spark.range(10_000).selectExpr(
        "-1L AS user_id", "id AS item_id", "3D AS rating"
    )
    ratings_df = make_dense_ratings(spark, 200, 100, 20).union(heavy_rater_df)
    cleaned_df = clean(
        ratings_df.union(ratings_df.selectExpr("user_id", "item_id", "rating / 2"))
    )
    assert sorted(collect_tuples(cleaned_df)) == sorted(collect_tuples(ratings_df))
    files_per_user = dict(
        collect_tuples(
            cleaned_df.select("user_id", "_metadata.file_name")
            .distinct()
            .groupBy("user_id")
            .count()
        )
    )
    assert files_per_user.pop(-1) > 1
    assert set(files_per_user.values()) == {1}
