import math
import random

import pytest

from starcast.operators import heavy_raters, similarity
from starcast.operators.batch_scoring import score_in_batches
from starcast.operators.knn import ItemKnn, KnnParams
from starcast.operators.metrics import error_report
from starcast.plans import knn, knn_sql
from starcast.schema import RatingScale
from starcast.sources.storage import materialize
from tests.brute_force import top_k_neighbors
from tests.support import (
    SMALL_TEST,
    SMALL_TRAIN,
    assert_same_rows,
    largest_partition_fraction,
    pairs_frame,
    ratings_frame,
    run_sql,
    collect_tuples,
)

SMALL_PREDICTIONS = {
    (1, 99): (3.333333, "user_mean"),
    (4, 10): (0.071978, "knn"),
    (5, 10): (3.0, "out_of_range"),
    (6, 10): (4.0, "knn"),
    (7, 10): (3.0, "zero_weight"),
    (9, 20): (3.5, "item_mean"),
    (9, 99): (2.5, "default"),
}


@pytest.fixture(scope="module")
def model(spark):
    return ItemKnn.fit(ratings_frame(spark, SMALL_TRAIN))


def collect_predictions_by_pair(scored_df):
    return {
        (row.user_id, row.item_id): (round(row.prediction, 6), row.source)
        for row in scored_df.collect()
    }


def predict_one(spark, train, pair):
    pairs_df = pairs_frame(spark, [pair])
    return (
        ItemKnn.fit(ratings_frame(spark, train), targets=pairs_df)
        .predict(pairs_df)
        .first()
        .prediction
    )


def test_all_prediction_sources_and_error_buckets(spark, model):
    scored_df = materialize(model.predict(ratings_frame(spark, SMALL_TEST)))
    report = sorted(error_report(scored_df).collect())
    assert collect_predictions_by_pair(scored_df) == SMALL_PREDICTIONS
    assert [(row.n_pairs, row.n_fallback) for row in report] == [
        (3, 2),
        (1, 1),
        (1, 1),
        (1, 1),
        (1, 0),
    ]
    assert report[0].rmse == pytest.approx(2.274658)


def test_zero_weight_prediction_is_nan_when_configured(spark, model):
    nan_model = ItemKnn(model.means, model.similarity, KnnParams(on_zero_weight="nan"))
    report = sorted(
        error_report(nan_model.predict(ratings_frame(spark, SMALL_TEST))).collect()
    )
    assert [row.n_pairs for row in report] == [2, 1, 1, 1, 1]
    assert math.isnan(report[0].rmse)


def test_null_prediction_is_excluded_from_error_buckets(spark):
    rows = [(3.0, None, "als"), (3.0, 3.5, "als")]
    scored_df = spark.createDataFrame(
        rows, "rating double, prediction double, source string"
    )
    assert [row.n_pairs for row in sorted(error_report(scored_df).collect())] == [
        1,
        0,
        0,
        0,
        0,
    ]


def test_neighbors_exclude_target_item(spark, model):
    neighbors_df = model.neighbors(pairs_frame(spark, [(1, 10)]))
    assert sorted(
        collect_tuples(neighbors_df.select("neighbor_rank", "neighbor_id"))
    ) == [(1, 20), (2, 30)]


@pytest.mark.parametrize(("n_unrelated", "expected"), [(19, 4.0), (18, 1.0)])
def test_zero_similarity_ranks_above_negative_similarity(spark, n_unrelated, expected):
    train = [
        (1, 1, 5.0),
        (2, 1, 1.0),
        (1, 2, 5.0),
        (100, 2, 4.0),
        (1, 3, 1.0),
        (100, 3, 2.0),
    ]
    train += [
        row
        for item in range(101, 101 + n_unrelated)
        for row in ((100, item, 3.0), (200, item, 5.0))
    ]
    assert predict_one(spark, train, (100, 1)) == expected


def test_tie_at_rank_k_prefers_lower_id(spark):
    train = [
        (1, 1, 3.0),
        (100, 121, 1.0),
        *[(100, item, 4.0) for item in range(101, 121)],
    ]
    assert predict_one(spark, train, (100, 1)) == 4.0


def test_custom_rating_scale_sets_valid_range_and_default(spark):
    scaled_ratings = [(user, item, 2 * rating) for user, item, rating in SMALL_TRAIN]
    model = ItemKnn.fit(
        ratings_frame(spark, scaled_ratings), scale=RatingScale(1, 10, 5.5)
    )
    actual = collect_predictions_by_pair(
        model.predict(pairs_frame(spark, [(4, 10), (6, 10), (9, 99)]))
    )
    assert actual == {
        (4, 10): (6.0, "out_of_range"),
        (6, 10): (8.0, "knn"),
        (9, 99): (5.5, "default"),
    }


@pytest.mark.parametrize("n_heavy", [1, 2, 10])
def test_isolating_heavy_raters_preserves_neighbors_and_reduces_item_pairs(
    spark, monkeypatch, n_heavy
):
    monkeypatch.setattr(heavy_raters, "HEAVY_HISTORY", 50)
    rng = random.Random(n_heavy)
    rated_pairs = {
        (user, item)
        for user in range(n_heavy)
        for item in [*rng.sample(range(120), 90), 200 + user, -user - 1]
    }
    rated_pairs |= {(rng.randrange(10, 90), rng.randrange(120)) for _ in range(260)}
    train = [(*pair, rng.choice([1.0, 3.0, 3.0, 5.0])) for pair in sorted(rated_pairs)]
    target_pairs = [
        (user, item) for user in (0, 1, 10, 11, 12) for item in range(-2, 120)
    ]

    model = ItemKnn.fit(ratings_frame(spark, train), KnnParams(k=3))
    actual = sorted(collect_tuples(model.neighbors(pairs_frame(spark, target_pairs))))
    expected = top_k_neighbors(train, target_pairs, 3)
    assert model.similarity.links.count() < 90 * 89 / 2 / 5
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


@pytest.mark.parametrize("n_unrelated", [0, 4_000])
def test_ties_after_rounding_prefer_lower_id_regardless_of_history_length(
    spark, n_unrelated
):
    train = [
        (0, 1, 3.01),
        (1, 1, 1.0),
        (2, 1, 5.0),
        *[(0, 10_000 + n, 3.0) for n in range(n_unrelated)],
    ]
    for n in range(30):
        train += [
            (0, 100 + n, 4 + n * 1e-11),
            (1_000 + n, 100 + n, 1.0),
            (2_000 + n, 100 + n, 5.0),
        ]
    ratings_df = ratings_frame(spark, train)
    nearest_items_df = similarity.nearest_items(ratings_df, 20).filter("item_id = 1")
    knn_neighbors_df = ItemKnn.fit(
        ratings_df, KnnParams(zero_norm_weight=0.0)
    ).neighbors(pairs_frame(spark, [(0, 1)]))
    for df in (nearest_items_df, knn_neighbors_df):
        assert sorted(
            collect_tuples(df.select("neighbor_rank", "neighbor_id"))
        ) == list(enumerate(range(100, 120), 1))


@pytest.mark.parametrize("second_rating", [5.0, 1.0], ids=["varied", "flat"])
def test_new_item_requested_by_all_users_does_not_skew_partitions(
    spark, configure, second_rating
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 8)
    ratings_df = spark.range(60_000).selectExpr(
        "id AS user_id", "1L AS item_id", "double(id % 5) AS rating"
    )
    model = ItemKnn.fit(
        ratings_df.union(ratings_frame(spark, [(-1, 2, 1.0), (-2, 2, second_rating)]))
    )
    candidates_df = model._candidates(
        ratings_df.selectExpr("user_id", "2L AS item_id"), k=20
    )
    assert (
        largest_partition_fraction(
            candidates_df.filter("similarity IS NULL OR similarity = 0")
        )
        < 2 / 8
    )


def test_enumerating_required_item_pairs_preserves_neighbors(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "FEW_TARGETS", math.inf)
    assert_same_rows(
        knn.knn_neighbors(spark, small_dir),
        run_sql(knn_sql.CHOSEN_NEIGHBORS, small_dir),
    )


def test_batch_scoring_resumes_without_rescoring_completed_pairs(
    spark, folder, monkeypatch
):
    train_df = ratings_frame(spark, SMALL_TRAIN)
    requests_df = pairs_frame(spark, [*SMALL_TEST * 2, (None, 10)])
    original_predict, batches = ItemKnn.predict, []

    def predict_or_interrupt(self, pairs_df):
        batches.append(None if len(batches) == 1 else collect_tuples(pairs_df))
        if batches[-1] is None:
            raise InterruptedError
        return original_predict(self, pairs_df)

    monkeypatch.setattr(ItemKnn, "predict", predict_or_interrupt)
    with pytest.raises(InterruptedError):
        score_in_batches(train_df, requests_df, folder, pairs_per_installment=4)
    assert 0 < len(batches[0]) < len(SMALL_TEST)

    assert (
        collect_predictions_by_pair(score_in_batches(train_df, requests_df, folder))
        == SMALL_PREDICTIONS
    )
    assert score_in_batches(train_df, requests_df, folder).count() == len(SMALL_TEST)
    assert sorted(pair for batch in batches for pair in batch or []) == sorted(
        SMALL_PREDICTIONS
    )


def test_batch_scoring_ignores_checkpoints_from_different_ratings_or_params(
    spark, folder
):
    def score(train, requests, k: int) -> dict:
        input_dfs = ratings_frame(spark, train), pairs_frame(spark, requests)
        return collect_predictions_by_pair(
            score_in_batches(*input_dfs, folder, KnnParams(k=k))
        )

    train = [(1, 1, 3.0), (2, 2, 1.0), (2, 3, 2.0)]
    assert score(train, [(2, 1), (9, 1)], k=1) == {
        (2, 1): (1.0, "knn"),
        (9, 1): (3.0, "item_mean"),
    }
    assert score(train, [(2, 1)], k=1) == {(2, 1): (1.0, "knn")}
    assert score(train, [(2, 1)], k=2) == {(2, 1): (1.5, "knn")}
    assert score([(1, 1, 3.0), (2, 2, 5.0), (2, 3, 2.0)], [(2, 1)], k=1) == {
        (2, 1): (5.0, "knn")
    }


@pytest.mark.parametrize(
    "settings", [{"k": 0}, {"rho": 0.5}, {"on_zero_weight": "zero"}]
)
def test_rejects_invalid_params(settings):
    with pytest.raises(ValueError):
        KnnParams(**settings)
