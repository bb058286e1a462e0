from datetime import datetime

import pytest

from starcast.operators.feed import RatingTable
from starcast.operators.similarity import pearson_table, similarity_table, weight
from starcast.operators.similarity_store import SimilarityStore
from starcast.plans import similarity_sql
from starcast.sources.tables import read_table
from tests.support import (
    SMALL_TRAIN,
    arrow_table,
    assert_same_rows,
    ratings_frame,
    run_sql,
    collect_tuples,
)


def test_norms_include_all_raters_and_amplification_preserves_sign(spark):
    table = similarity_table(ratings_frame(spark, SMALL_TRAIN)).filter("item_id = 10")
    assert sorted(
        collect_tuples(
            table.select("neighbor_id", "n_coraters", "similarity", weight())
        )
    ) == [
        pytest.approx((20, 3, 0.632456, 0.318108), abs=1e-6),
        pytest.approx((30, 2, -0.894427, -0.756593), abs=1e-6),
        (40, 1, None, 0.000001),
    ]


def test_pearson_uses_only_coraters(spark):
    table = pearson_table(ratings_frame(spark, SMALL_TRAIN)).filter("item_id = 10")
    assert sorted(collect_tuples(table)) == [(10, 20, 3, 1.0), (10, 30, 2, -1.0)]


def test_rating_update_writes_only_user_pairs_but_updates_all_item_similarities(
    spark, folder
):
    store = SimilarityStore(folder)
    store.start_from(ratings_frame(spark, SMALL_TRAIN))
    store.refresh(
        spark.createDataFrame(
            arrow_table("rating_events", [(1, 4, 20, 1.0, datetime(2025, 1, 1))])
        )
    )
    assert collect_tuples(
        folder.read("pairs/changes/version=1").select("item_id", "neighbor_id")
    ) == [(20, 30)]
    updated_ratings = [
        (4, 20, 1.0) if row[:2] == (4, 20) else row for row in SMALL_TRAIN
    ]
    assert_same_rows(
        store.read(), similarity_table(ratings_frame(spark, updated_ratings)).toArrow()
    )


def test_incremental_refresh_after_failure_matches_full_rebuild(spark, odd_dir, folder):
    events = read_table(spark, odd_dir, "rating_events")
    store = SimilarityStore(folder)
    store.start_from(read_table(spark, odd_dir, "ratings"))
    store.refresh(events.filter("event_id >= 200"))
    rows_before_failure = store.read().toArrow()

    def fail_write(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RatingTable, "write", fail_write)
        store.refresh(events)
    assert_same_rows(store.read(), rows_before_failure)

    store.refresh(events)
    store.refresh(events)
    assert store.pairs.next_version() == 3, "a feed seen before writes nothing"
    assert_same_rows(
        store.read(), run_sql(similarity_sql.SIMILARITY_AFTER_FEED, odd_dir)
    )
