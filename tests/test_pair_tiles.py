"""Tests that stored similarities match the reference for any tiling, without shuffling one row per item pair."""

from datetime import datetime

from starcast.operators import histories, pair_tiles
from starcast.operators.feed import apply_feed
from starcast.operators.similarity import similarity_table
from starcast.operators.similarity_store import SimilarityStore
from starcast.plans import similarity_sql
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table
from tests.support import (
    arrow_table,
    assert_same_rows,
    ratings_frame,
    run_sql,
    collect_tuples,
)
from tests.traffic import measure_shuffle_write_bytes, make_dense_ratings


def test_build_refresh_and_read_shuffle_under_20_bytes_per_pair(
    spark, folder, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings_df = make_dense_ratings(spark, 150, 600, 50)
    store = SimilarityStore(folder)
    results = []
    events_df = ratings_df.filter("(user_id + item_id) % 10 = 0").selectExpr(
        "user_id",
        "item_id",
        "nullif(5 - rating, 0) AS rating",
        "1L AS event_id",
        "timestamp_ntz'2025' AS rated_at",
    )

    def build_refresh_and_read():
        store.start_from(ratings_df)
        store.refresh(events_df)
        results.append(materialize(store.read()))

    assert (
        measure_shuffle_write_bytes(spark, build_refresh_and_read)
        < 20 * results[0].count()
    )
    assert_same_rows(
        results[0],
        similarity_table(materialize(apply_feed(ratings_df, events_df))).toArrow(),
    )


def test_similarities_match_reference_with_many_shards_tiles_and_parts(
    spark, odd_dir, folder, monkeypatch
):
    monkeypatch.setattr(histories, "RATINGS_PER_SHARD", 200)
    monkeypatch.setattr(pair_tiles, "LOAD_PER_TILE", 1_000)
    monkeypatch.setattr(pair_tiles, "LOAD_PER_PART", 20)
    events_df = read_table(spark, odd_dir, "rating_events")
    store = SimilarityStore(folder)
    store.pairs.compact_after = 2
    store.start_from(read_table(spark, odd_dir, "ratings"))
    for remainder in range(3):
        store.refresh(events_df.filter(f"event_id % 3 = {remainder}"))
    assert_same_rows(
        store.read(), run_sql(similarity_sql.SIMILARITY_AFTER_FEED, odd_dir)
    )


def test_insert_delete_and_reinsert_pair_with_int64_boundary_ids(spark, folder):
    min_id = -(2**63)
    max_id = 2**63 - 1
    store = SimilarityStore(folder)
    store.start_from(ratings_frame(spark, [(1, min_id, 0.0)]))
    assert store.read().isEmpty()
    for day, rating in enumerate([3.3, None, 0.0], 1):
        event = day, 1, max_id, rating, datetime(2025, 1, day)
        store.refresh(spark.createDataFrame(arrow_table("rating_events", [event])))
        assert collect_tuples(store.read()) == (
            [] if rating is None else [(min_id, max_id, 1, None)]
        )
