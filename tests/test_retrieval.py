"""Tests for top-N retrieval against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.kernels.arrays import to_list_array
from starcast.kernels.top_scores import best_in_tile
from starcast.operators import retrieval
from starcast.operators.factors import FactorModel
from starcast.operators.retrieval import top_dot_products, nearest_by_cosine
from starcast.plans import factors
from tests.brute_force import top_n_matches, read_train_test_rows, vectors_by_id
from tests.support import pairs_frame, collect_tuples
from tests.traffic import measure_shuffle_write_bytes


def make_vector_df(spark, matrix):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "factors": to_list_array(matrix)})
    )


def load_saved_vectors(folder):
    model = FactorModel.load(folder / "model")
    return vectors_by_id(model.users), vectors_by_id(model.items)


def assert_top_matches(rows, queries, candidates, excluded):
    """Assert that scores are correct and equal the brute-force top 10. Rounding may reorder nearly tied matches."""
    rows, expected = sorted(rows), top_n_matches(queries, candidates, excluded, 10)
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert [row[3] for row in rows] == pytest.approx([row[3] for row in expected])
    assert [row[3] for row in rows] == pytest.approx(
        [queries[row[0]] @ candidates[row[2]] for row in rows]
    )
    assert len({(row[0], row[2]) for row in rows} - excluded) == len(rows)


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    n_queries=st.integers(0, 12),
    n_candidates=st.integers(0, 3_500),
)
def test_best_in_tile_matches_brute_force(seed, n_queries, n_candidates):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        rng.integers(-3, 4, (n, 2)).astype(float) for n in (n_queries, n_candidates)
    )
    excluded = rng.integers(0, [13, 3_500], (8_000, 2))
    query_table = pa.table(
        {
            "id": np.arange(n_queries),
            "factors": to_list_array(queries),
            "floor": np.full(n_queries, -np.inf),
        }
    )
    excluded_table = pa.table({"id": excluded[:, 0], "match_id": excluded[:, 1]})
    tile = pa.table(
        {
            "candidate_id": np.arange(n_candidates),
            "candidate_factors": to_list_array(candidates),
        }
    )
    actual = best_in_tile(
        pa.concat_tables([excluded_table, query_table], promote_options="default"),
        tile,
        rank=2,
        n=4,
    )
    expected = top_n_matches(
        dict(enumerate(queries)),
        dict(enumerate(candidates)),
        set(map(tuple, excluded)),
        4,
    )
    assert collect_tuples(actual) == [
        (query, match, score) for query, _, match, score in expected
    ]


def test_tiered_search_is_exact_with_ties_zero_vectors_and_hot_query(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    queries = rng.integers(-2, 3, (45, 3)).astype(float)
    candidates = rng.integers(-2, 3, (150, 3)) * 2.0 ** rng.integers(-3, 3, (150, 1))
    queries[1] = candidates[5] = 0
    excluded = {(0, match) for match in range(148)} | set(
        map(tuple, rng.integers(0, [45, 150], (600, 2)).tolist())
    )
    excluded_df = pairs_frame(spark, excluded).toDF("id", "match_id")
    actual = top_dot_products(
        make_vector_df(spark, queries),
        make_vector_df(spark, candidates),
        3,
        5,
        excluded_df,
    )
    assert sorted(collect_tuples(actual)) == top_n_matches(
        dict(enumerate(queries)), dict(enumerate(candidates)), excluded, 5
    )


def test_search_prunes_most_candidates_when_norms_are_equal(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "CONE_SIZE", 30)
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(25, 10))
    queries, candidates = (
        centroids[rng.integers(0, 25, n)] + rng.normal(0, 0.1, (n, 10))
        for n in (60, 2_000)
    )
    candidates *= 1.5 / np.linalg.norm(candidates, axis=1, keepdims=True)
    original_match_in_cells = retrieval._match_in_cells
    scored_counts = []

    def spy_match_in_cells(cell_queries, cell_candidates, *args):
        scored_counts.append(
            cell_queries.select("cell").join(cell_candidates, "cell").count()
        )
        return original_match_in_cells(cell_queries, cell_candidates, *args)

    monkeypatch.setattr(retrieval, "_match_in_cells", spy_match_in_cells)
    no_exclusions = pairs_frame(spark, []).toDF("id", "match_id")
    actual = top_dot_products(
        make_vector_df(spark, queries),
        make_vector_df(spark, candidates),
        10,
        10,
        no_exclusions,
    )
    assert_top_matches(
        collect_tuples(actual),
        dict(enumerate(queries)),
        dict(enumerate(candidates)),
        set(),
    )
    assert 0 < sum(scored_counts) < 0.1 * len(queries) * len(candidates)


def test_recommendations_are_top_unrated_items(spark, odd_dir, folder):
    factors.als_recommend_items(spark, odd_dir, folder.path)
    rated_pairs = {row[:2] for split in read_train_test_rows(odd_dir) for row in split}
    assert_top_matches(
        collect_tuples(folder.read("recommendations")),
        *load_saved_vectors(folder),
        rated_pairs,
    )


def test_audiences_are_top_non_raters(spark, odd_dir, folder):
    rows = collect_tuples(factors.als_item_audiences(spark, odd_dir, folder.path))
    rated_pairs = {
        (item, user)
        for split in read_train_test_rows(odd_dir)
        for user, item, _ in split
    }
    assert_top_matches(rows, *reversed(load_saved_vectors(folder)), rated_pairs)


def test_ranking_quality_counts_liked_items_in_top_ten(spark, small_dir, folder):
    rows = factors.als_ranking_quality(spark, small_dir, folder.path).collect()
    (train, test), (users, items) = read_train_test_rows(small_dir), load_saved_vectors(
        folder
    )
    liked = {
        (user, item) for user, item, rating in test if rating >= 4 and user in users
    }
    recommendations = [
        (row.user_id, position, item, users[row.user_id] @ items[item])
        for row in rows
        for position, item in enumerate(row.top_items, 1)
    ]
    assert_top_matches(
        recommendations,
        {user: users[user] for user, _ in liked},
        items,
        {row[:2] for row in train},
    )
    assert any(row.n_hits for row in rows)
    for row in rows:
        n_liked = sum(user == row.user_id for user, _ in liked)
        hits = [
            position
            for position, item in enumerate(row.top_items, 1)
            if (row.user_id, item) in liked
        ]
        idcg = sum(1 / math.log2(position + 2) for position in range(min(n_liked, 10)))
        expected = (
            n_liked,
            len(hits),
            len(hits) / n_liked,
            sum(1 / math.log2(position + 1) for position in hits) / idcg,
        )
        assert (row.n_liked, row.n_hits, row.recall, row.ndcg) == pytest.approx(
            expected
        )


def test_cosine_search_has_high_recall_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(18_000, 10))
    vectors[:6_000] = vectors[0]
    actual = (
        nearest_by_cosine(make_vector_df(spark, vectors), rank=10, n=10)
        .toPandas()
        .sort_values(["id", "place"])
    )
    assert len(actual) == 180_000 and not (actual.id == actual.match_id).any()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    np.testing.assert_allclose(
        actual.score,
        (unit_vectors[actual.id] * unit_vectors[actual.match_id]).sum(axis=1),
    )
    scores = actual.score.to_numpy().reshape(-1, 10)
    tenth_best = np.sort(unit_vectors[-500:] @ unit_vectors.T, axis=1)[:, [-11]]
    assert (scores[-500:] >= tenth_best - 1e-9).mean() > 0.95
    assert scores[:6_000].min() == pytest.approx(1)


def test_similar_items_exclude_zero_vectors(spark, odd_dir, folder):
    rows = collect_tuples(factors.als_similar_items(spark, odd_dir, folder.path))
    _, items = load_saved_vectors(folder)
    unit_vectors = {
        item: vector / np.linalg.norm(vector)
        for item, vector in items.items()
        if vector.any()
    }
    assert 601 in items.keys() - unit_vectors.keys()
    assert_top_matches(
        rows, unit_vectors, unit_vectors, {(item, item) for item in unit_vectors}
    )


def test_matches_finalized_in_first_tier_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "FIRST_TIER", 100)
    rng = np.random.default_rng(4)
    queries = rng.uniform(1, 2, (3_000, 2))
    candidates = rng.uniform(1, 2, (130, 2))
    queries[:20] *= -1
    candidates[100:] /= 10
    input_dfs = (make_vector_df(spark, queries), make_vector_df(spark, candidates))
    actual = []
    no_exclusions = pairs_frame(spark, []).toDF("id", "match_id")
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: actual.extend(
            collect_tuples(top_dot_products(*input_dfs, 2, 10, no_exclusions))
        ),
    )
    assert_top_matches(
        actual, dict(enumerate(queries)), dict(enumerate(candidates)), set()
    )
    assert 0 < shuffle_bytes < 25 * len(actual)


def test_additional_probes_prune_low_scores_before_shuffle(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 20)
    monkeypatch.setattr(retrieval, "CELL_SIZE", 100)
    vectors = np.random.default_rng(5).normal(size=(2_000, 3))
    actual = []
    vector_df = make_vector_df(spark, vectors)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: actual.extend(
            collect_tuples(nearest_by_cosine(vector_df, rank=3, n=10, probes=20))
        ),
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:11]
    assert [row[2] for row in sorted(actual)] == expected.ravel().tolist()
    assert 0 < shuffle_bytes < 250 * len(actual)
