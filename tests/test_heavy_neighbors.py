"""Tests for nearest-neighbor lists with heavy raters, validated against a dense matrix product."""

import numpy as np
import pytest

from starcast.operators import heavy_raters, similarity
from tests.support import ratings_frame, collect_tuples

N_ITEMS = 600


def compute_dense_neighbors(rows, k: int) -> list[tuple]:
    users, items, values = map(np.array, zip(*rows))
    ratings = np.full((users.max() + 1, N_ITEMS), np.nan)
    ratings[users, items] = values
    rated_mask = np.isfinite(ratings).astype(float)
    centered = np.nan_to_num(ratings - np.nanmean(ratings, axis=0))
    normalized = centered / np.maximum(np.linalg.norm(centered, axis=0), 1e-3)
    scores = (normalized.T @ normalized).round(12) * (1 - np.eye(N_ITEMS))
    co_rating_counts = rated_mask.T @ rated_mask
    return [
        (item, rank, neighbor, scores[item, neighbor], co_rating_counts[item, neighbor])
        for item in range(N_ITEMS)
        for rank, neighbor in enumerate(np.argsort(-scores[item], kind="stable")[:k], 1)
        if scores[item, neighbor] > 0
    ]


@pytest.mark.parametrize(
    ("n_heavy", "n_others", "values", "summed_share"),
    [
        (1, 1, [1.0, 5.0], 0.03),
        (2, 3, np.arange(11) / 2, 0.3),
        (10, 2, np.arange(41) / 8, 1),
    ],
    ids=["one rater and only ties", "two raters", "ten raters"],
)
def test_neighbors_are_exact_with_candidate_pruning(
    spark, monkeypatch, n_heavy, n_others, values, summed_share
):
    rng = np.random.default_rng(n_heavy)
    pairs = [
        (user, item)
        for user in range(n_heavy)
        for item in range(N_ITEMS)
        if rng.random() < 0.9
    ]
    pairs += [
        (10 + int(user), item)
        for item in range(N_ITEMS)
        for user in rng.choice(900, n_others, replace=False)
    ]
    rows = [(user, item, float(rng.choice(values))) for user, item in pairs]
    candidate_counts = []

    def spy_terms_on(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return heavy_raters.terms_on(candidates_df, *args)

    monkeypatch.setattr(heavy_raters, "HEAVY_HISTORY", 100)
    monkeypatch.setattr(similarity, "terms_on", spy_terms_on)
    actual = sorted(
        collect_tuples(similarity.nearest_items(ratings_frame(spark, rows), 5))
    )
    np.testing.assert_allclose(actual, compute_dense_neighbors(rows, 5), atol=1e-11)
    assert 0 < sum(candidate_counts) <= summed_share * N_ITEMS * (N_ITEMS - 1) / 2
