"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from starcast.plans import inputs_sql
from tests.support import run_sql, collect_tuples

Vectors = dict[int, np.ndarray]


def read_train_test_rows(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the training and test ratings."""
    rows = collect_tuples(run_sql(inputs_sql.HOLDOUT_SPLIT, data_dir))
    return [row[:3] for row in rows if row[3] == "train"], [
        row[:3] for row in rows if row[3] == "test"
    ]


def top_k_neighbors(train, pairs, k: int) -> list[tuple]:
    """Return each pair's top ``k`` neighbors as (user, item, rank, neighbor, weight, user's rating of neighbor)."""
    by_item = defaultdict(dict)
    by_user = defaultdict(dict)
    for user, item, rating in train:
        by_item[item][user] = by_user[user][item] = rating
    unit_vectors = {}
    for item, ratings in by_item.items():
        if len(set(ratings.values())) > 1:
            deviations = np.array(list(ratings.values())) - np.mean(
                list(ratings.values())
            )
            unit_vectors[item] = dict(
                zip(ratings, deviations / np.linalg.norm(deviations))
            )

    def compute_weight(item: int, neighbor: int) -> float:
        if item not in unit_vectors or neighbor not in unit_vectors:
            return 1e-6
        similarity = round(
            sum(
                x * unit_vectors[neighbor].get(user, 0)
                for user, x in unit_vectors[item].items()
            ),
            12,
        )
        return similarity * abs(similarity) ** 1.5

    rows = []
    for user, item in sorted(pair for pair in pairs if pair[1] in by_item):
        ranked = sorted(
            (-compute_weight(item, neighbor), neighbor)
            for neighbor in by_user[user]
            if neighbor != item
        )[:k]
        rows += [
            (user, item, rank, neighbor, -w, by_user[user][neighbor])
            for rank, (w, neighbor) in enumerate(ranked, 1)
        ]
    return rows


def vectors_by_id(df, column: str = "factors") -> Vectors:
    return {
        key: np.array(vector)
        for key, vector in collect_tuples(df.select("id", column))
        if vector is not None
    }


def transpose_ratings(ratings) -> list[tuple]:
    return [(item, user, rating) for user, item, rating in ratings]


def solve_side(
    ratings, fixed_factors: Vectors, regularization: float = 0.06
) -> Vectors:
    """Solve a ridge regression per target id from (target id, fixed id, rating) rows. Missing factors are zero."""
    rank = len(next(iter(fixed_factors.values())))
    grouped = defaultdict(list)
    for target_id, fixed_id, rating in ratings:
        grouped[target_id].append(
            [*fixed_factors.get(fixed_id, np.zeros(rank)), rating]
        )
    solutions = {}
    for target_id, rows in grouped.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        solutions[target_id] = np.linalg.solve(
            x.T @ x + regularization * len(rows) * np.eye(rank), x.T @ y
        )
    return solutions


def fixed_start_iterations(ratings):
    """Yield the user and item factors after each ALS iteration, indefinitely."""
    primes = (11, 13, 17, 19, 23, 29, 31, 37, 41, 43)
    users = {
        user: np.array([(1 + user % prime) / prime for prime in primes])
        for user, _, _ in ratings
    }
    while True:
        items = solve_side(transpose_ratings(ratings), users)
        users = solve_side(ratings, items)
        yield users, items


def errors(ratings, users: Vectors, items: Vectors) -> np.ndarray:
    """Return the prediction errors for pairs whose user and item both have factors."""
    warm_ratings = [
        (user, item, rating)
        for user, item, rating in ratings
        if user in users and item in items
    ]
    return np.array(
        [users[user] @ items[item] - rating for user, item, rating in warm_ratings]
    )


def root_mean_square(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def top_n_matches(
    queries: Vectors, candidates: Vectors, excluded: set[tuple], n: int
) -> list[tuple]:
    """Return each query's top ``n`` matches by dot product as (query, rank, match, score)."""
    rows = []
    for query, vector in sorted(queries.items()):
        scores = [
            (-(vector @ other), match)
            for match, other in candidates.items()
            if (query, match) not in excluded
        ]
        rows += [
            (query, rank, match, -score)
            for rank, (score, match) in enumerate(sorted(scores)[:n], 1)
        ]
    return rows


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-7
) -> None:
    assert actual.keys() == expected.keys()
    assert (
        max(np.abs(actual[key] - expected[key]).max() for key in expected) < tolerance
    )
