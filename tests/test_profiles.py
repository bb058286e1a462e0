import random
from collections import defaultdict

import numpy as np
import pytest

from starcast.operators.components import find_rating_components
from starcast.operators.sketches import matrix_growth, popular_items
from starcast.operators.statistics import paginate_ratings
from starcast.plans import knn, knn_sql, profiles
from starcast.sources.tables import read_table
from tests.brute_force import root_mean_square, read_train_test_rows
from tests.support import ratings_frame, run_sql, collect_tuples


def find_connected_components(ratings):
    adjacency = defaultdict(set)
    for user, item, _ in ratings:
        adjacency["user", user].add(("item", item))
        adjacency["item", item].add(("user", user))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        unvisited -= component
        user_ids = [node_id for side, node_id in component if side == "user"]
        rows += [
            (*node, min(user_ids), len(user_ids), len(component) - len(user_ids))
            for node in component
        ]
    return sorted(rows)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
def test_connected_components_match_breadth_first_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    components_df = profiles.rating_graph_components(spark, data_dir)
    assert sorted(collect_tuples(components_df)) == find_connected_components(
        read_train_test_rows(data_dir)[0]
    )


def test_connected_components_merge_long_chains_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    ids = random.Random(3).sample(range(-500, 500), 300)
    ratings = [
        (ids[n], ids[n + step], 1.0) for n in range(299) for step in (0, 1) if n != 100
    ]
    assert sorted(
        collect_tuples(find_rating_components(ratings_frame(spark, ratings)))
    ) == find_connected_components(ratings)


def test_pagination_returns_each_rating_once_in_order(spark, as_if_large):
    counts = {1: 95, 2: 10, 3: 11, 4: 1, 5: 20}
    ratings = [
        (-user, item, 3.0) for item, count in counts.items() for user in range(count)
    ]
    pages = paginate_ratings(
        ratings_frame(spark, ratings), "item_id", "user_id", page_size=10
    ).collect()
    assert sorted(
        (*row[:3], [entry.user_id for entry in row.entries]) for row in pages
    ) == [
        (item, start // 10, count, list(range(1 - count, 1))[start : start + 10])
        for item, count in counts.items()
        for start in range(0, count, 10)
    ]


def test_growth_estimates_are_within_tolerance(spark, medium_dir):
    query = """
    WITH usable AS (
        SELECT *, date_trunc('month', rated_at)::DATE AS month FROM ratings WHERE rating BETWEEN 0 AND 5
    )
    SELECT until, count(*), count(DISTINCT user_id), count(DISTINCT item_id), count(DISTINCT (user_id, item_id))
    FROM usable JOIN (SELECT DISTINCT month AS until FROM usable) ON month <= until GROUP BY ALL ORDER BY 1"""
    exact = collect_tuples(run_sql(query, medium_dir))
    estimated = sorted(collect_tuples(profiles.approx_matrix_growth(spark, medium_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in estimated], [row[2:] for row in exact], rtol=0.03
    )


def test_growth_estimates_are_invariant_to_duplicates_and_partitioning(
    spark, medium_dir, as_if_large
):
    ratings_df = read_table(spark, medium_dir, "ratings")
    expected_df, actual_df = (
        matrix_growth(df, 9).drop("n_rows")
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(7))
    )
    assert sorted(collect_tuples(expected_df)) == sorted(collect_tuples(actual_df))


def test_popular_items_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, as_if_large
):
    item_expr = "CASE WHEN id < 100000 THEN -1 WHEN id < 100600 THEN -2 WHEN id < 101049 THEN -3 ELSE id END AS item_id"
    ratings_df = (
        spark.range(300_000).repartition(5).selectExpr(item_expr, "4D AS rating")
    )
    actual = {
        row.item_id: row.approx_ratings for row in popular_items(ratings_df).collect()
    }
    assert actual == pytest.approx({-1: 100_000, -2: 600}, abs=150)


@pytest.mark.parametrize("data", ["medium_dir", "empty_dir"])
def test_popular_items_match_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = (
        "SELECT item_id, count(*) FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY 1"
    )
    counts = dict(collect_tuples(run_sql(query, data_dir)))
    estimates = collect_tuples(profiles.approx_popular_items(spark, data_dir))
    total = sum(counts.values())
    assert {item for item, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for item, estimate, n_total in estimates:
        assert (
            n_total == total
            and counts[item] >= 0.0015 * total
            and abs(estimate - counts[item]) <= 0.0005 * total
        )


def get_holdout_errors(data_dir):
    return np.sort(
        [
            abs(row[3] - row[2])
            for row in collect_tuples(run_sql(knn_sql.HOLDOUT_PREDICTIONS, data_dir))
        ]
    )


def test_error_quantiles_are_within_rank_tolerance(spark, medium_dir):
    errors = get_holdout_errors(medium_dir)
    quantiles = collect_tuples(knn.approx_error_quantiles(spark, medium_dir))
    assert [pct for pct, _ in quantiles] == [50, 90, 95, 99]
    for pct, value in quantiles:
        rank = pct * len(errors) // 100
        assert errors[rank - 5] - 1e-9 <= value <= errors[rank + 5] + 1e-9


@pytest.mark.parametrize("sample_size", [5_000, 20_000])
def test_sampled_rmse_is_within_tolerance(spark, medium_dir, sample_size):
    errors = get_holdout_errors(medium_dir)
    estimate = knn.approx_knn_rmse(spark, medium_dir, sample_size).first()
    assert (estimate.n_pairs, estimate.n_sampled) == (
        len(errors),
        min(sample_size, len(errors)),
    )
    assert estimate.rmse == pytest.approx(root_mean_square(errors), rel=0.05)
