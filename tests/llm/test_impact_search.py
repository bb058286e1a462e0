import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.llm import impact_search, jobs, jobs_sql
from starcast.llm.impact_search import ImpactIndex, quantize
from starcast.llm.kernels.impacts import Shard, search_shard
from starcast.sources.storage import scratch_scope
from tests.llm.support import run_sql, sort_rows, with_conflicting_columns
from tests.support import assert_same_rows


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), key)
            for key, v in vectors.items()
            if key != query_id
        ]
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def brute_force_all_pairs(rows: list[tuple[int, list[float]]], k: int) -> list[tuple]:
    """Like ``brute_force``, but quantize the embeddings, allow duplicate ids and use every row as a query."""
    vectors = {(key, tuple(math.floor(64 * x) for x in v)) for key, v in rows}
    top_k = []
    for query_id in {key for key, _ in vectors}:
        query_vectors = [v for key, v in vectors if key == query_id]
        scores = [
            (-sum(a * b for a, b in zip(q, v)), key)
            for q in query_vectors
            for key, v in vectors
            if key != query_id
        ]
        top_k += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(sorted(scores)[:k], 1)
        ]
    return top_k


EMBEDDING_GENERATORS = {
    "dense": lambda rng: rng.normal(0, 8, (300, 24)),
    "ties": lambda rng: rng.integers(-1, 2, (300, 3)),
    "copies": lambda rng: rng.normal(0, 30, (3, 8))[rng.integers(0, 3, 300)],
    "heavy tails": lambda rng: rng.standard_cauchy((300, 16)) * 3,
    "huge": lambda rng: rng.normal(0, 1e8, (60, 4)),
    "opposed": lambda rng: np.vstack([[-127], np.full((30, 1), 127)]),
    "zeros": lambda rng: np.zeros((50, 2)),
}


@pytest.mark.parametrize("shape", EMBEDDING_GENERATORS)
@pytest.mark.parametrize("k", [1, 5, 400])
def test_shard_search_returns_exact_top_k(shape, k):
    vectors = EMBEDDING_GENERATORS[shape](np.random.default_rng(k)).astype(np.int64)
    ids = np.arange(len(vectors))
    batches = search_shard(Shard.build(ids, vectors), ids[::9], vectors[::9], k)
    expected = brute_force(dict(enumerate(vectors.tolist())), ids[::9].tolist(), k)
    actual = [row.values() for batch in batches for row in batch.to_pylist()]
    assert sort_rows(actual) == sort_rows(
        (query_id, key, score) for query_id, _, key, score in expected
    )


def test_search_terminates_early_on_skewed_impacts():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 3, (2_000, 40)) + (
        rng.random((2_000, 40)) < 0.1
    ) * rng.integers(50, 250, (2_000, 40))
    shard = Shard.build(np.arange(2_000), vectors)
    stages = shard.stages()
    n_stages_used = len(
        list(shard.possible_members(stages, np.arange(10), vectors[:10], k=5))
    )
    assert list(np.abs(shard.impact)) == sorted(np.abs(shard.impact), reverse=True)
    assert (
        sum(
            len(rows) for segments, _ in stages[:n_stages_used] for *_, rows in segments
        )
        < len(shard.postings) / 4
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(jobs_sql.TOP_INNER_PRODUCTS_SQL, medium_dir, "embeddings")
    assert_same_rows(jobs.impact_top_k(spark, medium_dir), expected)


def test_handles_edge_cases_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "SHARD_ROWS", 5)
    valid = dict(enumerate(np.random.default_rng(1).normal(0, 0.1, (40, 6)).tolist()))
    valid |= {
        -(2**63): valid[0],
        2**63 - 1: [],
        50: [0.5],
        51: [-0.001] * 3_000,
        52: [0.0] * 6,
    }
    invalid = [
        (None, valid[1]),
        (60, None),
        (61, [None, 1.0]),
        (62, [math.nan]),
        (63, [-math.inf, 1.0]),
    ]
    vectors = quantize(
        make_embeddings(spark, [*valid.items(), (3, valid[3]), (50, [0.25]), *invalid])
    )
    expected = brute_force_all_pairs([*valid.items(), (50, [0.25])], 7)
    assert sort_rows(ImpactIndex.build(vectors).search(vectors, 7)) == sort_rows(
        expected
    )


def test_all_vectors_sharing_an_id_are_candidates(spark, tmp_path):
    data = {
        "vec_id": [0, 1, 1, 1, 2],
        "embedding": [[0.0, 1.0], [1.0, 0.0], [0.0, 1.0], [0.0, 1.0], [0.0, 0.5]],
    }
    pq.write_table(pa.table(data), tmp_path / "embeddings.parquet")
    actual = jobs.impact_top_k(spark, str(tmp_path))
    assert sort_rows(actual) == [(0, 1, 1, 4_096), (0, 2, 2, 2_048), (0, 3, 1, 0)]
    assert_same_rows(
        actual, run_sql(jobs_sql.TOP_INNER_PRODUCTS_SQL, str(tmp_path), "embeddings")
    )


@pytest.mark.parametrize("shard_rows", [6, 4_096])
def test_handles_skewed_ids(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(impact_search, "SHARD_ROWS", shard_rows)
    rows = list(
        zip(
            [7] * 50 + [1, 2, 9] * 3,
            (np.random.default_rng(3).integers(-2, 3, (59, 3)) / 64).tolist(),
        )
    )
    vectors = quantize(make_embeddings(spark, rows))
    assert sort_rows(ImpactIndex.build(vectors).search(vectors, 4)) == sort_rows(
        brute_force_all_pairs(rows, 4)
    )


@pytest.mark.parametrize("n_vectors", [0, 30])
def test_index_is_searchable_after_save_and_load(spark, folder, monkeypatch, n_vectors):
    monkeypatch.setattr(impact_search, "SHARD_ROWS", 2)
    impacts = np.random.default_rng(2).integers(-9, 9, (n_vectors, 4))
    vectors = quantize(make_embeddings(spark, list(enumerate((impacts / 64).tolist()))))
    with scratch_scope(spark):
        ImpactIndex.build(vectors).save(folder)
    expected = brute_force(dict(enumerate(impacts.tolist())), range(n_vectors), 3)
    assert sort_rows(ImpactIndex.load(folder).search(vectors, 3)) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_matches(spark, rows):
    vectors = quantize(make_embeddings(spark, rows))
    assert ImpactIndex.build(vectors).search(vectors, 3).collect() == []
