"""Maximum inner product search between a block of query vectors and a block of candidate vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.kernels.arrays import to_list_array, to_matrix
from starcast.kernels.runs import find_run_starts, spans

QUERIES_PER_CHUNK = 256
CANDIDATES_PER_CHUNK = 1_024
SCORES_PER_CHUNK = QUERIES_PER_CHUNK * CANDIDATES_PER_CHUNK

# Floating-point error can push a dot product slightly above its Cauchy-Schwarz bound, the product of the norms.
BOUND_SLACK = 1 + 1e-9
ANGLE_SLACK = 1e-6

AXIS_ITERATIONS = 5


def _merge_top_scores(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new scores into each row's sorted top-n list, in place. Ties go to the lower id."""
    is_better = (scores > top_scores[rows, -1]) | (ids < top_ids[rows, -1])
    rows = rows[is_better]
    scores = scores[is_better]
    ids = ids[is_better]
    n = top_scores.shape[1]
    updated_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(updated_rows, n), rows])
    scores = np.concatenate([top_scores[updated_rows].ravel(), scores])
    ids = np.concatenate([top_ids[updated_rows].ravel(), ids])
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(n)
    ]
    top_scores[updated_rows], top_ids[updated_rows] = (
        scores[top_indices],
        ids[top_indices],
    )


def _scan_candidates(
    queries: np.ndarray,
    min_scores: np.ndarray,
    exclusions: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's top ``n`` candidates, stopping early once the norm bound rules out the rest.

    ``candidates`` must be sorted by descending norm. ``exclusions`` holds (query, candidate) index pairs to skip.
    Unfilled result slots have a score of ``-inf``.
    """
    top_scores = np.full((len(queries), n), -np.inf)
    top_ids = np.zeros((len(queries), n), np.int64)
    query_norms = np.linalg.norm(queries, axis=1) * BOUND_SLACK
    for start in range(0, len(candidates), CANDIDATES_PER_CHUNK):
        stop = start + CANDIDATES_PER_CHUNK
        thresholds = np.maximum(min_scores, top_scores[:, -1])
        is_active = query_norms * np.linalg.norm(candidates[start]) >= thresholds
        active_rows = np.flatnonzero(is_active)
        if not len(active_rows):
            break
        scores = queries[active_rows] @ candidates[start:stop].T
        rows, columns = exclusions[
            is_active[exclusions[:, 0]]
            & (exclusions[:, 1] >= start)
            & (exclusions[:, 1] < stop)
        ].T
        scores[np.searchsorted(active_rows, rows), columns - start] = -np.inf
        cutoffs = thresholds[active_rows, None]
        if start == 0 and scores.shape[1] > n:
            cutoffs = np.maximum(cutoffs, np.partition(scores, -n, axis=1)[:, [-n]])
        rows, columns = np.divmod(np.flatnonzero(scores >= cutoffs), scores.shape[1])
        _merge_top_scores(
            top_scores,
            top_ids,
            active_rows[rows],
            scores[rows, columns],
            ids[start + columns],
        )
    return top_scores, top_ids


def best_in_tile(
    requests: pa.Table, candidates: pa.Table, rank: int, n: int
) -> pa.Table:
    """Return each query's top ``n`` matches scoring at least its ``floor``, as ``id``, ``match_id`` and ``score``.

    In ``requests``, a row with ``factors`` is a query, and a row with a ``match_id`` excludes that match.
    """
    queries = requests.filter(requests["factors"].is_valid())
    query_ids = queries["id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    query_vectors = to_matrix(queries["factors"], rank)
    vectors = to_matrix(candidates["candidate_factors"], rank)
    norm_order = np.argsort(-np.linalg.norm(vectors, axis=1))
    vectors = vectors[norm_order]
    ids = candidates["candidate_id"].to_numpy()[norm_order]

    indices = [
        pc.index_in(requests["id"], pa.array(query_ids)),
        pc.index_in(requests["match_id"], pa.array(ids)),
    ]
    exclusions = np.column_stack(
        pa.table(indices, ["query", "candidate"]).drop_null().sort_by("query").columns
    )

    scores = np.empty((len(queries), n))
    match_ids = np.empty((len(queries), n), np.int64)
    for start in range(0, len(queries), QUERIES_PER_CHUNK):
        chunk = slice(start, start + QUERIES_PER_CHUNK)
        chunk_exclusions = exclusions[
            slice(*np.searchsorted(exclusions[:, 0], [chunk.start, chunk.stop]))
        ] - [start, 0]
        scores[chunk], match_ids[chunk] = _scan_candidates(
            query_vectors[chunk], min_scores[chunk], chunk_exclusions, vectors, ids, n
        )
    found = np.isfinite(scores)
    return pa.table(
        {
            "id": query_ids[np.nonzero(found)[0]],
            "match_id": match_ids[found],
            "score": scores[found],
        }
    )


def settle_in_tile(
    requests: pa.Table, candidates: pa.Table, rank: int, n: int, longest: float | None
) -> pa.Table:
    """Run ``best_in_tile`` and finalize the queries that no candidate outside the tile can improve.

    ``longest`` bounds the norms of candidates outside the tile, or is None if there are none. Finalized matches get
    their rank in ``place``. Other queries keep their matches with a null ``place``, plus a row with their ``factors``.
    """
    matches = best_in_tile(requests, candidates, rank, n)
    ids = matches["id"].to_numpy()
    run_starts = find_run_starts(ids)
    match_ranks = spans(
        np.ones_like(run_starts), np.diff(run_starts, append=len(ids))
    ).astype(np.int32)
    queries = requests.filter(requests["factors"].is_valid()).select(["id", "factors"])
    is_pending = np.zeros(len(queries), bool)
    if longest is not None:
        nth_matches = matches.filter(match_ranks == n)
        min_scores = (
            nth_matches["score"]
            .take(pc.index_in(queries["id"], nth_matches["id"]))
            .fill_null(-np.inf)
            .to_numpy()
        )
        is_pending = (
            np.linalg.norm(to_matrix(queries["factors"], rank), axis=1) * longest
            >= min_scores
        )
    pending = queries.filter(is_pending)
    matches = matches.append_column(
        "place", pa.array(match_ranks, mask=np.isin(ids, pending["id"].to_numpy()))
    )
    vectors = to_list_array(to_matrix(pending["factors"], rank).astype(float))
    return pa.concat_tables(
        [matches, pa.table({"id": pending["id"], "factors": vectors})],
        promote_options="default",
    )


def _compute_angles(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return the angle between each vector and each unit axis. Zero vectors have an angle of 0 to every axis."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.divide(
        vectors @ axes.T, norms, out=np.ones((len(vectors), len(axes))), where=norms > 0
    )
    return np.arccos(cosines.clip(-1, 1))


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a score matrix with ``n_columns`` columns fits in ``SCORES_PER_CHUNK`` (minimum one row)."""
    chunk_size = max(SCORES_PER_CHUNK // n_columns, 1)
    return (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, batch.num_rows, chunk_size)
    )


def fit_cone_axes(sample: np.ndarray, n_axes: int) -> np.ndarray:
    """Fit cone axes to a random sample with a few iterations of spherical k-means.

    Half of the axes are initialized at random to cover dense regions, and the rest by farthest-point sampling.
    """
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    axes = directions[:n_axes].copy()
    max_similarity = np.full(len(sample), -np.inf)
    for i in range(len(axes)):
        if 2 * i >= n_axes:
            axes[i] = directions[max_similarity.argmin()]
        max_similarity = np.maximum(max_similarity, directions @ axes[i])
    chunks = np.array_split(directions, len(sample) * len(axes) // SCORES_PER_CHUNK + 1)
    for _ in range(AXIS_ITERATIONS):
        sums = np.zeros_like(axes)
        for chunk in chunks:
            np.add.at(sums, (chunk @ axes.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=axes, where=norms > 0)
    return axes


def assign_to_cones(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add ``cell``, the index of each vector's nearest axis, and the ``angle`` to that axis."""
    for chunk in _split_batches(batches, len(axes)):
        angles = _compute_angles(to_matrix(chunk["factors"], axes.shape[1]), axes)
        with_cell = chunk.append_column(
            "cell", pa.array(angles.argmin(axis=1), pa.int32())
        )
        yield with_cell.append_column("angle", pa.array(angles.min(axis=1)))


class Cones(NamedTuple):
    """Bounding cones: each cell's vectors are within angle ``radius`` of its axis, with norm at most ``longest``."""

    cells: np.ndarray
    axes: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    sizes: np.ndarray

    def well_filled(self) -> Cones:
        """Return the cells of at least half the mean size, which are large enough to give a useful score threshold."""
        return Cones(*(column[2 * self.sizes >= self.sizes.mean()] for column in self))

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the ``cells`` to probe for each query: those whose score upper bound is at least its ``floor``."""
        for chunk in _split_batches(batches, len(self.cells)):
            queries = to_matrix(chunk["factors"], self.axes.shape[1])
            max_cosine = np.cos(
                (_compute_angles(queries, self.axes) - self.radius - ANGLE_SLACK).clip(
                    0, np.pi / 2
                )
            )
            upper_bounds = (
                np.linalg.norm(queries, axis=1, keepdims=True)
                * self.longest
                * max_cosine
                * BOUND_SLACK
            )
            rows, columns = np.nonzero(
                upper_bounds >= chunk["floor"].to_numpy()[:, None]
            )
            offsets = np.searchsorted(rows, np.arange(len(queries) + 1)).astype(
                np.int32
            )
            yield chunk.append_column(
                "cells", pa.ListArray.from_arrays(offsets, self.cells[columns])
            )


def assign_nearest_centers(
    batches: Iterator[pa.RecordBatch], centers: np.ndarray, n: int
) -> Iterator[pa.RecordBatch]:
    """Add ``cells``: the indices of the top ``n`` centers by descending dot product."""
    for chunk in _split_batches(batches, len(centers)):
        distances = -to_matrix(chunk["factors"], centers.shape[1]) @ centers.T
        cells = np.argpartition(distances, n - 1, axis=1)[:, :n]
        order = np.argsort(np.take_along_axis(distances, cells, axis=1), axis=1)
        yield chunk.append_column(
            "cells",
            to_list_array(np.take_along_axis(cells, order, axis=1).astype(np.int32)),
        )
