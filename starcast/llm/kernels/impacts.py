"""An impact-ordered index over one shard of integer vectors, with score-at-a-time search (Anh and Moffat, 2006)."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.buffers import concat_ranges, find_run_starts

QUERIES_PER_PASS = 256

# A query terminates early once at most RESCORED_PER_RESULT * k candidates remain.
RESCORED_PER_RESULT = 16

# Try early termination only once unread impacts hold at most this share of the sum of squares. Earlier checks fail.
PROOF_ENERGY = 0.02

# Scores and their bounds must fit in 64 bits.
MAX_SCORE = 2.0**61


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(
        np.min_scalar_type(
            min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
        )
    )


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms, rounded up with a margin for floating-point error."""
    return np.ceil(np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-12))


def _serialize_arrays(arrays: tuple[np.ndarray, ...]) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return buffer.getvalue()


def _deserialize_arrays(serialized: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(serialized)).values())


def _to_padded_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their zero-padded vectors."""
    impacts = rows["impacts"].combine_chunks()
    lengths = impacts.value_lengths().to_numpy()
    ids = rows["vec_id"].to_numpy()
    vectors = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        impacts.flatten().to_numpy()
    )
    order = np.argsort(ids)
    return ids[order], _downcast(vectors[order])


class Shard(NamedTuple):
    """An inverted index with one segment of postings per (dimension, impact), ordered by descending magnitude."""

    ids: np.ndarray
    vectors: np.ndarray
    dimension: np.ndarray
    impact: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Shard:
        rows, dimensions = np.nonzero(vectors)
        impacts = vectors[rows, dimensions].astype(np.int64)
        order = np.lexsort([dimensions, impacts, -np.abs(impacts)])
        rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        starts = np.union1d(find_run_starts(dimensions), find_run_starts(impacts))
        return cls(
            ids,
            vectors,
            dimensions[starts],
            impacts[starts],
            np.append(starts, len(rows)),
            _downcast(rows),
        )

    def stages(self) -> list[tuple[list[tuple], np.ndarray]]:
        """Return the segments to read before each early termination check, with each row's residual norm."""
        magnitude = np.abs(self.impact)
        energy = np.diff(self.offsets) * magnitude.astype(np.float64) ** 2
        postings = np.split(self.postings.astype(np.intp), self.offsets[1:-1])
        segments = list(zip(self.dimension.tolist(), self.impact.tolist(), postings))
        stages, n_read = [], 0
        for threshold in [
            1 << bit
            for bit in reversed(range(int(magnitude.max(initial=0)).bit_length()))
        ] + [0]:
            stop = np.count_nonzero(magnitude > threshold)
            if (
                threshold == 0
                or stop > n_read
                and energy[stop:].sum() <= PROOF_ENERGY * energy.sum()
            ):
                residuals = np.where(
                    np.abs(self.vectors.astype(np.int64)) <= threshold, self.vectors, 0
                )
                stages.append((segments[n_read:stop], _norm_upper_bounds(residuals)))
                n_read = stop
        return stages

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.einsum("...d,...d->...", queries, self.vectors[rows], dtype=np.int64)

    def possible_members(
        self, stages: list, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, row) pairs, stage by stage, guaranteed to include each query's top ``k``.

        By Cauchy-Schwarz, the unread postings add at most the query's norm times the row's residual norm.
        The ``k`` rows with the best partial scores are scored exactly, and their minimum is the pruning threshold.
        """
        norms = _norm_upper_bounds(queries)
        if (
            bound := max(norms.max(), 1)
            * max(_norm_upper_bounds(self.vectors).max(), 1)
        ) > MAX_SCORE:
            raise OverflowError(
                "These vectors are too long for their inner products to fit 64 bits"
            )
        acc_type = np.min_scalar_type(-1 - int(bound))
        wide_type = np.min_scalar_type(-1 - max(3 * int(bound), 1 << 16))
        active = np.arange(len(queries))
        accumulators = np.zeros((len(self.ids), len(queries)), acc_type)
        for segments, residual_norms in stages:
            weights = np.ascontiguousarray(queries[active].T, acc_type)
            for dimension, impact, rows in segments:
                accumulators[rows] += impact * weights[dimension]
            scores = np.ascontiguousarray(accumulators.T, wide_type)
            is_self_match = query_ids[active, None] == self.ids
            is_candidate = ~is_self_match
            if len(self.ids) > k:
                scores[is_self_match] = -2 * int(bound)
                top_rows = np.argpartition(scores, -k, axis=1)[:, -k:]
                threshold = (
                    self.scores(queries[active, None], top_rows)
                    .min(axis=1, keepdims=True)
                    .astype(wide_type)
                )
                is_candidate &= (
                    scores
                    + np.outer(
                        norms[active].astype(wide_type),
                        residual_norms.astype(wide_type),
                    )
                    >= threshold
                )
                if not residual_norms.any():
                    # Scores are final, so only the first k rows tied at the threshold can be in the top k.
                    is_candidate &= (scores > threshold) | (
                        np.cumsum(scores == threshold, axis=1) <= k
                    )
            is_done = (
                np.count_nonzero(is_candidate, axis=1) <= RESCORED_PER_RESULT * k
            ) | (not residual_norms.any())
            query, row = np.nonzero(is_candidate[is_done])
            yield active[is_done][query], row
            active = active[~is_done]
            accumulators = np.ascontiguousarray(accumulators[:, ~is_done])
            if not len(active):
                return


def index_shard(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": rows["block"][:1],
            "arrays": [_serialize_arrays(Shard.build(*_to_padded_vectors(rows)))],
        }
    )


def pack_queries(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": rows["block"][:1],
            "arrays": [_serialize_arrays(_to_padded_vectors(rows))],
        }
    )


def search_shard(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's top ``k`` rows for each query, with their exact scores."""
    n_dims = shard.vectors.shape[1]
    stages = shard.stages()
    queries = np.pad(
        queries[:, :n_dims], ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
    )
    for start in range(0, len(queries), QUERIES_PER_PASS):
        ids = query_ids[start : start + QUERIES_PER_PASS]
        vectors = queries[start : start + QUERIES_PER_PASS]
        for query, row in shard.possible_members(stages, ids, vectors, k):
            scores = shard.scores(vectors[query], row)
            starts = find_run_starts(query)
            top_k = np.lexsort([row, -scores, query])[
                concat_ranges(starts, np.minimum(np.diff(starts, append=len(row)), k))
            ]
            yield pa.record_batch(
                {
                    "query_id": ids[query[top_k]],
                    "vec_id": shard.ids[row[top_k]],
                    "score": scores[top_k],
                }
            )


def search_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, queries in zip(batch["shard_arrays"], batch["query_arrays"]):
            yield from search_shard(
                Shard(*_deserialize_arrays(shard.as_py())),
                *_deserialize_arrays(queries.as_py()),
                k,
            )
