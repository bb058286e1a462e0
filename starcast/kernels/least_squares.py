"""Batched ridge regression of users (or items) on the factors of their *partners*, the other side of each rating.

A rating r whose partner has factor vector v forms the row [v, r, 1]. The sum of the outer products of an id's
rows holds the sufficient statistics for its regression: the normal equations, the sum of squared ratings and the
count. These sums, called *moments*, can be computed over any partitioning of the ratings and merged later.

Most ids have fewer ratings than the model rank. They skip the moments and use the dual form, one equation per rating.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.kernels.arrays import to_list_array, to_matrix
from starcast.kernels.rating_block import Block

IDS_PER_CHUNK = 2_048

# One row per id. With multiple models, each array concatenates their values in model order.
SOLUTION_SCHEMA = "id long, factors array<double>, n_ratings array<long>, squared_error array<double>, moments array<double>"


class Regression(NamedTuple):
    rank: int
    regularization: float
    skipped_fold: int | None


class Fit(NamedTuple):
    """Regression results. Each field is a matrix with one row per id."""

    factors: np.ndarray
    n_ratings: np.ndarray
    squared_error: np.ndarray


def _stack_by_count(
    rows: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each run of ids with the same rating count, with their rows stacked for a batched matrix multiply."""
    offset = 0
    for count, first, n_ids in zip(
        *np.unique(counts, return_index=True, return_counts=True)
    ):
        yield slice(first, first + n_ids), rows[
            offset : offset + count * n_ids
        ].reshape(n_ids, count, -1)
        offset += count * n_ids


def compute_moments(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the outer products of each id's rows."""
    moments = np.empty((len(counts), rows.shape[1], rows.shape[1]))
    for ids, stack in _stack_by_count(rows, counts):
        np.matmul(stack.transpose(0, 2, 1).copy(), stack, out=moments[ids])
    return moments


def _solve_dual(rows: np.ndarray, counts: np.ndarray, model: Regression) -> Fit:
    """Solve the dual form of ``solve_equations``.

    Each factor vector is a weighted sum of its partners' vectors, and each residual is penalty * weight.
    """
    fits = []
    for _, stack in _stack_by_count(rows, counts):
        vectors = stack[..., :-2]
        ratings = stack[..., -2:-1]
        n_ratings = stack[..., -1:].sum(axis=1)
        penalty = model.regularization * np.maximum(n_ratings, 1)
        transposed = vectors.transpose(0, 2, 1).copy()
        weights = np.linalg.solve(
            vectors @ transposed + penalty[..., None] * np.eye(stack.shape[1]), ratings
        )
        squared_error = penalty**2 * np.square(weights).sum(axis=1)
        fits.append(
            Fit(
                (transposed @ weights)[..., 0],
                n_ratings.astype(np.int64),
                squared_error,
            )
        )
    return Fit(*map(np.vstack, zip(*fits)))


def solve_equations(moments: np.ndarray, model: Regression) -> Fit:
    """Solve each id's normal equations from its moments."""
    rank = model.rank
    counts = np.rint(moments[:, -1, -1:])
    penalty = model.regularization * np.maximum(counts, 1)
    lhs = moments[:, :rank, :rank].copy()
    rhs = moments[:, :rank, rank]
    lhs[:, range(rank), range(rank)] += penalty
    factors = np.linalg.solve(lhs, rhs[..., None])[..., 0]
    explained = (factors * (rhs + penalty * factors)).sum(axis=1, keepdims=True)
    return Fit(
        factors,
        counts.astype(np.int64),
        np.maximum(moments[:, rank, rank, None] - explained, 0),
    )


def _to_record_batch(
    ids: np.ndarray, fits: Iterable[Fit], moments: pa.Array
) -> pa.RecordBatch:
    fit_columns = [to_list_array(np.hstack(column)) for column in zip(*fits)]
    return pa.record_batch(
        [ids, *fit_columns, moments], names=["id", *Fit._fields, "moments"]
    )


def _solve_from_moments(
    ids: np.ndarray,
    moments: Sequence[np.ndarray],
    models: Sequence[Regression],
    keep: np.ndarray,
) -> pa.RecordBatch:
    """Solve each id and return ``SOLUTION_SCHEMA`` rows. Moments are null except where the ``keep`` mask is set."""
    retained_moments = to_list_array(
        np.hstack([part[keep].reshape(-1, part.shape[1] ** 2) for part in moments])
    )
    return _to_record_batch(
        ids,
        map(solve_equations, moments, models),
        retained_moments.take(pa.array(np.cumsum(keep) - 1, mask=~keep)),
    )


def _build_rating_rows(
    block: Block, rating_slice: slice, partner_rows: np.ndarray, model: Regression
) -> np.ndarray:
    """Build the [v, r, 1] rows for a slice of the block's ratings. Rows in the held-out fold are zeroed."""
    rows = partner_rows.take(block.partners[rating_slice], axis=0)
    rows[:, -2] = block.ratings[rating_slice]
    if model.skipped_fold is not None:
        rows[block.folds[rating_slice] == model.skipped_fold] = 0
    return rows


def solve_block(
    block: Block,
    messages: pa.Table,
    models: Sequence[Regression],
    keep_moments: bool = False,
) -> pa.Table:
    """Solve a block's ids, in block order, from messages containing its partners' factor vectors.

    Ids split across multiple blocks retain their partial moments for ``merge_moments`` to aggregate.
    """
    vectors = block.partner_vectors(
        resolve_partial_moments(messages, models), sum(model.rank for model in models)
    )
    return solve_block_from_matrix(block, vectors, models, keep_moments)


def solve_block_from_matrix(
    block: Block,
    partner_factors: np.ndarray,
    models: Sequence[Regression],
    keep_moments: bool = False,
) -> pa.Table:
    """Solve a block as ``solve_block`` does, from a factor matrix with one row per id in ``block.partner_ids``."""
    by_model = np.split(
        partner_factors, np.cumsum([model.rank for model in models])[:-1], axis=1
    )
    partner_rows = [
        np.column_stack([vectors, np.ones((len(vectors), 2))]) for vectors in by_model
    ]
    offsets = np.concatenate([[0], np.cumsum(block.counts)])
    batches = []
    for start in range(0, len(block.ids), IDS_PER_CHUNK):
        chunk = slice(start, min(start + IDS_PER_CHUNK, len(block.ids)))
        rating_slice = slice(offsets[chunk.start], offsets[chunk.stop])
        ids, counts, keep = (
            block.ids[chunk],
            block.counts[chunk],
            block.split[chunk] | keep_moments,
        )
        problems = (
            (_build_rating_rows(block, rating_slice, model_rows, model), model)
            for model_rows, model in zip(partner_rows, models)
        )
        if counts.max() < min(model.rank for model in models) and not keep.any():
            fits = [_solve_dual(rows, counts, model) for rows, model in problems]
            batches.append(
                _to_record_batch(ids, fits, pa.nulls(len(ids), pa.list_(pa.float64())))
            )
        else:
            batches.append(
                _solve_from_moments(
                    ids,
                    [compute_moments(rows, counts) for rows, _ in problems],
                    models,
                    keep,
                )
            )
    return pa.Table.from_batches(batches)


def resolve_partial_moments(
    messages: pa.Table, models: Sequence[Regression]
) -> pa.Table:
    """Replace each split id's partial ``moments`` messages with a single message holding its solved factor vector."""
    if "moments" not in messages.column_names:
        return messages
    partials = messages.filter(messages["moments"].is_valid())
    by_id = pa.table(
        {"id": pc.list_flatten(partials["ids"]), "moments": partials["moments"]}
    ).sort_by("id")
    resolved = [
        pa.table(
            {
                "ids": to_list_array(solved["id"].to_numpy()[:, None]),
                "factors": solved["factors"],
            }
        )
        for solved in merge_moments(by_id.to_batches(), models)
        if solved.num_rows
    ]
    return pa.concat_tables(
        [messages.filter(messages["moments"].is_null()), *resolved],
        promote_options="permissive",
    )


def merge_moments(
    batches: Iterator[pa.RecordBatch], models: Sequence[Regression]
) -> Iterator[pa.RecordBatch]:
    """Sum each id's partial moments and re-solve it. Input must be sorted by id. Rows without moments pass through."""
    widths = [model.rank + 2 for model in models]
    end_offsets = np.cumsum(np.square(widths))

    def solve_merged(
        ids: np.ndarray, sums: np.ndarray, schema: pa.Schema
    ) -> list[pa.RecordBatch]:
        moments = [
            part.reshape(-1, width, width)
            for part, width in zip(np.split(sums, end_offsets[:-1], 1), widths)
        ]
        solutions = pa.table(
            _solve_from_moments(ids, moments, models, np.ones(len(ids), bool))
        )
        return pa.concat_tables(
            [schema.empty_table(), solutions], promote_options="permissive"
        ).to_batches()

    # Carry over the last id of each batch, since its rows may continue in the next batch.
    pending_ids = np.empty(0, np.int64)
    pending_sums = np.empty((0, end_offsets[-1]))
    for batch in batches:
        yield batch.filter(batch["moments"].is_null())
        partials = batch.filter(batch["moments"].is_valid())
        if partials.num_rows:
            ids, starts = np.unique(
                np.concatenate([pending_ids, partials["id"].to_numpy()]),
                return_index=True,
            )
            sums = np.add.reduceat(
                np.vstack(
                    [pending_sums, to_matrix(partials["moments"], end_offsets[-1])]
                ),
                starts,
            )
            yield from solve_merged(ids[:-1], sums[:-1], partials.schema)
            pending_ids, pending_sums = ids[-1:], sums[-1:]
    if len(pending_ids):
        yield from solve_merged(pending_ids, pending_sums, partials.schema)
