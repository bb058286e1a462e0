"""User and item update steps of alternating least squares (ALS), with ratings kept partitioned by user.

Each task receives a shard's packed blocks and the factor ``vectors`` of its items and of any users solved
elsewhere (``is_user``). It processes one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.kernels.arrays import sizes_to_offsets, to_list_array, to_matrix
from starcast.kernels.least_squares import (
    IDS_PER_CHUNK,
    Regression,
    compute_moments,
    solve_equations,
    solve_block_from_matrix,
)
from starcast.kernels.payloads import hash_partition_ids, pack, unpack
from starcast.kernels.rating_block import Block
from starcast.kernels.runs import search_sorted, stable_argsort, spans

VECTOR_SCHEMA = "model int, id long, n_ratings long, factors array<double>"
ITEM_SCHEMA = f"{VECTOR_SCHEMA}, shards array<int>"
MOMENT_SCHEMA = "id long, moments array<double>"
PARTIAL_MOMENT_SCHEMA = "model int, id long, block int, moments array<double>"
TERM_SCHEMA = "model int, shard int, reader int, payload binary"
ERROR_SCHEMA = "model int, n_train long, train_error double, penalty double, n_test long, test_error double"
ERROR_COLUMNS = ["model", "n_train", "train_error", "penalty", "n_test", "test_error"]
ITEM_OR_ERROR_SCHEMA = f"{ITEM_SCHEMA}, {ERROR_SCHEMA.removeprefix('model int, ')}"


class Shard(NamedTuple):
    """Input for one task: a user shard and the model, identified by ``index``, to process it with."""

    number: int
    index: int
    model: Regression
    packed: pa.Table
    vectors: pa.Table

    def blocks(self) -> Iterator[Block]:
        for row in np.argsort(self.packed["block"].to_numpy()):
            yield Block(*unpack(self.packed["arrays"][row]))

    def trains(self, block: Block) -> np.ndarray:
        fold = self.model.skipped_fold
        return np.ones(len(block.folds), bool) if fold is None else block.folds != fold


class _FactorLookup:
    """Lookup by id for the user or item factor vectors sent to a shard."""

    def __init__(self, shard: Shard, is_user: bool):
        rows = np.flatnonzero(shard.vectors["is_user"].to_numpy() == is_user)
        ids = shard.vectors["id"].to_numpy()[rows]
        order = np.argsort(ids)
        self.ids = ids[order]
        self.rows = rows[order]
        self.rank = shard.model.rank
        self.chunks = [
            to_matrix(chunk, self.rank) for chunk in shard.vectors["factors"].chunks
        ]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors for ``ids`` (zeros where missing) and a mask of the ids that were found."""
        vectors = np.zeros((len(ids), self.rank))
        if not len(self.ids):
            return vectors, np.zeros(len(ids), bool)
        indices = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        found = self.ids[indices] == ids
        rows = self.rows[indices]
        for chunk in self.chunks:
            in_chunk = found & (rows >= 0) & (rows < len(chunk))
            vectors[in_chunk] = chunk[rows[in_chunk]]
            rows -= len(chunk)
        return vectors, found


class _SolvedBlock(NamedTuple):
    """A block with its user and item factors, and masks of the users and items that have training ratings."""

    block: Block
    users: np.ndarray
    warm_users: np.ndarray
    items: np.ndarray
    warm_items: np.ndarray


def _solve_blocks(shard: Shard) -> Iterator[_SolvedBlock]:
    user_lookup = _FactorLookup(shard, True)
    item_lookup = _FactorLookup(shard, False)
    for block in shard.blocks():
        (user_factors, warm_users), (item_factors, warm_items) = user_lookup.find(
            block.ids
        ), item_lookup.find(block.partner_ids)
        if (needs_solve := ~warm_users & ~block.split).any():
            solutions = solve_block_from_matrix(block, item_factors, [shard.model])
            user_factors[needs_solve] = to_matrix(
                solutions["factors"], shard.model.rank
            )[needs_solve]
            warm_users[needs_solve] = (
                to_matrix(solutions["n_ratings"], 1)[needs_solve, 0] > 0
            )
        yield _SolvedBlock(block, user_factors, warm_users, item_factors, warm_items)


def _rating_user_indices(block: Block) -> np.ndarray:
    return np.repeat(np.arange(len(block.ids), dtype=np.int32), block.counts)


def _to_vector_table(
    model_index: int, ids: np.ndarray, n_ratings: np.ndarray, factors: np.ndarray
) -> pa.Table:
    model_column = np.full(len(ids), model_index, np.int32)
    return pa.table(
        {
            "model": model_column,
            "id": ids,
            "n_ratings": n_ratings,
            "factors": to_list_array(factors),
        }
    )


def whole_users(shard: Shard) -> pa.Table:
    """Return the factors of users that have training ratings and are not split across blocks."""
    tables = []
    for block, user_factors, *_ in _solve_blocks(shard):
        counts = np.bincount(
            _rating_user_indices(block)[shard.trains(block)], minlength=len(block.ids)
        )
        mask = ~block.split & (counts > 0)
        tables.append(
            _to_vector_table(
                shard.index, block.ids[mask], counts[mask], user_factors[mask]
            )
        )
    return pa.concat_tables(tables)


def split_user_parts(shard: Shard) -> pa.Table:
    """Compute per-block partial moments for users that are split across blocks."""
    item_lookup = _FactorLookup(shard, False)
    partial_moments = []
    for block_id, block in zip(
        sorted(shard.packed["block"].to_pylist()), shard.blocks()
    ):
        if block.split.any():
            solutions = solve_block_from_matrix(
                block, item_lookup.find(block.partner_ids)[0], [shard.model]
            )
            rows = solutions.filter(block.split).select(["id", "moments"]).to_pylist()
            partial_moments += [
                {"model": shard.index, "block": block_id, **row} for row in rows
            ]
    column_types = {
        "model": pa.int32(),
        "id": pa.int64(),
        "block": pa.int32(),
        "moments": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(partial_moments, pa.schema(column_types))


def solve_split_user(
    partial_moments: pa.Table, model_index: int, model: Regression
) -> pa.Table:
    width = model.rank + 2
    moments = to_matrix(partial_moments.sort_by("block")["moments"], width**2).sum(
        axis=0
    )
    fit = solve_equations(moments.reshape(1, width, width), model)
    return _to_vector_table(
        model_index,
        partial_moments["id"].to_numpy()[:1],
        fit.n_ratings[:, 0],
        fit.factors,
    )


def error_sums(shard: Shard) -> pa.Table:
    """Sum the squared training error, regularization penalty and squared test error for each block.

    Test ratings with a cold-start user or item are excluded.
    """
    rows = []
    for block, user_factors, warm_users, item_factors, warm_items in _solve_blocks(
        shard
    ):
        user_indices = _rating_user_indices(block)
        is_train = shard.trains(block)
        errors = np.square(
            block.ratings
            - np.einsum(
                "ij,ij->i", user_factors[user_indices], item_factors[block.partners]
            )
        )
        squared_norms = (
            np.square(user_factors).sum(axis=1)[user_indices]
            + np.square(item_factors).sum(axis=1)[block.partners]
        )
        is_test = ~is_train & warm_users[user_indices] & warm_items[block.partners]
        penalty = shard.model.regularization * squared_norms[is_train].sum()
        sums = (
            is_train.sum(),
            errors[is_train].sum(),
            penalty,
            is_test.sum(),
            errors[is_test].sum(),
        )
        rows.append((np.int32(shard.index), *sums))
    return pa.table([np.array(column) for column in zip(*rows)], names=ERROR_COLUMNS)


def _chunk_by_count(
    keys: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of keys by ascending count, with their row indices grouped by key. Keys with no rows are skipped."""
    order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    key_ranks = np.zeros(len(counts), np.min_scalar_type(len(order)))
    key_ranks[order] = np.arange(len(order))
    rows = np.argsort(key_ranks[keys], kind="stable")
    offsets = sizes_to_offsets(counts[order])
    for start in range(0, len(order), IDS_PER_CHUNK):
        stop = min(start + IDS_PER_CHUNK, len(order))
        yield order[start:stop], rows[offsets[start] : offsets[stop]]


def _compute_packed_moments(
    vectors: np.ndarray, ratings: np.ndarray, counts: np.ndarray, full: bool
) -> np.ndarray:
    """Return the upper triangle of each id's moment matrix, including the count and first-order sums only if ``full``."""
    rows = np.column_stack([vectors, ratings, np.ones((len(ratings), int(full)))])
    triu_indices = np.flatnonzero(np.triu(np.ones((rows.shape[1],) * 2)))
    return (
        compute_moments(rows, counts)
        .reshape(len(counts), -1)
        .take(triu_indices, axis=1)
    )


def _merge_totals(
    ids: np.ndarray, totals: np.ndarray, update_ids: np.ndarray, increments: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add ``increments`` to the running totals by id, inserting new ids. Both id arrays must be sorted ascending."""
    new_ids = update_ids[~search_sorted(ids, update_ids)[1]]
    insertion_points = np.searchsorted(ids, new_ids)
    ids = np.insert(ids, insertion_points, new_ids)
    totals = np.insert(totals, insertion_points, 0, axis=0)
    totals[np.searchsorted(ids, update_ids)] += increments
    return ids, totals


def _count_item_ratings(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    ids = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for block in shard.blocks():
        block_counts = np.bincount(
            block.partners[shard.trains(block)], minlength=len(block.partner_ids)
        )
        ids, counts = _merge_totals(ids, counts, block.partner_ids, block_counts)
    return ids, counts


def _deduplicate_vectors(
    vectors: np.ndarray, raters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one vector per distinct rater, in order of first occurrence.

    If any rater repeats, also return a back-reference for each entry of ``raters``: 0 for a first occurrence,
    otherwise the one-based index of its vector.
    """
    _, first_indices, codes = np.unique(raters, return_index=True, return_inverse=True)
    is_first = first_indices[codes] == np.arange(len(raters))
    back_refs = np.where(is_first, 0, np.cumsum(is_first)[first_indices[codes]]).astype(
        np.min_scalar_type(len(first_indices))
    )
    return (
        (vectors[raters],) if is_first.all() else (vectors[raters[is_first]], back_refs)
    )


def _decode_vector_indices(
    n_vectors: int, back_refs: np.ndarray | None = None
) -> np.ndarray:
    """Decode back-references into indices of the vectors returned by ``_deduplicate_vectors``."""
    return (
        np.arange(n_vectors)
        if back_refs is None
        else np.where(back_refs, back_refs, np.cumsum(back_refs == 0)) - 1
    )


def item_terms(
    shard: Shard, n_readers: int, precision: str, full: bool = False
) -> pa.Table:
    """Pack the shard's contributions to the item regressions into one payload per ``reader`` (item partition).

    Each item gets its raters' raw vectors and ratings, or pre-aggregated moments if those take fewer bytes.
    A user vector is held in memory once and sent once per reader, regardless of how many items need it.
    """
    rank, (ids, counts) = shard.model.rank, _count_item_ratings(shard)
    n_moments = (rank + 1 + full) * (rank + 2 + full) // 2
    is_aggregated = counts * rank * np.dtype(precision).itemsize > 8 * n_moments
    sums = np.zeros((is_aggregated.sum(), n_moments))
    sum_indices = np.cumsum(is_aggregated) - 1
    raw_counts = np.where(is_aggregated, 0, counts)
    raw_raters = np.empty(raw_counts.sum(), np.int32)
    ratings = np.empty(raw_counts.sum())
    write_offsets = sizes_to_offsets(raw_counts)[:-1]
    vector_chunks = []
    for block, user_factors, *_ in _solve_blocks(shard):
        user_factors = user_factors.astype(precision)
        user_indices = _rating_user_indices(block)
        is_train = shard.trains(block)
        item_indices = np.searchsorted(ids, block.partner_ids)
        should_aggregate = is_aggregated[item_indices][block.partners]
        rows = np.flatnonzero(is_train & ~should_aggregate)
        rows = rows[stable_argsort(block.partners[rows])]
        block_counts = np.bincount(block.partners[rows], minlength=len(item_indices))
        write_indices = spans(write_offsets[item_indices], block_counts)
        is_referenced = np.bincount(user_indices[rows], minlength=len(user_factors)) > 0
        raw_raters[write_indices] = (
            np.cumsum(is_referenced) - 1 + sum(map(len, vector_chunks))
        )[user_indices[rows]]
        ratings[write_indices] = block.ratings[rows]
        vector_chunks.append(user_factors[is_referenced])
        write_offsets[item_indices] += block_counts
        rows = np.flatnonzero(is_train & should_aggregate)
        block_counts = np.bincount(block.partners[rows], minlength=len(item_indices))
        for chunk, positions in _chunk_by_count(block.partners[rows], block_counts):
            chunk_rows = rows[positions]
            rater_factors = user_factors.take(user_indices[chunk_rows], 0)
            sums[sum_indices[item_indices[chunk]]] += _compute_packed_moments(
                rater_factors, block.ratings[chunk_rows], block_counts[chunk], full
            )
    vectors = np.concatenate(vector_chunks)
    readers = hash_partition_ids(ids, n_readers)
    vector_chunks.clear()
    distinct_readers = np.unique(readers)
    payloads = []
    for reader in distinct_readers:
        mask = readers == reader
        rows = spans(write_offsets[mask] - raw_counts[mask], raw_counts[mask])
        unique_vectors, *back_refs = _deduplicate_vectors(vectors, raw_raters[rows])
        payload = pack(
            ids[mask],
            counts[mask],
            is_aggregated[mask],
            sums[mask[is_aggregated]],
            unique_vectors,
            ratings[rows],
            *back_refs,
        )
        payloads.append(pa.array([payload]))
    source_columns = [
        np.full(len(distinct_readers), value, np.int32)
        for value in (shard.index, shard.number)
    ]
    return pa.table(
        [*source_columns, distinct_readers, pa.chunked_array(payloads)],
        names=["model", "shard", "reader", "payload"],
    )


def terms_and_errors(shard: Shard, n_readers: int, precision: str) -> pa.Table:
    """Return the ``item_terms`` rows, plus a row that routes the packed ``error_sums`` to an extra reader."""
    terms = item_terms(shard, n_readers, precision)
    sums = error_sums(shard)
    payload = pack(*(column.to_numpy() for column in sums.columns))
    row = {
        "model": shard.index,
        "shard": shard.number,
        "reader": n_readers,
        "payload": payload,
    }
    return pa.concat_tables([terms, pa.Table.from_pylist([row], terms.schema)])


def read_errors(terms: pa.Table) -> pa.Table:
    """Unpack the ``error_sums`` payloads that ``terms_and_errors`` routed to the extra reader."""
    return pa.concat_tables(
        pa.table(unpack(payload), names=ERROR_COLUMNS) for payload in terms["payload"]
    )


def solve_items(
    terms: pa.Table, model_index: int, model: Regression, only_moments: bool = False
) -> pa.Table:
    """Solve one reader's item factors from all shards' ``item_terms``, listing the ``shards`` that need each vector.

    With ``only_moments``, skip the solve and return ``MOMENT_SCHEMA`` rows. This requires terms built with ``full``.
    """
    rank = model.rank
    shards = terms["shard"].to_numpy()
    triu_rows, triu_cols = np.triu_indices(rank + 1 + only_moments)
    shard_terms = []
    n_vectors = 0
    sum_ids = np.empty(0, np.int64)
    sums = np.empty((0, len(triu_rows)))
    for row in np.argsort(shards):
        ids, counts, is_aggregated, shard_sums, vectors, ratings, *back_refs = unpack(
            terms["payload"][row]
        )
        sum_ids, sums = _merge_totals(
            sum_ids, sums, ids[is_aggregated], shard_sums.reshape(-1, len(triu_rows))
        )
        vectors = vectors.reshape(-1, rank)
        shard_terms.append(
            (
                ids,
                counts,
                is_aggregated,
                vectors,
                n_vectors + _decode_vector_indices(len(vectors), *back_refs),
                ratings,
            )
        )
        n_vectors += len(vectors)
    source_shards = np.repeat(
        np.sort(shards), [len(arrays[0]) for arrays in shard_terms]
    )
    all_ids, counts, is_aggregated, vectors, raters, ratings = map(
        np.concatenate, zip(*shard_terms)
    )
    shard_terms.clear()
    ids, item_indices = np.unique(all_ids, return_inverse=True)
    n_ratings = np.bincount(item_indices, counts).astype(np.int64)
    factors = np.empty((len(ids), rank))
    aggregated_items = np.searchsorted(ids, sum_ids)
    raw_items = np.repeat(item_indices[~is_aggregated], counts[~is_aggregated])
    chunk_size, moment_tables = 4 * IDS_PER_CHUNK, []
    for start in range(0, len(ids), chunk_size):
        chunk = slice(start, start + chunk_size)
        packed_moments = np.zeros((len(ids[chunk]), len(triu_rows)))
        rows = np.flatnonzero((raw_items >= start) & (raw_items < chunk.stop))
        raw_counts = np.bincount(raw_items[rows] - start, minlength=len(packed_moments))
        for items, positions in _chunk_by_count(raw_items[rows] - start, raw_counts):
            rating_rows = rows[positions]
            packed_moments[items] = _compute_packed_moments(
                vectors[raters[rating_rows]],
                ratings[rating_rows],
                raw_counts[items],
                only_moments,
            )
        rows = np.flatnonzero(
            (aggregated_items >= start) & (aggregated_items < chunk.stop)
        )
        packed_moments[aggregated_items[rows] - start] += sums[rows]
        moments = np.zeros((len(packed_moments), rank + 2, rank + 2))
        moments[:, triu_rows, triu_cols] = moments[:, triu_cols, triu_rows] = (
            packed_moments
        )
        moments[:, -1, -1] = n_ratings[chunk]
        if only_moments:
            moment_tables.append(
                pa.table(
                    {
                        "id": ids[chunk],
                        "moments": to_list_array(moments.reshape(len(moments), -1)),
                    }
                )
            )
        else:
            factors[chunk] = solve_equations(moments, model).factors
    if only_moments:
        return pa.concat_tables(moment_tables)
    offsets = sizes_to_offsets(np.bincount(item_indices)).astype(np.int32)
    shards_by_item = pa.ListArray.from_arrays(
        offsets, source_shards[np.argsort(item_indices, kind="stable")]
    )
    solutions = _to_vector_table(model_index, ids, n_ratings, factors).append_column(
        "shards", shards_by_item
    )
    return solutions.filter(pc.greater(solutions["n_ratings"], 0))
