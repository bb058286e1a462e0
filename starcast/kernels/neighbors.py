"""Compute and rank item similarities from the histories routed to a reader, in bounded chunks.

Items are encoded by their catalog index, and a pair's key is ``target * catalog.size + neighbor``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from starcast.kernels.arrays import sizes_to_offsets
from starcast.kernels.histories import read_pages, compact_dictionary
from starcast.kernels.payloads import unpack
from starcast.kernels.runs import (
    top_k_per_group,
    search_sorted,
    round_half_away,
    find_run_starts,
    stable_argsort,
    spans,
    steps,
)

TERMS_PER_STEP = 500_000

# Histories stay serialized. A reader scans them once per target range, and these limits bound the size of a range.
CANDIDATES_PER_PASS = 4_000_000
TERMS_PER_PASS = 20_000_000

SELECTED_NEIGHBORS_SCHEMA = "user_id long, item_id long, rho double, neighbor_rank int, neighbor_id long, weight double, neighbor_rating double"
NEAREST_NEIGHBORS_SCHEMA = "item_id long, neighbor_rank int, neighbor_id long, similarity double, n_coraters long"


class _Catalog:
    def __init__(self, rows: pa.Table):
        self.ids, self.means, norms = read_pages(rows)
        self.size, self.flat = len(self.ids), norms == 0
        self.norms = np.where(self.flat, np.inf, norms)


class _ShardPayload:
    """One shard's deserialized histories, with the ratings and requests for a range of the reader's targets."""

    def __init__(
        self,
        payload: pa.BinaryScalar,
        catalog: _Catalog,
        start_code: int,
        stop_code: int,
    ):
        (
            counts,
            id_deltas,
            item_deltas,
            self.values,
            self.ratings,
            target_deltas,
            *requests,
        ) = unpack(payload)
        self.items = np.cumsum(item_deltas, dtype=item_deltas.dtype)
        in_range = (requests[-1] >= catalog.ids[start_code]) & (
            requests[-1] <= catalog.ids[stop_code - 1]
        )
        self.askers, self.asker_ids, self.asked_ids = (
            column[in_range] for column in requests
        )
        self.catalog = catalog
        self.codes = np.searchsorted(catalog.ids, np.cumsum(id_deltas)).astype(np.int32)
        self.counts = counts
        self.bounds = sizes_to_offsets(counts).astype(np.int32)
        targets = np.cumsum(target_deltas, dtype=np.int32)
        codes = self.codes[self.items[targets]]
        selected = np.flatnonzero((codes >= start_code) & (codes < stop_code))
        order = stable_argsort(codes[selected])
        raters = (np.searchsorted(self.bounds, targets[selected], "right") - 1).astype(
            np.int32
        )
        self.targets = targets[selected[order]]
        self.raters = raters[order]
        self.target_codes = codes[selected[order]]

    def of_raters_only(self) -> _ShardPayload:
        """Drop, in place, the histories that ``terms`` does not need."""
        users, self.raters = np.unique(self.raters, return_inverse=True)
        rows = spans(self.bounds[users], self.counts[users])
        self.targets = np.searchsorted(rows, self.targets)
        self.counts, self.bounds = self.counts[users], sizes_to_offsets(
            self.counts[users]
        )
        (self.codes, self.items), self.ratings = (
            compact_dictionary(self.codes, self.items[rows]),
            self.ratings[rows],
        )
        return self

    def _units(self, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
        deviations = self.values.take(
            self.ratings.take(rows)
        ) - self.catalog.means.take(codes)
        return deviations / self.catalog.norms.take(codes)

    def terms(
        self, start_code: int, stop_code: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pair keys and products of normalized deviations for a range of targets.

        Each rating of a target is paired with every rating in the same user's history.
        """
        start, stop = np.searchsorted(
            self.target_codes, np.array([start_code, stop_code], np.int32)
        )
        for chunk in steps(self.counts[self.raters[start:stop]], TERMS_PER_STEP):
            selected = slice(start + chunk.start, start + chunk.stop)
            sizes = self.counts[self.raters[selected]]
            targets = self.target_codes[selected].astype(np.int64)
            rows = spans(self.bounds[self.raters[selected]], sizes)
            codes = self.codes.take(self.items.take(rows)).astype(np.int64)
            products = np.repeat(
                self._units(self.targets[selected], targets), sizes
            ) * self._units(rows, codes)
            yield np.repeat(targets * self.catalog.size, sizes) + codes, products

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pair each request with every other item its user rated, yielding (request indices, rating rows, keys)."""
        requested_codes = np.searchsorted(self.catalog.ids, self.asked_ids)
        by_target = stable_argsort(requested_codes)
        for chunk in steps(self.counts[self.askers[by_target]], TERMS_PER_STEP):
            users = self.askers[by_target[chunk]]
            rows = spans(self.bounds[users], self.counts[users])
            requests = np.repeat(by_target[chunk], self.counts[users])
            codes = self.codes[self.items[rows]]
            non_target = codes != requested_codes[requests]
            yield requests[non_target], rows[non_target], (
                requested_codes[requests] * self.catalog.size + codes
            )[non_target]


def _read_shard_payloads(
    rows: pa.Table, catalog: _Catalog, start: int, stop: int
) -> Iterator[_ShardPayload]:
    return (
        _ShardPayload(payload, catalog, start, stop)
        for payload in rows["payload"]
        if payload.is_valid
    )


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[find_run_starts(keys)]


def _split_targets_by_load(
    loads: np.ndarray, max_load: int
) -> Iterator[tuple[int, int]]:
    """Split targets with nonzero load into ranges of at most ``max_load``. A single-target range may exceed it."""
    targets = np.flatnonzero(loads)
    return (
        (targets[chunk.start], targets[chunk.stop - 1] + 1)
        for chunk in steps(loads[targets], max_load)
    )


def _score_candidates(
    rows: pa.Table, catalog: _Catalog, start: int, stop: int
) -> Iterator[tuple]:
    """Yield (shard, requests, rating rows, keys, dot products) for each chunk of ``candidates`` in a target range."""
    key_chunks = [
        _distinct(keys)
        for shard in _read_shard_payloads(rows, catalog, start, stop)
        for *_, keys in shard.candidates()
    ]
    pair_keys = np.concatenate(key_chunks)
    key_chunks.clear()
    pair_keys = _distinct(pair_keys)
    dot_products = np.zeros(len(pair_keys))
    for shard in _read_shard_payloads(rows, catalog, start, stop):
        for keys, products in shard.terms(start, stop):
            # Lookups are much faster with sorted keys.
            order = stable_argsort(keys - start * catalog.size)
            positions, found = search_sorted(pair_keys, keys[order])
            np.add.at(dot_products, positions[found], products[order[found]])
    for shard in _read_shard_payloads(rows, catalog, start, stop):
        for requests, rating_rows, keys in shard.candidates():
            yield shard, requests, rating_rows, keys, dot_products[
                np.searchsorted(pair_keys, keys)
            ]


def choose_neighbors(
    rows: pa.Table, k: int, rhos: Sequence[float], flat_weight: float, decimals: int
) -> Iterator[pa.RecordBatch]:
    """For each request and rho, select the user's top ``k`` rated items by weight. Ties go to the lower id."""
    catalog = _Catalog(rows)
    loads = np.zeros(catalog.size, np.int64)
    for shard in _read_shard_payloads(rows, catalog, 0, catalog.size):
        requested_codes = np.searchsorted(catalog.ids, shard.asked_ids)
        np.add.at(loads, requested_codes, shard.counts[shard.askers].astype(np.int64))
    for start, stop in _split_targets_by_load(loads, CANDIDATES_PER_PASS):
        for shard, requests, rating_rows, keys, dot_products in _score_candidates(
            rows, catalog, start, stop
        ):
            similarities = round_half_away(dot_products, decimals).clip(-1, 1)
            targets, neighbors = np.divmod(keys, catalog.size)
            zero_variance = catalog.flat[targets] | catalog.flat[neighbors]
            for rho in rhos:
                weights = np.where(
                    zero_variance,
                    flat_weight,
                    similarities * np.abs(similarities) ** (rho - 1),
                )
                top_idx, ranks = top_k_per_group(requests, weights, k)
                yield pa.record_batch(
                    {
                        "user_id": shard.asker_ids[requests[top_idx]],
                        "item_id": shard.asked_ids[requests[top_idx]],
                        "rho": np.full(len(top_idx), float(rho)),
                        "neighbor_rank": ranks,
                        "neighbor_id": catalog.ids[neighbors[top_idx]],
                        "weight": weights[top_idx],
                        "neighbor_rating": shard.values[
                            shard.ratings[rating_rows[top_idx]]
                        ],
                    }
                )


def average_neighbors(
    chosen: Iterator[pa.RecordBatch],
    rhos: Sequence[float],
    grid: Mapping[str, tuple[int, float]],
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``choose_neighbors`` output to one row per request.

    Each named (k, rho) in ``grid`` adds a weighted average column, which is null where all weights are 0.
    """
    # Each chunk of requests arrives as one batch per rho, with identical rank columns.
    for batches in zip(*[chosen] * len(rhos)):
        by_rho = dict(zip(rhos, batches))
        ranks = batches[0]["neighbor_rank"].to_numpy()
        averages = batches[0].select(["user_id", "item_id"]).filter(ranks == 1)
        requests = np.cumsum(ranks == 1) - 1
        for name, (k, rho) in grid.items():
            weights = by_rho[rho]["weight"].to_numpy() * (ranks <= k)
            weighted_sums = np.bincount(
                requests, by_rho[rho]["neighbor_rating"].to_numpy() * weights
            )
            abs_weight_totals = np.bincount(requests, np.abs(weights))
            values = round_half_away(
                weighted_sums / np.where(abs_weight_totals == 0, 1, abs_weight_totals),
                decimals,
            )
            averages = averages.append_column(
                name, pa.array(values, mask=abs_weight_totals == 0)
            )
        yield averages


def raw_predictions(
    chosen: Iterator[pa.RecordBatch], k: int, rho: float, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Compute each request's ``raw_prediction`` and negative weight count (``n_negative``).

    ``chosen`` is the output of ``choose_neighbors`` for a single ``rho``.
    """
    for batch in chosen:
        (averages,) = average_neighbors(
            iter([batch]), [rho], {"raw_prediction": (k, rho)}, decimals
        )
        requests = np.cumsum(batch["neighbor_rank"].to_numpy() == 1) - 1
        n_negative = np.bincount(
            requests[batch["weight"].to_numpy() < 0], minlength=averages.num_rows
        )
        yield averages.append_column("n_negative", pa.array(n_negative, pa.int32()))


def _add_up(terms: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Aggregate terms by key, returning the distinct keys with their sums and counts."""

    def merge_partials() -> tuple[np.ndarray, ...]:
        keys, *columns = map(np.concatenate, zip(*partials))
        order = stable_argsort(keys)
        run_starts = find_run_starts(keys[order])
        return keys[order[run_starts]], *(
            np.add.reduceat(column[order], run_starts) for column in columns
        )

    partials, n_pending = [], 0
    for keys, products in terms:
        if n_pending > 2 * TERMS_PER_STEP:
            partials, n_pending = [merge_partials()], 0
        partials.append((keys, products, np.ones(len(keys), np.int64)))
        n_pending += len(keys)
    return merge_partials()


def _compute_pair_sums(
    rows: pa.Table, catalog: _Catalog
) -> Iterator[tuple[np.ndarray, ...]]:
    """Aggregate the terms of all targets by pair key, one target range at a time."""
    loads = np.zeros(catalog.size, np.int64)
    for shard in _read_shard_payloads(rows, catalog, 0, catalog.size):
        np.add.at(
            loads, shard.target_codes, shard.counts[shard.raters].astype(np.int64)
        )
    for pass_start, pass_stop in _split_targets_by_load(loads, TERMS_PER_PASS):
        shards = [
            shard.of_raters_only()
            for shard in _read_shard_payloads(rows, catalog, pass_start, pass_stop)
        ]
        for start, stop in _split_targets_by_load(
            loads[pass_start:pass_stop], TERMS_PER_STEP
        ):
            yield _add_up(
                terms
                for shard in shards
                for terms in shard.terms(pass_start + start, pass_start + stop)
            )
        shards.clear()


def nearest_neighbors(
    rows: pa.Table, k: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield each target's top ``k`` neighbors with positive similarity, excluding itself. Ties go to the lower id."""
    catalog = _Catalog(rows)
    for keys, dot_products, counts in _compute_pair_sums(rows, catalog):
        (targets, neighbors), similarities = np.divmod(
            keys, catalog.size
        ), round_half_away(dot_products, decimals).clip(-1, 1)
        eligible = np.flatnonzero((similarities > 0) & (targets != neighbors))
        top_idx, ranks = top_k_per_group(targets[eligible], similarities[eligible], k)
        top_idx = eligible[top_idx]
        yield pa.record_batch(
            {
                "item_id": catalog.ids[targets[top_idx]],
                "neighbor_rank": ranks,
                "neighbor_id": catalog.ids[neighbors[top_idx]],
                "similarity": similarities[top_idx],
                "n_coraters": counts[top_idx],
            }
        )
