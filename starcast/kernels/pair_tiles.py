"""Co-rater sums for item pairs, computed and merged in one task per *tile*.

Items are hash-partitioned into groups, and each pair of groups forms a tile. A tile receives packed payloads and
processes its item pairs one *part* (sub-partition) at a time. Within a tile, a pair's key is
``item_index * len(ids) + neighbor_index``, where both indices refer to the tile's sorted ``ids``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.kernels.arrays import sizes_to_offsets, coalesce_batches
from starcast.kernels.histories import dictionary_encode, compact_dictionary
from starcast.kernels.payloads import hash_partition_ids, pack, unpack
from starcast.kernels.runs import (
    search_sorted,
    find_run_starts,
    stable_argsort,
    spans,
    steps,
)

SUM_COLUMNS = [
    "item_id",
    "neighbor_id",
    "n_coraters",
    "item_sum",
    "neighbor_sum",
    "product_sum",
]
SUM_SCHEMA = "item_id long, neighbor_id long, n_coraters long, item_sum double, neighbor_sum double, product_sum double"
COSINE_SCHEMA = "item_id long, neighbor_id long, n_coraters long, cosine double"
HISTORY_SCHEMA = "tile int, histories binary"
STORED_SCHEMA = "tile int, part int, version long, sums binary"
ITEM_SCHEMA = "item_id long, mean double, norm double, tile int"

ROWS_PER_CHUNK = 500_000

# Number of hash bits that select an id's group. A separate range of the same width selects its part.
HASH_BITS = 15


class TileGrid(NamedTuple):
    """Partitioning of item pairs. Both counts are powers of two, so co-located pairs stay so in any coarser grid."""

    n_groups: int
    n_parts: int

    @property
    def n_tiles(self) -> int:
        return self.n_groups * (self.n_groups + 1) // 2

    def groups(self, ids: np.ndarray) -> np.ndarray:
        return hash_partition_ids(ids, self.n_groups)

    def parts(self, ids: np.ndarray) -> np.ndarray:
        parts = (
            hash_partition_ids(ids, 1 << 2 * HASH_BITS) >> HASH_BITS
        ) % self.n_parts
        return parts.astype(np.min_scalar_type(self.n_parts))


def _tile_index(group: np.ndarray | int, other_group: np.ndarray | int) -> np.ndarray:
    high = np.maximum(group, other_group)
    return (high * (high + 1) // 2 + np.minimum(group, other_group)).astype(np.int32)


def send_histories(rows: pa.Table, grid: TileGrid) -> Iterator[pa.RecordBatch]:
    """Pack a user shard's ratings into one payload per tile, keeping only ratings that belong to a changed pair."""
    (user_ids, users), (item_ids, items) = dictionary_encode(
        rows["user_id"].to_numpy()
    ), dictionary_encode(rows["item_id"].to_numpy())
    (new, new_codes), (old, old_codes) = dictionary_encode(
        rows["rating"].to_numpy()
    ), dictionary_encode(rows["old_rating"].to_numpy())
    combinations, rating_codes = dictionary_encode(
        new_codes.astype(np.int64) * len(old) + old_codes
    )
    rating_values = np.column_stack(
        [new[combinations // len(old)], old[combinations % len(old)]]
    )
    order = stable_argsort(users.astype(np.int64) * len(item_ids) + items)
    users, items, rating_codes = users[order], items[order], rating_codes[order]
    is_changed = (rating_values[:, 0] != rating_values[:, 1])[rating_codes]
    groups = grid.groups(item_ids)[items]
    rows_by_group = [np.flatnonzero(groups == group) for group in range(grid.n_groups)]

    def find_affected_rows(group: int, other_group: int) -> np.ndarray:
        group_rows = rows_by_group[group]
        other_rows = rows_by_group[other_group]
        has_any = np.bincount(users[other_rows], minlength=len(user_ids)) > (
            group == other_group
        )
        has_changed = (
            np.bincount(
                users[other_rows[is_changed[other_rows]]], minlength=len(user_ids)
            )
            > 0
        )
        return group_rows[
            np.where(
                is_changed[group_rows],
                has_any[users[group_rows]],
                has_changed[users[group_rows]],
            )
        ]

    for low, high in combinations_with_replacement(range(grid.n_groups), 2):
        tile_rows = (
            find_affected_rows(low, high)
            if low == high
            else np.sort(
                np.concatenate(
                    [find_affected_rows(low, high), find_affected_rows(high, low)]
                )
            )
        )
        if len(tile_rows):
            ids, codes = compact_dictionary(item_ids, items[tile_rows])
            counts = np.diff(
                find_run_starts(users[tile_rows]), append=len(tile_rows)
            ).astype(np.int32)
            payload = pack(
                counts,
                np.diff(ids, prepend=0),
                codes,
                *compact_dictionary(rating_values, rating_codes[tile_rows]),
            )
            yield pa.record_batch(
                {"tile": [_tile_index(low, high)], "histories": [payload]}
            )


def _toggle_products(
    n: np.ndarray, x: np.ndarray, y: np.ndarray, products: np.ndarray
) -> list[np.ndarray]:
    """XOR-encode or decode the product sums of single-rater pairs.

    Most pairs have one rater, so their product sum equals ``x * y`` and encodes to zero.
    """
    return [
        n,
        x,
        y,
        (products.view(np.int64) ^ np.where(n == 1, x * y, 0).view(np.int64)).view(
            np.float64
        ),
    ]


def send_stored(
    batches: Iterator[pa.RecordBatch], grid: TileGrid
) -> Iterator[pa.RecordBatch]:
    """Pack ``SUM_SCHEMA`` rows with a ``version`` column into payloads by tile, part and version."""
    for rows in coalesce_batches(batches, ROWS_PER_CHUNK):
        columns, versions = [rows[name].to_numpy() for name in SUM_COLUMNS], rows[
            "version"
        ].to_numpy()
        tiles = _tile_index(*map(grid.groups, columns[:2]))
        parts = grid.parts(columns[0]).astype(np.int32)
        partition_keys = tiles.astype(np.int64) * grid.n_parts + parts
        order = stable_argsort(partition_keys)
        run_starts = np.union1d(
            find_run_starts(partition_keys[order]), find_run_starts(versions[order])
        )
        payloads = []
        for run_rows in np.split(order, run_starts[1:]):
            # Delta-encode the ids. Pairs are stored sorted, so the deltas are small.
            id_deltas = [np.diff(ids[run_rows], prepend=0) for ids in columns[:2]]
            payloads.append(
                pack(
                    *id_deltas,
                    *_toggle_products(*(sums[run_rows] for sums in columns[2:])),
                )
            )
        first_rows = order[run_starts]
        key_columns = {
            "tile": tiles[first_rows],
            "part": parts[first_rows],
            "version": versions[first_rows],
        }
        yield pa.record_batch({**key_columns, "sums": payloads})


def send_items(
    batches: Iterator[pa.RecordBatch], grid: TileGrid
) -> Iterator[pa.RecordBatch]:
    """Replicate each item row to every tile that includes its group."""
    for batch in batches:
        groups = grid.groups(batch["item_id"].to_numpy())
        for other_group in range(grid.n_groups):
            yield batch.append_column(
                "tile", pa.array(_tile_index(groups, other_group))
            )


def _terms(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return each co-rater's contribution to the four sums, or zeros if either rating is NaN."""
    terms = np.stack([np.ones(len(x)), x, y, x * y])
    terms[:, np.isnan(terms[3])] = 0
    return terms


class _Histories:
    """One shard's rating histories for a tile, indexed against the tile's item ``ids``."""

    def __init__(self, payload: pa.BinaryScalar, ids: np.ndarray, grid: TileGrid):
        counts, id_deltas, self.items, rating_values, self.ratings = unpack(payload)
        item_ids, (self.new, self.old) = (
            np.cumsum(id_deltas),
            rating_values.reshape(-1, 2).T,
        )
        self.codes = np.searchsorted(ids, item_ids).astype(np.int32)
        self.n_ids = len(ids)
        self.bounds, self.parts = (
            sizes_to_offsets(counts).astype(np.int32),
            grid.parts(item_ids)[self.items],
        )
        groups = grid.groups(item_ids)
        is_changed = (self.new != self.old)[self.ratings]
        is_high = (groups > groups.min())[self.items]
        # In a two-group tile, ratings pair only across groups. Unchanged ratings pair only with changed ones.
        self.kinds = (2 * is_high + is_changed).astype(np.uint8)
        sides = is_high if is_high.any() else ~is_high, ~is_high
        self.partners = [
            np.flatnonzero(side & mask).astype(np.int32)
            for side in sides
            for mask in (is_changed, True)
        ]

    def differences(self, part: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of a part's pair keys, with each user's deltas to the four sums."""
        part_rows = np.flatnonzero(self.parts == part).astype(np.int32)
        for kind, partners in enumerate(self.partners):
            rows = part_rows[self.kinds[part_rows] == kind]
            starts = np.searchsorted(partners, rows, "right")
            sizes = (
                np.searchsorted(
                    partners, self.bounds[np.searchsorted(self.bounds, rows, "right")]
                )
                - starts
            )
            for chunk in steps(sizes, ROWS_PER_CHUNK):
                left, right = np.repeat(rows[chunk], sizes[chunk]), partners.take(
                    spans(starts[chunk], sizes[chunk])
                )
                items, neighbors = (
                    self.codes.take(self.items.take(side)) for side in (left, right)
                )
                x = self.ratings.take(left)
                y = self.ratings.take(right)
                deltas = _terms(self.new.take(x), self.new.take(y))
                if not np.isnan(self.old).all():
                    deltas -= _terms(self.old.take(x), self.old.take(y))
                yield items.astype(np.int64) * self.n_ids + neighbors, deltas


def _group_by_key(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the sums stably sorted by key, and each key's start offset. Clears ``chunks``."""
    keys, sums = map(np.hstack, zip((np.empty(0, np.int64), np.empty((4, 0))), *chunks))
    chunks.clear()
    order = stable_argsort(keys)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], sums.take(order, axis=1), run_starts


def _add_up(
    terms: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum terms by key, aggregating incrementally to limit memory use for pairs with many raters."""

    def aggregate_chunks() -> tuple[np.ndarray, np.ndarray]:
        keys, sums, run_starts = _group_by_key(chunks)
        return keys, np.add.reduceat(sums, run_starts, axis=1)

    chunks, n_pending = [], 0
    for chunk in terms:
        if n_pending > 2 * ROWS_PER_CHUNK:
            chunks, n_pending = [aggregate_chunks()], 0
        chunks.append(chunk)
        n_pending += len(chunk[0])
    return aggregate_chunks()


def _read_stored_parts(
    rows: pa.Table, ids: np.ndarray, grid: TileGrid
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each part's keys and latest sums for stored pairs with both items in ``ids`` and at least one co-rater."""
    parts, versions = (
        rows[name].fill_null(-1).to_numpy() for name in ("part", "version")
    )
    newest_first = np.argsort(-versions, kind="stable")
    for part in range(grid.n_parts):
        chunks = []
        for row in newest_first[parts[newest_first] == part]:
            item_deltas, neighbor_deltas, *sums = unpack(rows["sums"][row])
            items, has_item = search_sorted(ids, np.cumsum(item_deltas))
            neighbors, has_neighbor = search_sorted(ids, np.cumsum(neighbor_deltas))
            matched_rows = np.flatnonzero(has_item & has_neighbor)
            sums = np.stack(
                _toggle_products(*(column[matched_rows] for column in sums))
            )
            chunks.append(((items * len(ids) + neighbors)[matched_rows], sums))
        keys, sums, run_starts = _group_by_key(chunks)
        has_coraters = sums[0, run_starts] > 0
        keys, sums = keys[has_coraters], sums.take(run_starts[has_coraters], axis=1)
        yield keys, sums


def updated_sums(rows: pa.Table, grid: TileGrid) -> Iterator[pa.RecordBatch]:
    """Yield updated sums for the pairs affected by a tile's ``histories``."""
    payloads, ids = [
        payload for payload in rows["histories"] if payload.is_valid
    ], np.empty(0, np.int64)
    for payload in payloads:
        ids = np.sort(np.concatenate([ids, np.cumsum(unpack(payload)[1])]))
        ids = ids[find_run_starts(ids)]
    shards = [_Histories(payload, ids, grid) for payload in payloads]
    for part, (stored_keys, stored_sums) in enumerate(
        _read_stored_parts(rows, ids, grid) if shards else ()
    ):
        keys, sums = _add_up(
            chunk for shard in shards for chunk in shard.differences(part)
        )
        indices, found = search_sorted(stored_keys, keys)
        sums[:, found] += stored_sums.take(indices[found], axis=1)
        items, neighbors = np.divmod(keys, len(ids))
        yield pa.record_batch(
            [ids[items], ids[neighbors], sums[0].astype(np.int64), *sums[1:]],
            names=SUM_COLUMNS,
        )


def cosines(rows: pa.Table, grid: TileGrid) -> Iterator[pa.RecordBatch]:
    """Compute the mean-centered cosine similarity of a tile's stored pairs.

    ``rows`` must also include each item's ``item_id``, ``mean`` and ``norm``. The result is null if either norm is zero.
    """
    item_stats = rows.select(["item_id", "mean", "norm"]).drop_null().sort_by("item_id")
    ids, means, norms = (column.to_numpy() for column in item_stats.columns)
    for keys, (n, x, y, products) in _read_stored_parts(rows, ids, grid):
        items, neighbors = np.divmod(keys, len(ids))
        # Centered dot product, rearranged to avoid catastrophic cancellation.
        dot_products = (
            (n * products - x * y) + (x - n * means[items]) * (y - n * means[neighbors])
        ) / n
        norm_products = norms[items] * norms[neighbors]
        similarities = pa.array(
            dot_products / np.where(norm_products == 0, 1, norm_products),
            mask=norm_products == 0,
        )
        yield pa.record_batch(
            [ids[items], ids[neighbors], n.astype(np.int64), similarities],
            [*SUM_COLUMNS[:3], "cosine"],
        )
