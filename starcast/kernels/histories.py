"""Serialize user rating histories and route them to *readers*, the partitions that process their items.

A reader's *targets* are the items assigned to it. It receives each history once, regardless of how many of
its targets the user has rated or requested a prediction for.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.kernels.arrays import sizes_to_offsets
from starcast.kernels.payloads import hash_partition_ids, pack, unpack
from starcast.kernels.runs import search_sorted, spans

LOAD_SCHEMA = "item_id long, n_terms long, n_candidates long"
READER_PAYLOAD_SCHEMA = "reader int, payload binary"


class SplitTarget(NamedTuple):
    """A skewed item too large for one reader. Its neighbors are hashed across ``n_parts`` consecutive readers."""

    item_id: int
    first_reader: int
    n_parts: int


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dictionary, codes = np.unique(values, return_inverse=True)
    return dictionary, codes.astype(np.min_scalar_type(len(dictionary)))


def compact_dictionary(
    dictionary: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop unreferenced dictionary entries and remap the codes."""
    used = np.bincount(codes, minlength=len(dictionary)) > 0
    return dictionary[used], (np.cumsum(used) - used).astype(
        np.min_scalar_type(used.sum())
    ).take(codes)


def pack_histories(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Serialize a shard's ratings into a single row, sorted by user and then item."""
    user_ids, user_codes = dictionary_encode(rows["user_id"].to_numpy())
    item_ids, item_codes = dictionary_encode(rows["item_id"].to_numpy())
    rating_values, rating_codes = dictionary_encode(rows["rating"].to_numpy())
    order = np.lexsort((item_codes, user_codes))
    packed = pack(
        user_ids,
        np.bincount(user_codes),
        item_ids,
        item_codes[order],
        rating_values,
        rating_codes[order],
    )
    yield pa.record_batch(
        {"shard": rows["shard"][:1].combine_chunks(), "histories": [packed]}
    )


def pack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch into a single ``page`` value."""
    for batch in batches:
        yield pa.record_batch(
            {
                "page": [
                    pack(
                        *(
                            column.to_numpy()
                            for column in batch.sort_by("item_id").columns
                        )
                    )
                ]
            }
        )


def read_pages(rows: pa.Table) -> list[np.ndarray]:
    """Deserialize and concatenate the non-null pages, returning their columns sorted by the first column."""
    columns = [
        np.concatenate(parts) for parts in zip(*map(unpack, rows["page"].drop_null()))
    ]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


class _Shard:
    """A shard's rating histories and prediction requests, excluding requests from users with no history."""

    def __init__(self, rows: pa.Table, packed: pa.BinaryScalar):
        (
            self.user_ids,
            self.counts,
            self.item_ids,
            self.items,
            self.values,
            self.ratings,
        ) = unpack(packed)
        self.bounds, self.owners = sizes_to_offsets(self.counts), np.repeat(
            np.arange(len(self.counts)), self.counts
        )
        requesters, has_history = search_sorted(
            self.user_ids, rows["user_id"].drop_null().to_numpy()
        )
        order = np.flatnonzero(has_history)[np.argsort(requesters[has_history])]
        self.askers = requesters[order]
        self.asked = rows["item_id"].drop_null().to_numpy()[order]

    def delivery(
        self,
        reader: int,
        target_rows: np.ndarray,
        requests: np.ndarray,
        neighbor_mask: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Build a reader's payload from the user histories needed for the given target ratings and requests.

        If ``neighbor_mask`` is given, the histories are filtered to the items it selects.
        """
        requesters = self.askers[requests]
        users = np.flatnonzero(
            np.bincount(np.concatenate([self.owners[target_rows], requesters]))
        )
        rows = spans(self.bounds[users], self.counts[users])
        if neighbor_mask is not None:
            rows = rows[neighbor_mask[self.items[rows]]]
        item_ids, item_codes = compact_dictionary(self.item_ids, self.items[rows])
        # Delta-encode the items: they are sorted within a history, so deltas are small. Between histories,
        # the unsigned deltas wrap around.
        payload = pack(
            np.diff(np.searchsorted(rows, self.bounds[users]), append=len(rows)).astype(
                np.int32
            ),
            np.diff(item_ids, prepend=0),
            np.diff(item_codes, prepend=np.zeros(1, item_codes.dtype)),
            *compact_dictionary(self.values, self.ratings[rows]),
            np.diff(np.searchsorted(rows, target_rows), prepend=0).astype(np.int32),
            np.searchsorted(users, requesters).astype(np.int32),
            self.user_ids[requesters],
            self.asked[requests],
        )
        return pa.record_batch(
            {"reader": pa.array([reader], pa.int32()), "payload": [payload]}
        )


def _read_shards(rows: pa.Table) -> Iterator[_Shard]:
    """Yield the shard stored in ``rows``, or nothing if it has no ratings."""
    return (_Shard(rows, packed) for packed in rows["histories"].drop_null())


def item_loads(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sum the history lengths of each item's raters (``n_terms``) and requesters (``n_candidates``)."""
    for shard in _read_shards(rows):
        ids, positions = np.unique(
            np.concatenate([shard.item_ids, shard.asked]), return_inverse=True
        )
        n_terms = np.bincount(
            positions[shard.items], shard.counts[shard.owners], len(ids)
        )
        n_candidates = np.bincount(
            positions[len(shard.item_ids) :], shard.counts[shard.askers], len(ids)
        )
        loads = n_terms.astype(np.int64), n_candidates.astype(np.int64)
        yield pa.record_batch(
            [ids, *loads], names=["item_id", "n_terms", "n_candidates"]
        )


def _group_by_reader(readers: np.ndarray, n_readers: int) -> list[np.ndarray]:
    """Group indices by reader, dropping entries with the sentinel value ``n_readers``."""
    order = np.argsort(readers.astype(np.min_scalar_type(n_readers)), kind="stable")
    return np.split(order, np.cumsum(np.bincount(readers, minlength=n_readers)))[
        :n_readers
    ]


def send_whole(rows: pa.Table, n_readers: int) -> Iterator[pa.RecordBatch]:
    """Yield reader payloads for the unsplit targets listed in the ``page`` column."""
    (target_ids,) = read_pages(rows)

    def assign_readers(ids: np.ndarray) -> np.ndarray:
        return np.where(
            search_sorted(target_ids, ids)[1],
            hash_partition_ids(ids, n_readers),
            n_readers,
        )

    for shard in _read_shards(rows):
        rating_readers = assign_readers(shard.item_ids)[shard.items]
        request_readers = assign_readers(shard.asked)
        for reader, (target_rows, requests) in enumerate(
            zip(
                _group_by_reader(rating_readers, n_readers),
                _group_by_reader(request_readers, n_readers),
            )
        ):
            if len(target_rows) or len(requests):
                yield shard.delivery(reader, target_rows, requests)


def send_split(
    rows: pa.Table, split: Sequence[SplitTarget]
) -> Iterator[pa.RecordBatch]:
    """Yield reader payloads for the targets that are split across multiple readers."""
    for shard in _read_shards(rows):
        for item_id, first_reader, n_parts in split:
            is_target = shard.item_ids == item_id
            parts = hash_partition_ids(shard.item_ids, n_parts)
            target_rows = np.flatnonzero(is_target[shard.items])
            requests = np.flatnonzero(shard.asked == item_id)
            if len(target_rows) or len(requests):
                for part in range(n_parts):
                    yield shard.delivery(
                        first_reader + part,
                        target_rows,
                        requests,
                        is_target | (parts == part),
                    )
