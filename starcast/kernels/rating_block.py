"""Rating blocks stored as flat arrays, built once and reused in every iteration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.kernels.arrays import to_list_array, to_matrix
from starcast.kernels.payloads import pack, unpack

BLOCK_SCHEMA = "block int, partner_ids array<long>, arrays binary"


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's distinct values and each row's index into them."""
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class Block(NamedTuple):
    """Ratings grouped by id, with ids sorted by rating count."""

    # One entry per id: its rating count in this block, and whether it is split across blocks.
    ids: np.ndarray
    counts: np.ndarray
    split: np.ndarray
    # Distinct ids on the opposite side of the rating matrix.
    partner_ids: np.ndarray
    # One entry per rating. ``partners`` holds indices into ``partner_ids``.
    partners: np.ndarray
    ratings: np.ndarray
    folds: np.ndarray
    # Routing table: the opposite-side blocks that need this block's vectors, each with a run of indices into ``ids``.
    readers: np.ndarray
    route_bounds: np.ndarray
    routes: np.ndarray

    @classmethod
    def lay_out(cls, ratings: pa.Table) -> Block:
        """Build a block from unsorted rows of ``id``, ``partner_id``, ``rating``, ``fold``, ``split`` and ``reader``."""
        (ids, id_codes), (partner_ids, partner_codes) = _dictionary_encode(
            ratings["id"]
        ), _dictionary_encode(ratings["partner_id"])
        counts = np.bincount(id_codes)
        id_order = np.lexsort((ids, counts))
        partner_order = np.argsort(partner_ids)
        id_codes = np.argsort(id_order)[id_codes]
        partner_codes = np.argsort(partner_order)[partner_codes]
        row_order = np.argsort(id_codes * len(partner_ids) + partner_codes)
        is_split = ratings["split"].to_numpy()

        route_keys = np.sort(
            (ratings["reader"].to_numpy().astype(np.int64) * len(ids) + id_codes)[
                ~is_split
            ]
        )
        route_readers, routes = np.divmod(
            route_keys[np.diff(route_keys, prepend=-1) > 0], len(ids)
        )
        readers, route_starts = np.unique(route_readers, return_index=True)
        return cls(
            ids=ids[id_order],
            counts=counts[id_order],
            split=np.bincount(id_codes[is_split], minlength=len(ids)) > 0,
            partner_ids=partner_ids[partner_order],
            partners=partner_codes[row_order].astype(np.int32),
            ratings=ratings["rating"].to_numpy()[row_order],
            folds=ratings["fold"].to_numpy()[row_order].astype(np.int16),
            readers=readers.astype(np.int32),
            route_bounds=np.append(route_starts, len(routes)).astype(np.int32),
            routes=routes.astype(np.int32),
        )

    def parcels(self, solutions: pa.Table, precision: str) -> pa.Table:
        """Build one message per ``reader`` with the ``ids`` it needs and their ``packed`` vectors.

        Rows for split ids pass through unchanged.
        """
        vectors = to_matrix(solutions["factors"], len(solutions["factors"][0])).astype(
            precision
        )
        byte_offsets = self.route_bounds * vectors[0].nbytes
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(vectors[self.routes].ravel()),
        ]
        messages = {
            "reader": self.readers,
            "ids": pa.ListArray.from_arrays(self.route_bounds, self.ids[self.routes]),
            "packed": pa.Array.from_buffers(pa.binary(), len(self.readers), buffers),
        }
        return pa.concat_tables(
            [solutions.filter(self.split), pa.table(messages)],
            promote_options="default",
        )

    def partner_vectors(self, messages: pa.Table, width: int) -> np.ndarray:
        """Decode the vectors in ``messages`` in ``partner_ids`` order, filling missing vectors with zeros."""
        has_factors = messages["factors"].is_valid()
        ids = [
            pc.list_flatten(messages["ids"].filter(mask)).to_numpy()
            for mask in (has_factors, pc.invert(has_factors))
        ]
        packed = b"".join(messages["packed"].drop_null().to_pylist())
        # Infer the sender's precision from the byte count.
        precision = np.float64 if len(packed) == 8 * width * len(ids[1]) else np.float32
        vectors = [
            to_matrix(messages["factors"], width),
            np.frombuffer(packed, precision).reshape(-1, width),
        ]
        aligned_vectors = np.zeros((len(self.partner_ids) + 1, width))
        indices = (
            pc.index_in(np.concatenate(ids), pa.array(self.partner_ids))
            .fill_null(-1)
            .to_numpy()
        )
        for chunk_indices, chunk_vectors in zip(
            np.split(indices, [len(ids[0])]), vectors
        ):
            aligned_vectors[chunk_indices] = chunk_vectors
        return aligned_vectors[:-1]


def pack_block(ratings: pa.Table) -> pa.Table:
    """Serialize a block's ratings into a single ``BLOCK_SCHEMA`` row."""
    block = Block.lay_out(ratings)
    partner_ids = to_list_array(block.partner_ids[None])
    return pa.table(
        {
            "block": ratings["block"][:1],
            "partner_ids": partner_ids,
            "arrays": [pack(*block)],
        }
    )


def unpack_block(packed: pa.Table) -> Block:
    return Block(*unpack(packed["arrays"][0]))
