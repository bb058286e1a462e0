"""SimHash fingerprints and a hierarchical index over them in Gray code order (Tang et al., EDBT 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice, repeat, tee
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from starcast.kernels.components import contract_local_edges
from starcast.llm.kernels.buffers import (
    to_object_array,
    concat_ranges,
    iter_rows,
    find_run_starts,
    split,
)

HASH_SEED = 42
SHINGLES_PER_STEP = 65_535
VISITS_PER_STEP = 16_384
MAX_EDGES_PER_FOREST = 500_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the text's SimHash: a bit is set if it is set in more than half of the shingle hashes."""
    word_iter = split(text.lower())
    first_words = list(islice(word_iter, shingle_words))
    iterators = tee(chain(first_words, word_iter), len(first_words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset, words in enumerate(iterators))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in to_object_array(texts)],
        pa.int64(),
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class TreeLevel(NamedTuple):
    """The nodes at one depth. ``mask`` selects the bits shared by a node's leaves but not by all of its parent's."""

    mask: np.ndarray
    pattern: np.ndarray
    last_rank: np.ndarray
    children: np.ndarray | None


class PatternTree:
    """A tree over leaves in Gray code order that stores each shared bit in the highest node that shares it.

    A leaf is a group of fingerprints, represented by their bitwise AND, bitwise OR and maximum Gray rank.
    """

    def __init__(self, all_set: np.ndarray, any_set: np.ndarray, last_rank: np.ndarray):
        self.levels = [TreeLevel(~(all_set ^ any_set), all_set, last_rank, None)]
        for shift in range(1, 65):
            starts = find_run_starts(last_rank >> np.uint64(shift - 1) >> np.uint64(1))
            if 3 * len(starts) > len(last_rank) and shift < 64:
                continue
            child_offsets = np.append(starts, len(last_rank))
            all_set = np.bitwise_and.reduceat(all_set, starts)
            any_set = np.bitwise_or.reduceat(any_set, starts)
            shared_mask = ~(all_set ^ any_set)
            last_rank = last_rank[child_offsets[1:] - 1]
            self.levels[0].mask[:] &= ~np.repeat(shared_mask, np.diff(child_offsets))
            self.levels.insert(
                0, TreeLevel(shared_mask, all_set, last_rank, child_offsets)
            )

    def search(
        self, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, leaf index) where the leaf may contain a match with a higher Gray rank.

        Hamming distance accumulates from the root down, and a subtree is pruned once it exceeds ``max_distance``.
        """
        zeros = np.zeros(len(probes), np.int64)
        stack = [(0, (probes, gray_rank(probes), zeros.astype(np.uint8), zeros))]
        while stack:
            depth, frontier = stack.pop()
            if len(frontier[0]) > VISITS_PER_STEP:
                stack.append(
                    (depth, tuple(column[VISITS_PER_STEP:] for column in frontier))
                )
            probe, rank, distance, node = (
                column[:VISITS_PER_STEP] for column in frontier
            )
            level = self.levels[depth]
            distance = distance + np.bitwise_count(
                (probe ^ level.pattern[node]) & level.mask[node]
            )
            active = np.flatnonzero(
                (distance <= max_distance) & (level.last_rank[node] > rank)
            )
            if level.children is None:
                yield probe[active], node[active]
            elif len(active):
                starts = level.children[node[active]]
                fanout = level.children[node[active] + 1] - starts
                parent = np.repeat(active, fanout)
                stack.append(
                    (
                        depth + 1,
                        (
                            probe[parent],
                            rank[parent],
                            distance[parent],
                            concat_ranges(starts, fanout),
                        ),
                    )
                )


def _pack_fingerprints(
    blocks: np.ndarray, codes: np.ndarray, visiting: bool
) -> pa.RecordBatch:
    order = np.argsort(blocks, kind="stable")
    starts = find_run_starts(blocks[order])
    payloads = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), codes[order].view(np.int64)
    )
    block_ids = blocks[order][starts].astype(np.int32)
    return pa.record_batch(
        {
            "block": block_ids,
            "visiting": np.full(len(starts), visiting),
            "fingerprints": payloads,
        }
    )


def route(
    batches: Iterator[pa.RecordBatch],
    global_index: PatternTree,
    block_ids: np.ndarray,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own block and replicate it to later blocks that may contain a neighbor."""
    for batch in batches:
        codes = batch["fingerprint"].to_numpy().view(np.uint64)
        yield _pack_fingerprints(batch["block"].to_numpy(), codes, visiting=False)
        if candidates := list(global_index.search(codes, max_distance)):
            probes, leaves = map(np.concatenate, zip(*candidates))
            is_later_block = leaves > np.searchsorted(
                global_index.levels[-1].last_rank, gray_rank(probes)
            )
            yield _pack_fingerprints(
                block_ids[leaves[is_later_block]], probes[is_later_block], visiting=True
            )


def _coalesce_payloads(payloads: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small payloads until they reach the search batch size, ``VISITS_PER_STEP``."""
    buffer, size = [], 0
    for payload in payloads:
        buffer.append(payload)
        size += len(payload)
        if size >= VISITS_PER_STEP:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _find_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        groups = groupby(rows, itemgetter(1))
        local_codes = np.concatenate([row[2] for row in next(groups)[1]]).view(
            np.uint64
        )
        local_codes = local_codes[np.argsort(gray_rank(local_codes))]
        tree = PatternTree(local_codes, local_codes, gray_rank(local_codes))
        replicas = (row[2].view(np.uint64) for _, group in groups for row in group)
        for probes in _coalesce_payloads(chain([local_codes], replicas)):
            for probe, leaf in tree.search(probes, max_distance):
                if len(probe):
                    a = probe.view(np.int64)
                    b = local_codes[leaf].view(np.int64)
                    yield pa.record_batch(
                        {"a": a, "b": b, "a_priority": a, "b_priority": b}
                    )


def build_spanning_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a forest connecting fingerprints within ``max_distance``. Input must be sorted by (block, visiting)."""
    for contracted in contract_local_edges(
        _find_edges(batches, max_distance), MAX_EDGES_PER_FOREST
    ):
        yield pa.record_batch({"a": contracted["node"], "b": contracted["root"]})
