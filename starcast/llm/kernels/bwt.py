"""Find repeated substrings of a minimum length in a block of texts using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) lengths of adjacent suffixes are computed in increasing order by breadth-first backward
extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum length;
adjacent suffixes that are still unresolved share a prefix of at least that length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.buffers import (
    lengths_to_offsets,
    concat_ranges,
    iter_rows,
    find_run_starts,
)

# Small enough for the arrays to fit in the CPU cache.
BYTES_PER_BLOCK = 1 << 18


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their indices, avoiding the much slower argsort when both pack into one word."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols. The last symbol must be unique."""
    n = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    width = max((63 - n.bit_length()) // symbol_bits, 1)
    keys = np.zeros(n, np.int64)
    for offset in range(width):
        keys = keys << symbol_bits | np.roll(symbols, -offset)
    order = np.arange(n)
    tied = np.arange(n)
    rank = np.empty(n, np.int64)
    while True:
        keys, key_order = _sort_with_indices(keys)
        order[tied] = suffixes = order[tied][key_order]
        starts = find_run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        rank[suffixes] = np.repeat(tied[starts], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if width >= depth or not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * n + rank[suffixes + width]
        width *= 2


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length between each BWT row and the previous row, capped at ``max_lcp``."""
    n = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    symbol_starts = find_run_starts(bwt[symbol_order])
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, n), np.int32)
    last_to_first[symbol_order] = np.arange(n)
    prev_occurrence[symbol_order], next_occurrence[symbol_order] = np.roll(
        symbol_order, 1
    ), np.roll(symbol_order, -1)
    (
        prev_occurrence[symbol_order[symbol_starts]],
        next_occurrence[symbol_order[symbol_starts - 1]],
    ) = (-1, n)

    lcp = np.full(n + 1, max_lcp, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([n])
    for length in range(max_lcp):
        # LF-mapping a symbol's first and last occurrences in an interval gives the bounds of its backward extension.
        sizes = high - low
        rows = concat_ranges(low, sizes)
        first_rows = rows[prev_occurrence[rows] < np.repeat(low, sizes)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(high, sizes)]
        low = np.sort(last_to_first[first_rows])
        high = np.sort(last_to_first[last_rows]) + 1
        unseen = lcp[high] == max_lcp
        low, high = low[unseen], high[unseen]
        if not len(low):
            break
        lcp[high] = length
    return lcp[:n]


def find_repeated_windows(
    texts: Sequence[bytes], weights: Sequence[int], length: int
) -> pa.ListArray:
    """Return, for each text, the ranges of start positions of ``length``-byte substrings that occur more than once.

    A text's weight is the number of copies it represents.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = lengths_to_offsets(sizes)
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(
        np.min_scalar_type(256 + len(texts))
    )
    symbols[offsets[1:] - 1] = 256 + np.arange(len(texts))
    order = suffix_array(symbols, length)
    interval_starts = np.flatnonzero(bounded_lcp(symbols[order - 1], length) < length)
    occurrences = np.add.reduceat(np.repeat(weights, sizes)[order], interval_starts)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[order] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(symbols))
    )
    is_repeated &= np.arange(len(symbols)) + length < np.repeat(offsets[1:], sizes)

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    fields = [
        (starts - text_starts).astype(np.int32),
        (stops - text_starts).astype(np.int32),
    ]
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32),
        pa.StructArray.from_arrays(fields, ["start", "stop"]),
    )


def _search_block(pieces: list[tuple], length: int) -> pa.RecordBatch:
    _, high, low, weights, texts = zip(*pieces)
    windows = find_repeated_windows(texts, weights, length)
    results = pa.record_batch(
        {
            "high": pa.array(high, pa.int64()),
            "low": pa.array(low, pa.int64()),
            "windows": windows,
        }
    )
    return results.filter(np.diff(windows.offsets) > 0)


def search_routes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in pieces sorted by route, processing them in blocks that never split a route."""
    block, block_bytes = [], 0
    for _, pieces in groupby(iter_rows(batches), itemgetter(0)):
        for piece in pieces:
            block.append(piece)
            block_bytes += len(piece[-1])
        if block_bytes >= BYTES_PER_BLOCK:
            yield _search_block(block, length)
            block, block_bytes = [], 0
    if block:
        yield _search_block(block, length)
