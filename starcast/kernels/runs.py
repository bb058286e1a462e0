"""Grouping and ranking within flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starcast.kernels.arrays import sizes_to_offsets


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def steps(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in a sorted array and a mask of the values that were found."""
    if not len(sorted_array):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.searchsorted(sorted_array[:-1], values)
    return indices, sorted_array.take(indices) == values


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys, using a much faster plain sort if key and index fit in an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and one-based ranks of each group's top ``k`` scores. Ties go to the lower index."""
    distinct_scores, dense_ranks = np.unique(-scores, return_inverse=True)
    order = stable_argsort(groups * len(distinct_scores) + dense_ranks)
    run_starts = find_run_starts(groups[order])
    sizes = np.minimum(np.diff(run_starts, append=len(order)), k)
    return order[spans(run_starts, sizes)], spans(
        np.ones_like(run_starts), sizes
    ).astype(np.int32)


def round_half_away(values: np.ndarray, decimals: int) -> np.ndarray:
    scale = 10.0**decimals
    return np.sign(values) * np.floor(np.abs(values) * scale + 0.5) / scale + 0.0
