"""Conversions between variable-length Arrow columns and flat NumPy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import AnyStr

import numpy as np
import pyarrow as pa

SPLIT_AT_ONCE = 1 << 20


def to_object_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to an array of Python strings, bytes or, for list columns, NumPy arrays."""
    return column.to_numpy(zero_copy_only=False)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from concatenated bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive values totaling at most ``max_size``. An oversized value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by the byte size of ``column``, using ``bounded_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(flatten_bytes(batch[column])[1], max_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def split(text: AnyStr) -> Iterator[AnyStr]:
    """Split on whitespace like ``text.split()``, processing very long texts in chunks to limit memory use."""
    if len(text) <= SPLIT_AT_ONCE:
        return iter(text.split())
    chunk_pattern = rf"(?s).{{1,{SPLIT_AT_ONCE}}}\S*"
    matches = re.finditer(
        chunk_pattern if isinstance(text, str) else chunk_pattern.encode(), text
    )
    return chain.from_iterable(match[0].split() for match in matches)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple. The batches must not contain nulls."""
    for batch in batches:
        yield from zip(*(to_object_array(column).tolist() for column in batch.columns))
