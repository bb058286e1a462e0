"""Serialize flat arrays into compressed payloads, which shuffle far fewer bytes than one row per value."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starcast.kernels.arrays import coalesce_batches
from starcast.kernels.runs import find_run_starts, stable_argsort

PACK_CHUNK_ROWS = 500_000


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one zstd payload, splitting them into byte planes so unused high bytes compress well."""
    flat_arrays = [np.ascontiguousarray(array).ravel() for array in arrays]
    header = json.dumps(
        [(array.dtype.str, array.nbytes) for array in flat_arrays]
    ).encode()
    planes = b"".join(
        array.view(np.uint8).reshape(-1, array.itemsize).T.copy()
        for array in flat_arrays
        if len(array)
    )
    return header + b"\n" + pa.compress(planes, "zstd", asbytes=True)


def unpack(payload: pa.BinaryScalar) -> list[np.ndarray]:
    header, _, body = payload.as_py().partition(b"\n")
    layout = [(np.dtype(dtype), size) for dtype, size in json.loads(header)]
    planes = np.frombuffer(
        pa.decompress(body, sum(size for _, size in layout), "zstd", asbytes=True),
        np.uint8,
    )
    arrays, offset = [], 0
    for dtype, size in layout:
        value_bytes = np.empty((size // dtype.itemsize, dtype.itemsize), np.uint8)
        for byte_index, plane in enumerate(
            planes[offset : offset + size].reshape(dtype.itemsize, -1)
        ):
            value_bytes[:, byte_index] = plane
        arrays.append(value_bytes.ravel().view(dtype))
        offset += size
    return arrays


def pack_groups(
    batches: Iterator[pa.RecordBatch], number: str
) -> Iterator[pa.RecordBatch]:
    """Pack numeric rows into one ``payload`` per group and chunk. ``number`` names the zero-based group id column."""
    for rows in coalesce_batches(batches, PACK_CHUNK_ROWS):
        groups, columns = rows[number].to_numpy(), [
            column.to_numpy() for column in rows.columns
        ]
        order = stable_argsort(groups)
        run_starts = find_run_starts(groups[order])
        payloads = [
            pack(*(column[group_rows] for column in columns))
            for group_rows in np.split(order, run_starts[1:])
        ]
        yield pa.record_batch({number: groups[order[run_starts]], "payload": payloads})


def unpack_group(packed: pa.Table, column_names: list[str]) -> pa.Table:
    """Deserialize payloads from ``pack_groups`` into a single table."""
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*map(unpack, packed["payload"]))],
        names=column_names,
    )


def hash_partition_ids(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash 64-bit ids to partitions so that patterns in the ids do not cause skew."""
    hashes = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashes % np.uint64(n_partitions)).astype(np.int32)
