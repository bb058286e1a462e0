"""Shard reader and writer. A shard is a file with one zstandard frame per document."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext

from starcast.llm.kernels.buffers import (
    to_binary_column,
    bounded_slices,
    to_object_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)

BYTES_PER_STEP = 4 << 20


def _resolve_shard_path(folder_uri: str, shard_id: int) -> tuple[fs.FileSystem, str]:
    file_system, folder = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder_uri))
    return file_system, f"{folder}/shard-{shard_id:07d}.zst"


def write_shard(
    batches: Iterator[pa.RecordBatch],
    encode: Callable,
    folder_uri: str,
    dictionary: bytes,
    level: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's documents, write them to one shard, and yield their index entries.

    Writes to a temporary file and renames it on completion, so a failed or retried task cannot leave a partial shard.
    """
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_system, path = _resolve_shard_path(folder_uri, shard_id)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    bytes_written = tokens_written = 0
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for batch in split_batches_by_bytes(
            chain([first_batch], batches), "text", BYTES_PER_STEP
        ):
            encoded_docs = to_object_array(encode(batch["text"]))
            frames = [compressor.compress(ids) for ids in encoded_docs]
            file.write(b"".join(frames))
            byte_offsets = bytes_written + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = tokens_written + lengths_to_offsets(
                [len(ids) // id_bytes for ids in encoded_docs]
            )
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            entries = {
                "doc_id": batch["doc_id"],
                "start": token_offsets[:-1],
                "n_tokens": np.diff(token_offsets),
                "shard": np.full(len(frames), shard_id, np.int32),
                "offset": byte_offsets[:-1],
                "n_bytes": np.diff(byte_offsets),
            }
            yield pa.record_batch(entries)
    file_system.move(temp_path, path)


def _group_contiguous_entries(
    entries: pa.RecordBatch, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield groups of entries whose frames are contiguous in one shard and can be fetched in a single read."""
    shard, offset, n_bytes = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    gaps = (
        np.flatnonzero(
            (shard[1:] != shard[:-1]) | (offset[1:] != (offset + n_bytes)[:-1])
        )
        + 1
    )
    for start, stop in zip([0, *gaps], [*gaps, len(shard)]):
        group = entries[start:stop]
        for chunk in bounded_slices(
            lengths_to_offsets(group["n_tokens"].to_numpy() * id_bytes), BYTES_PER_STEP
        ):
            yield group[chunk]


def read_frames(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    dictionary: bytes,
    id_bytes: int,
    out_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Read only the frames for the given index entries and yield their token ids, widened to ``out_bytes``."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for group in chain.from_iterable(
        _group_contiguous_entries(batch, id_bytes) for batch in batches
    ):
        file_system, path = _resolve_shard_path(folder_uri, group["shard"][0].as_py())
        offsets = lengths_to_offsets(group["n_bytes"].to_numpy()).tolist()
        with file_system.open_input_file(path) as file:
            data = file.read_at(offsets[-1], group["offset"][0].as_py())
        encoded_docs = [
            decompressor.decompress(data[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        n_tokens = np.array([len(ids) // id_bytes for ids in encoded_docs])
        ids = np.frombuffer(b"".join(encoded_docs), f"<u{id_bytes}").astype(
            f"<u{out_bytes}"
        )
        token_ids = to_binary_column(
            ids.view(np.uint8), lengths_to_offsets(n_tokens) * out_bytes
        )
        yield pa.record_batch(
            {
                "doc_id": group["doc_id"],
                "start": group["start"],
                "n_tokens": n_tokens,
                "token_ids": token_ids,
            }
        )
