"""Content-defined chunking that routes identical substrings of a given length to the same partition.

A window is one such substring, identified by its start offset. Its anchor is the minimum hash of its n-grams
(winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows share an anchor, as do most adjacent windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from starcast.llm.kernels.buffers import (
    flatten_bytes,
    to_object_array,
    lengths_to_offsets,
    find_run_starts,
    split_batches_by_bytes,
)

WINDOWS_PER_STEP = 1 << 15
BYTES_PER_BATCH = 2 << 20
REMEMBERED_PIECES = 200_000

# Periodic text repeats the same anchor, so runs are split at roughly this interval.
PERIODIC_RUN = 1_024

# Approximate upper bound on windows per piece, regardless of how long or repetitive the text is.
PIECE_WINDOWS = 16_384

HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes by repeatedly doubling the hashed width."""
    width = 8 if size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    hashes *= np.uint64(HASH_MULTIPLIER)
    hashes ^= hashes >> np.uint64(29)
    while width < size:
        step = min(width, size - width)
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, width, 1 << 64))
            + hashes[step:]
        )
        width += step
    return hashes


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the window starts, anchor positions and anchor hashes wherever the anchor position changes."""
    ngrams_per_window = length - anchor_bytes + 1
    position_mask = np.uint64((1 << (WINDOWS_PER_STEP + length).bit_length()) - 1)
    positions = np.arange(WINDOWS_PER_STEP + length, dtype=np.uint64)
    for offset in range(0, len(data) - length + 1, WINDOWS_PER_STEP):
        hashes = _hash_ngrams(
            data[offset : offset + WINDOWS_PER_STEP + length - 1], anchor_bytes
        )
        minimizers = hashes & ~position_mask | positions[: len(hashes)]
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        starts = find_run_starts(minimizers)
        anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)
        yield offset + starts, offset + anchor_positions, hashes[anchor_positions].view(
            np.int64
        )


def _build_run_batch(
    texts: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(texts["content"])
    changes, anchor_positions, anchors = map(
        np.concatenate, zip(*_find_anchor_changes(data, length, anchor_bytes))
    )
    distinct_indices = find_run_starts(anchor_positions)
    changes = changes[distinct_indices]
    anchors = anchors[distinct_indices]

    # The texts were scanned as one concatenated buffer, so drop windows that cross a text boundary.
    starts = np.union1d(changes, offsets[:-1])
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - length + 1
    )
    starts, stops, text_indices = (
        column[starts < stops] for column in (starts, stops, text_indices)
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    starts, stops = starts - offsets[text_indices], stops - offsets[text_indices]

    run_starts = np.union1d(
        find_run_starts(anchors),
        find_run_starts(text_indices << 32 | starts // PERIODIC_RUN),
    )
    n_occurrences = np.diff(run_starts, append=len(starts))
    text_metadata = texts.select(["high", "low", "weight"]).take(
        text_indices[run_starts]
    )
    return pa.record_batch(
        {
            "high": text_metadata["high"],
            "low": text_metadata["low"],
            "start": starts[run_starts].astype(np.int32),
            "n_windows": (
                stops[run_starts + n_occurrences - 1] - starts[run_starts]
            ).astype(np.int32),
            "anchor": anchors[run_starts],
            "recurs": n_occurrences * text_metadata["weight"].to_numpy() > 1,
        }
    )


def find_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor. Texts must be at least ``length`` bytes long.

    Each window is in exactly one run. ``recurs`` is true if the run alone shows that its anchor occurs more than once.
    """
    for texts in split_batches_by_bytes(
        batches,
        "content",
        BYTES_PER_BATCH if anchor_bytes < length else BYTES_PER_BATCH // 8,
    ):
        yield _build_run_batch(texts, length, anchor_bytes)


def extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each text's sorted ``runs``, merging adjacent runs with the same route.

    Each piece is identified by its 128-bit hash. Its content is null if this task recently emitted the same bytes.
    """
    seen_digests: set[bytes] = set()
    for texts in split_batches_by_bytes(batches, "content", BYTES_PER_BATCH):
        text_indices = np.repeat(np.arange(len(texts)), texts["runs"].value_lengths())
        start, n_windows, route = (
            field.to_numpy() for field in texts["runs"].flatten().flatten()
        )
        stop = start + n_windows
        can_merge = (
            (text_indices[1:] == text_indices[:-1])
            & (route[1:] == route[:-1])
            & (start[1:] == stop[:-1])
        )
        can_merge &= np.diff(start // PIECE_WINDOWS) == 0
        first_runs = np.flatnonzero(np.append(True, ~can_merge))
        last_runs = np.flatnonzero(np.append(~can_merge, True))
        contents = to_object_array(texts["content"])
        digests = []
        pieces = []
        for text_index, window_start, window_stop in zip(
            text_indices[first_runs].tolist(),
            start[first_runs].tolist(),
            stop[last_runs].tolist(),
        ):
            piece = contents[text_index][window_start : window_stop + length - 1]
            digests.append(digest := xxhash.xxh3_128_digest(piece))
            pieces.append(None if digest in seen_digests else piece)
            seen_digests.add(digest)
        if len(seen_digests) > REMEMBERED_PIECES:
            seen_digests.clear()
        text_metadata = texts.select(["high", "low", "weight"]).take(
            text_indices[first_runs]
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        yield pa.record_batch(
            {
                "text_high": text_metadata["high"],
                "text_low": text_metadata["low"],
                "shift": start[first_runs],
                "route": route[first_runs],
                "high": high,
                "low": low,
                "weight": text_metadata["weight"],
                "n_bytes": stop[last_runs] + length - 1 - start[first_runs],
                "content": pa.array(pieces, pa.binary()),
            }
        )


def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given sorted, disjoint spans from each value in ``contents``. Nulls are preserved."""
    starts, stops = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    span_offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    cleaned_contents = []
    for content, first, end in zip(
        to_object_array(contents), span_offsets, span_offsets[1:]
    ):
        gaps = map(slice, [0, *stops[first:end]], [*starts[first:end], None])
        cleaned_contents.append(content and b"".join(content[gap] for gap in gaps))
    return pa.array(cleaned_contents, pa.binary())
