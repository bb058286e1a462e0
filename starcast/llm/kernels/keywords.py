"""Keyword extraction by term frequency."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa

from starcast.llm.kernels.buffers import to_object_array, split

PUNCTUATION = b".,;:!?\"'()"


def extract_keyword(text: bytes, min_bytes: int) -> bytes:
    """Return the most frequent word of at least ``min_bytes`` bytes (earliest on a tie), or empty bytes if none."""
    counts = Counter(
        word
        for word in split(text.lower().translate(None, PUNCTUATION))
        if len(word) >= min_bytes
    )
    return max(counts, key=counts.get, default=b"")


def extract_keywords(texts: pa.Array, min_bytes: int) -> pa.Array:
    return pa.array(
        [extract_keyword(text, min_bytes) for text in to_object_array(texts)],
        pa.binary(),
    )
