"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE never merges across the boundaries of its pre-tokenizer regex. A text can therefore be split
wherever that regex is guaranteed to split, and the ids of the pieces can be cached and concatenated.
"""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from starcast.llm.kernels.buffers import (
    to_binary_column,
    bounded_slices,
    flatten_bytes,
    to_object_array,
    lengths_to_offsets,
)

BYTES_PER_STEP = 2 << 20
REMEMBERED_PIECES = 300_000
PIECES_PER_CALL = 256


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


WHITE = _byte_mask(b" \n")
LINE_BREAK = _byte_mask(b"\n")
STOP = _byte_mask(b".,")
IS_LETTER = _byte_mask(string.ascii_letters.encode())
# An added token acts as end-of-text for whatever precedes it, so it must be detectable from its first byte.
TOKEN_OPENERS = "<["
# Bytes that cannot start an added token or whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3 in UTF-8.
IS_SAFE_START = ~_byte_mask(
    TOKEN_OPENERS.encode() + bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
)

# Lookup tables by adjacent byte pair: whether the regex always splits before the pair, or between its two bytes.
SPLIT_BEFORE_PAIR = np.outer(WHITE, IS_SAFE_START).ravel()
SPLIT_WITHIN_PAIR = (
    np.outer(LINE_BREAK, IS_SAFE_START) | np.outer(IS_LETTER, STOP)
).ravel()


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[: len(pairs)] = SPLIT_BEFORE_PAIR.take(pairs)
    # Ignore pairs that span two texts: the next text must not affect where this one is split.
    is_split[text_offsets - 1] = False
    is_split[1:-1] |= SPLIT_WITHIN_PAIR.take(pairs)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _supports_splitting(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE with no added token that spans a split point."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and token["content"][0] in TOKEN_OPENERS
            and not (
                set(token["content"]) & set(" \n.,")
                or token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
            )
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts as token ids, serialized as little-endian unsigned integers of ``id_bytes`` bytes."""

    def __init__(self, tokenizer_json: str, id_bytes: int, special_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.can_cut = _supports_splitting(json.loads(tokenizer_json))
        self.tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype(f"<u{id_bytes}")
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        encode_fn = self._by_piece if self.can_cut else self._whole
        encoded = [
            encode_fn(texts[chunk])
            for chunk in bounded_slices(flatten_bytes(texts)[1], BYTES_PER_STEP)
        ]
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _ids(self, texts: pa.Array) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(
            to_object_array(texts).tolist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(ids, self.dtype).tobytes() for ids in self._ids(texts)],
            pa.binary(),
        )

    def _by_piece(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        offsets = _find_split_offsets(data, text_offsets)
        pieces = to_binary_column(data, offsets).dictionary_encode()
        distinct = to_object_array(pieces.dictionary).tolist()
        if uncached := [piece for piece in distinct if piece not in self.known]:
            self.known.update(zip(uncached, self._encode_pieces(uncached)))
        ids, id_offsets = flatten_bytes(
            pa.array(list(map(self.known.get, distinct)), pa.binary()).take(
                pieces.indices
            )
        )
        # Evict the newest cache entries first, since the earliest pieces tend to be the most frequent.
        if len(self.known) > REMEMBERED_PIECES:
            for _ in range(len(self.known) - REMEMBERED_PIECES * 3 // 4):
                self.known.popitem()
        return to_binary_column(ids, id_offsets[np.searchsorted(offsets, text_offsets)])

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces in bulk by concatenating space-prefixed words, then splitting the ids by token length."""
        data, offsets = flatten_bytes(pa.array(pieces, pa.binary()))
        starts = offsets[:-1]
        can_join = (
            (np.diff(offsets) > 1)
            & (data[starts] == ord(" "))
            & IS_SAFE_START[data.take(starts + 1, mode="clip")]
        )
        can_join[::PIECES_PER_CALL] = False
        joined = to_binary_column(data, np.append(starts[~can_join], len(data))).cast(
            pa.string()
        )
        ids = np.fromiter(chain.from_iterable(self._ids(joined)), self.dtype)
        id_offsets = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        return to_object_array(
            to_binary_column(ids.view(np.uint8), id_offsets * self.dtype.itemsize)
        ).tolist()


def encode(texts: pa.Array, suffix: bytes, worker_cache: dict) -> pa.Array:
    """Encode each text and append ``suffix``. The broadcast ``worker_cache`` keeps the encoder across tasks."""
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = Encoder(*worker_cache["arguments"])
    return pc.binary_join_element_wise(
        worker_cache["encoder"].encode(texts), suffix, b""
    )
