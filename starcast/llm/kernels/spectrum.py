"""Blended-spectrum presence kernel: cosine similarity between sets of character n-grams, for n up to ``max_n``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from starcast.llm.kernels.buffers import to_object_array

SLOT_BITS = 17
N_SLOTS = 1 << SLOT_BITS
TEXTS_PER_PRODUCT = 16
CHARACTERS_PER_STEP = 1 << 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_presence(texts: Sequence[str], max_n: int) -> np.ndarray:
    """Hash each text's n-grams into a boolean vector. Texts are lowercased and padded with a space at each end."""
    presence = np.zeros((len(texts), N_SLOTS), bool)
    for row, text in zip(presence, texts):
        text = f" {text.lower()} "
        for start in range(0, len(text), CHARACTERS_PER_STEP):
            codes = np.frombuffer(
                text[start : start + CHARACTERS_PER_STEP + max_n].encode("utf-32-le"),
                np.uint32,
            )
            hashes = np.ones(len(codes), np.uint32)
            for n in range(min(max_n, len(codes))):
                hashes = (hashes[: len(codes) - n] + codes[n:]) * HASH_MULTIPLIER
                slots = hashes >> (32 - SLOT_BITS)
                row[slots.astype(np.intp)] = True
                hashes ^= slots
    return presence


def _to_unit_vectors(presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots used by any text, and each text's L2-normalized vector over those slots."""
    slots = np.flatnonzero(presence.any(axis=0))
    vectors = presence.take(slots, axis=1).astype(np.float32)
    vectors /= np.sqrt(vectors.sum(axis=1, keepdims=True))
    return slots, vectors


def _chunk_slices(n_texts: int) -> Iterator[slice]:
    return (
        slice(start, start + TEXTS_PER_PRODUCT)
        for start in range(0, n_texts, TEXTS_PER_PRODUCT)
    )


def compute_spectra(texts: pa.Array, max_n: int) -> pa.Array:
    """Return each text's ``ngram_presence`` vector, packed as one bit per hash slot."""
    return pa.array(
        [
            np.packbits(ngram_presence([text], max_n)).tobytes()
            for text in to_object_array(texts)
        ],
        pa.binary(),
    )


class Landmarks:
    """Reference spectra that all texts are compared against, stored as one bit per hash slot and landmark."""

    def __init__(self, packed: Sequence[bytes]):
        presence = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(
            len(packed), N_SLOTS
        )
        self.bits = np.ascontiguousarray(np.packbits(presence, axis=0).T)
        self.scale = 1 / np.sqrt(np.count_nonzero(presence, axis=1))
        self.gram = np.concatenate(
            [self.kernel(presence[chunk]) for chunk in _chunk_slices(len(packed))]
        )

    def _columns(self, slots: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[slots], axis=1, count=len(self.scale)).astype(
            np.float32
        )

    def kernel(self, presence: np.ndarray) -> np.ndarray:
        slots, vectors = _to_unit_vectors(presence)
        return vectors @ self._columns(slots) * self.scale

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-slot weights whose product with a text's unit vector equals ``kernel(text) @ coefficients``."""
        scaled = (coefficients * self.scale[:, None]).astype(np.float32)
        return np.concatenate(
            [
                self._columns(slots) @ scaled
                for slots in np.arange(N_SLOTS).reshape(32, -1)
            ]
        )


def accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], landmarks: Landmarks, n_classes: int, max_n: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sum of K'[K Y], where K is the landmark kernel matrix and Y is the one-hot labels."""
    n_landmarks = len(landmarks.scale)
    total = np.zeros((n_landmarks, n_landmarks + n_classes))
    has_batches = False
    for batch in batches:
        texts = to_object_array(batch["text"])
        targets = np.eye(n_classes)[batch["class"].to_numpy()]
        has_batches = True
        for chunk in _chunk_slices(len(texts)):
            kernel = landmarks.kernel(ngram_presence(texts[chunk], max_n))
            total += kernel.T @ np.hstack([kernel, targets[chunk]])
    if has_batches:
        yield pa.record_batch({"sums": [total.tobytes()]})


def classify(texts: pa.Array, weights: np.ndarray, max_n: int) -> pa.StructArray:
    """Return each text's predicted ``class`` and ``score`` in [0, 1], or -1 and 0 if the text has no letters."""
    predictions = np.empty(len(texts), np.int32)
    scores = np.empty(len(texts))
    for chunk in _chunk_slices(len(texts)):
        strings = to_object_array(texts[chunk])
        slots, vectors = _to_unit_vectors(ngram_presence(strings, max_n))
        class_scores = vectors @ weights[slots]
        has_letters = np.array([any(map(str.isalpha, text)) for text in strings])
        predictions[chunk] = np.where(has_letters, class_scores.argmax(axis=1), -1)
        scores[chunk] = np.where(has_letters, class_scores.max(axis=1).clip(0, 1), 0)
    return pa.StructArray.from_arrays([predictions, scores], ["class", "score"])
