import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starcast.llm import jobs, simhash
from starcast.llm.kernels import buffers, gray_index
from starcast.llm.kernels.gray_index import PatternTree, gray_rank
from starcast.sources.tables import read_table
from tests.llm.support import edge_case_documents, generate_text, sort_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def brute_force(docs) -> list[tuple]:
    fingerprints = np.array([reference_fingerprint(row[1]) for row in docs], np.uint64)
    labels = connected_components(close(fingerprints, 2))
    groups = [
        [row[0] for row, row_label in zip(docs, labels) if row_label == label]
        for label in labels
    ]
    min_doc_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in groups
    ]
    return list(
        zip(
            [row[0] for row in docs],
            fingerprints.view(np.int64).tolist(),
            min_doc_ids,
            map(len, groups),
        )
    )


def generate_fingerprint_chains(seed: int) -> np.ndarray:
    """Generate chains of fingerprints, each differing from its predecessor by one to three bits."""
    rng = np.random.default_rng(seed)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (40, 20, 3), np.uint64)
    xor_masks = np.bitwise_or.reduce(
        bit_flips * (rng.random(bit_flips.shape) < 0.65), axis=2
    )
    base_fingerprints = np.append(
        rng.integers(0, 2**64, 38, np.uint64), np.array([0, 2**64 - 1], np.uint64)
    )
    return np.unique(
        base_fingerprints[:, None] ^ np.bitwise_xor.accumulate(xor_masks, axis=1)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_pattern_tree_finds_each_pair_within_hamming_distance_once(
    distance, monkeypatch
):
    monkeypatch.setattr(gray_index, "VISITS_PER_STEP", 100)
    fingerprints = generate_fingerprint_chains(distance)
    fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
    batches = PatternTree(fingerprints, fingerprints, gray_rank(fingerprints)).search(
        fingerprints, distance
    )
    pairs = [pair for probe, leaf in batches for pair in zip(probe, fingerprints[leaf])]
    assert sorted(pairs) == sorted(
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.triu(close(fingerprints, distance), 1))
    )


def test_chunked_fingerprint_matches_reference(monkeypatch):
    monkeypatch.setattr(buffers, "SPLIT_AT_ONCE", 7)
    monkeypatch.setattr(gray_index, "SHINGLES_PER_STEP", 3)
    for text in (
        "One",
        " one  Two\n",
        generate_text(0, 20),
        f"{' ' * 30}É\x1c{generate_text(1, 9)}\v",
    ):
        assert gray_index.fingerprint(
            text.encode(), 3
        ) % 2**64 == reference_fingerprint(text)


def test_consecutive_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


def test_preserves_connected_components_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BLOCK_SIZE", 60)
    fingerprints = generate_fingerprint_chains(9)
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints.view(np.int64)})), 2
    )
    src, dst = (
        np.searchsorted(fingerprints, column.to_numpy().view(np.uint64))
        for column in edges_df.toArrow().columns
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert list(connected_components(adjacency)) == list(
        connected_components(close(fingerprints, 2))
    )


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(read_table(spark, small_dir, "documents").collect())
    expected_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", *rest)
        for doc_id, fingerprint, *rest in expected
    ]
    assert sort_rows(jobs.simhash_groups(spark, small_dir)) == sort_rows(expected_hex)


def test_handles_edge_case_documents(odd_docs):
    assert sort_rows(simhash.group_near_duplicates(odd_docs)) == sort_rows(
        brute_force(edge_case_documents())
    )


def test_deduplication_keeps_one_original_row_per_group(odd_docs):
    deduplicated_rows = simhash.drop_near_duplicates(odd_docs).collect()
    assert set(deduplicated_rows) <= set(odd_docs.collect())
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, None, 4, 5, 6, 6, -(2**63), 7, 0, 9, 10]
    )


def test_handles_empty_input(no_docs):
    assert simhash.group_near_duplicates(no_docs).collect() == []
