import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jobs, substring_dedup
from starcast.llm.kernels import anchors, bwt
from starcast.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    sort_rows,
)


def brute_force(docs, min_length: int) -> list[tuple]:
    """Return (doc_id, byte length, duplicate spans, remaining bytes) for each document."""
    texts = [(row[1] or "").encode() for row in docs]
    counts = Counter(
        text[n : n + min_length]
        for text in texts
        for n in range(len(text) - min_length + 1)
    )
    rows = []
    for (doc_id, *_), text in zip(docs, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for n in range(len(text) - min_length + 1):
            if counts[text[n : n + min_length]] > 1:
                duplicate_mask[n : n + min_length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return sort_rows(rows)


def run_substring_dedup(docs_df, min_length: int) -> list[tuple]:
    rows = substring_dedup.remove_repeated_substrings(docs_df, min_length).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, [list(span) for span in row.spans], bytes(row.kept))
        for row in rows
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=25), st.integers(1, 6), st.integers(1, 70))
def test_bounded_lcp_matches_brute_force(pattern, n_repeats, max_depth):
    symbols = [*pattern * n_repeats, 3]
    suffix_array = bwt.suffix_array(np.array(symbols, np.uint16), max_depth)
    prefixes = [symbols[start : start + max_depth] for start in suffix_array]
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert prefixes == sorted(prefixes)
    assert (
        bwt.bounded_lcp(np.array(symbols)[suffix_array - 1], max_depth).tolist()
        == expected
    )


def test_job_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force(
            read_table(spark, small_dir, "documents").collect(), 200
        )
    ]
    assert sort_rows(jobs.repeated_passages(spark, small_dir)) == sort_rows(expected)


def test_handles_edge_case_documents(odd_docs):
    assert run_substring_dedup(odd_docs, 200) == brute_force(edge_case_documents(), 200)


def test_matches_respect_min_length_and_document_boundaries(spark):
    first, second, third = (generate_text(seed, 80)[:200] for seed in range(3))
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second[:199]}>",
        f"[{second[:199]}]",
        third[:100],
        third[100:],
        third,
    ]
    texts += ["x" * 200, "y" * 201, "é" * 101]
    spans = {
        row[0]: row[2]
        for row in run_substring_dedup(
            make_documents(spark, enumerate(texts)).coalesce(1), 200
        )
        if row[2]
    }
    assert spans == {0: [[1, 201]], 1: [[1, 201]], 8: [[0, 201]], 9: [[0, 202]]}


@pytest.mark.parametrize("length", [3, 30])
def test_finds_all_duplicates_when_skewed_buckets_are_split(
    spark, monkeypatch, as_if_large, length
):
    monkeypatch.setattr(substring_dedup, "FREQUENT_ANCHOR", 3)
    monkeypatch.setattr(substring_dedup, "MAX_ROUTE_BYTES", 4 * length)
    monkeypatch.setattr(anchors, "WINDOWS_PER_STEP", 64)
    monkeypatch.setattr(anchors, "PERIODIC_RUN", 16)
    monkeypatch.setattr(bwt, "BYTES_PER_BLOCK", 200)
    rng = random.Random(length)
    shared_text = generate_text(0, 20)[: length - 2]

    def generate_noise() -> str:
        return "".join(rng.choices("abcdefgh", k=rng.randrange(2 * length)))

    docs = list(
        enumerate(
            [f"{generate_noise()}{shared_text}{generate_noise()}" for _ in range(80)]
            + ["xy" * 90, "z" * 99, "xyx" * 40]
        )
    )
    assert run_substring_dedup(make_documents(spark, docs), length) == brute_force(
        docs, length
    )


def test_frequent_passage_is_not_split_into_single_windows(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FREQUENT_ANCHOR", 1)
    monkeypatch.setattr(substring_dedup, "MAX_ROUTE_PIECES", 8)
    materialize = substring_dedup.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        substring_dedup,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    passages = [generate_text(seed, 120)[:300] for seed in range(4)]
    docs = list(
        enumerate(
            f"{chr(33 + n) * 50}{passage}{chr(33 + n) * 50}"
            for n in range(60)
            for passage in passages
        )
    )
    assert run_substring_dedup(make_documents(spark, docs), 200) == brute_force(
        docs, 200
    )
    _, _, final_segments_df = [df for df in materialized_dfs if "shift" in df.columns]
    assert final_segments_df.selectExpr("avg(n_bytes - 199)").first()[0] > 2
    assert {
        len(row.windows)
        for df in materialized_dfs
        if "windows" in df.columns
        for row in df.collect()
    } == {1}


def test_large_periodic_text_is_searched_in_bounded_chunks(spark, monkeypatch):
    original_suffix_array = bwt.suffix_array

    def build_size_limited_suffix_array(symbols, depth):
        if len(symbols) > 1 << 20:
            raise MemoryError
        return original_suffix_array(symbols, depth)

    monkeypatch.setattr(bwt, "suffix_array", build_size_limited_suffix_array)
    docs_df = make_documents(spark, [(1, f"<{'again ' * 1_000_000}>")])
    assert run_substring_dedup(docs_df, 200) == [
        (1, 6_000_002, [[1, 6_000_001]], b"<>")
    ]


def test_handles_empty_input(no_docs):
    assert run_substring_dedup(no_docs, 200) == []
