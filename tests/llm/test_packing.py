from bisect import bisect_left
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starcast.llm import jobs, packing
from starcast.llm.packing import PackingParams, collate, optimal_boundaries, pack
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table
from tests.llm.support import edge_case_documents, sort_rows


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    lengths = sorted(histogram)

    def compute_padded_size(boundaries) -> int:
        return sum(
            boundaries[bisect_left(boundaries, length)] * count
            for length, count in histogram.items()
        )

    actual = optimal_boundaries(
        lengths, [histogram[length] for length in lengths], n_buckets
    )
    candidates = [
        (*inner, lengths[-1])
        for size in range(n_buckets)
        for inner in combinations(lengths[:-1], size)
    ]
    assert len(actual) <= n_buckets
    assert compute_padded_size(actual) == min(map(compute_padded_size, candidates))


def assert_valid_packing(sequences_df, docs, plain_ids, params: PackingParams) -> None:
    pdf = sequences_df.toArrow().to_pandas(integer_object_nulls=True)
    max_length = params.max_length
    encoded = [(row[0], plain_ids(row[1])) for row in docs]
    expected = [
        (doc_id, n, ids[n : n + max_length])
        for doc_id, ids in encoded
        for n in range(0, len(ids), max_length)
    ]
    packed_ids = [np.frombuffer(ids, "<u2").tolist() for ids in pdf.token_ids]
    assert sort_rows(zip(pdf.doc_id, pdf.token_offset, packed_ids)) == sort_rows(
        expected
    )

    histogram = pdf.n_tokens.value_counts().sort_index()
    boundaries = optimal_boundaries(
        list(histogram.index), list(histogram), params.n_buckets
    )
    assert list(pdf.padded_length) == [
        boundaries[bisect_left(boundaries, len(ids))] for ids in packed_ids
    ]
    assert sorted(set(pdf.batch_id)) == list(range(pdf.batch_id.nunique()))
    for batch_id, batch in pdf.groupby("batch_id"):
        (padded_length,) = set(batch.padded_length)
        is_last_in_bucket = (
            batch_id == pdf.batch_id[pdf.padded_length == padded_length].max()
        )
        assert sorted(batch.slot) == list(range(len(batch)))
        assert len(batch) * padded_length <= params.token_budget
        assert (
            is_last_in_bucket or (len(batch) + 1) * padded_length > params.token_budget
        )


def test_job_packs_all_tokens(spark, small_dir, plain_ids):
    docs = read_table(spark, small_dir, "documents").collect()
    assert_valid_packing(
        jobs.length_bucket_batches(spark, small_dir), docs, plain_ids, PackingParams()
    )


def test_edge_case_packing_is_independent_of_partitioning(
    spark, odd_docs, tokenizer, plain_ids, configure
):
    params = PackingParams(max_length=256, n_buckets=3, token_budget=1_000)
    encoded_df = odd_docs.withColumn("token_ids", tokenizer.ids(spark, col("text")))
    sequences_df = pack(encoded_df, 2, params)
    assert_valid_packing(sequences_df, edge_case_documents(), plain_ids, params)
    configure("spark.sql.shuffle.partitions", 7)
    assert sort_rows(pack(encoded_df.repartition(3), 2, params)) == sort_rows(
        sequences_df
    )


def test_pads_batches_and_skips_null_or_empty_token_ids(spark):
    rows = [(1, b"\xff\xfe"), (2, b"a\0b\0"), (3, None), (4, b"")]
    docs_df = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    (batch,) = collate(
        pack(docs_df, 2, PackingParams(n_buckets=1)), 2, pad_id=7
    ).collect()
    matrix = (
        np.frombuffer(batch.token_ids, "<u2").reshape(-1, batch.padded_length).tolist()
    )
    assert sorted(zip(batch.doc_ids, batch.lengths, matrix)) == [
        (1, 1, [0xFEFF, 7]),
        (2, 2, [97, 98]),
    ]


def test_texts_are_tokenized_once(odd_docs, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df)

    monkeypatch.setattr(packing, "materialize", record_plan_and_materialize)
    jobs.pack_default_batches(materialize(odd_docs))
    assert "".join(plans).count("ArrowEvalPython") == 1


def test_handles_empty_input(no_docs):
    assert jobs.pack_default_batches(no_docs).collect() == []


def test_rejects_max_length_above_token_budget():
    with pytest.raises(ValueError):
        PackingParams(max_length=100, token_budget=99)
