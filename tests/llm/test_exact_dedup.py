from collections import defaultdict

from pyspark.sql.functions import lit, spark_partition_id

from starcast.llm import exact_dedup, jobs, jobs_sql, rows
from tests.llm.support import make_documents, edge_case_documents, run_sql, sort_rows
from tests.support import assert_same_rows


def brute_force(docs) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in docs:
        ids_by_text[text or ""].append(doc_id)
    ranked = [
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))[::-1]
        for ids in ids_by_text.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked
        for rank, doc_id in enumerate(ids)
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.exact_copies(spark, medium_dir),
        run_sql(jobs_sql.EXACT_DUPLICATES_SQL, medium_dir, "documents"),
    )


def test_edge_cases_match_brute_force(odd_docs):
    assert sort_rows(exact_dedup.mark_exact_duplicates(odd_docs)) == sort_rows(
        brute_force(edge_case_documents())
    )


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(rows, "SIEVE_WORDS", 1)
    docs = [(n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(1_200)]
    assert sort_rows(
        exact_dedup.mark_exact_duplicates(make_documents(spark, docs))
    ) == sort_rows(brute_force(docs))


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs = make_documents(
        spark,
        enumerate(
            ["same start, a", "same start, b", "same start, longer", "other one, ab"]
        ),
    )
    unique, candidates = exact_dedup.split_duplicate_candidates(
        docs, lit(0), prefix_bytes=8
    )
    assert sort_rows(candidates.select("doc_id")) == [(0,), (1,)]
    assert sort_rows(unique.select("doc_id")) == [(2,), (3,)]
    assert exact_dedup.drop_exact_duplicates(docs, prefix_bytes=8).count() == 4


def test_drop_duplicates_preserves_schema_and_row_values(odd_docs):
    deduped = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduped.dtypes == odd_docs.dtypes
    assert set(deduped_rows := deduped.collect()) <= set(odd_docs.collect())
    assert sorted(row.text or "" for row in deduped_rows) == sorted(
        {row[1] or "" for row in edge_case_documents()}
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed = spark.range(4_000).selectExpr("id", "id DIV 4000 AS key")
    joined = rows.salted_lookup(
        skewed, spark.range(1).toDF("key"), ["key"], spread_by="id"
    )
    assert (
        max(
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        )
        <= 2_000
    )


def test_handles_empty_input(no_docs):
    assert exact_dedup.mark_exact_duplicates(no_docs).collect() == []
