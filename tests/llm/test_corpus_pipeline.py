import corpus_pipeline
from starcast.llm import jobs
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, folder, plain_ids):
    # The insult is synthetic test data.
    toxic_docs = [(20, f"{generate_text(20, 90)} you stupid idoit", "en", "web")]
    clean_docs = [
        (n, generate_text(n, 80), ["en", "de"][n % 2], ["web", "books", "news"][n % 3])
        for n in range(100, 160)
    ]
    folder.write(
        "labels.parquet",
        spark.createDataFrame([(20, 1), (100, 0)], "doc_id long, toxic int"),
    )
    input_docs = docs = with_conflicting_columns(
        make_documents(spark, edge_case_documents() + toxic_docs + clean_docs)
    )
    stage_outputs = [folder.write("documents.parquet", docs).collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = folder.write(name, stage(spark, docs, folder.path))
        stage_outputs.append(docs.collect())
        assert (
            name == "packing"
            or docs.dtypes == input_docs.dtypes
            and set(stage_outputs[-1]) <= set(stage_outputs[-2])
        )

    raw, non_toxic, exact_deduped, near_deduped, mixed, sequences = stage_outputs
    assert {row.doc_id for row in set(raw) - set(non_toxic)} == {20}
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {row.text or "" for row in non_toxic}
    )
    assert {row.doc_id for row in set(exact_deduped) - set(near_deduped)} == {
        3,
        8,
        2**63 - 1,
    }
    assert 0 < len(mixed) < len(near_deduped)
    assert sum(row.n_tokens for row in sequences) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


def test_packed_output_excludes_toxic_and_duplicate_documents(spark, small_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, small_dir)
        .filter("predicted = 1")
        .collect()
    }
    component_ids = [
        row.component_id
        for row in jobs.simhash_groups(spark, small_dir).collect()
        if row.doc_id in packed_ids
    ]
    assert packed_ids and toxic_ids and packed_ids.isdisjoint(toxic_ids)
    assert len(set(component_ids)) == len(packed_ids)


def test_all_stages_handle_empty_input(spark, folder, no_docs):
    folder.write("documents.parquet", no_docs)
    folder.write("labels.parquet", spark.createDataFrame([], "doc_id long, toxic int"))
    assert corpus_pipeline.run(spark, folder.path).collect() == []
