import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.llm import jobs
from starcast.llm.__main__ import main
from starcast.llm.kernels import encoder
from starcast.llm.token_store import Compression, TokenStore
from starcast.llm.tokens import Tokenizer
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    sort_rows,
)

FRAGMENTS = [
    *" \n\t\r.,'!aZ9é日\x1c\x85\xa0 　\0🙂",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


def decoded(serialized, width: int = 2) -> list[int]:
    return np.frombuffer(serialized, f"<u{width}").tolist()


@pytest.fixture(scope="module")
def piecewise(tokenizer):
    return encoder.Encoder(tokenizer.definition, 2, special_as_text=False)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_piecewise_encoding_matches_full_text_encoding(piecewise, plain_ids, texts):
    piecewise.known.clear()
    encoded = piecewise.encode(pa.array(texts, pa.string())).to_pylist()
    assert [decoded(ids) for ids in encoded] == [plain_ids(text)[:-1] for text in texts]


def test_full_encoder_cache_does_not_change_token_ids(
    piecewise, plain_ids, monkeypatch
):
    monkeypatch.setattr(encoder, "REMEMBERED_PIECES", 40)
    monkeypatch.setattr(encoder, "BYTES_PER_STEP", 500)
    texts = [generate_text(seed, 50) for seed in range(20)]
    assert list(map(decoded, piecewise.encode(pa.array(texts)).to_pylist())) == [
        plain_ids(t)[:-1] for t in texts
    ]
    assert len(piecewise.known) <= 40


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_encoder = encoder.Encoder(
        Tokenizer.load("word_bpe_49k.json", 0).definition, 4, special_as_text=False
    )
    expected = word_encoder.tokenizer.encode(
        "Some  Words.", add_special_tokens=False
    ).ids
    assert not word_encoder.can_cut
    assert (
        decoded(word_encoder.encode(pa.array(["Some  Words."]))[0].as_py(), 4)
        == expected
    )


def test_job_matches_reference_tokenizer(spark, small_dir, plain_ids):
    docs = sorted(read_table(spark, small_dir, "documents").collect())
    ids = [np.array(plain_ids(row.text), "<u4") for row in docs]
    expected = zip(
        [row.doc_id for row in docs],
        [0, *accumulate(map(len, ids))],
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sort_rows(jobs.token_store(spark, small_dir)) == sort_rows(expected)


def test_cli_writes_store_to_output_directory(small_dir, folder):
    main(["token_store", small_dir, folder.path])
    assert TokenStore.open(folder).index.count() == folder.read("result").count() > 0


def test_edge_case_documents_round_trip_through_multiple_shards(
    odd_docs, tokenizer, plain_ids, folder, as_if_large
):
    store = TokenStore.write(odd_docs, tokenizer, folder / "with space")
    rows = store.read().orderBy("start").collect()
    doc_ids = [row[0] for row in edge_case_documents()]
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    actual = [(row.doc_id, decoded(row.token_ids, 4)) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (row[0], plain_ids(row[1])) for row in edge_case_documents()
    )
    assert store.index.select("shard").distinct().count() > 1


def test_dictionary_improves_short_document_compression_and_allows_random_access(
    spark, tokenizer, plain_ids, folder
):
    texts = [f"{generate_text(n % 7, 30)} {generate_text(n, 5)}" for n in range(400)]
    store = TokenStore.write(
        make_documents(spark, enumerate(texts)),
        tokenizer,
        folder,
        Compression(dictionary_bytes=4_096),
    )
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(plain_ids(text), "<u2").tobytes()))
        for text in texts
    )
    assert zstandard.ZstdCompressionDict(store.dictionary).dict_id() != 0
    assert store.index.agg(F.sum("n_bytes")).first()[0] < size_without_dictionary / 2

    # Deliberately erase all other frames in the shard to verify that the read does not depend on them.
    entry = store.index.filter("doc_id = 123").first()
    shard_path = Path(folder.path, "shards", f"shard-{entry.shard:07d}.zst")
    shard_path.write_bytes(
        bytes(entry.offset)
        + shard_path.read_bytes()[entry.offset : entry.offset + entry.n_bytes]
    )
    assert decoded(
        TokenStore.open(folder).read("doc_id = 123", id_bytes=2).first().token_ids
    ) == plain_ids(texts[123])


def test_empty_store_rejects_overwrite_and_validates_dictionary_hash(
    no_docs, tokenizer, folder
):
    assert TokenStore.write(no_docs, tokenizer, folder).read().collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(no_docs, tokenizer, folder)
    folder.write(
        "manifest",
        materialize(folder.read("manifest").withColumn("dictionary", lit(b"another"))),
    )
    with pytest.raises(ValueError, match="hash"):
        TokenStore.open(folder)
