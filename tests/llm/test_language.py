import zlib

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import jobs
from starcast.llm.kernels import spectrum
from starcast.llm.language import LanguageModel, LanguageParams
from starcast.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    sort_rows,
)

SYLLABLES = {"aa": "ba ko mi tu ren", "bb": "schä tz ung ge ko", "cc": "の に は を た"}
TRAINING_ROWS = [
    (n, generate_text(n, 12, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for n in range(8)
]


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        text = f" {text.lower()} "
        return {
            text[start : start + n]
            for n in range(1, 5)
            for start in range(len(text) - n + 1)
        }

    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(extract_ngrams, right)]
            for a in map(extract_ngrams, left)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents(spark, TRAINING_ROWS * 2))


def test_kernel_counts_shared_ngrams_across_chunks(monkeypatch):
    monkeypatch.setattr(spectrum, "CHARACTERS_PER_STEP", 5)
    texts = ["Banana band", "bandana", "a", "", "日本語 ban"]
    landmarks = spectrum.Landmarks(
        spectrum.compute_spectra(pa.array(texts), 4).to_pylist()
    )
    np.testing.assert_allclose(
        landmarks.gram, reference_kernel(texts, texts), atol=1e-6
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, model
):
    train_texts = [row[1] for row in TRAINING_ROWS]
    targets = np.repeat(np.eye(3), 8, axis=0)
    test_texts = [
        generate_text(99 + n, 1 + n, syllables)
        for syllables in SYLLABLES.values()
        for n in range(4)
    ]
    regularized_gram = reference_kernel(
        train_texts, train_texts
    ) + LanguageParams.regularization * np.eye(len(train_texts))
    expected_scores = reference_kernel(test_texts, train_texts) @ np.linalg.solve(
        regularized_gram, targets
    )
    rows = sorted(model.predict(make_documents(spark, enumerate(test_texts))).collect())
    assert [row.lang_pred for row in rows] == [
        list(SYLLABLES)[lang_idx] for lang_idx in expected_scores.argmax(axis=1)
    ]
    assert [row.score for row in rows] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=0.03
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [
        None,
        "",
        "12 ²³ _ !? 🙂",
        "1 " * 600_000 + generate_text(5, 30, SYLLABLES["cc"]),
    ]
    rows = sorted(model.predict(make_documents(spark, enumerate(texts))).collect())
    assert [tuple(row) for row in rows[:3]] == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert rows[3].lang_pred == "cc"


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    rows = (
        jobs.language_id(spark, medium_dir)
        .join(read_table(spark, medium_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_handles_edge_case_documents(odd_docs):
    rows = (
        LanguageModel.fit(odd_docs, LanguageParams(n_landmarks=6, max_per_language=4))
        .predict(odd_docs)
        .collect()
    )
    expected = [
        (doc_id, not (text or "").strip()) for doc_id, text, *_ in edge_case_documents()
    ]
    assert sort_rows((row.doc_id, row.lang_pred == "und") for row in rows) == sort_rows(
        expected
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("und", "en", "de", "fr")
        for row in rows
    )


def test_save_and_load_preserve_predictions(model, odd_docs, folder):
    for original_model in (model, LanguageModel([], None, model.max_n)):
        original_model.save(folder)
        assert sort_rows(LanguageModel.load(folder).predict(odd_docs)) == sort_rows(
            original_model.predict(odd_docs)
        )


def test_handles_empty_input(spark, model, no_docs):
    assert model.predict(no_docs).collect() == []
    assert sort_rows(
        LanguageModel.fit(no_docs).predict(make_documents(spark, [(1, "words")]))
    ) == [(1, "und", 0)]
