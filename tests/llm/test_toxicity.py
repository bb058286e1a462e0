"""Tests for toxicity scoring. All insults and their misspellings are synthetic test data."""

import zlib
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jobs, toxicity
from starcast.llm.kernels import levenshtein
from starcast.llm.kernels.levenshtein import TrieAutomaton
from starcast.llm.kernels.lexicon import ContextWeights, Lexicon, Scorer
from starcast.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    edge_case_documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

WORDS = st.text("abc", max_size=6)


@cache
def distance(a: str, b: str) -> int:
    if not (a and b):
        return len(a + b)
    edit_costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    transposition_costs = (
        [distance(a[2:], b[2:]) + 1] if len(a) > 1 and a[:2] == b[1::-1] else []
    )
    return min(edit_costs + transposition_costs)


def make_labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def seeds(spark, no_docs):
    return toxicity.learn_lexicon(no_docs, make_labels(spark, []))


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(WORDS.filter(bool), st.integers(0, 2), max_size=6),
    st.lists(WORDS, max_size=12),
)
def test_automaton_matches_reference_edit_distance(terms, words):
    automaton = TrieAutomaton(terms | {"ab-": 0, "abca-": 0})
    for word in words:
        expected = [
            (term, distance(term, word))
            for term, max_edits in terms.items()
            if distance(term, word) <= max_edits
        ]
        expected += [
            (stem, 0) for stem in ("ab-", "abca-") if word.startswith(stem[:-1])
        ]
        assert sorted(automaton.matches(word)) == sorted(expected)


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(levenshtein, "MAX_STATES", 3)
    automaton = TrieAutomaton({"idiot": 1})
    assert [automaton.matches(word) for word in ("idoit", "other", "idiot")] == [
        (("idiot", 1),),
        (),
        (("idiot", 0),),
    ]


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What an IDIOT!", True),
        ("what an idoit", True),
        ("such a m0r0n", True),
        ("that is st*pid", True),
        ("You moron, read it again.", True),
        ('They said "good day". You are an idiot.', True),
        ('The word "idiot" is rude, you idiot.', True),
        ('They wrote "you are an idiot" and were banned.', False),
        ("The terms “moron”, “cretin” and “imbecile” were once medical words.", False),
        ("> you are stupid\nPlease stay polite.", False),
        ("The postcode is 10107.", False),
        ("A study of ideas in the morning.", False),
    ],
)
def test_detects_misspellings_and_distinguishes_quotes_from_abuse(seeds, text, toxic):
    assert (
        Scorer(seeds, ContextWeights()).score(text) >= toxicity.TOXICITY_THRESHOLD
    ) == toxic


def test_learns_toxic_terms_and_benign_near_matches_but_ignores_cooccurring_words(
    spark,
):
    toxic_texts = [
        f"{generate_text(n, 30)} grobnak {generate_text(-n, 5)}" for n in range(60)
    ]
    toxic_texts += [f"you idiot moron bystander onlooker {n}" for n in range(30)]
    clean_texts = [f"{generate_text(n, 40)} idiom" for n in range(100, 500)]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    scorer = Scorer(
        toxicity.learn_lexicon(
            make_documents(spark, enumerate(toxic_texts + clean_texts)),
            make_labels(spark, labels),
        ),
        ContextWeights(),
    )
    texts = [
        "grobnak",
        "you grobnack",
        "bystander onlooker",
        "your idiom",
        generate_text(999, 2_000),
    ]
    assert [scorer.score(text) >= toxicity.TOXICITY_THRESHOLD for text in texts] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_isolated_misspellings_are_discounted_by_unseen_benign_match_rate(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} {'grobnak' if n % 2 else 'zelphor'}"
        for n in range(120)
    ]
    benign_matches = [
        "idiom",
        "grobnik",
        *[f"zelpho{letter}" for letter in "abcdefghijkl"],
    ]
    benign_matches += [f"grobna{letter}" for letter in "abcdefghij"] * 30
    clean_texts = [
        f"{generate_text(n, 40)} {word}" for n, word in enumerate(benign_matches, 200)
    ]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    scorer = Scorer(
        toxicity.learn_lexicon(
            make_documents(spark, enumerate(toxic_texts + clean_texts)),
            make_labels(spark, labels),
        ),
        ContextWeights(),
    )
    texts = ["what an idoit", "what a grobnack", "what a zelphor", "what a zelphoz"]
    assert [scorer.score(text) >= toxicity.TOXICITY_THRESHOLD for text in texts] == [
        True,
        True,
        True,
        False,
    ]
    assert scorer.score(" ".join(benign_matches)) == 0


def test_job_is_accurate_on_held_out_documents(spark, large_dir):
    scores_pdf = (
        jobs.toxicity_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.predicted == (scores_pdf.score >= 0.3)
    ).all() and scores_pdf.score.between(0, 1).all()
    positive_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_find_terms_returns_matches_that_explain_score(spark, seeds, odd_docs, no_docs):
    text = 'İİ 🙂 They wrote "moron". You IDOIT!'
    docs_df = odd_docs.union(
        with_conflicting_columns(
            make_documents(spark, [(None, text), *[(11, "cretin " * 6_000)] * 2])
        )
    )
    rows = toxicity.find_terms(docs_df, seeds).collect()
    quoted_match, targeted_match = sorted(
        (row for row in rows if row.doc_id is None), key=lambda row: row.place
    )
    actual = [
        (text[row.start : row.stop], row.term, row.edits, row.quoted)
        for row in (quoted_match, targeted_match)
    ]
    assert actual == [("moron", "moron", 0, True), ("IDOIT", "idiot", 1, False)]
    assert Scorer(seeds, ContextWeights()).score(text) == pytest.approx(
        1 - 1 / (1 + quoted_match.odds) / (1 + targeted_match.odds)
    )
    assert len(rows) == 12_002
    assert toxicity.find_terms(no_docs, seeds).collect() == []


@pytest.mark.parametrize(
    "lexicon",
    [Lexicon({"idiot": 0.9}, {"idiot": 1}, frozenset({"idiom"})), Lexicon({}, {})],
)
def test_save_and_load_preserve_lexicon(folder, lexicon):
    toxicity.save_lexicon(lexicon, folder)
    assert toxicity.load_lexicon(folder) == lexicon


@pytest.mark.parametrize(
    ("strength", "edit_factor"), [(1.0, 0.5), (-0.1, 0.5), (0.5, 2.0)]
)
def test_rejects_out_of_range_weights(strength, edit_factor):
    with pytest.raises(ValueError):
        Lexicon({"idiot": strength}, {"idiot": edit_factor})


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    lexicon = toxicity.learn_lexicon(
        odd_docs,
        make_labels(spark, [(None, 1), (1, 1), (2, None), (4, 7), (5, 0), (5, 0)]),
    )
    assert sort_rows(toxicity.score_documents(odd_docs, lexicon)) == sort_rows(
        (row[0], 0.0) for row in edge_case_documents()
    )
    toxic_df = with_conflicting_columns(
        make_documents(spark, [(5, f"{generate_text(0, 100_000)}, you imbecile")])
    )
    assert sort_rows(
        toxicity.drop_toxic(odd_docs.union(toxic_df), lexicon)
    ) == sort_rows(odd_docs)


def test_handles_empty_input(no_docs, seeds):
    assert set(seeds.strength) == set(toxicity.SEED_TERMS)
    assert toxicity.score_documents(no_docs, seeds).collect() == []
