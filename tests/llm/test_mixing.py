import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from starcast.llm import jobs, mixing
from tests.llm.support import make_documents, sort_rows, with_conflicting_columns

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"0": 1, "1": 1, "2": 1},
}


@pytest.fixture(scope="module")
def profile(spark):
    """Build a document profile with correlated attributes, so raking cannot converge in one iteration."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news", None], [6, 2, 1, 1])[0]
        lang = "de" if rng.random() < (0.6 if source == "books" else 0.2) else "en"
        topic = rng.choices(range(3), [3, 2, 1] if lang == "en" else [1, 1, 2])[0]
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                topic,
                rng.randint(1, 300 if source == "books" else 100),
            )
        )
    return spark.createDataFrame(
        pd.DataFrame(
            rows, columns=["doc_id", "text", "source", "lang", "topic", "n_tokens"]
        )
    )


def weighted_proportions(pdf: pd.DataFrame, attribute: str, weights: pd.Series) -> dict:
    categories = (
        pdf[attribute]
        .astype(str)
        .where(lambda values: values.isin(list(TARGETS[attribute])), "")
    )
    return {
        value or None: total / weights.sum()
        for value, total in weights.groupby(categories).sum().items()
    }


def test_sample_matches_target_marginals_and_token_budget(profile):
    mixture = mixing.rake(profile, TARGETS, keep=0.25)
    profile_pdf = profile.withColumn("p", mixture.probability()).toPandas()
    sample_pdf = mixture.sample(profile).toPandas()
    assert mixture.max_error < 1e-8
    assert (profile_pdf.p * profile_pdf.n_tokens).sum() == pytest.approx(
        0.25 * profile_pdf.n_tokens.sum()
    )
    for attribute, weights in TARGETS.items():
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert weighted_proportions(
            profile_pdf, attribute, profile_pdf.p * profile_pdf.n_tokens
        ) == pytest.approx(expected, abs=1e-7)
        assert weighted_proportions(
            sample_pdf, attribute, sample_pdf.n_tokens
        ) == pytest.approx(expected, abs=0.02)
    assert set(mixture.sample(profile.repartition(7)).toPandas().doc_id) == set(
        sample_pdf.doc_id
    )


def test_undersized_category_is_fully_sampled_and_error_is_reported(profile):
    mixture = mixing.rake(
        profile, {"source": {"news": 0.5, "web": 0.3, "absent": 0.2}}, keep=0.5
    )
    probabilities = dict(
        profile.select("source", mixture.probability()).distinct().collect()
    )
    assert (probabilities["news"], probabilities["books"], probabilities[None]) == (
        1,
        0,
        0,
    )
    assert mixture.expected["source"]["web"] == pytest.approx(0.3)
    assert mixture.max_error > 0.3


def test_tempered_shares_are_capped_by_available_tokens_and_pool_rare_categories(spark):
    rows = [("a", 900), ("b", 64), ("c", 20), (None, 16), ("d", None), ("e", -5)]
    counts_df = spark.createDataFrame(rows, "source string, n_tokens long")
    tempered_shares = mixing.compute_tempered_shares(
        counts_df, "source", 0.5, keep=0.1, max_named=2
    )
    capped_shares = mixing.compute_tempered_shares(
        counts_df, "source", 0, keep=0.5, max_named=2
    )
    assert tempered_shares == pytest.approx({"a": 30 / 44, "b": 8 / 44, None: 6 / 44})
    assert capped_shares == pytest.approx({"a": 0.8, "b": 0.128, None: 0.072})


def test_many_equal_sized_sources_are_sampled_uniformly(spark, folder):
    docs_df = make_documents(
        spark, [(n, "some words", "en", f"site{n}" if n else None) for n in range(300)]
    )
    folder.write("documents.parquet", docs_df)
    result_pdf = jobs.raked_mixture(spark, folder.path).toPandas()
    assert list(result_pdf.probability) == pytest.approx([0.5] * 300)
    sample_df = jobs.fit_default_mixture(docs_df)[0].sample(
        with_conflicting_columns(docs_df), jobs.mix_attributes()
    )
    selected_df = docs_df.where(
        col("doc_id").isin(result_pdf.doc_id[result_pdf.selected].tolist())
    )
    assert sort_rows(sample_df) == sort_rows(with_conflicting_columns(selected_df))


def test_long_tail_sources_are_fully_sampled_and_marginals_match(spark):
    token_counts = {f"site{rank}": 10**7 // rank for rank in range(1, 1_001)}
    rows = [
        (source, "en", n - 1 if n > 10**5 else 1) for source, n in token_counts.items()
    ]
    rows += [(source, "de", token_counts[source] - n) for source, _, n in rows]
    counts_df = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    targets = {
        "source": mixing.compute_tempered_shares(counts_df, "source", 0.5, keep=0.5)
    }
    weighted_pdf = (
        mixing.rake(counts_df, targets, keep=0.5).with_probability(counts_df).toPandas()
    )
    sampled_tokens = (
        (weighted_pdf.probability * weighted_pdf.n_tokens)
        .groupby(weighted_pdf.source)
        .sum()
    )
    scale = sampled_tokens["site1"] / token_counts["site1"] ** 0.5
    assert sampled_tokens.to_dict() == pytest.approx(
        {source: min(scale * n**0.5, n) for source, n in token_counts.items()}
    )
    assert sampled_tokens.sum() == pytest.approx(sum(token_counts.values()) / 2)
    assert sampled_tokens["site201"] == pytest.approx(token_counts["site201"])


def test_fully_sampled_category_retains_smallest_stratum(spark):
    rows = [
        ("big", "en", 9 * 10**6),
        ("big", "de", 10**6),
        ("small", "de", 10**5),
        ("small", "en", 1),
    ]
    counts_df = spark.createDataFrame(rows, "source string, lang string, n_tokens long")
    targets = {
        name: mixing.compute_tempered_shares(
            counts_df, name, jobs.MIX_EXPONENTS[name], 0.5
        )
        for name in ("source", "lang")
    }
    weighted_df = mixing.rake(counts_df, targets, keep=0.5).with_probability(counts_df)
    assert [
        row.probability for row in weighted_df.where("source = 'small'").collect()
    ] == pytest.approx([1, 1], abs=0.01)


def test_distributed_mixture_matches_in_memory_mixture(
    profile, as_if_large, monkeypatch
):
    def fit_mixture() -> tuple[mixing.Shares, mixing.Mixture]:
        shares = mixing.compute_tempered_shares(profile, "source", 0.2, keep=0.5)
        return shares, mixing.rake(
            profile,
            {"source": shares, "topic": {"0": 1, None: 3}},
            keep=0.5,
            max_sweeps=3,
        )

    shares, in_memory = fit_mixture()
    monkeypatch.setattr(mixing, "GATHERED_ROWS", 2)
    shares_df, distributed = fit_mixture()
    assert dict(shares_df.collect()) == pytest.approx(shares)
    assert distributed.max_error == pytest.approx(in_memory.max_error)
    for name in in_memory.factors:
        assert dict(distributed.factors[name].collect()) == pytest.approx(
            in_memory.factors[name]
        )
        assert dict(distributed.expected[name].collect()) == pytest.approx(
            in_memory.expected[name]
        )
    assert sort_rows(distributed.sample(profile)) == sort_rows(
        in_memory.sample(profile)
    )


def test_texts_with_same_keyword_share_topic(spark):
    docs_df = make_documents(
        spark,
        enumerate(
            [
                "Glaciers, glaciers and rivers",
                "of the of glaciers",
                "rivers",
                None,
                "a b",
            ]
        ),
    )
    topics = [
        row[0]
        for row in docs_df.select(mixing.keyword_topic(col("text"), 1_000)).collect()
    ]
    assert topics[0] == topics[1] != topics[2]
    assert topics[3] == topics[4] is not None


def test_job_samples_half_of_tokens_in_expectation(spark, medium_dir):
    result_pdf = jobs.raked_mixture(spark, medium_dir).toPandas()
    assert result_pdf.doc_id.is_unique and len(result_pdf) == 1_000
    assert (result_pdf.probability * result_pdf.n_tokens).sum() == pytest.approx(
        result_pdf.n_tokens.sum() / 2
    )
    assert result_pdf.selected.mean() == pytest.approx(
        result_pdf.probability.mean(), abs=0.05
    )


def test_edge_case_sample_preserves_rows_and_matches_profile(odd_docs):
    mixture, profile_df = jobs.fit_default_mixture(odd_docs)
    sampled_rows = mixture.sample(odd_docs, jobs.mix_attributes()).collect()
    assert (
        profile_df.where(mixture.probability().between(0, 1)).count()
        == odd_docs.count()
    )
    assert sampled_rows and set(sampled_rows) <= set(odd_docs.collect())
    selected_df = profile_df.where(col("draw") < mixture.probability()).select("doc_id")
    assert sort_rows([row.doc_id] for row in sampled_rows) == sort_rows(selected_df)


def test_handles_empty_input(no_docs):
    mixture, _ = jobs.fit_default_mixture(no_docs)
    assert mixture.sample(no_docs, jobs.mix_attributes()).collect() == []


@pytest.mark.parametrize(
    ("targets", "keep"),
    [({}, 0.5), ({"lang": {"en": -1}}, 0.5), ({"lang": {"en": 1}}, 0)],
)
def test_rejects_invalid_targets_or_sampling_fraction(profile, targets, keep):
    with pytest.raises(ValueError):
        mixing.rake(profile, targets, keep)
