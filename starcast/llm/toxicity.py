"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

A short list of insults is built in. The rest of the lexicon is learned from labeled documents, in any language:

1. Words and stems become candidates if they occur in toxic documents far more often than expected by chance.
   Duplicates and near-duplicates of a text count only once.
2. Each toxic document splits one unit of attribution among its candidates in proportion to their strength, and
   strengths are iteratively re-estimated from the attributions. This removes rare words that merely co-occur with
   abuse. A word that is always outranked by the same term is also dropped.
3. Words in clean documents that resemble a term or stem are allowlisted. The more often new ones appear per
   abusive use of the term, the lower the weight of its other fuzzy matches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.kernels.levenshtein import STEM_MARKER
from starcast.llm.kernels.lexicon import (
    N_MIN_HASHES,
    ContextWeights,
    Lexicon,
    Scorer,
    iter_finding_batches,
    find_similar_terms,
    scores,
    extract_features,
)
from starcast.llm.rows import doc_id, text_or_empty
from starcast.operators.ordering import top_k
from starcast.sources.storage import Folder, materialize

# Common English insults.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)

TOXICITY_THRESHOLD = 0.3
MAX_STRENGTH = 0.9

# One misspelled strong term, seeded or learned, exceeds the threshold. A misspelled weak term needs a second signal.
EDIT_FACTOR = 0.6

# The assumed fraction of a term's abusive uses that are misspelled.
MISSPELLED_SHARE = 0.1

# A candidate's strength decays to zero unless its attribution exceeds this prior.
ATTRIBUTION_PRIOR = 0.5
ATTRIBUTION_ITERATIONS = 50

# Clean-document pseudocount added to every term, so that a rare term cannot flag a document on its own.
SMOOTHING_COUNT = 5.0
MIN_STRENGTH = 0.05

# Toxic-document pseudocount added to every seed term.
SEED_PSEUDOCOUNT = SMOOTHING_COUNT * MAX_STRENGTH / (1 - MAX_STRENGTH)

# Two different words with a stem that is rare in clean documents exceed the threshold, even if both are unseen.
STEM_STRENGTH = 0.2

TERMS_SCHEMA = "term string, strength double, edit_factor double"
FINDINGS_SCHEMA = "doc_id long, place int, start int, stop int, word string, term string, edits int, quoted boolean, odds double"


@dataclass(frozen=True)
class LexiconParams:
    """Lexicon training settings. Up to ``max_toxic`` and ``max_clean`` full documents are sampled by id hash.

    Only the ``max_candidates`` most discriminative words and stems are fitted, which also bounds the lexicon size.
    """

    seed_terms: Sequence[str] = SEED_TERMS
    stem_lengths: Sequence[int] = (5, 6, 7, 8)
    max_toxic: int = 4_000
    max_clean: int = 16_000
    max_candidates: int = 4_000


def _sample_examples(
    docs: DataFrame, labels: DataFrame, params: LexiconParams
) -> DataFrame:
    """Sample labeled documents and deduplicate them with MinHash. Returns ``example``, ``toxic`` and ``words``."""
    valid_labels = labels.select(
        doc_id(), col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(expr("max(label) = 1 AS toxic"))
    toxic, clean = (
        valid_labels.where(condition).orderBy(xxhash64("doc_id"))
        for condition in ("toxic", "NOT toxic")
    )
    sampled_labels = toxic.limit(params.max_toxic).union(clean.limit(params.max_clean))
    texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = arrow_udf(
        lambda batch: extract_features(batch),
        "words array<string>, min_hashes array<long>",
    )("text")
    examples = texts.select(
        xxhash64("text").alias("example"), "toxic", features.alias("summary")
    )
    for hash_idx in range(N_MIN_HASHES):
        keyed = examples.withColumn("min_hash", col("summary.min_hashes")[hash_idx])
        examples = top_k(keyed, ["toxic", "min_hash"], ["example"], 1, "copy").select(
            examples.columns
        )
    return materialize(examples.select("example", "toxic", "summary.words"))


def _explode_word_terms(params: LexiconParams) -> Column:
    stems = [
        f"if(length(word) >= {n}, left(word, {n}) || '{STEM_MARKER}', NULL)"
        for n in params.stem_lengths
    ]
    return expr(f"explode(array_compact(array({', '.join(['word', *stems])}))) AS term")


def _candidates(vocabulary: DataFrame, params: LexiconParams) -> dict[str, int]:
    """Map the seed terms and the most discriminative other terms to their counts in clean documents."""
    n_words, total_toxic, total_clean = vocabulary.selectExpr(
        "count(*)", "sum(n_toxic)", "sum(n_clean)"
    ).first()
    prior = ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    n = expr("n_toxic + n_clean")
    # Log-likelihood ratio against the word being independent of the label. It rarely exceeds log(n_words) by chance.
    llr = n_toxic * log(n_toxic / n / prior) + coalesce(
        n_clean * log(n_clean / n / (1 - prior)), lit(0)
    )
    is_significant = (
        (n_toxic > n_clean) & (n_toxic / n > prior) & (llr > math.log(n_words + 1))
    )
    is_seed = col("term").isin(*params.seed_terms)
    terms = (
        vocabulary.select(_explode_word_terms(params), n_toxic, n_clean)
        .groupBy("term")
        .agg(
            F.sum(n_toxic).alias("n_toxic"),
            F.sum(n_clean).alias("n_clean"),
            F.max(n_toxic).alias("n_largest"),
        )
        .where(
            is_seed
            | is_significant
            & (~col("term").endswith(STEM_MARKER) | expr("n_toxic > 2 * n_largest"))
        )
        .orderBy(is_seed.desc(), llr.desc(), "term")
        .limit(params.max_candidates)
    )
    return dict.fromkeys(params.seed_terms, 0) | {
        row.term: row.n_clean for row in terms.collect()
    }


def _find_dominated_terms(
    doc_idx: np.ndarray, term_idx: np.ndarray, strength: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms for which the same other term is the strongest in every example they occur in."""
    rank = np.argsort(np.argsort(strength, kind="stable"))
    top_rank = np.zeros(len(doc_idx), np.int64)
    min_top_rank = np.full(len(rank), len(rank))
    max_top_rank = rank.copy()
    np.maximum.at(top_rank, doc_idx, rank[term_idx])
    np.minimum.at(min_top_rank, term_idx, top_rank[doc_idx])
    np.maximum.at(max_top_rank, term_idx, top_rank[doc_idx])
    return (min_top_rank == max_top_rank) & (max_top_rank > rank)


def _fit_term_strengths(
    examples: DataFrame, candidates: dict[str, int], params: LexiconParams
) -> dict[str, float]:
    term_lookup = examples.sparkSession.range(1).select(
        posexplode(lit(list(candidates)).cast("array<string>"))
    )
    counts = (
        examples.where("toxic")
        .selectExpr("example", "explode(words) AS word")
        .select("example", _explode_word_terms(params))
        .join(broadcast(term_lookup.toDF("number", "term")), "term")
        .groupBy("example", "number")
        .count()
    )
    doc_idx, term_idx, count = (
        c.to_numpy()
        for c in counts.toArrow().sort_by([(c, "ascending") for c in counts.columns])
    )
    doc_idx = np.unique(doc_idx, return_inverse=True)[1]
    n_clean = np.array(list(candidates.values()), float)
    seed_prior = np.isin(list(candidates), params.seed_terms) * SEED_PSEUDOCOUNT
    strength = np.ones(len(candidates))
    for _ in range(ATTRIBUTION_ITERATIONS):
        weights = strength[term_idx] * count
        attribution = seed_prior + np.bincount(
            term_idx, weights / np.bincount(doc_idx, weights)[doc_idx], len(candidates)
        )
        strength = attribution / (attribution + n_clean + ATTRIBUTION_PRIOR)
    strength = attribution / (attribution + n_clean + SMOOTHING_COUNT)
    n_toxic = np.bincount(term_idx, count, len(candidates))
    is_stem = np.array([term.endswith(STEM_MARKER) for term in candidates])
    floor = is_stem * STEM_STRENGTH * (n_toxic / (n_toxic + n_clean + 1)) ** 2
    strength = np.where(
        _find_dominated_terms(doc_idx, term_idx, strength),
        0,
        strength.clip(floor, MAX_STRENGTH),
    )
    fitted = zip(
        candidates,
        np.maximum(
            strength, seed_prior / (seed_prior + n_clean + SMOOTHING_COUNT)
        ).tolist(),
    )
    return {term: value for term, value in fitted if value >= MIN_STRENGTH}


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, params: LexiconParams = LexiconParams()
) -> Lexicon:
    """Learn a lexicon from the documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null and other label values are ignored, and an id with conflicting labels counts as toxic. Duplicate texts count
    once per label. Without any labels, the lexicon contains only the seed terms.
    """
    examples = _sample_examples(docs, labels, params)
    words = examples.selectExpr("toxic", "explode(words) AS word").groupBy("word")
    vocabulary = materialize(
        words.agg(
            expr("count_if(toxic) AS n_toxic"), expr("count_if(NOT toxic) AS n_clean")
        )
    )
    strength = _fit_term_strengths(examples, _candidates(vocabulary, params), params)
    automaton = Lexicon(strength, {}).automaton()
    fuzzy_match_udf = arrow_udf(
        lambda batch: find_similar_terms(batch, automaton), "array<string>"
    )
    clean_words = vocabulary.where("n_clean >= n_toxic")
    false_positives = clean_words.select(
        "word", "n_clean", explode(fuzzy_match_udf("word")).alias("term")
    ).collect()
    # Known false positives are allowlisted. Those seen exactly once estimate the rate of unseen ones (Good, 1953).
    singletons = Counter(row.term for row in false_positives if row.n_clean == 1)
    n_toxic = dict(
        vocabulary.where(col("word").isin(*strength))
        .select("word", "n_toxic")
        .collect()
    )
    counts = {
        term: n_toxic.get(term, 0)
        + (SEED_PSEUDOCOUNT if term in params.seed_terms else 1)
        for term in strength
    }
    edit_factor = {
        term: EDIT_FACTOR / (1 + singletons[term] / (MISSPELLED_SHARE * n))
        for term, n in counts.items()
    }
    return Lexicon(
        strength, edit_factor, frozenset(row.word for row in false_positives)
    )


def save_lexicon(lexicon: Lexicon, folder: Folder) -> None:
    """Write the tables ``terms`` and ``innocent_words``, which can be inspected, edited and used on other corpora."""
    spark = folder.spark
    allowlist = [(word,) for word in sorted(lexicon.innocent)]
    terms = [
        (term, float(strength), float(lexicon.edit_factor[term]))
        for term, strength in lexicon.strength.items()
    ]
    folder.write("terms", spark.createDataFrame(terms, TERMS_SCHEMA))
    folder.write("innocent_words", spark.createDataFrame(allowlist, "word string"))


def load_lexicon(folder: Folder) -> Lexicon:
    terms = folder.read("terms").collect()
    allowlist = folder.read("innocent_words").collect()
    strength, edit_factor = (
        {row.term: row[column] for row in terms}
        for column in ("strength", "edit_factor")
    )
    return Lexicon(strength, edit_factor, frozenset(row.word for row in allowlist))


def score_toxicity(
    spark: SparkSession,
    text: Column,
    lexicon: Lexicon,
    context: ContextWeights = ContextWeights(),
) -> Column:
    """Return a toxicity score from 0 to 1 for the full text, which must not be null."""
    worker_cache = spark.sparkContext.broadcast({})
    return arrow_udf(
        lambda texts: scores(texts, lexicon, context, worker_cache.value), "double"
    )(text)


def score_documents(
    docs: DataFrame, lexicon: Lexicon, context: ContextWeights = ContextWeights()
) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each input row. The score depends only on the row's full text.

    Null and empty texts score 0. Ids may be duplicated or null, empty input returns no rows, and other columns are
    ignored.
    """
    return docs.select(
        doc_id(),
        score_toxicity(docs.sparkSession, text_or_empty(), lexicon, context).alias(
            "score"
        ),
    )


def find_terms(
    docs: DataFrame, lexicon: Lexicon, context: ContextWeights = ContextWeights()
) -> DataFrame:
    """Return one row per word that matches a lexicon term, for auditing scores and for redaction.

    Each row has the lowercased ``word``, its word index ``place`` and character range [``start``, ``stop``) (all
    zero-based), the ``term``, the edit distance ``edits``, whether it is ``quoted``, and the ``odds`` of abuse.
    Null texts, empty texts and empty input produce no rows, and long texts are not truncated. Duplicate rows produce
    duplicate findings. Ids may be duplicated or null, and other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(FINDINGS_SCHEMA))
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        lambda batches: iter_finding_batches(batches, Scorer(lexicon, context), schema),
        FINDINGS_SCHEMA,
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    context: ContextWeights = ContextWeights(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return docs.where(
        score_toxicity(docs.sparkSession, text_or_empty(), lexicon, context) < threshold
    )
