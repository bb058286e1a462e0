"""Jobs that run the corpus operators with default settings on a folder of tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from starcast.llm import (
    chat,
    exact_dedup,
    mixing,
    packing,
    simhash,
    substring_dedup,
    toxicity,
)
from starcast.llm.impact_search import ImpactIndex, quantize
from starcast.llm.language import LanguageModel
from starcast.llm.rows import doc_id, text_or_empty
from starcast.llm.token_store import TokenStore
from starcast.llm.tokens import Tokenizer
from starcast.plans.common import resolve_output_folder
from starcast.sources.storage import materialize
from starcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2

# The default mixture samples half of the tokens and smooths each attribute's shares with these exponents.
MIX_KEEP_FRACTION = 0.5
MIX_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.5}
N_TOPICS = 8

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

# (held-out fold, number of folds) for each classifier.
LANGUAGE_HOLDOUT = 1, 3
TOXICITY_HOLDOUT = 2, 4

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already sets a limit. This does not affect results.

    Spark's default is 64 MB, and the executor and Python worker each buffer several times the largest batch size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "2m")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def learn_default_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the labeled documents, excluding the held-out fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.learn_lexicon(docs, labels.filter(~in_fold(*TOXICITY_HOLDOUT)))


def load_default_tokenizer() -> Tokenizer:
    return Tokenizer.load(TOKENIZER_FILE, EOS_TOKEN_ID)


def mix_attributes() -> dict[str, Column]:
    return {
        "source": col("source"),
        "lang": col("lang"),
        "topic": mixing.keyword_topic(text_or_empty(), N_TOPICS),
    }


def fit_default_mixture(docs: DataFrame) -> tuple[mixing.Mixture, DataFrame]:
    """Fit the default mixture by raking, and return it with the materialized document profile used for the fit."""
    columns = {
        **mix_attributes(),
        "n_tokens": load_default_tokenizer().count(docs.sparkSession, text_or_empty()),
    }
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    profile = materialize(
        docs.select(doc_id(), *aliased_columns, mixing.draw().alias("draw"))
    )
    targets = {
        name: mixing.compute_tempered_shares(profile, name, exponent, MIX_KEEP_FRACTION)
        for name, exponent in MIX_EXPONENTS.items()
    }
    return mixing.rake(profile, targets, MIX_KEEP_FRACTION), profile


def pack_default_batches(docs: DataFrame) -> DataFrame:
    tokenizer = load_default_tokenizer()
    encoded = docs.select(
        doc_id(), tokenizer.ids(docs.sparkSession, text_or_empty()).alias("token_ids")
    )
    return packing.pack(encoded, tokenizer.id_bytes)


def token_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to a token store, and read back each document's offset, length and checksum."""
    folder = resolve_output_folder(spark, output, "tokens")
    TokenStore.write(_read_documents(spark, data_dir), load_default_tokenizer(), folder)
    return (
        TokenStore.open(folder)
        .read()
        .selectExpr("doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes; return each document's removal counts and remaining text's SHA-256."""
    return substring_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir), min_length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability in the default mixture, and whether it is selected."""
    mixture, profile = fit_default_mixture(_read_documents(spark, data_dir))
    weighted = mixture.with_probability(profile)
    return weighted.withColumn("selected", expr("draw < probability")).drop("draw")


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all document tokens into sequences, and assign each sequence a length bucket and a batch slot."""
    return pack_default_batches(_read_documents(spark, data_dir))


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations as ChatML, repairing their role sequences at minimum cost."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def impact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by quantized inner product for each embedding whose id is a multiple of 20."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return ImpactIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A quarter of the labels are held out from training."""
    docs = _read_documents(spark, data_dir)
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = toxicity.score_documents(docs, learn_default_lexicon(spark, data_dir))
    return scored.select(
        "doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), "score", predicted
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id, duplicate group size and text SHA-256."""
    marked = exact_dedup.mark_exact_duplicates(
        _read_documents(spark, data_dir), sha2(text_or_empty(), 256)
    )
    return marked.withColumnRenamed("payload", "text_sha256")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


JOBS = (
    toxicity_scores,
    language_id,
    exact_copies,
    simhash_groups,
    repeated_passages,
    raked_mixture,
    length_bucket_batches,
    token_store,
    repaired_chats,
    impact_top_k,
)
