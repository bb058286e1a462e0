"""Build training batches from raw documents: toxicity filter, exact dedup, near dedup, mixing and packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All but the
last return a subset of their input rows, with every column unchanged. See each operator for how it handles nulls,
empty texts and duplicate rows. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import exact_dedup, jobs, simhash, toxicity
from starcast.sources.storage import new_folder, scratch_scope
from starcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn a lexicon from the ``documents`` and ``labels`` tables, and drop the documents it flags as toxic."""
    jobs.limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, jobs.learn_default_lexicon(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of similar SimHash fingerprints."""
    jobs.limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing across source, language and topic."""
    jobs.limit_arrow_batch_size(spark)
    mixture, _ = jobs.fit_default_mixture(docs)
    return mixture.sample(docs, jobs.mix_attributes())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack all tokens into batches, one row per sequence."""
    jobs.limit_arrow_batch_size(spark)
    return jobs.pack_default_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to the shared folder and read back."""
    folder = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = folder.write(name, stage(spark, docs, sf_dir))
    return docs
